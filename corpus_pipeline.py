"""From raw documents to token ids: the cleaning steps of a training corpus, in order.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the columns
of ``documents``; the last one returns the kept documents' token ids. ``sf_dir`` is the folder
with the other tables. Between stages the documents are written as Parquet and read again.

A null text counts as an empty one. Documents without a ``doc_id`` end at the first stage. Rows that
share a ``doc_id`` are drawn, dropped as near-duplicates and dropped for a benchmark item
together, but each keeps or loses lines by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import (
    byte_bpe,
    edit_join,
    importance_quality,
    simhash_trees,
    template_leaks,
)
from ordersight.llm.queries import read_table, tokenizer_ranks, wanted_labels
from ordersight.session import work_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws."""
    model = importance_quality.fit(docs, wanted_labels(spark, sf_dir))
    drawn = importance_quality.resample(docs, model).where("drawn").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; a document of which nothing is left goes."""
    repeats = edit_join.repeated_lines(docs.select("doc_id", "text"))
    repeats = repeats.withColumnsRenamed({"lines": "__repeated_lines", "text_hash": "__text_hash"})
    text = edit_join.without_lines("text", "__repeated_lines")
    changed = F.col("__repeated_lines").isNotNull()
    rows = docs.withColumn("__text_hash", edit_join.text_hash("text"))
    rows = rows.join(repeats, ["doc_id", "__text_hash"], "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(changed, size).otherwise(F.col("n_chars")))
    return rows.where(~changed | F.col("text").rlike(r"\S")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = simhash_trees.near_duplicates(docs, "doc_id", "text", shingle_words=3, radius=3)
    first = groups.where("component = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    leaks = template_leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text, and whether they decode to the text again."""
    ranks = tokenizer_ranks()
    encoded = byte_bpe.encode(docs.select("doc_id", "text"), "text", ranks, into="token_ids")
    decoded = byte_bpe.decode(encoded, "token_ids", ranks, into="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), same.alias("exact")
    )


STAGES = [
    ("quality classifier", quality),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE encoding and decoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.split()[0].lower())
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

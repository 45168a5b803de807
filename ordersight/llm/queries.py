"""The text operators applied to the whole tables of a data folder."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import (
    byte_bpe,
    centroid_clusters,
    conversation_trie,
    edit_join,
    hyperdimensional_language,
    importance_quality,
    language_model,
    quotient_filter,
    secret_scan,
    simhash_trees,
    template_leaks,
    text_density,
    token_shards,
)
from ordersight.operators.skew import hot_keys, join_dimension
from ordersight.session import materialize, work_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str, folds: int = 5) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return byte_bpe.read_rank_file(path)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranks = tokenizer_ranks()
    encoded = byte_bpe.encode(docs, "text", ranks, into="ids").drop("text")
    decoded = byte_bpe.decode(encoded, "ids", ranks, into="decoded")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    docs = read_table(spark, data_dir, "documents")
    found = simhash_trees.near_duplicates(docs, "doc_id", "text", shingle_words=3, radius=3)
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    docs = read_table(spark, data_dir, "documents")
    found = quotient_filter.exact_duplicates(docs, "doc_id", "text")
    return found.select(
        "doc_id",
        F.col("keep_key").alias("keep_id"),
        "group_size",
        (F.col("doc_id") == F.col("keep_key")).alias("kept"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four of five folds of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", fold("doc_id") == 0)
    prototypes = hyperdimensional_language.learn_prototypes(docs.where("!held_out"), "text", "lang")
    found = hyperdimensional_language.identify("text", prototypes).alias("found")
    return docs.select("doc_id", "held_out", found).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's spans that look like secrets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, "text", into="secrets").select("doc_id", "secrets")
    spelled = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(base, spelled), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", spelled), ",").alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = text_density.extract(pages, "html", into="text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the numbers of its lines that repeat an earlier line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = edit_join.repeated_lines(docs)
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines")
    docs = docs.select("doc_id", edit_join.text_hash("text").alias("text_hash"), lines)
    return docs.join(found, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_lines", F.coalesce("lines", F.array().cast("array<int>")).alias("repeated_lines")
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model of four of five folds of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.train(docs.where(fold("doc_id") != 1), "text")
    found = language_model.score(docs, "doc_id", "text", model)
    return found.select(
        "doc_id",
        (fold("doc_id") == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
    )


def wanted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which labelled documents are of the wanted kind.

    Good but toxic ones are no example of either kind: they are written like the good ones.
    """
    labels = read_table(spark, data_dir, "labels")
    clean = F.coalesce("toxic", F.lit(0)) == 0
    wanted = F.when(F.col("quality") == 0, False).when((F.col("quality") == 1) & clean, True)
    return labels.select("doc_id", wanted.alias("wanted"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance weight, and whether it is drawn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = importance_quality.fit(docs, wanted_labels(spark, data_dir))
    return importance_quality.resample(docs, model)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return template_leaks.find_leaks(docs, read_table(spark, data_dir, "benchmark"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids as read back from the corpus' shard files, with their checksum."""
    docs = read_table(spark, data_dir, "documents")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    path = work_path(spark, "token-shards")
    token_shards.write_shards(docs, "doc_id", "text", tokenizer, path, END_OF_DOCUMENT)
    found = token_shards.read_documents(token_shards.read_shards(spark, path))
    return found.select(
        F.col("key").alias("doc_id"),
        "start",
        F.expr("length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's cluster, of 16, after three rounds."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", centroid_clusters.whole_numbers("embedding", size=64).alias("vector")
    )
    vectors = materialize(vectors.where("vector is not null"))
    hashed = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(hashed, "vector").limit(16).collect()
    start = np.array([row.vector for row in first], np.int64)
    found, centroids = centroid_clusters.clusters(vectors, "vector", start, rounds=3)
    found = materialize(found.select("vec_id", "cluster", "distance"))

    sums = found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()
    total = sum(row.sum for row in sums)
    digest = lambda number: hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest()
    figures = spark.createDataFrame(
        [(row.cluster, row.sum, total, digest(row.cluster)) for row in sums],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return found.join(F.broadcast(figures), "cluster").select(*columns)


def _with_shared_starts(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations rebuilt so that up to 100 of them start alike, and the ids of all.

    The first ``crc32(id) % 6`` turns of a conversation are those of the conversation whose id is
    the next lower multiple of 100, if it exists and has so many.
    """
    taken = F.crc32(F.col("conv").cast("string").cast("binary")) % 6
    base = F.col("conv") - F.col("conv") % 100
    sizes = turns.groupBy("conv").agg(F.count(F.lit(1)).alias("size"))
    bases = sizes.select(F.col("conv").alias("base"), F.col("size").alias("base_size"))
    convs = sizes.select("conv", "size", base.alias("base"), taken.alias("taken")).join(bases, "base", "left")
    convs = convs.withColumn("shared", F.least("taken", F.coalesce("base_size", F.lit(0))))

    heads = turns.where("conv % 100 = 0 and place <= 5").withColumnRenamed("conv", "base")
    starts = convs.where("shared > 0").select("conv", "base", "shared").join(heads, "base")
    starts = starts.where("place <= shared").select(*turns.columns)
    shift = convs.select("conv", (F.col("shared") - F.col("taken")).alias("shift"))
    hot = hot_keys(sizes, "conv", "size")
    own = join_dimension(turns.where(F.col("place") > taken), shift, "conv", "inner", ["place"], hot=hot)
    own = own.withColumn("place", F.col("place") + F.col("shift")).select(*turns.columns)
    return starts.unionByName(own), convs.select("conv")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shared start of the rebuilt conversations, as a node of their trie."""
    rows = read_table(spark, data_dir, "conversations")
    turns = materialize(conversation_trie.read_turns(rows, "conv_id", "turn", "role", "text"))
    rebuilt, conversations = _with_shared_starts(turns)
    trie = conversation_trie.build_trie(materialize(rebuilt), materialize(conversations))
    nodes = trie.nodes.join(conversation_trie.digest_ends(trie.ends), ["a", "b"], "left")
    nobody = hashlib.sha256(b"").hexdigest()
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
    )

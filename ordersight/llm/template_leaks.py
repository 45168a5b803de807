"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, units behind numbers, and capitalised words are replaced by
typed placeholders, other words are lower-cased, and the rest is dropped. Documents and
benchmark items are joined on the hashes of their windows of consecutive template words. An
item is in a document when enough of its windows are found on alignments whose slots agree:
along one alignment, equal values in the item stand against equal values in the document.

Capitals tell names from other words, so a copy in other letter case has another template.
Texts are therefore also compared in lower case, where names are plain words, and an item found
either way counts.

Everything is a DataFrame expression. Windows without enough plain words are no evidence and
aren't joined. Null and empty texts, and items of fewer words than a window, match nothing;
repeated rows of a document's key are treated as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"\p{N}+(?:[.,]\p{N}+)*"
# Units of measurement and currency that count as slots behind a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec seconds min minutes h hours days"
    " weeks months years meters metres miles feet inches grams kilograms pounds liters litres"
    " dollars euros cents usd eur gbp percent degrees celsius fahrenheit kmh mph w kw v hz"
).split()
# Placeholders are digits, which no plain word has once numbers are replaced.
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = "0", "1", "2"

# More benchmark windows than this are joined by a shuffle instead of being broadcast.
BROADCAST_WINDOWS = 1_000_000


def template(text: Column) -> Column:
    """The template words of a text, separated by single spaces."""
    text = F.regexp_replace(text, NUMBER, f" {NUMBER_SLOT} ")
    units = "|".join(UNITS)
    text = F.regexp_replace(text, rf" {NUMBER_SLOT} +(?i:{units})(?!\p{{L}})", f" {NUMBER_SLOT} {UNIT_SLOT} ")
    text = F.regexp_replace(text, r"(?<!\p{L})\p{Lu}\p{L}*", NAME_SLOT)
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def words(text: Column) -> Column:
    """The words behind :func:`template`'s, as written."""
    return F.regexp_extract_all(text, F.lit(rf"{NUMBER}|\p{{L}}+"), F.lit(0))


def windows(text: Column, size: int) -> Column:
    """Every run of ``size`` consecutive template words."""
    run = r" ".join([r"[^ ]++"] * size)
    return F.regexp_extract_all(template(text), F.lit(rf"(?=({run})(?: |$))[^ ]++ ?"), F.lit(1))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 5,
    plain_words: int = 3,
    share: float = 0.8,
) -> DataFrame:
    """Rows ``key, item, share``: the items in each document and the share of windows found."""
    limits = (window, plain_words, share)
    written = _find(docs, benchmark, key, text, item, item_text, *limits)
    docs, benchmark = (t.withColumn(c, F.lower(c)) for t, c in ((docs, text), (benchmark, item_text)))
    lowered = _find(docs, benchmark, key, text, item, item_text, *limits)
    return written.union(lowered).groupBy(key, item).agg(F.max("share").alias("share"))


def _find(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str,
    text: str,
    item: str,
    item_text: str,
    window: int,
    plain_words: int,
    share: float,
) -> DataFrame:
    """The rows of :func:`find_leaks` for texts in the letter case they have."""
    items = benchmark.where(F.col(item).isNotNull()).select(
        F.col(item).alias("item"), F.col(item_text).alias("item_text")
    )
    parts = items.select("item", F.posexplode(windows(F.col("item_text"), window)).alias("at", "run"))
    plain = F.size(F.regexp_extract_all("run", F.lit(r"\p{L}+"), F.lit(0)))
    parts = parts.where(plain >= plain_words).select("item", "at", F.xxhash64("run").alias("hash"))
    sizes = parts.groupBy("item").agg(F.countDistinct("at").alias("size"))
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("doc_text"))
    found = rows.select("doc", F.posexplode(windows(F.col("doc_text"), window)).alias("place", "run"))
    found = found.select("doc", "place", F.xxhash64("run").alias("hash"))
    if parts.count() <= BROADCAST_WINDOWS:
        parts = F.broadcast(parts)
    hits = found.join(parts, "hash").select("doc", "item", "at", (F.col("place") - F.col("at")).alias("offset"))
    lines = hits.groupBy("doc", "item", "offset").agg(F.collect_set("at").alias("ats"))
    pairs = lines.groupBy("doc", "item").agg(F.collect_list(F.struct("offset", "ats")).alias("lines"))
    pairs = _long_enough(pairs, sizes, F.col("lines.ats"), share).select("doc", "item", F.explode("lines").alias("line"))
    agreeing = _agreeing(pairs.select("doc", "item", "line.offset", "line.ats"), rows, items)
    pairs = agreeing.groupBy("doc", "item").agg(F.collect_list("ats").alias("found"))
    pairs = _long_enough(pairs, sizes, F.col("found"), share)
    return pairs.select(F.col("doc").alias(key), F.col("item").alias(item), "share")


def _long_enough(pairs: DataFrame, sizes: DataFrame, ats: Column, share: float) -> DataFrame:
    covered = F.size(F.array_distinct(F.flatten(ats))) / F.col("size")
    return pairs.join(sizes, "item").withColumn("share", covered).where(F.col("share") >= share)


def _agreeing(lines: DataFrame, rows: DataFrame, items: DataFrame) -> DataFrame:
    """The alignments in which equal slot values of the item meet equal ones in the document."""
    slot = F.col("word").rlike(r"^[\p{N}\p{Lu}]")
    slots = items.select("item", F.posexplode(words(F.col("item_text"))).alias("slot_at", "word")).where(slot)
    slots = slots.groupBy("item").agg(F.collect_list(F.struct("slot_at", "word")).alias("slots"))
    lines = lines.join(slots, "item", "left").join(
        rows.join(lines.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"]), "doc"
    )
    place = lambda s: s["slot_at"] + F.col("offset")
    inside = F.filter(
        F.coalesce("slots", F.array().cast("array<struct<slot_at:int,word:string>>")),
        lambda s: (place(s) >= 0)
        & (s["slot_at"] >= F.array_min("ats"))
        & (s["slot_at"] <= F.array_max("ats")),
    )
    against = lambda s: F.struct(s["word"].alias("item"), F.get("doc_words", place(s)).alias("doc"))
    lines = lines.withColumn("doc_words", words(F.col("doc_text"))).withColumn(
        "met", F.array_distinct(F.transform(inside, against))
    )
    one_each = F.size(F.array_distinct(F.transform("met", lambda m: m["item"]))) == F.size("met")
    return lines.where(one_each).select("doc", "item", "ats")

"""Line deduplication: lines that equal an earlier one but for a few edits.

Equal lines are matched by hash, whatever their length. How many insertions, deletions and
substitutions two lines may differ by depends on the shorter one: one for every ``PER_EDIT``
characters, up to ``edits``. With a limit of n edits, a line is cut into n + 1 segments, one of which must then
occur unchanged in the other line, near its own place. Each line therefore puts its segments
into an index, by length and place, and probes it with its substrings for every length that
another line can have. Lines that meet there are compared by bit-parallel edit distance, within
the band that the limit leaves.

Of lines that are linked, directly or by others, the first one in order of document key and
line number stays. Blank lines are never duplicates. Null and empty texts have no lines that
count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.components import connected_components
from ordersight.llm.frequency_filter import build_filter
from ordersight.llm.runs import whole_runs
from ordersight.session import materialize

# Lines that share a segment are compared in blocks of this many, each pair of blocks by itself.
BLOCK = 256
# Shorter lines than this must be equal; lines of n times as many characters may have n edits.
PER_EDIT = 16
HASH_SEED = 42
_hash = xxhash.xxh64_intdigest


def limit(length: int, edits: int) -> int:
    """How many edits a line of this length may be from another one that is no shorter."""
    return min(edits, length // PER_EDIT)


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of each of the ``edits + 1`` segments of a line of this length."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(cuts, cuts[1:]))


@lru_cache(maxsize=20_000)
def places(length: int, edits: int) -> list[tuple[int, int, int]]:
    """What to take of a line of this length: start, end and kind of each part.

    The first ones are its own segments, one more than its limit, for the index. The
    others are the substrings that a line of the same length or shorter may hold as a segment:
    edits left of a segment move it, and those to its right must make up for the rest of the
    difference in length. A kind stands for a length and a segment's number.
    """
    own = segments(length, limit(length, edits))
    found = [(s, e, length * 64 + i) for i, (s, e) in enumerate(own)]
    for shorter in range(limit(length, edits) + 1):
        allowed = limit(length - shorter, edits)
        if shorter > allowed:
            break
        for i, (start, end) in enumerate(segments(length - shorter, allowed)):
            least = max(-i, shorter - (allowed - i))
            most = min(i, shorter + allowed - i)
            for move in range(least, most + 1):
                if 0 <= start + move and end + move <= length and (shorter or move):
                    found.append((start + move, end + move, (length - shorter) * 64 + i))
    return found


def part_keys(line: str, edits: int) -> list[int]:
    """Hashes of the line's parts, in the order of :func:`places`."""
    letters = line.encode("utf-32-le", "replace")
    return [_hash(letters[4 * s : 4 * e], kind) for s, e, kind in places(len(line), edits)]


def within(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance is at most ``edits``.

    What both begin or end with is cut off first. Of the rest, only the band of
    ``2 * edits + 1`` diagonals around the main one can matter. For each number of errors, one
    bit per diagonal says whether it can be reached, and all diagonals advance at once.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = _common(a, b, lambda t, at, step: t[at : at + step])
    a, b = a[start:], b[start:]
    end = _common(a, b, lambda t, at, step: t[len(t) - at - step : len(t) - at])
    a, b = a[: len(a) - end], b[: len(b) - end]
    band = (1 << 2 * edits + 1) - 1
    reached = [1 << edits]
    for _ in range(edits):
        reached.append(reached[-1] | reached[-1] << 1 & band)
    for at, letter in enumerate(b):
        equal, first = 0, at - edits
        for bit in range(max(0, -first), min(2 * edits + 1, len(a) - first)):
            equal |= (a[first + bit] == letter) << bit
        inside = (1 << max(0, min(2 * edits + 1, len(a) - first))) - 1
        now = [reached[0] & equal]
        for errors in range(1, edits + 1):
            fewer = reached[errors - 1]
            step = reached[errors] & equal | fewer & inside | fewer >> 1
            now.append((step | now[-1] << 1 & inside) & band)
        if not now[-1]:
            return False
        reached = now
    return bool(reached[-1] >> (len(a) - len(b) + edits) & 1)


def _common(a: str, b: str, part) -> int:
    """How many characters agree, looking at growing parts of both."""
    at, size = 0, min(len(a), len(b))
    for step in (1024, 64, 8, 1):
        while at + step <= size and part(a, at, step) == part(b, at, step):
            at += step
    return at


def text_hash(text: str) -> Column:
    """Tells rows apart that share a key but not their text."""
    return F.xxhash64(F.col(text))


def counted_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows ``doc, at, line`` for the lines that aren't blank; ``doc`` is key and text's hash."""
    doc = F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), text_hash(text).alias("hash")))
    lines = docs.select(doc.alias("doc"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    return lines.where(F.col("line").rlike(r"\S"))


def linked_lines(docs: DataFrame, text: str, edits: int) -> DataFrame:
    """Rows ``a, b``: hashes of different lines within their limit of edits of each other.

    They connect all lines that are, though not every pair has a row.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, lines, sizes, own = [], [], [], []
            for value in batch.column(0):
                for line in value.as_py().split("\n"):
                    if not limit(len(line), edits) or (name := _name(line)) in seen:
                        continue
                    seen.add(name)
                    parts = part_keys(line, edits)
                    keys += parts
                    lines.append(name)
                    sizes.append(len(parts))
                    own.append(limit(len(line), edits) + 1)
            lines, sizes = np.array(lines, np.uint64).view(np.int64), np.array(sizes, np.int64)
            number = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield pa.record_batch(
                [
                    pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array(np.repeat(lines, sizes)),
                    pa.array(number < np.repeat(np.array(own, np.int64), sizes)),
                ],
                ["key", "line", "indexed"],
            )

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, lines, indexed), starts in whole_runs(batches):
            differ = np.minimum.reduceat(lines, starts) != np.maximum.reduceat(lines, starts)
            differ &= np.logical_or.reduceat(indexed, starts)
            ends = np.r_[starts[1:], len(lines)]
            for run in np.flatnonzero(differ):
                yield from blocks(np.unique(lines[starts[run] : ends[run]]))

    def blocks(lines: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = [lines[i : i + BLOCK] for i in range(0, len(lines), BLOCK)]
        for i, part in enumerate(parts):
            for other in parts[i + 1 :] or ([] if i else [part[:0]]):
                members = np.concatenate([part, other])
                group = xxhash.xxh64_intdigest(members.tobytes(), HASH_SEED)
                groups = np.full(len(members), group, np.uint64).view(np.int64)
                yield pa.record_batch([pa.array(groups), pa.array(members)], ["group", "line"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, lines, words), starts in whole_runs(batches):
            for start, end in zip(starts, np.r_[starts[1:], len(lines)]):
                if links := _links(list(zip(lines[start:end].tolist(), words[start:end])), edits):
                    ends = np.array(links, np.int64)
                    yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    texts = docs.select(text).where(F.col(text).isNotNull())
    keys = texts.mapInArrow(keyed, "key long, line long, indexed boolean")
    keys = keys.repartition("key").sortWithinPartitions("key")
    groups = materialize(keys.mapInArrow(meeting, "group long, line long").distinct())
    wanted = build_filter(groups.select(F.col("line").alias("key"), F.lit(1).alias("n")))

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for value in batch.column(0):
                lines = [x for x in value.as_py().split("\n") if limit(len(x), edits)]
                names = np.array([_name(x) for x in lines], np.uint64)
                found = [i for i in np.flatnonzero(wanted.levels(names)) if int(names[i]) not in seen]
                seen.update(int(names[i]) for i in found)
                if found:
                    yield pa.record_batch(
                        [pa.array(names[found].view(np.int64)), pa.array([lines[i] for i in found])],
                        ["line", "text"],
                    )

    # The filter lets a few other lines pass; the join drops them.
    found = texts.mapInArrow(lines_of, "line long, text string").dropDuplicates(["line"])
    rows = groups.join(found, "line").select("group", "line", "text")
    rows = rows.repartition("group").sortWithinPartitions("group")
    return rows.mapInArrow(compared, "a long, b long")


def _name(line: str) -> int:
    """Spark's ``xxhash64`` of the line, unsigned."""
    return xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), HASH_SEED)


def _links(lines: list[tuple[int, str]], edits: int) -> list[tuple[int, int]]:
    lines.sort(key=lambda x: (len(x[1]), x[0]))
    lines = [x for i, x in enumerate(lines) if not i or x[0] != lines[i - 1][0]]
    group = list(range(len(lines)))
    links = []
    for i, (name, line) in enumerate(lines):
        for j in range(i - 1, -1, -1):
            other = lines[j][1]
            allowed = limit(len(other), edits)
            if len(line) - len(other) > allowed:
                break
            if group[i] != group[j] and within(other, line, allowed):
                links.append((name, lines[j][0]))
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return links


def repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = 2
) -> DataFrame:
    """Rows ``key, text_hash, lines``: the numbers, from 0, of each document's lines that are repeats.

    Documents without any have no row. Where several rows share a key, :func:`text_hash` tells
    which of them is meant; rows that agree in both are one document, and their lines don't
    count as repeats of each other. Rows without a key are left alone.
    """
    lines = counted_lines(docs, key, text).select("doc", "at", F.xxhash64("line").alias("line"))
    lines = materialize(lines.where("doc is not null"))
    groups = connected_components(linked_lines(docs, text, edits))
    groups = groups.select(F.col("node").alias("line"), "component")
    lines = lines.join(groups, "line", "left").withColumn("line", F.coalesce("component", "line"))
    first = lines.groupBy("line").agg(
        F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    repeats = lines.join(first.where("n > 1"), "line").where("first != struct(doc, at)")
    found = repeats.groupBy("doc").agg(F.array_sort(F.collect_set("at")).alias("lines"))
    return found.select(F.col("doc.key").alias(key), F.col("doc.hash").alias("text_hash"), "lines")


def without_lines(text: str | Column, lines: str | Column) -> Column:
    """The text without the lines of these numbers; unchanged where they are null."""
    text, lines = (F.col(c) if isinstance(c, str) else c for c in (text, lines))
    kept = F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains(lines, at))
    return F.when(lines.isNull(), text).otherwise(F.array_join(kept, "\n"))

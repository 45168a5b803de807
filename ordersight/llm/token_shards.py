"""Token ids of a corpus as shard files that can be searched without unpacking them.

:func:`write_shards` encodes documents in the order of their keys and writes one Parquet file per
shard, through Spark's own committer, so that a lost executor leaves no half-written shard. Each
file holds one row: the ids of consecutive documents as one wavelet matrix
(:mod:`ordersight.llm.wavelet_matrix`), their keys and where each of them ends.

Null texts count as empty ones, and every document ends with ``end_id``. Rows with equal keys
are separate documents, ordered by a hash of their text; a null key comes first. A document is
never spread over two shards, so a very long one makes a large shard. Other columns are ignored.
An empty table gives a folder without shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersight.llm.wavelet_matrix import WaveletMatrix

SHARD_TOKENS = 1 << 22  # a shard is closed once it holds so many
KNOWN_WORDS = 1_000_000  # words whose ids a worker remembers
TEXTS_AT_ONCE = 2_000
_SHARD = "part int, first_token bigint, tokens bigint, keys array<bigint>, ends array<bigint>, ids binary"
_MARK = "!"


class WordEncoder:
    """Ids of texts, each text ending with ``end_id``.

    For tokenizers that drop white space and never join what it separates: a text's ids are then
    those of its words, and each different word is encoded once. New words are encoded many at a
    time, with a mark between them whose id tells where the next one starts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # in a text they are ordinary characters
        self._mark = self._encode([_MARK])[0][0]
        self._end = np.array([end_id], np.uint32)
        self._forget()

    def _forget(self) -> None:
        """Word number 0 stands for the end of a text; ``_ends`` says where a word's ids end."""
        self._numbers: dict[str, int] = {}
        self._ids, self._ends = self._end, np.array([1], np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [f.ids for f in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if _MARK not in word]
        marked = [word for word in words if _MARK in word]
        texts = [f" {_MARK} ".join([*plain[i : i + 256], ""]) for i in range(0, len(plain), 256)]
        joined = np.fromiter(chain.from_iterable(self._encode(texts)), np.uint32)
        is_mark = joined == self._mark
        ends = np.flatnonzero(is_mark) - np.arange(len(plain))
        single = self._encode(marked)
        more = np.fromiter(chain.from_iterable(single), np.uint32)
        ends = np.concatenate([ends, ends[-1:].sum() + np.cumsum([len(ids) for ids in single], dtype=np.int64)])
        first = len(self._ends)
        self._ends = np.concatenate([self._ends, (len(self._ids) + ends).astype(np.int32)])
        self._ids = np.concatenate([self._ids, joined[~is_mark], more])
        self._numbers.update(zip(chain(plain, marked), range(first, first + len(words))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids end."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        spelled = words.dictionary.to_pylist()
        if len(self._numbers) + len(spelled) > KNOWN_WORDS:
            self._forget()
        if new := [word for word in spelled if word not in self._numbers]:
            self._learn(new)
        numbers = np.fromiter(map(self._numbers.__getitem__, spelled), np.int32, len(spelled))
        numbers = numbers[words.indices.to_numpy()]
        text_ends = np.cumsum(pc.list_value_length(split).to_numpy())
        numbers = np.insert(numbers, text_ends, 0)

        # Places stay below 2^31, as the bytes of one Arrow array of texts do.
        starts = np.r_[np.int32(0), self._ends[:-1]]
        sizes = (self._ends - starts)[numbers]
        ends = np.cumsum(sizes, dtype=np.int32)
        places = np.repeat(starts[numbers] - ends + sizes, sizes)
        places += np.arange(len(places), dtype=np.int32)
        return self._ids[places], ends[text_ends + np.arange(len(texts))].astype(np.int64)


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """One encoder per Python worker, so that its words serve every task."""
    return WordEncoder(tokenizer_json, end_id)


def write_shards(
    docs: DataFrame,
    key: str,
    text: str,
    tokenizer_json: str,
    path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every text and write the shards to the new folder ``path``.

    ``key`` is an integer column. ``tokenizer_json`` is the content of a tokenizer file of the
    ``tokenizers`` library, for a tokenizer as :class:`WordEncoder` needs it.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tokenizer_json)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _worker_encoder(sent.value, end_id), TaskContext.get().partitionId()
        keys, ids, ends, first = [], [], [np.zeros(1, np.int64)], 0

        def shard() -> pa.RecordBatch:
            every = np.concatenate(ids)
            row = [part, first, len(every), pa.concat_arrays(keys), np.concatenate(ends[1:])]
            small = every.astype(np.uint16) if every.max() < 1 << 16 else every
            row.append(WaveletMatrix.build(small).to_bytes())
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["part", "first_token", "tokens", "keys", "ends", "ids"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        few = (b[i : i + TEXTS_AT_ONCE] for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE))
        for batch in few:
            found, found_ends = encoder.encode(batch.column(1))
            start = 0  # documents of the batch before this one are in a shard
            while start < batch.num_rows:
                at = found_ends[start - 1] if start else 0
                room = shard_tokens - ends[-1][-1]
                stop = min(np.searchsorted(found_ends, at + room) + 1, batch.num_rows)
                keys.append(batch.column(0)[start:stop])
                ids.append(found[at : found_ends[stop - 1]])
                ends.append(ends[-1][-1] + found_ends[start:stop] - at)
                start = stop
                if ends[-1][-1] >= shard_tokens:
                    yield shard()
                    first += int(ends[-1][-1])
                    keys, ids, ends = [], [], [np.zeros(1, np.int64)]
        if keys:
            yield shard()

    order = [F.col("_key"), F.col("_hash")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(key).cast("bigint").alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    texts = texts.withColumn("_hash", F.xxhash64("_text"))
    sorted_ = texts.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = sorted_.select("_key", "_text").mapInArrow(shards, _SHARD)
    found.write.option("maxRecordsPerFile", 1).parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards in a folder; ``first_token`` counts all ids of the corpus before each of them.

    One number per partition of the write reaches the driver.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("tokens").alias("tokens")).collect()
    before, starts = 0, []
    for part, tokens in sorted(sizes):
        starts.append((part, before))
        before += tokens
    starts = F.broadcast(spark.createDataFrame(starts, "part int, _before bigint"))
    placed = shards.join(starts, "part")
    return placed.withColumn("first_token", F.col("first_token") + F.col("_before")).drop("_before")


def read_documents(shards: DataFrame) -> DataFrame:
    """Every document's ids again: ``key, start, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers, as binary.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, keys, ends, data = (c[row] for c in batch.columns)
                ends = ends.values.to_numpy()
                starts = np.r_[0, ends[:-1]]
                ids = WaveletMatrix.from_bytes(data.as_buffer()).all_ids().astype("<u4")
                for some in range(0, len(ends), 2048):
                    part = slice(some, some + 2048)
                    packed = pa.array(
                        (ids[s:e].tobytes() for s, e in zip(starts[part], ends[part])), pa.binary()
                    )
                    found = [keys.values[part], pa.array(starts[part] + first.as_py()), packed]
                    yield pa.RecordBatch.from_arrays(found, ["key", "start", "ids"])

    columns = shards.select("first_token", "keys", "ends", "ids")
    return columns.mapInArrow(documents, "key bigint, start bigint, ids binary")


def count_tokens(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """How often each token occurs in the corpus: ``token, occurrences``.

    Counted from the rank directories of the shards; no ids are unpacked.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                matrix = WaveletMatrix.from_bytes(data.as_buffer())
                found = [pa.array(tokens, pa.int64()), pa.array([matrix.count(t) for t in tokens], pa.int64())]
                yield pa.RecordBatch.from_arrays(found, ["token", "occurrences"])

    per_shard = shards.select("ids").mapInArrow(counts, "token bigint, occurrences bigint")
    return per_shard.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every occurrence of a token: ``key, place``, its document and its place there, from 0."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, ends, data = (c[row] for c in batch.columns)
                ends = ends.values.to_numpy()
                found = WaveletMatrix.from_bytes(data.as_buffer()).places_of(token)
                doc = np.searchsorted(ends, found, "right")
                inside = found - np.r_[0, ends[:-1]][doc]
                columns = [keys.values.take(pa.array(doc)), pa.array(inside, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "place"])

    return shards.select("keys", "ends", "ids").mapInArrow(places, "key bigint, place bigint")

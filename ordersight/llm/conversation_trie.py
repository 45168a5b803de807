"""The trie of conversations that start alike: what a cache of shared prefixes would save.

A node is a distinct sequence of first turns (role and text); its members are the conversations
that start with it. The root, the empty sequence, has all of them. Nodes are found by grouping: each
turn and its place give two 64-bit hashes, and their running exclusive or along a conversation is
the key of the sequence up to there (128 bits in all).

Null roles and texts count as empty ones. Turns are ordered by ``turn``, null first; turns that
share a number are ordered by role and text, and repeated rows stay separate turns. Rows without a
conversation id belong to no conversation. Without conversations there is no root either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.centroid_rollup import PIECE_NODES, subtree_sums
from ordersight.llm.running_groups import number_rows
from ordersight.operators.skew import hot_keys, join_dimension
from ordersight.session import materialize

_NODE = ["a", "b"]
_PARENT = ["parent_a", "parent_b"]


def read_turns(rows: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv, place, code_a, code_b, chars``: each conversation's turns, numbered from 1."""
    turns = rows.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("bigint").alias("conv"),
        F.col(turn).alias("_turn"),
        F.coalesce(role, F.lit("")).alias("_role"),
        F.coalesce(text, F.lit("")).alias("_text"),
    )
    turns = turns.select(
        "conv",
        "_turn",
        "_role",
        F.left("_text", F.lit(64)).alias("_start"),  # orders turns that share a number
        F.xxhash64("_role", "_text").alias("code_a"),
        F.xxhash64("_text", "_role").alias("code_b"),
        F.length("_text").alias("chars"),
    )
    order = [F.asc_nulls_first("_turn"), *(F.col(c) for c in ("_role", "_start", "code_a"))]
    numbered = number_rows(turns, "conv", order, into="place")
    return numbered.select("conv", "place", "code_a", "code_b", "chars")


@dataclass
class ConversationTrie:
    """``nodes`` has one row per node: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, and over its subtree ``n_leaves``
    (childless nodes) and ``saved_chars``: characters of last turns that members beyond the first
    share. ``conv_id`` and ``depth`` tell nodes apart. ``ends`` has the node ``a, b`` at which
    each conversation ends, and ``nodes`` the same key."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame, conversations: DataFrame, piece_nodes: int = PIECE_NODES
) -> ConversationTrie:
    """The trie of all ``conversations`` (column ``conv``), given their numbered turns.

    ``turns`` is as :func:`read_turns` returns it; conversations may have none.
    """
    placed = turns.select(
        "conv",
        F.col("place").cast("bigint").alias("depth"),
        F.col("chars").cast("bigint").alias("chars"),
        F.xxhash64("place", "code_a", "code_b").alias("own_a"),
        F.xxhash64("code_b", "place", "code_a").alias("own_b"),
    )
    mixed = placed.withColumns({"a": F.col("own_a"), "b": F.col("own_b")})
    running = number_rows(mixed, "conv", [F.col("depth")], into="_number", mixed=("a", "b"))
    running = running.select(
        "conv",
        "depth",
        "chars",
        "a",
        "b",
        F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"),
        F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"),
    )
    lengths = turns.groupBy("conv").agg(F.count(F.lit(1)).alias("length"))
    hot = hot_keys(lengths, "conv", "length")
    steps = materialize(join_dimension(running, lengths, "conv", "inner", ["depth"], hot=hot))

    # All that lies under a node: the turns that its members have from there on.
    nodes = steps.groupBy(*_NODE).agg(
        F.min("conv").alias("conv"),
        F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        *(F.first(c).alias(c) for c in ["depth", "chars", *_PARENT]),
    )
    everything = conversations.join(lengths, "conv", "left").agg(
        F.min("conv").alias("conv"),
        F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.coalesce("length", F.lit(0)) + 1).alias("weight"),
    )
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    root = everything.where("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), "*", zero.alias("depth"), zero.alias("chars"),
        none.alias("parent_a"), none.alias("parent_b"),
    )
    nodes = materialize(nodes.unionByName(root))

    children = nodes.where("depth > 0").groupBy(*_PARENT).agg(F.count(F.lit(1)).alias("n_children"))
    own = children.select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), "n_children")
    nodes = nodes.join(own, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    parents = nodes.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv").alias("parent_conv_id")
    )
    many = hot_keys(children, _PARENT, "n_children")
    nodes = materialize(join_dimension(nodes, parents, _PARENT, "left", _NODE, hot=many))

    valued = nodes.withColumns(
        {
            "n_leaves": (F.col("n_children") == 0).cast("bigint"),
            "saved_chars": (F.col("n_convs") - 1) * F.col("chars"),
        }
    )
    sums = subtree_sums(valued, steps, ["n_leaves", "saved_chars"], piece_nodes)
    found = nodes.join(sums, _NODE).select(
        *_NODE, F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
        "n_leaves", "saved_chars",
    )
    ends = steps.where("depth = length").select(*_NODE, "conv")
    turnless = conversations.join(lengths, "conv", "left_anti")
    return ConversationTrie(found, ends.unionByName(turnless.select(zero.alias("a"), zero.alias("b"), "conv")))


def digest_ends(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: SHA-256 of the ids of the conversations that end at each node.

    Ids are decimal, in ascending order, joined by commas. A hash has to be fed in order, so one
    task reads all ids of a node, as texts of many ids that other tasks have joined before.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, conv = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)])
            ids = batch.column(2).cast(pa.string()).to_pylist()
            texts = [",".join(ids[s:e]) for s, e in zip(starts, [*starts[1:], len(ids)])]
            columns = [pa.array(c[starts]) for c in (a, b, conv)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], ["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, found = None, None, []

        def finished() -> pa.RecordBatch:
            arrays = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.string()))]
            return pa.RecordBatch.from_arrays(arrays, ["a", "b", "ends_sha256"])

        for batch in batches:
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (a, b):
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256(ids.encode())
            if found:
                yield finished()
                found = []
        if node:
            found.append((*node, running.hexdigest()))
            yield finished()

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["a", "b", "conv"]
    dealt = ends.select(*order).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    texts = dealt.mapInArrow(join_ids, "a bigint, b bigint, first bigint, ids string")
    texts = texts.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    return texts.mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")

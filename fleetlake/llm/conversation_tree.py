"""Prefix tree of conversations: which ones share their first turns, and what that saves.

Conversations are sorted by their turns and dealt out in ranges, so that a
task holds neighbouring parts of the tree however popular a first turn is. It
packs them into a double-array trie and reads the nodes off by walking it. A
node is complete there unless it lies on the way to the first or the last
conversation of the range: those few are merged over all ranges afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.double_array import DoubleArray
from fleetlake.session import work_dir

#: A turn's key: so many hex digits of its SHA-256, then 8 of its text's length in code points.
DIGEST, KEY = 24, 32
NO_IDS = sha256(b"").hexdigest()

#: Nodes of one range. `side` is null for complete ones, else tells which way (0: first, 1: last) the node is on.
PARTS = (
    "part int, side int, depth int, node string, conv_id bigint, parent_conv_id bigint, parent_side int, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, inner boolean, length bigint, ends string"
)
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def turn_key(role: str = "role", text: str = "text") -> Column:
    """Tells turns apart by role and text; null is empty."""
    who, said = (F.coalesce(F.col(name), F.lit("")) for name in (role, text))
    digest = F.sha2(F.concat(F.length(who).cast("string"), F.lit(":"), who, said), 256)
    return F.concat(F.substring(digest, 1, DIGEST), F.lower(F.lpad(F.hex(F.length(said)), KEY - DIGEST, "0")))


def dialogs(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) to (conv_id, turns): the keys of each conversation's turns in order.

    Null turns come first; turns with equal numbers stand by role, then key.
    """
    role = F.coalesce("role", F.lit("")).alias("role")
    said = F.struct(F.col("turn").isNotNull().alias("has_turn"), "turn", role, turn_key().alias("key"))
    ordered = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("said"))
    return ordered.select("conv_id", F.col("said.key").alias("turns"))


@dataclass
class _Sequence:
    """A distinct sequence of turns and the conversations that have it, in order of their ids."""

    path: str
    ids: list[int | None] = field(default_factory=list)

    def turns(self) -> list[str]:
        return [self.path[i : i + KEY] for i in range(0, len(self.path), KEY)]

    def listed(self) -> str:
        return ",".join(str(i) for i in self.ids if i is not None)


def _least(ids: list[int | None]) -> int | None:
    return min((i for i in ids if i is not None), default=None)


def _range_nodes(sequences: list[_Sequence], part: int) -> list[tuple]:
    """All nodes of the trie over a range, as rows of PARTS."""
    numbers: dict[str, int] = {}
    coded = [[numbers.setdefault(turn, len(numbers)) for turn in s.turns()] for s in sequences]
    trie = DoubleArray(coded)
    size = len(trie.check)
    count, least, last, ends = [0] * size, [None] * size, [0] * size, [""] * size
    depth, ways = [0] * size, {}
    for place, (sequence, code) in enumerate(zip(sequences, coded, strict=True)):
        states, own = trie.walk(code), _least(sequence.ids)
        for state in states:
            count[state] += len(sequence.ids)
            least[state] = own if least[state] is None else least[state] if own is None else min(own, least[state])
        for at, number in enumerate(code, 1):
            last[states[at]], depth[states[at]] = number, at
        ends[states[-1]] = sequence.listed()
        if place in (0, len(sequences) - 1):
            ways[min(place, 1)] = states
    side = {state: at for at in sorted(ways, reverse=True) for state in ways[at]}
    lengths = [int(turn[DIGEST:], 16) for turn in numbers]
    children, leaves, saved, inner = [0] * size, [0] * size, [0] * size, [False] * size
    rows = []
    for state in reversed(trie.states):
        parent, length = trie.check[state], lengths[last[state]] if state else 0
        if state:
            inner[parent] = True
        if state in side:
            continue
        leaves[state] += not inner[state]
        saved[state] += (count[state] - 1) * length
        children[parent] += 1
        leaves[parent] += leaves[state]
        saved[parent] += saved[state]
        above = side.get(parent)
        rows.append(
            (part, None, depth[state], None, least[state], least[parent] if above is None else None, above, count[state],
             children[state], leaves[state], saved[state], None, None, sha256(ends[state].encode()).hexdigest())
        )
    for at, states in ways.items():
        node = ""
        for state in states:
            if state:
                node = sha256((node + sequences[-at].path[(depth[state] - 1) * KEY : depth[state] * KEY]).encode()).hexdigest()
            # A node on both ways counts on the first.
            own = side[state] == at
            rows.append(
                (part, at, depth[state], node, least[state], None, None, own * count[state], own * children[state],
                 own * leaves[state], own * saved[state], inner[state], lengths[last[state]] if state else 0,
                 ends[state] if own else "")
            )
    return rows


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The nodes of a task's range; its rows come sorted by path, then id."""
    sequences: list[_Sequence] = []
    for batch in batches:
        rows = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
        for path, own in groupby(rows, key=lambda row: row[0]):
            if not sequences or sequences[-1].path != path:
                sequences.append(_Sequence(path))
            sequences[-1].ids.extend(i for _, i in own)
    if sequences:
        schema = pa.schema([(name, _KINDS[kind]) for name, kind in (part.split() for part in PARTS.split(", "))])
        columns = zip(*_range_nodes(sequences, TaskContext.get().partitionId()), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_KINDS = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def _joined_ends(ways: DataFrame) -> DataFrame:
    """The digest of all ids that end at a node, over all ranges (node, ends_sha256), read as a stream."""

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"], batch["ends"], strict=True):
                if own != node:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = own, sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    pieces = ways.where("ends <> ''").select("node", "part", "ends")
    return pieces.repartition("node").sortWithinPartitions("node", "part").mapInPandas(joined, "node string, ends_sha256 string")


def _merged(ways: DataFrame) -> DataFrame:
    """Nodes on the ways to the ends of ranges, each with the numbers of all ranges: one row per range, way and node.

    What lies below a node is added up along each way; a node that is on several ways counts on one of them.
    """
    owner = F.min(F.struct("part", "side")).alias("owner")
    whole = ways.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("inner").alias("inner"),
        F.max("length").alias("length"),
        owner,
    )
    own = F.col("owner") == F.struct("part", "side")
    once = lambda value: F.when(own, value).otherwise(0)
    way = Window.partitionBy("part", "side")
    down, below = way.orderBy("depth"), way.orderBy(F.desc("depth"))
    linked = ways.select("part", "side", "depth", "node").join(whole, "node")
    along = linked.select(
        "part", "side", "depth", "node", "conv_id", "n_convs", "n_children",
        F.lag("conv_id").over(down).alias("parent_conv_id"),
        F.coalesce(F.lead(once(F.lit(1))).over(down), F.lit(0)).alias("more_children"),
        F.sum(once(F.col("n_leaves") + (~F.col("inner")).cast("int"))).over(below).alias("n_leaves"),
        F.sum(once(F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("length"))).over(below).alias("saved_tokens"),
    )
    return along


def prefix_nodes(talks: DataFrame) -> DataFrame:
    """Conversations (conv_id, turns), as `dialogs` gives them, to the nodes of their prefix tree.

    A node is a distinct sequence of first turns, from the empty one on. Its
    row has conv_id (the smallest id of a conversation that begins so), depth,
    parent_conv_id (null for the empty one), n_convs, n_children, n_leaves
    (nodes without children in its subtree), saved_tokens (code points that need
    no second reading, over its subtree) and ends_sha256 (digest of the ids that
    have no further turn, ascending, comma-joined). Repeated ids count each time;
    null ids count but are never named. No conversations give no nodes.

    A conversation is held in one task as 32 bytes a turn, its texts never are.
    """
    spark, path = talks.sparkSession, work_dir(talks.sparkSession, "conversations")
    talks.select("conv_id", F.array_join("turns", "").alias("path")).write.parquet(f"{path}/paths")
    paths = spark.read.parquet(f"{path}/paths")
    ranges = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ranges.mapInArrow(_nodes, PARTS).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    ways = nodes.where("side is not null")
    _merged(ways).write.parquet(f"{path}/merged")
    merged = spark.read.parquet(f"{path}/merged")
    same = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children")
    upper = merged.groupBy("node").agg(
        *(F.max(name).alias(name) for name in same), *(F.sum(name).alias(name) for name in ("more_children", "n_leaves", "saved_tokens"))
    )
    upper = upper.join(_joined_ends(ways), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", (F.col("n_children") + F.col("more_children")).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
    complete = nodes.where("side is null").withColumnRenamed("ends", "ends_sha256")
    above = merged.select("part", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    linked = complete.where("parent_side is not null").join(above, ["part", "parent_side", "depth"])
    return (
        complete.where("parent_side is null").select(*COLUMNS)
        .union(linked.withColumn("parent_conv_id", F.col("above")).select(*COLUMNS))
        .union(upper.select(*COLUMNS))
    )

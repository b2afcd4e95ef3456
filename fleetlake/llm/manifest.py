"""Merkle manifest of a dataset: proves which rows are unchanged.

Rows are leaves. In each group (say, a language) every two consecutive nodes
have their hash as parent, level by level, until one is left; the groups' tops
are joined in the same way. The trees are cut into aligned blocks of leaves,
one small tree each, whose tops are the leaves of the next layer of blocks.

Trees are persistent: a changed leaf makes a new version that copies only the
leaf's ancestors and shares every other node. Within a block the ancestors are
copied as nodes; above it the version goes on along the block's own way up, of
which each block has one copy. No task ever holds more than its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.positions import numbered
from fleetlake.session import work_dir

#: Levels of a block's tree, which has up to 2 ** LEVELS leaves.
LEVELS = 8

#: What a block adds to each of its nodes: see `manifest`.
FOUND = "siblings string, turns string, subroot string, root string, version_root string"


def field_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each column as its length in bytes, a colon and its text; null is a hyphen."""
    fields = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


class Node(NamedTuple):
    """A node of a persistent tree: never changed, shared by all versions that have it."""

    digest: str
    left: Node | None = None
    right: Node | None = None


def parent(left: Node, right: Node | None = None) -> Node:
    """The node above one or two others."""
    joined = left.digest + right.digest if right else left.digest
    return Node(sha256(joined.encode()).hexdigest(), left, right)


def grown(digests: list[str], levels: int) -> Node:
    """The top of a new tree over leaves."""
    nodes = [Node(digest) for digest in digests]
    for _ in range(levels):
        nodes = [parent(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def replaced(top: Node, levels: int, place: int, digest: str) -> Node:
    """The top of the version that has another leaf at `place`; `top` and its version stay as they are."""
    if not levels:
        return Node(digest)
    if place >> (levels - 1) & 1:
        return parent(top.left, replaced(top.right, levels - 1, place, digest))
    return parent(replaced(top.left, levels - 1, place, digest), top.right)


def ways(top: Node, levels: int, siblings: str = "", turns: str = "") -> Iterator[tuple[str, str]]:
    """For each leaf the siblings on its way up and on which side each stands: l, r, or - for none."""
    if not levels:
        yield siblings, turns
        return
    left, right = top.left, top.right
    if right is None:
        yield from ways(left, levels - 1, siblings, "-" + turns)
        return
    yield from ways(left, levels - 1, right.digest + siblings, "r" + turns)
    yield from ways(right, levels - 1, left.digest + siblings, "l" + turns)


def folded(digest: str, siblings: str, turns: str) -> str:
    """The root that a leaf and its proof lead to."""
    used = 0
    for turn in turns:
        other = "" if turn == "-" else siblings[used : used + 64]
        used += len(other)
        digest = sha256((other + digest if turn == "l" else digest + other).encode()).hexdigest()
    return digest


def levels_of(size: int) -> int:
    """How many levels a block of a tree with `size` leaves has."""
    return min(LEVELS, (size - 1).bit_length())


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, size, place, digest, ...) to one row per block, its nodes in order."""
    return nodes.groupBy("tree", "size", F.shiftright("place", LEVELS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "size", "place")]))).alias("nodes")
    )


def _tops(blocks: DataFrame) -> DataFrame:
    """The layer above: the top of each block as a node."""

    @F.pandas_udf("string")
    def top(digests: pd.Series, sizes: pd.Series) -> pd.Series:
        return digests.combine(sizes, lambda own, size: grown(list(own), levels_of(int(size))).digest)

    return blocks.select(
        "tree",
        F.ceil(F.col("size") / (1 << LEVELS)).alias("size"),
        F.col("block").alias("place"),
        top("nodes.digest", "size").alias("digest"),
    )


def _climb(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Each node of `blocks` with its way to the root, given the way of each block's top.

    Reads blocks one by one, so that a task holds little more than its input.
    """
    kinds = blocks.schema["nodes"].dataType.elementType
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kinds)

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                inside = row["nodes"].flatten()
                columns = dict(zip(kinds.names, inside.flatten(), strict=True))
                block = {name: row[name][0].as_py() for name in row.schema.names if name != "nodes"}
                levels, up = levels_of(block["size"]), (block["siblings"], block["turns"])
                top = grown(columns["digest"].to_pylist(), levels)
                whole = folded(top.digest, *up)
                changed = columns["changed"].to_pylist() if "changed" in columns else [None] * len(inside)
                found = []
                for place, ((siblings, turns), leaf) in enumerate(zip(ways(top, levels), changed, strict=True)):
                    version = whole if leaf is None else folded(replaced(top, levels, place, leaf).digest, *up)
                    found.append((siblings + up[0], turns + up[1], block["subroot"], block["root"], version))
                added = [pa.array(column, pa.string()) for column in zip(*found, strict=True)]
                tree = pa.array([block["tree"]] * len(inside), pa.int64())
                names = ["tree", *columns, *(part.split()[0] for part in FOUND.split(", "))]
                yield pa.RecordBatch.from_arrays([tree, *columns.values(), *added], names=names)

    return blocks.join(above.withColumnRenamed("place", "block"), ["tree", "block"]).mapInArrow(
        climb, f"tree bigint, {own}, {FOUND}"
    )


def _ways_up(nodes: DataFrame, largest: int) -> DataFrame:
    """Nodes (tree, size, place, digest) to (tree, place, siblings, turns, subroot, root).

    Both roots are the top of the node's own tree; `largest` is the size of the largest tree.
    """
    if largest <= 1:
        none = F.lit("")
        return nodes.select(
            "tree", "place", none.alias("siblings"), none.alias("turns"), F.col("digest").alias("subroot"), F.col("digest").alias("root")
        )
    blocks = _blocks(nodes)
    above = _ways_up(_tops(blocks), -(-largest >> LEVELS))
    return _climb(blocks, above).select("tree", "place", "siblings", "turns", "subroot", "root")


def _joined_trees(upper: DataFrame) -> DataFrame:
    """Ways within the trees of all groups, carried on to the root over all of them."""
    tops = numbered(upper.where("place = 0").select("tree", F.col("root").alias("digest")), "tree")
    count = tops.count()
    nodes = tops.select(
        F.lit(0).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("size"), F.col("position").alias("place"), "digest"
    )
    groups = tops.select("tree", F.col("position").alias("place"))
    over = _ways_up(nodes, count).select("place", F.col("siblings").alias("more"), F.col("turns").alias("on"), F.col("root").alias("top"))
    return upper.join(groups.join(over, "place").drop("place"), "tree").select(
        "tree",
        "place",
        F.concat("siblings", "more").alias("siblings"),
        F.concat("turns", "on").alias("turns"),
        "subroot",
        F.col("top").alias("root"),
    )


def manifest(docs: DataFrame, leaf: Column, changed: Column | None = None, id_col: str = "doc_id", group: str = "lang") -> DataFrame:
    """One row per document: id, leaf, subroot, root, siblings, turns, version_root.

    `leaf` is the digest of a row (hex; see `field_digest`), `changed` that of
    its present state where it may differ, else null. Leaves stand by id within
    their group and groups by name, null first; rows with equal ids stand by
    digest. siblings are the digests on the way to the root, one after another,
    and turns tells for each level where the sibling stands, as `folded` takes
    them. version_root is the root of the version with the changed leaf alone:
    it equals root where the row is unchanged. An empty table gives no rows.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "manifest")
    docs.select(
        F.col(group).alias("group"),
        F.col(id_col).alias("id"),
        leaf.alias("digest"),
        (F.lit(None).cast("string") if changed is None else changed).alias("changed"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(f"{path}/leaves")
    leaves = numbered(spark.read.parquet(f"{path}/leaves"), "group", "id", "digest", "row")
    groups = leaves.groupBy(F.col("group").alias("of")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    nodes = leaves.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("position") - F.col("tree")).alias("place"), "digest", "changed", "id"
    )
    _blocks(nodes).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    _tops(blocks).write.parquet(f"{path}/tops")
    tops = spark.read.parquet(f"{path}/tops")
    upper = _joined_trees(_ways_up(tops, tops.agg(F.max("size")).first()[0] or 0))
    return _climb(blocks, upper).select(
        "id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "turns", "version_root"
    )

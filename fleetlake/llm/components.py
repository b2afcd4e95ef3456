"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import work_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """For each node, the smallest of its neighbours."""
    return edges.groupBy("node").agg(F.min("to").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) to rows (node, component): every node that isn't the smallest of its component.

    Each round links nodes to the smallest neighbour, first those above a node,
    then those below it, until all edges of a component meet in its smallest
    node. Edges never outnumber the links. Every round is written to the shared
    working folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    path = work_dir(spark, "components")
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node <> to")
    edges.distinct().write.parquet(f"{path}/0")
    edges, before, step = spark.read.parquet(f"{path}/0"), None, 0
    while True:
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        above = (
            both.join(_smallest(both), "node")
            .where("to > node")
            .select(F.col("to").alias("node"), F.least("node", "least").alias("to"))
            .distinct()
        )
        least = _smallest(above)
        below = (
            above.join(least, "node")
            .where("to <> least")
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .union(least)
            .distinct()
        )
        step += 1
        below.write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("to").alias("component"))
        before = now

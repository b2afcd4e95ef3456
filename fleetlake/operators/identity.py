"""Vehicle ids of all feeds that name the same vehicle.

Ids that differ only in case or outer spaces are one; vehicles with equal VINs
are one, and so are those with equal registration numbers whose VINs are at most
two edits apart.  VINs are linked to one vehicle that has them, and mistyped ones
are looked up by the part that two edits must leave intact, so no group of
vehicles is ever compared pair by pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import work_dir

EDITS = 2


def spelling(vehicle_id: str = "vehicle_id") -> Column:
    """One spelling for an id; one of spaces only stands for itself."""
    tidy = F.upper(F.trim(vehicle_id))
    return F.when(tidy == "", F.concat(F.lit("\t"), F.col(vehicle_id))).otherwise(tidy)


def _letters(column: str) -> Column:
    """Letters and digits in upper case; NULL if there are none."""
    return F.nullif(F.regexp_replace(F.upper(column), "[^A-Z0-9]", ""), F.lit(""))


def _mistyped(vehicles: DataFrame) -> DataFrame:
    """Links (a, b) between vehicles (node, vin, reg) of one registration with VINs up to two edits apart.

    Cut a VIN into three parts: two edits leave one of them intact, moved by
    two places at most, in a VIN whose length differs by two at most.
    """
    known = vehicles.where("vin is not null and reg is not null").groupBy("reg", "vin").agg(F.min("node").alias("node"))
    several = known.groupBy("reg").agg(F.count(F.lit(1)).alias("vins")).where("vins > 1")
    known = known.join(several.select("reg"), "reg", "left_semi")

    def parts(length: Column) -> Column:
        third = F.floor(length / (EDITS + 1)).cast("int")
        starts = [(F.lit(i), third * i, third if i < EDITS else length - third * EDITS) for i in range(EDITS + 1)]
        return F.array(*[F.struct(length.alias("length"), i.alias("part"), at.alias("at"), size.cast("int").alias("size"))
                         for i, at, size in starts])

    key = ["reg", "length", "part", "text"]
    own = known.select("*", F.inline(parts(F.length("vin")))).select(
        F.col("node").alias("a"), F.col("vin").alias("vin_a"), "reg", "length", "part",
        F.substring("vin", F.col("at") + 1, F.col("size")).alias("text"))
    lengths = F.explode(F.sequence(F.length("vin") - EDITS, F.length("vin") + EDITS)).alias("other")
    moved = F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))).alias("moved")
    other = (known.select("*", lengths).select("*", F.inline(parts(F.col("other")))).select("*", moved)
             .where((F.col("at") + F.col("moved") >= 0) & (F.col("size") >= 0))
             .select(F.col("node").alias("b"), F.col("vin").alias("vin_b"), "reg", "length", "part",
                     F.substring("vin", F.col("at") + F.col("moved") + 1, F.col("size")).alias("text")).distinct())
    near = own.join(other, key).where("vin_a <> vin_b")
    return near.where(F.levenshtein("vin_a", "vin_b", EDITS) >= 0).select("a", "b").distinct()


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each node with the smallest node that its links (a, b) reach, as (node, first).

    Every pass gives a node the smallest label around it and then that label's own
    label, so long chains take few passes.  Passes are kept in the shared working
    folder.
    """
    spark, path = nodes.sparkSession, work_dir(nodes.sparkSession, "linked-groups")
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both.write.parquet(f"{path}/links")
    both = spark.read.parquet(f"{path}/links")
    linked = both.select(F.col("a").alias("node")).distinct()
    linked.select("node", F.col("node").alias("first")).write.parquet(f"{path}/0")
    step, changed = 0, True
    while changed:
        labels = spark.read.parquet(f"{path}/{step}")
        around = (both.join(labels.select(F.col("node").alias("b"), "first"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("first").alias("near")))
        nearer = labels.join(around, "node").select("node", F.col("first").alias("before"), F.least("first", "near").alias("first"))
        jump = labels.select(F.col("node").alias("first"), F.col("first").alias("beyond"))
        step += 1
        (nearer.join(jump, "first").select("node", F.least("first", "beyond").alias("first"), "before")
         .write.parquet(f"{path}/{step}"))
        changed = not spark.read.parquet(f"{path}/{step}").where("first <> before").isEmpty()
    found = spark.read.parquet(f"{path}/{step}").select("node", "first")
    return nodes.join(found, "node", "left").select("node", F.coalesce("first", "node").alias("first"))


def same_vehicles(vehicles: DataFrame, ids: list[DataFrame]) -> DataFrame:
    """One row per distinct id text of all feeds: vehicle_id, master_id, ids.

    `vehicles` are the curated vehicles, `ids` the vehicle_id column of each feed.
    master_id is the least of the vehicle's curated ids, NULL if it has none; ids
    counts its ids of all feeds.
    """
    known = vehicles.where("vehicle_id is not null").select(
        "vehicle_id", spelling().alias("node"), _letters("vin").alias("vin"), _letters("registration_no").alias("reg"))
    first = known.where("vin is not null").groupBy("vin").agg(F.min("node").alias("b"))
    equal = known.join(first, "vin").where("node <> b").select(F.col("node").alias("a"), "b")
    every = reduce(DataFrame.union, [rows.select("vehicle_id").distinct() for rows in ids])
    named = every.where("vehicle_id is not null").distinct().select("vehicle_id", spelling().alias("node"))
    groups = linked_groups(named.select("node").distinct(), equal.union(_mistyped(known)))
    placed = named.join(groups, "node").join(
        known.select("vehicle_id", F.col("vehicle_id").alias("curated")), "vehicle_id", "left")
    totals = placed.groupBy("first").agg(F.min("curated").alias("master_id"), F.count(F.lit(1)).alias("ids"))
    return placed.join(totals, "first").select("vehicle_id", "master_id", "ids")

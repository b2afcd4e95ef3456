"""Repair of rejected CSV lines whose values are only written differently.

Three repairs apply to a line's fields: a date dd/MM/yyyy becomes yyyy-MM-dd,
a whole number loses its thousands commas, and n/a in an hours field becomes
empty.  A line that its load would then accept lands; the others stay in
quarantine, which is the same table with `fields` left NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.once import compute_once
from fleetlake.sources import feeds, landing
from fleetlake.storage import TableStore

REPAIRS_TABLE = "reject_repairs"
REPAIRS_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("repaired", T.BooleanType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])
FEEDS = (feeds.VEHICLES_FEED, feeds.MAINTENANCE_FEED)


def _mended(raw: Column, kind: str) -> Column:
    """One field as text after the repair for its column type."""
    if kind == "date":
        return F.regexp_replace(raw, "^([0-9]{2})/([0-9]{2})/([0-9]{4})\\z", "$3-$2-$1")
    if kind in ("bigint", "decimal(38,0)"):
        grouped = raw.rlike("^-?[0-9]{1,3}(?:,[0-9]{3})+\\z")
        return F.when(grouped, F.replace(raw, F.lit(","), F.lit(""))).otherwise(raw)
    if kind == "double":
        return F.when(F.lower(raw) != "n/a", raw)
    return raw


def repaired_lines(rejects: DataFrame, feed: feeds.CsvFeed) -> DataFrame:
    """One row per rejected line (file_path, line_no, record) of a feed: whether and how it is repaired."""
    place = ["file_path", "line_no"]
    split = compute_once(rejects, [*place, "record"], [feeds.csv_fields(F.col("record")).alias("_fields")])
    mended = compute_once(split, [*place, "record", "_fields"], [F.array(*[
        _mended(F.get("_fields", i), kind) for i, (_, kind) in enumerate(feed.columns)]).alias("_mended")])
    fits = feeds.well_formed(F.col("record")) & (F.size("_fields") == len(feed.columns))
    for i, (_, kind) in enumerate(feed.columns):
        fits = fits & feeds.typed(F.get("_mended", i), kind, feed)[1]
    judged = compute_once(mended, [*place, "_mended"], [F.coalesce(fits, F.lit(False)).alias("repaired")])
    return judged.select(F.lit(feed.target).alias("target"), *place, "repaired",
                         F.when(F.col("repaired"), F.col("_mended")).alias("fields"))


def repair_rejects(store: TableStore, load_ts: dt.datetime | None = None) -> DataFrame:
    """Land what can be repaired of the rejected lines; returns all repairs and the quarantine.

    Each load's rejects are judged once, so a second run lands nothing again;
    a run that stopped part-way is finished by the next one.  A repaired row has
    the load time of its file, so it never counts as newer than later files;
    `load_ts` (default: now) is for files of which nothing has landed.
    """
    load_ts = load_ts or dt.datetime.now()
    done = max((int(name) for name in store.batches(REPAIRS_TABLE)), default=0)
    newest = landing.latest_load_id(store)
    if newest > done:
        rejects = store.read_appended(landing.REJECTS_TABLE, landing.REJECTS_SCHEMA).where(
            F.col("load_id") > done)
        first, *others = [repaired_lines(rejects.where(F.col("target") == feed.target), feed) for feed in FEEDS]
        for other in others:
            first = first.unionByName(other)
        store.append(REPAIRS_TABLE, first, f"{newest:09d}")
    loaded = landing.read_history(store).groupBy("target", F.col("path").alias("file_path")).agg(
        F.max("loaded_ts").alias("loaded_ts"))
    stamp = F.coalesce("loaded_ts", feeds.timestamp_literal(load_ts)).alias("load_ts")
    for name in store.batches(REPAIRS_TABLE):
        rows = store.spark.read.schema(REPAIRS_SCHEMA).parquet(store.batch_path(REPAIRS_TABLE, name))
        for feed in FEEDS:
            if not store.has_batch(feed.target, f"repair-{name}"):
                typed = [feeds.typed(F.get("fields", i), kind, feed)[0].alias(column)
                         for i, (column, kind) in enumerate(feed.columns)]
                repaired = rows.where(F.col("repaired") & (F.col("target") == feed.target))
                store.append(feed.target, repaired.join(loaded, ["target", "file_path"], "left").select(
                    "file_path", "line_no", *typed, stamp), f"repair-{name}")
    return store.read_appended(REPAIRS_TABLE, REPAIRS_SCHEMA)

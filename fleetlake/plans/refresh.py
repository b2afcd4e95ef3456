"""End-to-end refresh: land new files, curate them and publish the star schema.

One call of :func:`refresh` does what the standing pipeline does over time:

1. find the feed files that the load history does not yet record;
2. land them (vehicles, maintenance, telemetry), recording rejected lines;
3. upsert the curated vehicles and append curated readings and work orders;
4. merge the new readings into the day-partitioned rollup (only the days
   they touch are rewritten), publish the date dimension and the active
   alerts as new versions, and register dim_vehicle, fct_telemetry,
   fct_telemetry_daily (over the rollup), fct_maintenance, dim_date and the
   alerts as temporary views;
5. append one load-history row per landed file.

A refresh with no new files writes nothing and returns the published alerts
unchanged.  Each refresh first records the files it will land under its
load id, and every later write is keyed by that id; a refresh that stopped
part-way is finished by the next call with the same files and id, so no
step is repeated and no row is doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions import calendar
from fleetlake.operators import maintenance as mt
from fleetlake.operators import telemetry as tel
from fleetlake.operators import vehicles as vh
from fleetlake.sources import landing, loads, stage
from fleetlake.storage import TableStore
from fleetlake.streaming import tables

DIM_DATE = "dim_date"
# One version per refresh: the files it lands; marked done when it completes.
LOAD_RUNS = "load_runs"
RUN_FILES_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("file_path", T.StringType()),
    T.StructField("arrived_ts", T.TimestampNTZType()),
])


def refresh(store: TableStore, stage_lines: DataFrame, telemetry_lines: DataFrame, *,
            load_ts: dt.datetime | None = None, role: str | None = None) -> DataFrame:
    """Run one refresh over the stages; returns the published active alerts."""
    spark = store.spark
    pending = store.latest_version(LOAD_RUNS)
    if pending is not None and not store.marked(store.version_path(LOAD_RUNS, pending)):
        # An earlier refresh stopped part-way: finish it with the same files
        # and load id, so every step it completed is skipped.
        load_id = pending
        new = store.read_version(LOAD_RUNS, RUN_FILES_SCHEMA, load_id)
    else:
        new = loads.new_files(stage_lines, telemetry_lines, landing.read_history(store))
        if new.isEmpty():
            _register_views(store, role)
            return tables.read_active_alerts(store)
        load_id = max(pending or 0, landing.latest_load_id(store)) + 1
        store.write_version(LOAD_RUNS, new.select("target", "file_path", "arrived_ts"), load_id)
        new = store.read_version(LOAD_RUNS, RUN_FILES_SCHEMA, load_id)
    batch = f"load-{load_id:09d}"
    paths = new.select(F.col("file_path").alias("path"))
    gen = tables.telemetry_generation(store)
    readings_batch = f"{tables.generation_prefix(gen)}{batch}"
    rollup = tables.rollup_of(tables.DAILY_ROLLUP, gen)
    # Claimed before they are landed, so that no standing job takes them too.
    tables.claim_batches(store, tables.TELEMETRY_CURATED, [batch], batch, tables.generation_prefix(gen))
    tables.claim_batches(store, tables.MAINTENANCE_CURATED, [batch], batch)
    tables.claim_batches(store, rollup, [readings_batch], batch)
    landed, staged_here = {}, []
    for target, lines in ((stage.VEHICLES_TARGET, stage_lines),
                          (stage.MAINTENANCE_TARGET, stage_lines),
                          (stage.TELEMETRY_TARGET, telemetry_lines)):
        if not store.has_batch(landing.staged_table(target), batch):
            staged_here.append(target)
        fresh = lines.join(paths, "path", "left_semi")
        landed[target] = landing.land(store, fresh, target, batch=batch, load_id=load_id,
                                      load_ts=load_ts, keep_staged=True)

    tables.upsert_vehicles(store, landing.arrivals(store, stage.VEHICLES_TARGET, batch),
                           batch)
    store.append(tables.TELEMETRY_CURATED, landing.landed_readings(store, batch), readings_batch)
    store.append(tables.MAINTENANCE_CURATED, mt.curate(landed[stage.MAINTENANCE_TARGET]), batch)

    new_readings = spark.read.parquet(store.batch_path(tables.TELEMETRY_CURATED, readings_batch))
    _, days = tables.update_rollup_days(store, rollup, new_readings, batch)
    tables.advance_alerts(store, rollup, days, batch)
    _publish_dim_date(store, days, landed[stage.MAINTENANCE_TARGET], load_id)
    tables.publish_alert_state(store, batch)
    store.mark(store.version_path(LOAD_RUNS, load_id))
    for target in staged_here:
        landing.remove_staged(store, target, batch)
    _register_views(store, role)
    return tables.read_active_alerts(store)


def _publish_dim_date(store: TableStore, reading_days: list[str], new_orders: DataFrame,
                      version: int) -> None:
    """Add the dates of the new readings and work orders to the date dimension."""
    spark = store.spark
    days = spark.createDataFrame([(d,) for d in reading_days if d != "null"], "d string")
    dates = (days.select(F.col("d").cast("date").alias("date_key"))
             .unionByName(new_orders.select(F.col("service_date").alias("date_key"))))
    latest = store.latest_version(DIM_DATE)
    if latest is not None:
        dates = dates.unionByName(
            spark.read.parquet(store.version_path(DIM_DATE, latest)).select("date_key"))
    dates = dates.where(F.col("date_key").isNotNull()).distinct()
    store.write_version(DIM_DATE, dates.select(
        "date_key", *calendar.date_attributes(F.col("date_key"))), version)


def _register_views(store: TableStore, role: str | None) -> None:
    """Expose the star schema of the store as temporary views."""
    spark = store.spark
    vh.dim_vehicle(tables.read_vehicles(store), role).createOrReplaceTempView("dim_vehicle")
    tel.fct_telemetry(tables.read_telemetry(store)).createOrReplaceTempView("fct_telemetry")
    mt.fct_maintenance(tables.read_maintenance(store)).createOrReplaceTempView("fct_maintenance")
    tables.read_daily(store).createOrReplaceTempView("fct_telemetry_daily")
    if store.latest_version(DIM_DATE) is not None:
        spark.read.parquet(store.version_path(DIM_DATE, store.latest_version(DIM_DATE))) \
            .createOrReplaceTempView("dim_date")
    tables.read_active_alerts(store).createOrReplaceTempView("vw_active_alerts")

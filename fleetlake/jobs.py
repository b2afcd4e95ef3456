"""Ready-to-run jobs over a folder of fleet tables.

Each job takes a SparkSession and the folder that holds the raw line tables
(``stage_lines``, ``telemetry_lines`` and ``load_history`` as Parquet) and
returns its result as a DataFrame; nothing is collected.  Optional keyword
parameters (roles, times, dates) have defaults that keep reruns
reproducible.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.operators import alerts as al
from fleetlake.operators import maintenance as mt
from fleetlake.operators import reports as rp
from fleetlake.operators import telemetry as tel
from fleetlake.operators import vehicles as vh
from fleetlake.plans.model import FleetModel
from fleetlake.sources import feeds, loads, stage

log = logging.getLogger(__name__)

DEFAULT_ROLE = "analyst"
DEFAULT_AS_OF = "2025-06-01 00:00:00"
DEFAULT_SNAPSHOTS = ("20250601", "20250615")


def stage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the CSV stage (vehicle snapshots, maintenance logs, strays)."""
    return stage.read_lines(spark, f"{tables_dir}/stage_lines.parquet")


def telemetry_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the telemetry stage (JSON documents, strays)."""
    return stage.read_lines(spark, f"{tables_dir}/telemetry_lines.parquet")


def pos_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the fuel-card sales stage (CSV files, strays)."""
    return stage.read_lines(spark, f"{tables_dir}/pos_lines.parquet")


def task_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of the scheduled tasks, times without a zone."""
    runs = spark.read.parquet(f"{tables_dir}/task_runs.parquet")
    return runs.withColumns({c: F.col(c).cast("timestamp_ntz")
                             for c in ("scheduled_ts", "started_ts", "finished_ts")})


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files loaded by earlier runs, one row per file and run."""
    return spark.read.parquet(f"{tables_dir}/load_history.parquet").select(
        F.col("load_id").cast("bigint"), F.col("path").cast("string"),
        F.col("target").cast("string"), F.col("loaded_ts").cast("timestamp_ntz"))


def model(spark: SparkSession, tables_dir: str, load_ts=None) -> FleetModel:
    """The lazy fleet model over the folder's line tables."""
    return FleetModel(stage_lines(spark, tables_dir), telemetry_lines(spark, tables_dir),
                      load_ts)


def latest_arrival(lines: DataFrame):
    """When the newest staged file arrived: the default time of a bulk load.

    One value is aggregated on the executors and brought back, so the load
    stamps every row with the same literal.
    """
    return lines.agg(F.max("arrived_ts")).first()[0]


# ---- loads ----------------------------------------------------------------------

def _landed(spark, lines: DataFrame, target: str, load_ts=None, feed: feeds.CsvFeed | None = None) -> DataFrame:
    """Land a feed's files in a new store and log the counts; returns the landed rows."""
    from fleetlake.sources import landing
    store = _store(spark, f"load-{target}")
    ts = latest_arrival(lines) if load_ts is None else load_ts
    rows = landing.land(store, lines, target, batch="load-000000001", load_id=1, load_ts=ts, feed=feed)
    log.info("%s: %d rows landed, %d lines rejected", target, rows.count(),
             landing.latest_rejects(store).count())
    return rows


def load_vehicles(spark, tables_dir, load_ts=None) -> DataFrame:
    """Lands every vehicle snapshot file; one row per accepted line."""
    return _landed(spark, stage_lines(spark, tables_dir), stage.VEHICLES_TARGET, load_ts)


def load_maintenance(spark, tables_dir, load_ts=None) -> DataFrame:
    """Lands every maintenance file; one work-order row per accepted line."""
    return _landed(spark, stage_lines(spark, tables_dir), stage.MAINTENANCE_TARGET, load_ts)


def load_telemetry_raw(spark, tables_dir, load_ts=None) -> DataFrame:
    """Lands every telemetry file; one unparsed document per accepted line."""
    return _landed(spark, telemetry_lines(spark, tables_dir), stage.TELEMETRY_TARGET, load_ts)


def column_list(types: dict[str, str]) -> str:
    """Columns as a caller of the generic loader writes them."""
    return ", ".join(f"{name} {kind}" for name, kind in types.items())


def load_pos_transactions(spark, tables_dir, pattern: str = stage.SALES_PATTERN,
                          columns: str = column_list(schemas.SALES_TYPES), load_ts=None) -> DataFrame:
    """Lands every fuel-card sales file through the generic loader; one sale per accepted line."""
    feed = feeds.feed_from_ddl(stage.SALES_TARGET, pattern, columns,
                               number=feeds.SALES_FEED.number, time=feeds.SALES_FEED.time)
    return _landed(spark, pos_lines(spark, tables_dir), feed.target, load_ts, feed)


def load_rejects(spark, tables_dir) -> DataFrame:
    """Lands the three feeds and returns every line that this load rejected, with a short reason."""
    from fleetlake.sources import landing
    store = _store(spark, "load-rejects")
    _bulk_land(store, spark, tables_dir, stage.FEED_PATTERNS)
    return landing.latest_rejects(store)


def reject_repair(spark, tables_dir) -> DataFrame:
    """Rejected vehicle and maintenance lines, and the fields of those that a repair let land."""
    from fleetlake.sources import repair
    store = _store(spark, "reject-repair")
    _bulk_land(store, spark, tables_dir, [stage.VEHICLES_TARGET, stage.MAINTENANCE_TARGET])
    return repair.repair_rejects(store, latest_arrival(stage_lines(spark, tables_dir)))


def file_load_summary(spark, tables_dir) -> DataFrame:
    """Per feed file: data lines, accepted rows and rejected rows."""
    return loads.file_load_summary(stage_lines(spark, tables_dir),
                                   telemetry_lines(spark, tables_dir))


def stage_listing(spark, tables_dir) -> DataFrame:
    """Every file of both stages with arrival time, line count and size."""
    return stage.stage_listing({"fleet": stage_lines(spark, tables_dir),
                                "telemetry": telemetry_lines(spark, tables_dir)})


def load_new_files(spark, tables_dir) -> DataFrame:
    """Lands the feed files that the load history lacks for their target, and returns them."""
    from fleetlake.sources import landing
    store = _store(spark, "new-files")
    history = load_history(spark, tables_dir)
    landing.add_history(store, history, "earlier")
    _bulk_land(store, spark, tables_dir, stage.FEED_PATTERNS, load_id=landing.next_load_id(store))
    return loads.new_files(stage_lines(spark, tables_dir), telemetry_lines(spark, tables_dir), history)


def recent_runs(spark, tables_dir) -> DataFrame:
    """The 20 most recent load runs, newest first."""
    return loads.recent_runs(load_history(spark, tables_dir))


def load_table(spark, tables_dir, target: str = "vehicles",
               pattern: str = stage.VEHICLES_PATTERN,
               columns: str = column_list(schemas.VEHICLE_TYPES), load_ts=None) -> DataFrame:
    """Lands any CSV feed of the fleet stage in a table of its own, by pattern and column list."""
    feed = feeds.feed_from_ddl(target, pattern, columns)
    return _landed(spark, stage_lines(spark, tables_dir), target, load_ts, feed)


def row_counts(spark, tables_dir) -> DataFrame:
    """Rows of the three landing and three curated tables after a full load.

    Each feed is classified once: its accepted lines give the landing count,
    which is also the curated count for readings and work orders (one
    curated row per landed row); curated vehicles come from the upsert.
    """
    m = model(spark, tables_dir)

    def counted(classified, names):
        n = F.count_if(F.col("kind") == feeds.ACCEPTED)
        return classified.agg(n.alias("n")).select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.col("n").alias("row_count"))
            for name in names])).alias("r")).select("r.*")

    return (counted(m.vehicles_classified, ["vehicles"])
            .unionByName(counted(m.maintenance_classified,
                                 ["maintenance", "maintenance_processed"]))
            .unionByName(counted(m.telemetry_classified, ["telemetry_raw", "telemetry_processed"]))
            .unionByName(m.vehicles.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("vehicles_processed").alias("table_name"), "row_count")))


# ---- telemetry ----------------------------------------------------------------

def telemetry_flatten(spark, tables_dir) -> DataFrame:
    """Writes the wide table of typed readings, one per accepted document, and returns it."""
    wide = model(spark, tables_dir).telemetry_wide.select(
        *schemas.SOURCE_COLUMNS, *schemas.WIDE_TELEMETRY_COLUMNS)
    store = _store(spark, "telemetry-wide")
    store.write_version("telemetry_wide", wide)
    return store.read_version("telemetry_wide", wide.schema)


def telemetry_backfill(spark, tables_dir) -> DataFrame:
    """Lands all documents, rebuilds the curated readings from them and returns these."""
    from fleetlake.streaming import incremental, tables
    store = _store(spark, "telemetry-backfill")
    _bulk_land(store, spark, tables_dir, [stage.TELEMETRY_TARGET])
    incremental.rebuild_telemetry(store)
    return tables.read_telemetry(store)


def telemetry_clean(spark, tables_dir) -> DataFrame:
    """Writes each usable reading once, and those set aside to a quarantine table; returns the clean ones."""
    store = _store(spark, "telemetry-clean")
    readings = tel.judged(model(spark, tables_dir).telemetry)
    store.write_version("telemetry_judged", readings)
    judged = store.read_version("telemetry_judged", readings.schema)
    store.write_version("telemetry_quarantine", judged.where("reason is not null"))
    clean = tel.clean(judged)
    store.write_version("telemetry_clean", clean)
    return store.read_version("telemetry_clean", clean.schema)


def vehicle_trips(spark, tables_dir, gap_minutes: int = 15) -> DataFrame:
    """Each vehicle's trips with duration, distance, top speed and harsh brakings."""
    from fleetlake.operators.trips import vehicle_trips as trips
    fields = ("vehicle_id", "event_ts", "gps_lat", "gps_lon", "speed_kmph", "harsh_braking")
    return trips(model(spark, tables_dir).telemetry_fields(*fields), gap_minutes)


def time_key_audit(spark, tables_dir) -> DataFrame:
    """Which time key documents use, and how many yield a time."""
    m = model(spark, tables_dir)
    docs = (m.telemetry_classified.where(F.col("kind") == feeds.ACCEPTED)
            .select("file_path", "line_no", "_doc"))
    return rp.time_key_audit(tel.flatten_docs(docs, keep=("_doc",)))


def late_readings(spark, tables_dir) -> DataFrame:
    """Readings whose file arrived more than a day after them."""
    return rp.late_readings(model(spark, tables_dir).telemetry_wide)


def vehicle_temp_speed(spark, tables_dir) -> DataFrame:
    """Mean engine temperature and top speed per vehicle, hottest first."""
    return rp.vehicle_temp_speed(model(spark, tables_dir).telemetry_wide)


def fault_code_counts(spark, tables_dir) -> DataFrame:
    """Occurrences, vehicles and first and last time per fault code."""
    return rp.fault_code_counts(model(spark, tables_dir).telemetry_wide)


def last_known_position(spark, tables_dir) -> DataFrame:
    """Each vehicle's latest GPS fix."""
    return rp.last_known_position(model(spark, tables_dir).telemetry_wide)


def sensor_outliers(spark, tables_dir) -> DataFrame:
    """Readings with fuel above 100 or temperature above 150, highest fuel first."""
    return rp.sensor_outliers(model(spark, tables_dir).telemetry)


def duplicate_readings(spark, tables_dir) -> DataFrame:
    """Curated readings that occur more than once, with their copies."""
    return rp.duplicate_readings(model(spark, tables_dir).telemetry)


def telemetry_freshness(spark, tables_dir) -> DataFrame:
    """The newest reading time."""
    return rp.telemetry_freshness(model(spark, tables_dir).telemetry_fields("event_ts"))


def reporting_gaps(spark, tables_dir) -> DataFrame:
    """Periods of more than a day without readings, per vehicle."""
    return rp.reporting_gaps(model(spark, tables_dir).telemetry)


def orphan_readings(spark, tables_dir) -> DataFrame:
    """Readings of vehicle ids unknown to the curated vehicles, per id."""
    m = model(spark, tables_dir)
    return rp.orphan_readings(m.telemetry, m.vehicles)


def fct_telemetry(spark, tables_dir) -> DataFrame:
    """Reading-level fact with date and high-temperature and low-fuel flags."""
    return model(spark, tables_dir).fct_telemetry


def fct_telemetry_daily(spark, tables_dir) -> DataFrame:
    """Per vehicle and day: speed, temperature and fuel statistics and event counts."""
    return model(spark, tables_dir).fct_telemetry_daily


def hot_days(spark, tables_dir) -> DataFrame:
    """Up to ten vehicle-days hotter than 90 degrees."""
    return rp.hot_days(model(spark, tables_dir).fct_telemetry_daily)


def preview_rows(spark, tables_dir, n: int = 10) -> DataFrame:
    """The first `n` daily rows in key order."""
    return rp.preview(model(spark, tables_dir).fct_telemetry_daily, n,
                      ["vehicle_id", "event_date"])


def risky_days(spark, tables_dir) -> DataFrame:
    """Vehicle-days failing the diagnostic test, newest first."""
    return rp.risky_days(model(spark, tables_dir).fct_telemetry_daily)


def fleet_extremes(spark, tables_dir) -> DataFrame:
    """Hottest daily maximum, lowest daily fuel and most brakings in a day."""
    return rp.fleet_extremes(model(spark, tables_dir).fct_telemetry_daily)


def daily_fleet_summary(spark, tables_dir) -> DataFrame:
    """Per day: vehicles reporting, readings and event counts."""
    return rp.daily_fleet_summary(model(spark, tables_dir).fct_telemetry)


def reporting_vehicles_approx(spark, tables_dir) -> DataFrame:
    """Approximate distinct vehicles reporting per day."""
    return rp.reporting_vehicles_approx(model(spark, tables_dir).fct_telemetry)


def harsh_braking_rates(spark, tables_dir) -> DataFrame:
    """Harsh brakings per thousand readings, per depot and month."""
    m = model(spark, tables_dir)
    return rp.harsh_braking_rates(m.fct_telemetry, m.vehicles)


def engine_temp_quantiles_approx(spark, tables_dir) -> DataFrame:
    """Approximate engine temperature quantiles per make."""
    m = model(spark, tables_dir)
    return rp.engine_temp_quantiles_approx(m.fct_telemetry, m.vehicles)


# ---- vehicles -------------------------------------------------------------------

def vehicle_upsert(spark, tables_dir) -> DataFrame:
    """Upserts all landed vehicle rows into the curated table and returns it."""
    from fleetlake.streaming import tables
    store = _store(spark, "vehicle-upsert")
    tables.upsert_vehicles(store, model(spark, tables_dir).vehicles_arrivals)
    return tables.read_vehicles(store)


def vehicles_as_of(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Curated vehicles from the files that had arrived by `as_of`."""
    return vh.vehicles_as_of(model(spark, tables_dir).vehicles_arrivals, as_of)


def landing_as_of(spark, tables_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Vehicle landing rows loaded by `as_of` (each file at its arrival)."""
    return vh.landing_as_of(model(spark, tables_dir).vehicles_landing, as_of)


def vehicle_change_log(spark, tables_dir) -> DataFrame:
    """Insert and update events per vehicle with the changed columns."""
    return vh.vehicle_change_log(model(spark, tables_dir).vehicles_arrivals)


def masked_read(spark, tables_dir, role: str | None = DEFAULT_ROLE, load_ts=None) -> DataFrame:
    """Vehicle landing rows as `role` sees them."""
    lines = stage_lines(spark, tables_dir)
    ts = latest_arrival(lines) if load_ts is None else load_ts
    return vh.masked_read(loads.load_vehicles(lines, ts), role)


def dim_vehicle(spark, tables_dir, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """Vehicle dimension, masked for `role`."""
    return model(spark, tables_dir).dim_vehicle(role)


def snapshot_diff(spark, tables_dir, before: str = DEFAULT_SNAPSHOTS[0],
                  after: str = DEFAULT_SNAPSHOTS[1]) -> DataFrame:
    """New, dropped, changed and unchanged vehicles between two snapshot dates."""
    return vh.snapshot_diff(model(spark, tables_dir).vehicles_arrivals, before, after)


def vehicles_per_depot(spark, tables_dir) -> DataFrame:
    """Vehicle landing rows per depot, largest first."""
    return vh.vehicles_per_depot(model(spark, tables_dir).vehicles_landing)


def fleet_status_by_depot(spark, tables_dir) -> DataFrame:
    """Current fleet size per depot, status and fuel type."""
    return vh.fleet_status_by_depot(model(spark, tables_dir).vehicles)


def vehicle_data_quality(spark, tables_dir) -> DataFrame:
    """Curated vehicles with implausible or missing values, per issue."""
    return vh.vehicle_data_quality(model(spark, tables_dir).vehicles)


# ---- maintenance ----------------------------------------------------------------

def fct_maintenance(spark, tables_dir) -> DataFrame:
    """Work-order fact, repeats and corrections kept."""
    return model(spark, tables_dir).fct_maintenance


def maintenance_by_depot_month(spark, tables_dir) -> DataFrame:
    """Work orders, labour, parts cost and downtime per depot and month."""
    m = model(spark, tables_dir)
    return mt.by_depot_month(m.fct_maintenance, m.vehicles)


def depot_chargeback(spark, tables_dir) -> DataFrame:
    """Work, cost and downtime per month and the depot that held the vehicle at the time."""
    m = model(spark, tables_dir)
    orders = m.maintenance_classified.where(F.col("kind") == feeds.ACCEPTED)
    return mt.depot_chargeback(orders, m.vehicles_arrivals)


def fleet_availability(spark, tables_dir, first_day: str = "2025-05-01", last_day: str = "2025-06-30") -> DataFrame:
    """Per day and depot: vehicles, their hours in the workshop and the share fit for the road."""
    m = model(spark, tables_dir)
    orders = m.maintenance_classified.where(F.col("kind") == feeds.ACCEPTED)
    return mt.fleet_availability(orders, m.vehicles_arrivals, first_day, last_day)


def maintenance_by_work_type(spark, tables_dir) -> DataFrame:
    """Orders, mean hours and total parts cost per kind of work."""
    return mt.by_work_type(model(spark, tables_dir).fct_maintenance)


def technician_workload(spark, tables_dir) -> DataFrame:
    """Work orders, labour hours and vehicles per technician and month."""
    return mt.technician_workload(model(spark, tables_dir).fct_maintenance)


def vehicle_downtime_ranking(spark, tables_dir) -> DataFrame:
    """The ten vehicles with the most downtime."""
    return mt.downtime_ranking(model(spark, tables_dir).fct_maintenance)


def duplicate_work_orders(spark, tables_dir) -> DataFrame:
    """Work order ids landed more than once: copies, versions, files."""
    return mt.duplicate_work_orders(model(spark, tables_dir).maintenance_landing)


def service_intervals(spark, tables_dir) -> DataFrame:
    """Distinct service days and the mean gap between them, per vehicle."""
    return mt.service_intervals(model(spark, tables_dir).fct_maintenance)


def orphan_work_orders(spark, tables_dir) -> DataFrame:
    """Work orders of vehicle ids unknown to the curated vehicles, per id."""
    m = model(spark, tables_dir)
    return mt.orphan_work_orders(m.fct_maintenance, m.vehicles)


# ---- star schema and alerts -------------------------------------------------------

def dim_date(spark, tables_dir) -> DataFrame:
    """Calendar rows for every date seen in telemetry or maintenance."""
    return model(spark, tables_dir).dim_date


def daily_with_vehicle(spark, tables_dir) -> DataFrame:
    """Daily facts of known vehicles with depot, make and model."""
    return model(spark, tables_dir).daily_with_vehicle


def alert_history(spark, tables_dir) -> DataFrame:
    """Every alerting vehicle-day with its label and measures."""
    return model(spark, tables_dir).alert_history


def active_alerts(spark, tables_dir) -> DataFrame:
    """Each vehicle's most recent alerting day (the flagship view)."""
    return model(spark, tables_dir).active_alerts


def alerts_by_depot(spark, tables_dir) -> DataFrame:
    """Active alerts per depot and alert type."""
    return al.alerts_by_depot(model(spark, tables_dir).active_alerts)


def alert_to_service(spark, tables_dir) -> DataFrame:
    """For each dated alert, the first work order on or after it."""
    m = model(spark, tables_dir)
    return al.alert_to_service(m.alert_history, m.fct_maintenance)


def depot_daily_summary(spark, tables_dir) -> DataFrame:
    """Per depot and day: vehicles, events and vehicles on an alerting day."""
    return rp.depot_daily_summary(model(spark, tables_dir).daily_with_vehicle)


def vehicle_health_scorecard(spark, tables_dir) -> DataFrame:
    """One line per vehicle: reporting and alert days, work orders, costs."""
    m = model(spark, tables_dir)
    return rp.vehicle_health_scorecard(m.vehicles, m.fct_telemetry_daily, m.fct_maintenance)


# ---- standing jobs, run to completion over the tables ------------------------------
# Each run keeps its tables in a new folder under the session's checkpoint
# folder.  The streams use an available-now trigger here; in production the
# same start_* functions run with their five-minute (or one-minute) triggers.

AVAILABLE_NOW = {"availableNow": True}


def _store(spark: SparkSession, name: str):
    """A table store in a new folder of the session's working area."""
    from fleetlake.session import work_dir
    from fleetlake.storage import TableStore
    return TableStore(spark, work_dir(spark, name))


def _bulk_land(store, spark, tables_dir, targets, load_ts=None, load_id=1):
    """Land every file of the given feeds, each file stamped with its arrival."""
    from fleetlake.sources import landing
    for target in targets:
        lines = (telemetry_lines(spark, tables_dir) if target == stage.TELEMETRY_TARGET
                 else stage_lines(spark, tables_dir))
        landing.land(store, lines, target, batch=f"bulk-{load_id:09d}", load_id=load_id, load_ts=load_ts)


def _run(query) -> None:
    """Wait for a query to finish and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _ckpt(store, name: str) -> str:
    """Checkpoint folder of one stream of a store."""
    return f"{store.root}/_checkpoints/{name}"


def telemetry_incremental(spark, tables_dir) -> DataFrame:
    """Curated readings after the five-minute job has consumed every landed document."""
    from fleetlake.streaming import incremental, tables
    store = _store(spark, "telemetry-incremental")
    _bulk_land(store, spark, tables_dir, [stage.TELEMETRY_TARGET])
    _run(incremental.start_telemetry_incremental(
        spark, store, _ckpt(store, "telemetry"), trigger=AVAILABLE_NOW, max_files_per_trigger=2))
    return tables.read_telemetry(store)


def maintenance_incremental(spark, tables_dir) -> DataFrame:
    """Curated work orders after the five-minute job has consumed every landed row."""
    from fleetlake.streaming import incremental, tables
    store = _store(spark, "maintenance-incremental")
    _bulk_land(store, spark, tables_dir, [stage.MAINTENANCE_TARGET])
    _run(incremental.start_maintenance_incremental(
        spark, store, _ckpt(store, "maintenance"), trigger=AVAILABLE_NOW, max_files_per_trigger=2))
    return tables.read_maintenance(store)


def vehicles_incremental(spark, tables_dir) -> DataFrame:
    """Curated vehicles after the five-minute upsert job has consumed every landed row."""
    from fleetlake.streaming import incremental, tables
    store = _store(spark, "vehicles-incremental")
    _bulk_land(store, spark, tables_dir, [stage.VEHICLES_TARGET])
    _run(incremental.start_vehicles_incremental(
        spark, store, _ckpt(store, "vehicles"), trigger=AVAILABLE_NOW, max_files_per_trigger=1))
    return tables.read_vehicles(store)


def telemetry_daily_stream(spark, tables_dir) -> DataFrame:
    """The streamed daily rollup after every curated reading has been consumed."""
    from fleetlake.streaming import incremental, rollups, tables
    store = _store(spark, "telemetry-daily")
    _bulk_land(store, spark, tables_dir, [stage.TELEMETRY_TARGET])
    _run(incremental.start_telemetry_incremental(
        spark, store, _ckpt(store, "telemetry"), trigger=AVAILABLE_NOW, max_files_per_trigger=4))
    _run(rollups.start_daily_rollup(spark, store, _ckpt(store, "daily"), trigger=AVAILABLE_NOW,
                                    max_files_per_trigger=8))
    return tables.read_daily(store)


def fault_escalation_stream(spark, tables_dir, quiet_hours: int = 24, min_reports: int = 3) -> DataFrame:
    """Vehicles that kept reporting fault codes, after every landed document has been consumed."""
    from fleetlake.streaming import escalations
    store = _store(spark, "fault-escalation")
    _bulk_land(store, spark, tables_dir, [stage.TELEMETRY_TARGET])
    _run(escalations.start_fault_escalation(
        spark, store, _ckpt(store, "escalation"), quiet_hours=quiet_hours, min_reports=min_reports,
        trigger=AVAILABLE_NOW, max_files_per_trigger=2))
    return escalations.read_escalations(store)


def active_alerts_stream(spark, tables_dir) -> DataFrame:
    """The streamed active alerts after all readings and vehicle upserts are consumed."""
    from fleetlake.streaming import incremental, rollups, tables
    store = _store(spark, "active-alerts")
    _bulk_land(store, spark, tables_dir, [stage.VEHICLES_TARGET, stage.TELEMETRY_TARGET])
    _run(incremental.start_vehicles_incremental(
        spark, store, _ckpt(store, "vehicles"), trigger=AVAILABLE_NOW, max_files_per_trigger=1))
    _run(incremental.start_telemetry_incremental(
        spark, store, _ckpt(store, "telemetry"), trigger=AVAILABLE_NOW, max_files_per_trigger=4))
    _run(rollups.start_active_alerts(spark, store, _ckpt(store, "alerts"), trigger=AVAILABLE_NOW,
                                     max_files_per_trigger=8))
    return tables.read_active_alerts(store)


def fleet_refresh(spark, tables_dir, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """Refresh from empty tables, then refresh again with no new files.

    The second refresh changes nothing and returns the same alerts.
    """
    from fleetlake.plans.refresh import refresh
    store = _store(spark, "refresh")
    stage_df, tel_df = stage_lines(spark, tables_dir), telemetry_lines(spark, tables_dir)
    refresh(store, stage_df, tel_df, load_ts=latest_arrival(stage_df.unionByName(tel_df)),
            role=role)
    return refresh(store, stage_df, tel_df, role=role)


# ---- predictive maintenance -------------------------------------------------------

def maintenance_risk_model(spark, tables_dir) -> DataFrame:
    """Each known vehicle's risk of an unplanned repair in the week after its latest week."""
    from fleetlake.operators import risk
    m = model(spark, tables_dir)
    features = risk.feature_rows(m.telemetry_wide, m.fct_maintenance).cache()
    fitted = risk.train(features)
    return risk.score_latest(fitted, features, m.vehicles)


def maintenance_risk_evaluation(spark, tables_dir) -> DataFrame:
    """Held-out quality of the maintenance risk model on its last labelled week."""
    from fleetlake.operators import risk
    m = model(spark, tables_dir)
    features = risk.feature_rows(m.telemetry_wide, m.fct_maintenance).cache()
    return risk.evaluate(risk.train(features), features)


# ---- further fleet reports ----------------------------------------------------------

def fault_code_follow_up(spark, tables_dir) -> DataFrame:
    """Per fault code: vehicle-days followed by a work order within 14 days."""
    m = model(spark, tables_dir)
    return rp.fault_code_follow_up(m.telemetry_wide, m.fct_maintenance)


def fault_code_work_types(spark, tables_dir) -> DataFrame:
    """Per fault code and work type: first work orders within 14 days."""
    m = model(spark, tables_dir)
    return rp.fault_code_work_types(m.telemetry_wide, m.fct_maintenance)


def fuel_anomalies(spark, tables_dir) -> DataFrame:
    """Per vehicle and day: fuel rises while moving and steep fuel drops."""
    return rp.fuel_anomalies(model(spark, tables_dir).telemetry)


def idle_fuel_burn(spark, tables_dir) -> DataFrame:
    """Per vehicle and day: pairs of idling readings, their hours and fuel used."""
    return rp.idle_fuel_burn(model(spark, tables_dir).telemetry)


def vehicle_utilisation(spark, tables_dir) -> DataFrame:
    """Per vehicle and day: moving and idle readings and the active span."""
    return rp.vehicle_utilisation(model(spark, tables_dir).telemetry)


def telemetry_quality_by_file(spark, tables_dir) -> DataFrame:
    """Per telemetry file: rejects, incomplete, implausible, late and repeated documents."""
    m = model(spark, tables_dir)
    return rp.telemetry_quality_by_file(m.telemetry_classified, m.telemetry_wide)


def depot_weekly_kpis(spark, tables_dir) -> DataFrame:
    """Per depot and week: reporting vehicles, alert days, lead time to service, downtime."""
    m = model(spark, tables_dir)
    return al.depot_weekly_kpis(m.daily_with_vehicle, m.fct_maintenance, m.vehicles)


def depot_service_backlog(spark, tables_dir) -> DataFrame:
    """Per depot and week: alerts serviced within a week and the backlog."""
    m = model(spark, tables_dir)
    return al.depot_service_backlog(m.alert_history, m.fct_maintenance)


# ---- fuel-card sales, scheduled tasks, breakdowns -------------------------------------

def _sales(spark, tables_dir) -> DataFrame:
    """Accepted fuel-card sales."""
    classified = feeds.classify_csv_lines(pos_lines(spark, tables_dir), feeds.SALES_FEED)
    return classified.where(F.col("kind") == feeds.ACCEPTED)


def fuel_card_audit(spark, tables_dir, window_minutes: int = 30, min_km: float = 50.0) -> DataFrame:
    """Fuel-card sales at stations far from where the vehicle was at the time."""
    from fleetlake.operators import sales
    wide = model(spark, tables_dir).telemetry_fields("vehicle_id", "event_ts", "gps_lat", "gps_lon")
    return sales.fuel_card_audit(_sales(spark, tables_dir), wide, window_minutes, min_km)


def service_distance(spark, tables_dir) -> DataFrame:
    """Days and kilometres between consecutive services of a vehicle of the same kind."""
    from fleetlake.operators import sales
    return sales.service_distance(_sales(spark, tables_dir), model(spark, tables_dir).fct_maintenance)


def running_costs(spark, tables_dir, max_daily_km: int = 1500) -> DataFrame:
    """What each vehicle costs per month and per kilometre, in fuel and parts."""
    from fleetlake.operators import sales
    orders = model(spark, tables_dir).maintenance_classified.where(F.col("kind") == feeds.ACCEPTED)
    return sales.running_costs(_sales(spark, tables_dir), orders, max_daily_km)


def unassigned_sales(spark, tables_dir, window_minutes: int = 30, max_km: float = 10.0) -> DataFrame:
    """The likely vehicle behind each fuel-card sale without a known vehicle id."""
    from fleetlake.operators import sales
    m = model(spark, tables_dir)
    wide = m.telemetry_fields("vehicle_id", "event_ts", "gps_lat", "gps_lon")
    return sales.unassigned_sales(_sales(spark, tables_dir), wide, m.vehicles, window_minutes, max_km)


def task_history(spark, tables_dir) -> DataFrame:
    """The 20 task runs scheduled last, in any state, with their duration."""
    from fleetlake.operators import tasks
    return tasks.task_history(task_runs(spark, tables_dir))


def curation_delay(spark, tables_dir) -> DataFrame:
    """Per loaded file: when its rows were curated, after how long and how many failed runs."""
    from fleetlake.operators import tasks
    return tasks.curation_delay(load_history(spark, tables_dir), task_runs(spark, tables_dir))


def breakdown_diagnosis(spark, tables_dir, cutoff="2025-06-15 00:00:00") -> DataFrame:
    """Which system failed in each breakdown since `cutoff`, learnt from earlier ones."""
    from fleetlake.operators import diagnosis
    breakdowns = spark.read.parquet(f"{tables_dir}/breakdowns.parquet").withColumn(
        "reported_ts", F.col("reported_ts").cast("timestamp_ntz"))
    wide = model(spark, tables_dir).telemetry_fields(
        "vehicle_id", "event_ts", "engine_temp_c", "fuel_pct", "harsh_braking", "coolant_ok", "dtc_codes")
    predicted = diagnosis.diagnose(breakdowns, wide, cutoff)
    log.info("breakdown causes: %s", diagnosis.accuracy(predicted).first())
    return predicted.drop("cause")


def _breakdowns(spark, tables_dir) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/breakdowns.parquet").withColumn(
        "reported_ts", F.col("reported_ts").cast("timestamp_ntz"))


def sensor_drift(spark, tables_dir, min_readings: int = 30, min_shift: float = 5.0) -> DataFrame:
    """When the level of each vehicle's engine temperature sensor changed most, and by how much."""
    from fleetlake.operators import drift
    return drift.level_shifts(telemetry_clean(spark, tables_dir), min_readings, min_shift)


def vehicle_identity(spark, tables_dir) -> DataFrame:
    """Which vehicle ids of all feeds name the same vehicle."""
    from fleetlake.operators import identity
    m = model(spark, tables_dir)
    feeds_with_ids = (m.vehicles_landing, m.maintenance_landing, _sales(spark, tables_dir),
                      m.telemetry_fields("vehicle_id"), _breakdowns(spark, tables_dir))
    return identity.same_vehicles(m.vehicles, [rows.select("vehicle_id") for rows in feeds_with_ids])


def time_to_failure(spark, tables_dir, until: str = "2025-07-01") -> DataFrame:
    """Per kind of service: how long vehicles run afterwards without a breakdown."""
    from fleetlake.operators import survival
    return survival.time_to_failure(model(spark, tables_dir).fct_maintenance, _breakdowns(spark, tables_dir), until)


def workshop_load(spark, tables_dir, first_day: str = "2025-05-01", last_day: str = "2025-06-30") -> DataFrame:
    """Per depot and month: the most vehicles in the workshop at once, and when."""
    from fleetlake.operators import workshop
    m = model(spark, tables_dir)
    orders = m.maintenance_classified.where(F.col("kind") == feeds.ACCEPTED)
    return workshop.workshop_load(orders, m.vehicles_arrivals, first_day, last_day)


def fault_sequences(spark, tables_dir, days: int = 14, min_share: float = 0.005) -> DataFrame:
    """Which fault codes, in which order, vehicles report before they break down."""
    from fleetlake.operators import fault_patterns
    wide = model(spark, tables_dir).telemetry_fields("vehicle_id", "event_ts", "dtc_codes")
    return fault_patterns.fault_sequences(wide, _breakdowns(spark, tables_dir), days, min_share)

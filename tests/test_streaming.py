"""Storage, landing, standing jobs and the end-to-end refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlake import jobs, jobs_sql
from fleetlake.plans.refresh import refresh
from fleetlake.sources import landing, stage
from fleetlake.storage import TableStore
from fleetlake.streaming import incremental, rollups, tables
from frames import rows_match
from lines import lines_df, reading

NOW = {"availableNow": True}


def test_store_versions_and_idempotent_appends(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.range(3)
    assert store.append("t", df, "b1") is True
    assert store.append("t", spark.range(10), "b1") is False
    assert store.read_appended("t", df.schema).count() == 3
    assert store.write_version("v", df) == 0
    assert store.write_version("v", spark.range(5)) == 1
    assert store.write_version("v", spark.range(7), 1) == 1
    assert store.read_version("v", df.schema).count() == 5
    assert store.read_version("missing", df.schema).count() == 0


def _duck_rows(folder, sql):
    import duckdb
    con = duckdb.connect()
    for t in ("stage_lines", "telemetry_lines", "load_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).fetchall()


def test_landing_never_lands_a_file_twice(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    lines = jobs.stage_lines(spark, folder)
    first = landing.land(store, lines, stage.VEHICLES_TARGET, batch="a", load_id=1)
    again = landing.land(store, lines, stage.VEHICLES_TARGET, batch="b", load_id=2)
    assert first.count() == jobs.load_vehicles(spark, folder).count()
    assert again.count() == 0
    history = landing.read_history(store)
    assert history.count() == history.select("path").distinct().count()


def test_skip_file_lands_only_clean_files(spark, scratch):
    path_ok = "fleet/maintenance_log_2025_06_04_000_01.csv"
    path_bad = "fleet/maintenance_log_2025_06_11_000_01.csv"
    from lines import MAINT_HEADER
    lines = lines_df(spark, {path_ok: [MAINT_HEADER, "WO1,VH1,04-03-2025,X,T,1,2,3,"],
                             path_bad: [MAINT_HEADER, "WO2,VH1,04-03-2025,X,T,1,2,3,",
                                        "WO3,VH1,30-02-2025,X,T,1,2,3,"]})
    store = TableStore(spark, scratch)
    rows = landing.land(store, lines, stage.MAINTENANCE_TARGET, batch="x", load_id=5,
                        load_ts=dt.datetime(2025, 7, 1), on_error=landing.SKIP_FILE)
    assert [r["work_order_id"] for r in rows.collect()] == ["WO1"]
    rejects = landing.latest_rejects(store).collect()
    assert sorted(r["line_no"] for r in rejects) == [2, 3]
    assert {r["path"] for r in landing.read_history(store).collect()} == {path_ok}


def test_incremental_jobs_equal_batch_and_survive_replay(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    tl = jobs.telemetry_lines(spark, folder)
    landing.land(store, tl, stage.TELEMETRY_TARGET, batch="bulk", load_id=1)
    ck = f"{scratch}/ck"
    incremental.start_telemetry_incremental(spark, store, ck, trigger=NOW,
                                            max_files_per_trigger=1).awaitTermination()
    # a restart with nothing new adds nothing
    incremental.start_telemetry_incremental(spark, store, ck, trigger=NOW).awaitTermination()
    got = [tuple(r) for r in tables.read_telemetry(store).collect()]
    ok, msg = rows_match(got, _duck_rows(folder, jobs_sql.TELEMETRY_BACKFILL_SQL))
    assert ok, msg
    # a backfill replaces the table without doubling rows and covers landed batches
    incremental.rebuild_telemetry(store)
    assert tables.read_telemetry(store).count() == len(got)
    ck2 = f"{scratch}/ck2"
    incremental.start_telemetry_incremental(spark, store, ck2, trigger=NOW).awaitTermination()
    assert tables.read_telemetry(store).count() == len(got)


def test_daily_stream_counts_late_readings_under_their_day(spark, scratch):
    store = TableStore(spark, scratch)
    f1 = "telemetry/2025/06/01/telemetry_batch_000_000001.json"
    f2 = "telemetry/2025/06/09/telemetry_batch_000_000002.json"
    lines = lines_df(spark, {f1: [reading("VH1", "2025-06-01T08:00:00", temp=100.0)],
                             f2: [reading("VH1", "2025-06-01T09:00:00", temp=120.0),
                                  reading("VH1", "2025-06-09T09:00:00", temp=80.0)]},
                     {f1: dt.datetime(2025, 6, 1, 9), f2: dt.datetime(2025, 6, 9, 10)})
    landing.land(store, lines.where(F.col("path") == f1), stage.TELEMETRY_TARGET, batch="1",
                 load_id=1)
    incremental.start_telemetry_incremental(spark, store, f"{scratch}/t", trigger=NOW) \
        .awaitTermination()
    rollups.start_daily_rollup(spark, store, f"{scratch}/d", trigger=NOW).awaitTermination()
    landing.land(store, lines.where(F.col("path") == f2), stage.TELEMETRY_TARGET, batch="2",
                 load_id=2)
    incremental.start_telemetry_incremental(spark, store, f"{scratch}/t", trigger=NOW) \
        .awaitTermination()
    rollups.start_daily_rollup(spark, store, f"{scratch}/d", trigger=NOW).awaitTermination()
    daily = {r["event_date"]: r for r in tables.read_daily(store).collect()}
    assert daily[dt.date(2025, 6, 1)]["max_engine_temp_c"] == 120.0
    assert daily[dt.date(2025, 6, 1)]["avg_engine_temp_c"] == 110.0
    assert daily[dt.date(2025, 6, 1)]["high_temp_events"] == 1
    assert daily[dt.date(2025, 6, 9)]["high_temp_events"] == 0


def test_refresh_twice_changes_nothing(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    st, tl = jobs.stage_lines(spark, folder), jobs.telemetry_lines(spark, folder)
    first = sorted(tuple(r) for r in refresh(store, st, tl).collect())
    listing = sorted(os.listdir(scratch))
    versions = store.versions(tables.VEHICLES_CURATED)
    second = sorted(tuple(r) for r in refresh(store, st, tl).collect())
    assert first == second
    assert sorted(os.listdir(scratch)) == listing
    assert store.versions(tables.VEHICLES_CURATED) == versions
    ok, msg = rows_match(first, _duck_rows(folder, jobs_sql.ACTIVE_ALERTS_SQL))
    assert ok, msg
    assert spark.table("dim_vehicle").first()["vin"] == "*" * 12


def test_bulk_load_reports_counts_and_lands_once(spark, scratch, data_root):
    from fleetlake.plans.bulk import WIDE_TELEMETRY, bulk_load, publish_wide_telemetry
    folder = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    st, tl = jobs.stage_lines(spark, folder), jobs.telemetry_lines(spark, folder)
    report = bulk_load(store, st, tl, load_id=1)
    assert report["vehicles"]["landed"] == jobs.load_vehicles(spark, folder).count()
    assert report["telemetry_raw"]["landed"] == jobs.load_telemetry_raw(spark, folder).count()
    total_rejects = jobs.load_rejects(spark, folder).count()
    assert sum(r["rejected"] for r in report.values()) == total_rejects
    again = bulk_load(store, st, tl, load_id=2)
    assert all(r == {"landed": 0, "rejected": 0} for r in again.values())
    v1 = publish_wide_telemetry(store)
    v2 = publish_wide_telemetry(store)
    assert v2 == v1 + 1
    assert store.read_version(WIDE_TELEMETRY, spark.read.parquet(
        store.version_path(WIDE_TELEMETRY, v2)).schema).count() == report["telemetry_raw"]["landed"]


def test_refresh_publishes_the_batch_date_dimension(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    refresh(store, jobs.stage_lines(spark, folder), jobs.telemetry_lines(spark, folder))
    got = [tuple(r) for r in spark.table("dim_date").collect()]
    ok, msg = rows_match(got, _duck_rows(folder, jobs_sql.DIM_DATE_SQL))
    assert ok, msg
    daily = [tuple(r) for r in spark.table("fct_telemetry_daily").collect()]
    ok, msg = rows_match(daily, _duck_rows(folder, jobs_sql.FCT_TELEMETRY_DAILY_SQL))
    assert ok, msg
    for target in (stage.VEHICLES_TARGET, stage.MAINTENANCE_TARGET, stage.TELEMETRY_TARGET):
        assert store.batches(landing.staged_table(target)) == []


def test_refresh_finishes_a_run_that_stopped_part_way(spark, scratch, data_root):
    from fleetlake.plans import refresh as rf
    folder = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, scratch)
    st, tl = jobs.stage_lines(spark, folder), jobs.telemetry_lines(spark, folder)
    original = rf.tables.publish_alert_state

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    rf.tables.publish_alert_state = stop
    try:
        refresh(store, st, tl)
    except RuntimeError:
        pass
    finally:
        rf.tables.publish_alert_state = original
    alerts = sorted(tuple(r) for r in refresh(store, st, tl).collect())
    ok, msg = rows_match(alerts, _duck_rows(folder, jobs_sql.ACTIVE_ALERTS_SQL))
    assert ok, msg
    raw = landing.read_landing(store, stage.TELEMETRY_TARGET)
    assert raw.count() == jobs.load_telemetry_raw(spark, folder).count()
    assert store.versions(rf.LOAD_RUNS) == [1]

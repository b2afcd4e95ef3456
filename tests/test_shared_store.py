"""Refreshes, streams and backfills that take turns on one store lose and double nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlake.plans.refresh import refresh
from fleetlake.sources import feeds, landing, stage
from fleetlake.storage import TableStore
from fleetlake.streaming import incremental, rollups, tables
from lines import MAINT_HEADER, VEHICLE_HEADER, lines_df, reading

NOW = {"availableNow": True}
MAY = "fleet/vehicles_master_20250501_000.csv"
JUNE = "fleet/vehicles_master_20250601_000.csv"
FIRST = "telemetry/2025/06/01/telemetry_batch_000_000001.json"
SECOND = "telemetry/2025/06/02/telemetry_batch_000_000002.json"


def vehicle(name, depot):
    return f"{name},VIN,KA01,Make,Model,2020,{depot},active,1000,diesel,2025-05-01"


@pytest.fixture()
def store(spark, scratch):
    """A store after one refresh: one vehicle and one hot reading."""
    store = TableStore(spark, f"{scratch}/store")
    refresh(store, lines_df(spark, {MAY: [VEHICLE_HEADER, vehicle("VH1", "Pune")]}),
            lines_df(spark, {FIRST: [reading("VH1", "2025-06-01T08:00:00", temp=120.0, braking=True)]}))
    return store


def land_second_reading(spark, store):
    lines = lines_df(spark, {SECOND: [reading("VH2", "2025-06-02T08:00:00", temp=130.0, braking=True)]})
    landing.land(store, lines, stage.TELEMETRY_TARGET, batch="second", load_id=landing.next_load_id(store))


def run_all(spark, store, checkpoints):
    incremental.start_telemetry_incremental(spark, store, f"{checkpoints}/t", trigger=NOW).awaitTermination()
    incremental.start_vehicles_incremental(spark, store, f"{checkpoints}/v", trigger=NOW).awaitTermination()
    rollups.start_daily_rollup(spark, store, f"{checkpoints}/d", trigger=NOW).awaitTermination()
    rollups.start_active_alerts(spark, store, f"{checkpoints}/a", trigger=NOW).awaitTermination()


def braking(store):
    return {str(r["event_date"]): r["harsh_braking_events"] for r in tables.read_daily(store).collect()}


def test_streams_after_a_refresh_and_a_backfill(spark, store, scratch):
    newer = lines_df(spark, {JUNE: [VEHICLE_HEADER, vehicle("VH1", "Delhi"), vehicle("VH2", "Goa")]})
    landing.land(store, newer, stage.VEHICLES_TARGET, batch="june", load_id=landing.next_load_id(store))
    land_second_reading(spark, store)
    run_all(spark, store, f"{scratch}/one")
    assert {r["vehicle_id"]: r["depot"] for r in tables.read_vehicles(store).collect()} == {"VH1": "Delhi", "VH2": "Goa"}
    assert tables.read_telemetry(store).count() == 2
    assert braking(store) == {"2025-06-01": 1, "2025-06-02": 1}
    assert {r["vehicle_id"] for r in tables.read_active_alerts(store).collect()} == {"VH1", "VH2"}

    incremental.rebuild_telemetry(store)
    assert braking(store) == {"2025-06-01": 1, "2025-06-02": 1}
    run_all(spark, store, f"{scratch}/one")
    run_all(spark, store, f"{scratch}/new-checkpoints")
    assert tables.read_telemetry(store).count() == 2
    assert braking(store) == {"2025-06-01": 1, "2025-06-02": 1}


def test_alerts_follow_a_republish(spark, store, scratch):
    rollups.start_active_alerts(spark, store, f"{scratch}/a", trigger=NOW).awaitTermination()
    tables.upsert_vehicles(store, landing.read_landing(store, stage.VEHICLES_TARGET)
                           .withColumn("vehicle_id", F.lit("VH2")).withColumnRenamed("load_ts", "arrived_ts"))
    rollups.republish_active_alerts(store)
    land_second_reading(spark, store)
    incremental.start_telemetry_incremental(spark, store, f"{scratch}/t", trigger=NOW).awaitTermination()
    rollups.start_active_alerts(spark, store, f"{scratch}/a", trigger=NOW).awaitTermination()
    assert {r["vehicle_id"] for r in tables.read_active_alerts(store).collect()} == {"VH1", "VH2"}


def test_a_clean_load_after_a_bad_one_has_no_rejects(spark, scratch):
    store = TableStore(spark, scratch)
    for number, date in enumerate(("30-02-2025", "01-02-2025")):
        lines = lines_df(spark, {f"fleet/maintenance_log_2025_06_0{number}_000_01.csv":
                                 [MAINT_HEADER, f"WO{number},VH1,{date},X,T,1,2,3,"]})
        landing.land(store, lines, stage.MAINTENANCE_TARGET, batch=str(number),
                     load_id=landing.next_load_id(store))
        assert landing.latest_rejects(store).count() == 1 - number


def test_a_line_holds_exactly_one_json_value(spark):
    # Broken documents, made up for this test.
    one = ['{"a":1}', " [1, 2] ", '"x"', "-1.5e3", "null", '{"a":"]"}']
    other = ['{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1][2]", "1],[2", '{"a":1', "{} x", "'a'", "1 2"]
    kinds = feeds.classify_json_lines(lines_df(spark, {FIRST: one + other})).orderBy("line_no").collect()
    assert [r["kind"] for r in kinds] == [feeds.ACCEPTED] * len(one) + [feeds.REJECTED] * len(other)


def test_one_carriage_return_is_dropped(spark):
    lines = lines_df(spark, {"fleet/maintenance_log_2025_06_04_000_01.csv":
                             [MAINT_HEADER, "WO1,VH1,04-03-2025,X,T,1,2,3,note\r\r"]})
    assert landing.classify(lines, stage.MAINTENANCE_TARGET).where("line_no = 2").first()["record"].endswith("note\r")

"""Reports, calendar columns and counts against rows worked out by hand, in order where one is promised."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake import jobs
from fleetlake.functions import calendar
from fleetlake.operators import maintenance, reports, telemetry, vehicles
from fleetlake.plans.model import dim_date
from fleetlake.sources import loads
from lines import MAINT_HEADER, VEHICLE_HEADER, lines_df, reading

D, T = dt.date, dt.datetime
DAILY = ("vehicle_id string, event_date date, max_engine_temp_c double, min_fuel_pct double, "
         "harsh_braking_events bigint")
CURATED = ("vehicle_id string, event_ts timestamp_ntz, speed_kmph double, engine_temp_c double, rpm int, "
           "fuel_pct double, harsh_braking boolean")


def rows(df):
    return [tuple(r) for r in df.collect()]


def daily(spark):
    return spark.createDataFrame(
        [("V2", D(2025, 6, 2), 90.1, 40.0, 4), ("V1", D(2025, 6, 3), 105.0, 100.0, 3), ("V1", D(2025, 6, 1), 105.1, 20.0, 0),
         ("V3", D(2025, 6, 4), 90.0, 100.5, 0), ("V4", None, None, None, 9), ("V5", D(2025, 6, 5), None, None, 0)], DAILY)


def test_hot_days_are_above_the_limit_in_key_order(spark):
    hot = reports.hot_days(daily(spark))
    assert [r[:2] for r in rows(hot)] == [("V1", D(2025, 6, 1)), ("V1", D(2025, 6, 3)), ("V2", D(2025, 6, 2))]
    assert [r[0] for r in rows(reports.hot_days(daily(spark), 90.0, 2))] == ["V1", "V1"]


def test_preview_takes_the_first_rows_by_key(spark):
    first = reports.preview(daily(spark), 3, ["vehicle_id", "event_date"])
    assert [r[:2] for r in rows(first)] == [("V1", D(2025, 6, 1)), ("V1", D(2025, 6, 3)), ("V2", D(2025, 6, 2))]


def test_risky_days_newest_first_and_undated_before_all(spark):
    assert rows(reports.risky_days(daily(spark))) == [
        ("V4", None, 9, None, None), ("V3", D(2025, 6, 4), 0, 90.0, 100.5), ("V2", D(2025, 6, 2), 4, 90.1, 40.0),
        ("V1", D(2025, 6, 1), 0, 105.1, 20.0)]


def test_extremes_of_the_fleet(spark):
    assert rows(reports.fleet_extremes(daily(spark))) == [(105.1, 20.0, 9)]
    assert rows(reports.fleet_extremes(daily(spark).where("false"))) == [(None, None, None)]


def curated(spark):
    return spark.createDataFrame(
        [("V1", T(2025, 6, 1, 8), 10.0, 150.0, 900, 100.0, False), ("V1", T(2025, 6, 1, 9), 20.0, 20.05, 900, 101.0, True),
         ("V2", T(2025, 6, 3, 7), 70.0, 151.0, 900, 30.0, None), ("V3", None, None, 160.0, None, None, None),
         ("V2", T(2025, 6, 2, 7), 60.0, None, 900, 130.0, False)], CURATED)


def test_outliers_highest_fuel_first(spark):
    assert [(r[0], r[5]) for r in rows(reports.sensor_outliers(curated(spark)))] == [
        ("V3", None), ("V2", 130.0), ("V1", 101.0), ("V2", 30.0)]


def test_newest_reading(spark):
    assert rows(reports.telemetry_freshness(curated(spark))) == [(T(2025, 6, 3, 7),)]


def test_mean_temperature_rounds_midpoints_up_and_sorts_hottest_first(spark):
    # The mean of V1 is 85.025, which binary floating point holds as slightly less.
    assert rows(reports.vehicle_temp_speed(curated(spark))) == [("V3", 160.0, None), ("V2", 151.0, 70.0), ("V1", 85.03, 20.0)]
    values = spark.createDataFrame([(2.5,), (-2.5,), (1e300,), (None,)], "x double")
    assert rows(values.select(reports.round_half_away(F.col("x"), 0))) == [(3.0,), (-3.0,), (1e300,), (None,)]


def test_landed_vehicle_rows_per_depot_largest_first(spark):
    landed = spark.createDataFrame([("V1", "B"), ("V1", "B"), ("V2", "A"), (None, "B"), ("V3", None), ("V4", None)],
                                   "vehicle_id string, depot string")
    assert rows(vehicles.vehicles_per_depot(landed)) == [("B", 3), (None, 2), ("A", 1)]


def test_recent_runs_newest_first(spark):
    history = spark.createDataFrame(
        [(1, "a", "vehicles", T(2025, 6, 1)), (2, "b", "vehicles", T(2025, 6, 3)), (2, "c", "maintenance", T(2025, 6, 2)),
         (3, "d", "vehicles", T(2025, 6, 3))], "load_id bigint, path string, target string, loaded_ts timestamp_ntz")
    newest = [(3, T(2025, 6, 3), 1, 1), (2, T(2025, 6, 3), 2, 2), (1, T(2025, 6, 1), 1, 1)]
    assert rows(loads.recent_runs(history)) == newest
    assert rows(loads.recent_runs(history, 2)) == newest[:2]


def test_work_order_fact_keeps_repeats_and_puts_downtime_before_cost(spark):
    order = "W1,V1,2025-06-02,Brakes,Asha,1.5,900,4,first"
    landed = loads.load_maintenance(
        lines_df(spark, {"fleet/maintenance_log_20250602.csv": [MAINT_HEADER, order, order]}), T(2025, 6, 3))
    fact = maintenance.fct_maintenance(maintenance.curate(landed))
    assert fact.columns[5:8] == ["labour_hours", "downtime_hours", "parts_cost_inr"]
    assert rows(fact) == [("W1", "V1", D(2025, 6, 2), "Brakes", "Asha", 1.5, 4.0, 900, "first")] * 2


def test_calendar_of_dates_in_use(spark):
    days = spark.createDataFrame([(D(2024, 12, 30),), (D(2025, 6, 1),), (None,)], "event_date date")
    orders = spark.createDataFrame([(D(2025, 6, 1),), (D(2024, 2, 29),)], "service_date date")
    assert sorted(rows(dim_date(days, orders))) == [
        (D(2024, 2, 29), 2024, 2, "Feb", 1, "Thu", D(2024, 2, 26)), (D(2024, 12, 30), 2024, 12, "Dec", 4, "Mon", D(2024, 12, 30)),
        (D(2025, 6, 1), 2025, 6, "Jun", 2, "Sun", D(2025, 5, 26))]


def test_minutes_before_a_time(spark):
    now = F.lit("2025-03-01 00:03:00").cast("timestamp_ntz")
    assert rows(spark.range(1).select(calendar.minutes_before(5, now))) == [(T(2025, 2, 28, 23, 58),)]


def test_flags_of_readings_exclude_the_limits(spark):
    limits = spark.createDataFrame([("V", None, None, 105.0, None, 15.0, None), ("V", None, None, 105.1, None, 14.9, None),
                                    ("V", None, None, None, None, None, None)], CURATED)
    fact = telemetry.fct_telemetry(limits)
    assert rows(fact.select("high_temp_flag", "low_fuel_flag")) == [(0, 0), (1, 1), (0, 0)]


def test_counts_of_landing_and_curated_tables(spark, scratch):
    vehicle = "V{},VIN,REG,Korvat,K1,2020,D1,ACTIVE,100,DIESEL,2025-06-01"
    stage = {"fleet/vehicles_master_20250601_000_01.csv": [VEHICLE_HEADER, vehicle.format(1), vehicle.format(2)],
             "fleet/vehicles_master_20250615_000_01.csv": [VEHICLE_HEADER, vehicle.format(1), "broken"],
             "fleet/maintenance_log_20250602.csv": [MAINT_HEADER, "W1,V1,2025-06-02,Brakes,Asha,1.5,900,4,x"]}
    documents = {"telemetry/2025/06/01/telemetry_batch_000_000001.json": [reading("V1"), reading("V2"), "7", "{broken"]}
    lines_df(spark, stage).write.parquet(f"{scratch}/stage_lines.parquet")
    lines_df(spark, documents).write.parquet(f"{scratch}/telemetry_lines.parquet")
    assert dict(rows(jobs.row_counts(spark, scratch))) == {
        "vehicles": 3, "vehicles_processed": 2, "maintenance": 1, "maintenance_processed": 1,
        "telemetry_raw": 3, "telemetry_processed": 3}

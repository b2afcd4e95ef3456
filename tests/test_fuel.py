"""Reports on consecutive readings, on hand-made readings."""

import datetime as dt

from fleetlake.operators import reports

SCHEMA = ("vehicle_id string, event_ts timestamp_ntz, fuel_pct double, speed_kmph double, rpm bigint, "
          "file_path string, line_no bigint")


def _readings(spark, rows):
    return spark.createDataFrame(
        [(vehicle, at and dt.datetime.fromisoformat(at), fuel, speed, rpm, "f", number)
         for number, (vehicle, at, fuel, speed, rpm) in enumerate(rows)], SCHEMA)


def test_fuel_changes_pair_readings_across_hours_and_days(spark):
    got = reports.fuel_anomalies(_readings(spark, [
        ("A", "2025-06-01 10:58:00", 80.0, 0.0, 700),
        ("A", "2025-06-01 11:01:00", 60.0, 0.0, 0),      # steep drop over the hour
        ("A", "2025-06-01 11:02:00", 70.0, 40.0, 1500),  # rise while moving
        ("A", "2025-06-01 11:03:00", None, 40.0, 1500),  # no fuel level: not paired
        ("A", "2025-06-01 23:59:00", 40.0, 40.0, 1500),  # falls over half a day
        ("A", "2025-06-02 00:01:00", 20.0, None, 1500),  # steep drop over midnight
        ("B", "2025-06-01 11:00:00", 10.0, 90.0, 1500),  # nothing to pair with
        (None, "2025-06-01 11:01:00", 90.0, 90.0, 1500),
        ("B", None, 90.0, 90.0, 1500),
    ]))
    assert sorted(map(tuple, got.collect())) == [
        ("A", dt.date(2025, 6, 1), 3, 1, 1), ("A", dt.date(2025, 6, 2), 1, 0, 1)]


def test_idle_fuel_counts_only_pairs_that_both_idle(spark):
    got = reports.idle_fuel_burn(_readings(spark, [
        ("A", "2025-06-01 10:30:00", 50.0, 0.0, 700),
        ("A", "2025-06-01 11:00:00", 49.0, 0.0, 700),
        ("A", "2025-06-01 11:30:00", 49.5, 0.0, 700),    # a rise is no use of fuel
        ("A", "2025-06-01 12:00:00", 40.0, 30.0, 1500),
        ("A", "2025-06-01 12:30:00", 39.0, 0.0, 700),
    ]))
    assert [tuple(row) for row in got.collect()] == [("A", dt.date(2025, 6, 1), 2, 1.0, 1.0)]

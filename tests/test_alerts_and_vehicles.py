"""Alert classification, upserts, snapshots and masking on hand-made rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlake.functions import masking
from fleetlake.operators import alerts as al
from fleetlake.operators import vehicles as vh
from fleetlake.plans.model import FleetModel
from lines import VEHICLE_HEADER, lines_df, reading

D = dt.date


def _model(spark, docs_by_file, vehicle_lines):
    tel_lines = lines_df(spark, docs_by_file)
    stage = lines_df(spark, {"fleet/vehicles_master_20250601_000_01.csv":
                             [VEHICLE_HEADER] + vehicle_lines})
    return FleetModel(stage, tel_lines)


def _vehicle(vid, depot="D1"):
    return f"{vid},VIN-{vid},REG-{vid},Korvat,K1,2020,{depot},ACTIVE,100,DIESEL,2025-06-01"


def test_alert_edges(spark):
    f = "telemetry/2025/06/01/telemetry_batch_000_000001.json"
    docs = [
        # VH1: exactly on the thresholds and three brakings -> no alert
        reading("VH1", "2025-06-01T08:00:00", temp=105.0, fuel=15.0, braking=True),
        reading("VH1", "2025-06-01T09:00:00", braking=True),
        reading("VH1", "2025-06-01T10:00:00", braking=True),
        # VH2: all three conditions on one day -> High Temp; then a healthy day
        reading("VH2", "2025-06-01T08:00:00", temp=110.0, fuel=5.0, braking=True),
        *[reading("VH2", f"2025-06-01T0{h}:00:00", braking=True) for h in range(1, 4)],
        reading("VH2", "2025-06-02T08:00:00"),
        # VH3: four brakings -> Harsh Braking; a later undated low-fuel reading wins
        *[reading("VH3", f"2025-06-03T0{h}:00:00", braking=True) for h in range(4)],
        '{"vehicle_id":"VH3","fuel_pct":3.0}',
        # VH9 is unknown to the vehicle table
        reading("VH9", "2025-06-01T08:00:00", temp=130.0),
        reading("vh1", "2025-06-01T08:00:00", temp=130.0),
    ]
    m = _model(spark, {f: docs}, [_vehicle("VH1"), _vehicle("VH2"), _vehicle("VH3")])
    hist = {(r["vehicle_id"], r["event_date"]): r["alert_type"] for r in m.alert_history.collect()}
    assert hist == {("VH2", D(2025, 6, 1)): "High Temp", ("VH3", D(2025, 6, 3)): "Harsh Braking",
                    ("VH3", None): "Low Fuel"}
    active = {r["vehicle_id"]: (r["alert_type"], r["event_date"]) for r in m.active_alerts.collect()}
    assert active == {"VH2": ("High Temp", D(2025, 6, 1)), "VH3": ("Low Fuel", None)}


def test_alert_to_service_takes_first_order_on_or_after(spark):
    hist = spark.createDataFrame(
        [("VH1", D(2025, 6, 1), "High Temp"), ("VH1", D(2025, 6, 10), "Low Fuel"),
         ("VH2", D(2025, 6, 1), "Low Fuel"), ("VH1", None, "Low Fuel")],
        "vehicle_id string, event_date date, alert_type string")
    maint = spark.createDataFrame(
        [("WO9", "VH1", D(2025, 6, 1)), ("WO3", "VH1", D(2025, 6, 1)),
         ("WO1", "VH1", D(2025, 5, 30)), ("WO5", "VH1", D(2025, 6, 4)),
         ("WO7", "VH2", None)],
        "work_order_id string, vehicle_id string, service_date date")
    out = {(r["vehicle_id"], r["event_date"]): (r["work_order_id"], r["days_to_service"])
           for r in al.alert_to_service(hist, maint).collect()}
    assert out == {("VH1", D(2025, 6, 1)): ("WO3", 0), ("VH1", D(2025, 6, 10)): (None, None),
                   ("VH2", D(2025, 6, 1)): (None, None)}


def _arrivals(spark, rows):
    return spark.createDataFrame(rows,
                                 "arrived_ts timestamp_ntz, file_path string, line_no bigint, "
                                 "vehicle_id string, vin string, registration_no string, "
                                 "make string, model string, year bigint, depot string, "
                                 "status string, odometer_km bigint, fuel_type string, "
                                 "last_updated date")


def test_upsert_last_arrival_wins_and_batches_commute(spark):
    t = dt.datetime(2025, 6, 1)
    rows = []
    rng = random.Random(7)
    for i in range(60):
        vid = rng.choice(["VH1", "VH2", "VH3", None])
        reg = None if i % 7 == 0 else f"R{i}"
        rows.append((t + dt.timedelta(hours=i // 10), f"f{i // 10}.csv", i % 10 + 1, vid,
                     f"V{i}", reg, "M", "X", 2020, "D1", "ACTIVE", i, "DIESEL", D(2025, 5, 1)))
    df = _arrivals(spark, rows)
    once = sorted((tuple(r) for r in vh.vehicle_upsert(df).collect()), key=repr)
    last = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if r[3] is not None:
            last[r[3]] = r
    assert {r[0] for r in once if r[0]} == set(last)
    for r in once:
        if r[0] is not None:
            assert r[2] == last[r[0]][5]
    assert sum(1 for r in once if r[0] is None) == sum(1 for r in rows if r[3] is None)
    # batch by batch, in shuffled order, gives the same table
    current = spark.createDataFrame([], df.schema)
    batches = [rows[i:i + 13] for i in range(0, len(rows), 13)]
    rng.shuffle(batches)
    for b in batches:
        current = vh.apply_upsert(current, _arrivals(spark, b))
    stepwise = sorted((tuple(r) for r in current.select(*vh.schemas.VEHICLE_COLUMNS).collect()),
                      key=repr)
    assert stepwise == once


def test_masking_rules(spark):
    df = spark.createDataFrame([("VH1", "VIN1", None)],
                               "vehicle_id string, vin string, registration_no string")
    for role in ("ACCOUNTADMIN", " accountadmin ", "AccountAdmin"):
        r = masking.masked(df, role).first()
        assert (r["vin"], r["registration_no"]) == ("VIN1", None)
    for role in ("analyst", "", None, "sysadmin"):
        r = masking.masked(df, role).first()
        assert (r["vin"], r["registration_no"]) == ("*" * 12, "*" * 6)
    # filters over the masked read see masked values
    assert masking.masked(df, "analyst").where(F.col("vin") == "VIN1").count() == 0


def test_snapshot_diff_and_change_log(spark):
    t = dt.datetime(2025, 6, 1)
    base = ("M", "X", 2020, "D1", "ACTIVE", 1, "DIESEL", D(2025, 6, 1))
    rows = [
        (t, "fleet/vehicles_master_20250601_000_01.csv", 2, "VH1", "A", "R1", *base),
        (t, "fleet/vehicles_master_20250601_000_01.csv", 3, "VH2", "B", "R2", *base),
        (t, "fleet/vehicles_master_20250601_000_01.csv", 4, "VH3", "C", "R3", *base),
        (t + dt.timedelta(days=14), "fleet/vehicles_master_20250615_000_01.csv", 2, "VH1", "A",
         None, *base),
        (t + dt.timedelta(days=14), "fleet/vehicles_master_20250615_000_01.csv", 3, "VH2", "B",
         "R2", *base),
        (t + dt.timedelta(days=14), "fleet/vehicles_master_20250615_000_01.csv", 4, "VH4", "D",
         "R4", *base),
    ]
    df = _arrivals(spark, rows)
    diff = {r["vehicle_id"]: (r["change"], r["changed_columns"])
            for r in vh.snapshot_diff(df, "20250601", "20250615").collect()}
    assert diff == {"VH1": ("changed", ["registration_no"]), "VH2": ("unchanged", []),
                    "VH3": ("dropped", []), "VH4": ("new", [])}
    log = [(r["vehicle_id"], r["change_type"], r["changed_columns"])
           for r in vh.vehicle_change_log(df).orderBy("vehicle_id", "arrived_ts").collect()]
    assert log == [("VH1", "insert", []), ("VH1", "update", ["registration_no"]),
                   ("VH2", "insert", []), ("VH3", "insert", []), ("VH4", "insert", [])]


def test_change_log_is_the_same_with_tiny_chunks(spark):
    t = dt.datetime(2025, 6, 1)
    rng = random.Random(11)
    rows = []
    for f in range(4):
        for line in range(2, 40):
            vid = "HOT" if rng.random() < 0.6 else rng.choice(["VH1", "VH2"])
            status = rng.choice(["ACTIVE", "IDLE"])
            rows.append((t + dt.timedelta(days=f), f"fleet/vehicles_master_2025060{f + 1}_000_01.csv",
                         line, vid, "V", None, "M", "X", 2020, "D1", status, 1, "DIESEL",
                         D(2025, 6, 1)))
    df = _arrivals(spark, rows)
    big = sorted((tuple(r) for r in vh.vehicle_change_log(df).collect()), key=repr)
    tiny = sorted((tuple(r) for r in vh.vehicle_change_log(df, chunk_lines=3).collect()), key=repr)
    assert big == tiny
    # brute force: compare each row with the previous row of its vehicle
    last, expected = {}, []
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        prev = last.get(r[3])
        if prev is None:
            expected.append((r[3], r[1], r[2], "insert"))
        elif prev[10] != r[10]:
            expected.append((r[3], r[1], r[2], "update"))
        last[r[3]] = r
    assert sorted(expected) == sorted((x[0], x[1], x[2], x[4]) for x in big)

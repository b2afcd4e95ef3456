"""Sensor drift, vehicle identity and survival on small made-up rows."""

import datetime as dt
import random
from statistics import fmean

import pytest

from fleetlake.operators import drift, identity, survival

START = dt.datetime(2025, 6, 1)


def best_split(rows, least):
    """The best (time, means) by trying each one."""
    found = None
    for time in sorted({t for t, _ in rows}):
        sides = [[v for t, v in rows if t < time], [v for t, v in rows if t >= time]]
        if min(map(len, sides)) >= least:
            left = sum((v - fmean(side)) ** 2 for side in sides for v in side)
            if found is None or left < found[0] - 1e-6:
                found = left, time, *map(fmean, sides)
    return found and found[1:]


def test_planted_shifts_are_found_and_steady_sensors_are_not(spark):
    chance = random.Random(1)
    series = {"steady": lambda i: chance.gauss(85, 1), "up": lambda i: chance.gauss(80 + 20 * (i > 130), 2),
              "down": lambda i: chance.gauss(90 - 12 * (i > 40), 2), "flat": lambda i: 80.0}
    rows = {name: [(START + dt.timedelta(minutes=17 * (i // 2)), round(value(i), 1)) for i in range(200)]
            for name, value in series.items()}
    rows["few"] = rows["up"][:9]
    readings = spark.createDataFrame([(name, t, v) for name, own in rows.items() for t, v in own] + [(None, START, 1.0)],
                                     "vehicle_id string, event_ts timestamp_ntz, engine_temp_c double").repartition(5)
    found = {r["vehicle_id"]: r for r in drift.level_shifts(readings, min_readings=5).collect()}
    assert sorted(found) == ["down", "steady", "up"]
    for name, row in found.items():
        time, before, after = best_split(rows[name], 5)
        assert (row["split_at"], row["readings"], row["shifted"]) == (time, 200, name != "steady")
        assert (row["mean_before"], row["mean_after"]) == pytest.approx((before, after))


def test_equal_splits_go_to_the_earliest(spark):
    rows = [("v", START + dt.timedelta(hours=i), v) for i, v in enumerate([1.0, 2.0, 2.0, 1.0])]
    readings = spark.createDataFrame(rows, "vehicle_id string, event_ts timestamp_ntz, engine_temp_c double")
    assert drift.level_shifts(readings, 1).first()["split_at"] == START + dt.timedelta(hours=1)


def edits(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_ids_of_one_vehicle_are_joined(spark):
    rows = [
        ("A1", "VIN-0001-AAAA", "KA 01"), ("A2", "vin0001aaaa", "KA 02"),  # equal VINs
        ("A3", "VIN0001AAXAB", "ka-02"),  # two edits from A2, same registration
        ("A4", "VIN0001AAXAB9", "KA 99"),  # close to A3, other registration
        ("B1", None, "KA 01"), ("B2", "", "MH 07"), ("B3", None, None),
        ("C1", "WXYZ", "MH 07"), ("C2", "XY", "MH 07"), ("C3", "QQ", "MH 07"),
    ]
    vehicles = spark.createDataFrame(rows, "vehicle_id string, vin string, registration_no string")
    seen = [["A1", " a1 ", "a3", "  ", "Z9"], ["A2", "A3", "A4", "B1", "B2", "B3", None], ["C1", "C2", "C3", "z9 ", "A1"]]
    ids = [spark.createDataFrame([(i,) for i in own], "vehicle_id string") for own in seen]
    found = {r["vehicle_id"]: (r["master_id"], r["ids"]) for r in identity.same_vehicles(vehicles, ids).collect()}
    one, two = ("A1", 5), ("C1", 3)
    assert found == {
        "A1": one, " a1 ": one, "a3": one, "A2": one, "A3": one, "A4": ("A4", 1), "B1": ("B1", 1), "B2": ("B2", 1),
        "B3": ("B3", 1), "C1": two, "C2": two, "C3": two, "  ": (None, 1), "Z9": (None, 2), "z9 ": (None, 2),
    }


def test_mistyped_vins_are_all_pairs_within_two_edits(spark):
    chance = random.Random(2)
    vins = {"".join(chance.choices("AB", k=chance.randint(1, 9))) for _ in range(120)}
    rows = [(vin, vin, "R") for vin in vins]
    found = identity._mistyped(spark.createDataFrame(rows, "node string, vin string, reg string")).collect()
    assert {frozenset(r) for r in found} == {frozenset((a, b)) for a in vins for b in vins if a < b and edits(a, b) <= 2}


def test_survival_equals_a_table_worked_by_hand(spark):
    day = lambda n: dt.date(2025, 6, n)
    services = [("V1", "oil", day(1)), ("V1", "oil", day(1)), ("V1", "oil", day(11)), ("V2", "oil", day(1)), ("V3", "oil", day(5)),
                ("V1", "tyres", day(1)), ("V4", "tyres", day(30)), ("V4", None, day(1)), ("V5", "oil", None)]
    breakdowns = [("V1", day(11)), ("V2", day(4)), ("V2", day(9)), ("V3", day(5)), ("V1", dt.date(2025, 7, 2)), ("V4", dt.date(2025, 7, 1))]
    found = survival.time_to_failure(
        spark.createDataFrame(services, "vehicle_id string, work_type string, service_date date"),
        spark.createDataFrame([(v, dt.datetime.combine(d, dt.time(9))) for v, d in breakdowns], "vehicle_id string, reported_ts timestamp_ntz"),
        "2025-07-01")
    # oil: V1 fails after 10 days and is cut off after 20, V2 fails after 3, V3 is cut off after 26.
    assert sorted(map(tuple, found.collect())) == [("oil", 3, 4, 1, 0.75), ("oil", 10, 3, 1, 0.5), ("tyres", 10, 1, 1, 0.0)]

"""Workshop load against a minute-by-minute count, fault sequences against all patterns of small histories."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from fleetlake.operators import fault_patterns, workshop

DAY = dt.datetime(2025, 5, 30)
ARRIVED = "arrived_ts timestamp_ntz, file_path string, line_no bigint, "
ORDER = ARRIVED + "work_order_id string, vehicle_id string, service_date date, downtime_hours double"
HELD = ARRIVED + "vehicle_id string, depot string"


def test_load_equals_a_minute_by_minute_count(spark):
    chance = random.Random(5)
    orders = [(DAY, "f", n, f"W{n}", chance.choice(["V", "W", "X", "Y", None]), (DAY + dt.timedelta(days=chance.randrange(-3, 5))).date(),
               chance.choice([0.5, 2.01, 24.0, 30.0, 70.0, -1.0, None])) for n in range(30)]
    orders.append((DAY, "f", 99, "long", "Z", DAY.date(), 1e30))
    orders.append((DAY + dt.timedelta(hours=1), "g", 1, "W0", "V", DAY.date(), 3.0))  # replaces W0
    held = [(DAY + dt.timedelta(days=d), "f", n, v, depot) for n, (d, v, depot) in enumerate(
        [(-9, "V", "A"), (-9, "W", "A"), (1, "V", "B"), (-9, "X", "B"), (2, "Y", "A"), (-9, "Z", "B")])]
    found = workshop.workshop_load(spark.createDataFrame(orders, ORDER), spark.createDataFrame(held, HELD),
                                   "2025-05-29", "2025-06-02")

    newest = {row[3]: row for row in orders}.values()
    out = defaultdict(dict)  # per minute since midnight of 29 May: the depot of each vehicle that is out
    for _, _, _, _, vehicle, day, hours in sorted(newest, key=lambda row: row[5]):
        if vehicle is None or not hours or hours < 0:
            continue
        depot = next((h[4] for h in sorted(held, reverse=True) if h[3] == vehicle and h[0].date() <= day), None)
        start = (day - dt.date(2025, 5, 29)).days * 1440
        for minute in range(max(start, 0), min(5 * 1440, start + int(-(-min(hours, 1e6) * 60 // 1)))):
            out[minute].setdefault(vehicle, depot)
    levels = defaultdict(dict)
    for minute, vehicles in out.items():
        at = dt.datetime(2025, 5, 29) + dt.timedelta(minutes=minute)
        for depot in set(vehicles.values()):
            levels[depot, at.date().replace(day=1)][at] = list(vehicles.values()).count(depot)
    expected = {}
    for key, counts in levels.items():
        top = max(counts.values())
        times = [at for at, n in counts.items() if n == top]
        expected[key] = (top, min(times), pytest.approx(len(times) / 60), pytest.approx(sum(counts.values()) / 60))
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected
    assert len(expected) >= 4


def test_no_orders_no_load(spark):
    none = spark.createDataFrame([], ORDER)
    assert workshop.workshop_load(none, spark.createDataFrame([], HELD), "2025-05-29", "2025-06-02").count() == 0


READING = "vehicle_id string, event_ts timestamp_ntz, dtc_codes array<string>"
FAILURE = "breakdown_id bigint, vehicle_id string, reported_ts timestamp_ntz"
START = dt.datetime(1970, 1, 1) + dt.timedelta(days=14 * 1445)  # a period's first day


def holds(history, pattern):
    """Whether the sets of `pattern` occur within sets of `history`, in order."""
    days = iter(history)
    return all(any(set(codes) <= day for day in days) for codes in pattern)


def patterns(codes, most):
    """All ordered patterns of up to `most` codes."""
    sets = [c for n in range(1, most + 1) for c in itertools.combinations(codes, n)]
    return [p for n in range(1, most + 1) for p in itertools.product(sets, repeat=n) if sum(map(len, p)) <= most]


def test_sequences_equal_all_patterns_counted_one_by_one(spark):
    chance = random.Random(2)
    vehicles = [f"V{n}" for n in range(25)]
    readings = [(chance.choice(vehicles), START + dt.timedelta(hours=chance.randrange(28 * 24)),
                 chance.sample(["A", "B", "C", None, ""], k=chance.randrange(4))) for _ in range(300)]
    readings += [(None, START, ["A"]), ("V1", None, ["A"]), ("V1", START, None)]
    failures = [(n, v, START + dt.timedelta(hours=chance.randrange(28 * 24) + 0.5)) for n, v in enumerate(vehicles[:15] * 2)]
    failures += [(90, None, START), (91, "V1", None)]
    found = fault_patterns.fault_sequences(spark.createDataFrame(readings, READING),
                                           spark.createDataFrame(failures, FAILURE), min_share=0.05)

    histories = []
    for vehicle, period in itertools.product(vehicles, (0, 1)):
        begin = START + dt.timedelta(days=14 * period)
        inside = lambda at: at is not None and begin <= at < begin + dt.timedelta(days=14)
        failed = min((at for _, v, at in failures if v == vehicle and inside(at)), default=None)
        days = defaultdict(set)
        for v, at, codes in readings:
            if v == vehicle and inside(at) and (failed is None or at < failed):
                days[at.date()] |= {c for c in codes or [] if c}
        history = [codes for _, codes in sorted(days.items()) if codes]
        if history:
            histories.append((history, failed is not None))
    overall = sum(failed for _, failed in histories) / len(histories)
    expected = {}
    for pattern in patterns("ABC", 3):
        with_it = [failed for history, failed in histories if holds(history, pattern)]
        if sum(with_it) >= 0.05 * len(histories):
            rate = sum(with_it) / len(with_it)
            expected[pattern] = (len(with_it), sum(with_it), pytest.approx(rate), pytest.approx(rate / overall))
    assert {tuple(map(tuple, r[0])): tuple(r)[1:] for r in found.collect()} == expected
    assert any(len(pattern) == 3 for pattern in expected) and any(len(pattern[0]) == 2 for pattern in expected)


def test_no_reports_no_sequences(spark):
    readings = spark.createDataFrame([("V", START, ["A"])], READING)
    failures = spark.createDataFrame([], FAILURE)
    assert fault_patterns.fault_sequences(readings, failures).count() == 0
    assert fault_patterns.fault_sequences(readings.where("false"), failures).count() == 0

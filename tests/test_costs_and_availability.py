"""Running costs, fleet availability and unassigned sales on small made-up rows."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from fleetlake.operators import maintenance

DAY = dt.datetime(2025, 6, 1)
ARRIVED = "arrived_ts timestamp_ntz, file_path string, line_no bigint, "
SALE = ARRIVED + ("transaction_id string, vehicle_id string, sold_at timestamp_ntz, lat double, lon double, "
                  "litres decimal(10,2), amount_inr decimal(12,2), odometer_km bigint")
ORDER = ARRIVED + ("work_order_id string, vehicle_id string, service_date date, downtime_hours double, "
                   "parts_cost_inr decimal(38,0)")


def arrived(rows, day=0):
    return [(DAY + dt.timedelta(days=day), "f", n, *row) for n, row in enumerate(rows)]


def fuel(number, vehicle, days, odometer, litres="10", amount="100"):
    sold = None if days is None else DAY + dt.timedelta(days=days)
    return (number, vehicle, sold, None, None, Decimal(litres), Decimal(amount), odometer)


def test_downtime_is_spread_over_days_and_counted_once(spark):
    held = [(DAY + dt.timedelta(days=d, hours=23), "f", n, vehicle, depot) for n, (d, vehicle, depot) in enumerate(
        [(-9, "V", "A"), (-9, "W", "A"), (1, "V", None), (1, "X", "B"), (1, "X", "A"), (2, "X", "B"), (9, "Z", "A"), (0, None, "A")])]
    orders = [("a", "V", dt.date(2025, 5, 30), 60.0, None), ("b", "V", dt.date(2025, 6, 1), 2.0, None),
              ("c", "W", dt.date(2025, 6, 3), 1e9, None), ("d", "X", dt.date(2025, 6, 1), 30.0, None),
              ("e", "W", dt.date(2025, 5, 1), 5.0, None), ("f", "W", dt.date(2025, 6, 1), -3.0, None)]
    found = maintenance.fleet_availability(spark.createDataFrame(arrived(orders), ORDER),
                                           spark.createDataFrame(held, ARRIVED + "vehicle_id string, depot string"),
                                           "2025-06-01", "2025-06-03")
    day = lambda n: dt.date(2025, 6, n)
    assert {r[:2]: tuple(r[2:]) for r in map(tuple, found.collect())} == {
        (day(1), "A"): (2, 12.0, 0.75), (day(2), "A"): (2, 6.0, 0.875), (day(2), None): (1, 0.0, 1.0),
        (day(3), "A"): (1, 24.0, 0.0), (day(3), "B"): (1, 0.0, 1.0), (day(3), None): (1, 0.0, 1.0)}


def kilometres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    half = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))

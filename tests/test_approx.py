"""Approximate reports stay within their stated error of the exact answers."""

import os
from bisect import bisect_left, bisect_right

import duckdb

from fleetlake import jobs, jobs_sql


def _duck(folder):
    con = duckdb.connect()
    for t in ("stage_lines", "telemetry_lines", "load_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = _duck(folder)
    temps = {}
    for make, t in con.sql(jobs_sql._q(
            "SELECT v.make, f.engine_temp_c FROM fct_tel f JOIN vehicles v "
            "ON f.vehicle_id = v.vehicle_id WHERE f.engine_temp_c IS NOT NULL")).fetchall():
        temps.setdefault(make, []).append(t)
    rows = jobs.engine_temp_quantiles_approx(spark, folder).collect()
    assert {r["make"] for r in rows} == set(temps)
    for r in rows:
        values = sorted(temps[r["make"]])
        n = len(values)
        assert r["readings"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo, hi = bisect_left(values, r[col]), bisect_right(values, r[col])
            target = q * n
            err = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert err <= 0.01 * n, (r["make"], col, err, n)


def test_distinct_vehicle_estimates_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r[0]: r[1] for r in _duck(folder).sql(jobs_sql.DAILY_FLEET_SUMMARY_SQL).fetchall()}
    est = {r["event_date"]: r["vehicles_estimate"]
           for r in jobs.reporting_vehicles_approx(spark, folder).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= (2 if n < 40 else 0.05 * n)

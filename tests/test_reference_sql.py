"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

import os

import duckdb
import pytest

from fleetlake import jobs, jobs_sql
from frames import rows_match

# Reference SQL that leaves out a column whose value is free.
DROPPED = {"load_rejects": ["error"], "stage_listing": ["size_bytes"]}
# The standing jobs write tables; they are covered by test_streaming.py.
STANDING = {"telemetry_incremental", "maintenance_incremental", "vehicles_incremental",
            "telemetry_daily_stream", "active_alerts_stream", "fleet_refresh"}
NAMES = sorted(n for n in jobs_sql.reference_sql() if n not in STANDING)


def _duck(folder):
    con = duckdb.connect()
    for t in ("stage_lines", "telemetry_lines", "pos_lines", "load_history", "task_runs", "breakdowns"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(folder, "telemetry_lines.parquet")):
        folder = os.path.join(data_root, "sf0.001")
    return folder, _duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, odd, name):
    folder, con = odd
    df = getattr(jobs, name)(spark, folder)
    for col in DROPPED.get(name, []):
        df = df.drop(col)
    sql = jobs_sql.reference_sql()[name]
    rel = con.sql(sql)
    assert [f.name for f in df.schema] == [d[0] for d in rel.description]
    ok, msg = rows_match([tuple(r) for r in df.collect()], rel.fetchall())
    assert ok, msg


def test_flagship_on_smallest_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = [tuple(r) for r in jobs.active_alerts(spark, folder).collect()]
    ok, msg = rows_match(got, _duck(folder).sql(jobs_sql.ACTIVE_ALERTS_SQL).fetchall())
    assert ok, msg
    assert got

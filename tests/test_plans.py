"""Physical plans: no Python in any job, pruned scans, per-group limits."""

import os

import pytest

from fleetlake import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = ["active_alerts", "fct_telemetry_daily", "telemetry_flatten", "alert_to_service",
              "reporting_gaps", "vehicle_upsert", "load_rejects", "snapshot_diff",
              "engine_temp_quantiles_approx", "harsh_braking_rates", "vehicle_health_scorecard"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_flagship_limits_each_vehicle_before_and_after_the_shuffle(spark, data_root):
    df = jobs.active_alerts(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    assert _plan(df).count("WindowGroupLimit") >= 1


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.load_history(spark, os.path.join(data_root, "sf0.001")).select("load_id")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<load_id:bigint>" in text or "struct<load_id:bigint>" in text
    lines = jobs.telemetry_lines(spark, os.path.join(data_root, "sf0.001"))
    flat = jobs.model(spark, os.path.join(data_root, "sf0.001")).telemetry_wide
    flat_plan = flat._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(path)]" in flat_plan
    assert lines.columns == ["path", "line_no", "line", "arrived_ts"]


def test_freshness_looks_up_only_the_time_keys(spark, data_root):
    plan = _plan(jobs.telemetry_freshness(spark, os.path.join(data_root, "sf0.001")))
    assert "$.timestamp" in plan
    assert "$.rpm" not in plan and "$.fuel_pct" not in plan

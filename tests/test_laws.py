"""Laws the jobs promise, checked on the smallest tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetlake import jobs


def _folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_masked_reads_differ_only_in_masked_columns(spark, data_root):
    folder = _folder(data_root)
    admin = jobs.masked_read(spark, folder, role=" AccountAdmin ")
    analyst = jobs.masked_read(spark, folder, role="analyst")
    others = [c for c in admin.columns if c not in ("vin", "registration_no")]
    assert admin.select(others).exceptAll(analyst.select(others)).count() == 0
    assert analyst.select(others).exceptAll(admin.select(others)).count() == 0
    assert analyst.where((F.col("vin") != "*" * 12) | (F.col("registration_no") != "*" * 6)) \
        .count() == 0
    assert admin.where(F.col("vin") == "*" * 12).count() == 0


def test_landing_as_of_never_shrinks(spark, data_root):
    folder = _folder(data_root)
    counts = [jobs.landing_as_of(spark, folder, as_of=dt.datetime(2025, m, d)).count()
              for m, d in ((4, 1), (5, 2), (5, 20), (6, 2), (6, 20), (8, 1))]
    assert counts == sorted(counts)
    assert counts[0] == 0
    assert counts[-1] == jobs.load_vehicles(spark, folder).count()


def test_vehicles_as_of_after_last_arrival_is_the_upsert(spark, data_root):
    folder = _folder(data_root)
    late = jobs.vehicles_as_of(spark, folder, as_of="2030-01-01 00:00:00")
    now = jobs.vehicle_upsert(spark, folder)
    assert late.exceptAll(now).count() == 0 and now.exceptAll(late).count() == 0
    assert jobs.vehicles_as_of(spark, folder, as_of="2000-01-01 00:00:00").count() == 0


def test_counts_add_up(spark, data_root):
    folder = _folder(data_root)
    active = jobs.active_alerts(spark, folder).count()
    assert jobs.alerts_by_depot(spark, folder).agg(F.sum("alerts")).first()[0] == active
    fleet = jobs.fleet_status_by_depot(spark, folder).agg(F.sum("vehicles")).first()[0]
    assert fleet == jobs.vehicle_upsert(spark, folder).count()
    upsert = jobs.vehicle_upsert(spark, folder)
    keyed = upsert.where(F.col("vehicle_id").isNotNull())
    assert keyed.count() == keyed.select("vehicle_id").distinct().count()

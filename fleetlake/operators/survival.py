"""Survival of vehicles after a service, with those still running counted as such."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def service_spells(services: DataFrame, breakdowns: DataFrame, until: str) -> DataFrame:
    """One row per service (vehicle_id, work_type, service_date): its spell's days and whether it failed.

    A spell fails at the vehicle's first breakdown on a later day.  It is cut off
    at the next service of the same kind (a breakdown on that day still is a
    failure) or at the date `until`.
    """
    end = F.unix_date(F.lit(until).cast("date"))
    begun = (services.where("vehicle_id is not null and work_type is not null and service_date is not null")
             .select("vehicle_id", "work_type", F.unix_date("service_date").alias("day")).distinct().where(F.col("day") < end))
    same = Window.partitionBy("vehicle_id", "work_type").orderBy("day")
    begun = begun.withColumn("next_day", F.least(F.lead("day").over(same), end))
    failed = (breakdowns.select("vehicle_id", F.unix_date(F.to_date("reported_ts")).alias("day"))
              .where(F.col("vehicle_id").isNotNull() & (F.col("day") < end)).distinct()
              .withColumn("failed_on", F.col("day")))
    later = Window.partitionBy("vehicle_id").orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    dated = begun.unionByName(failed, allowMissingColumns=True).withColumn("failed_on", F.min("failed_on").over(later))
    fails = F.coalesce(F.col("failed_on") <= F.col("next_day"), F.lit(False))
    return dated.where("work_type is not null").select(
        "vehicle_id", "work_type", F.date_from_unix_date("day").alias("service_date"),
        (F.when(fails, F.col("failed_on")).otherwise(F.col("next_day")) - F.col("day")).alias("days"),
        fails.alias("failed"))


def time_to_failure(services: DataFrame, breakdowns: DataFrame, until: str) -> DataFrame:
    """Per kind of service and number of days at which a spell failed: spells at risk, failures, survival.

    Spells are counted per number of days first; the curves run over those few rows.
    """
    lengths = (service_spells(services, breakdowns, until).groupBy("work_type", "days")
               .agg(F.count(F.lit(1)).alias("spells"), F.count_if("failed").alias("failures")))
    kind = Window.partitionBy("work_type")
    at_risk = lengths.withColumn("at_risk", F.sum("spells").over(kind.orderBy(F.desc("days"))))
    left = F.product(1 - F.col("failures") / F.col("at_risk")).over(kind.orderBy("days"))
    return (at_risk.where("failures > 0").withColumn("survival", left)
            .select("work_type", "days", "at_risk", "failures", "survival"))

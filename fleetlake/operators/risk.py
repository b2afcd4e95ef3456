"""Predictive maintenance: which vehicles are likely to need unplanned work soon.

Each vehicle-week becomes one feature row: how hot, how low on fuel and how
hard-braking the vehicle ran, how many fault codes and coolant faults it
reported, and its recent work orders.  The label says whether an unplanned
repair followed in the next week.  A logistic regression (Spark ML, trained
on the executors) is fitted on all labelled weeks but the last, checked on
that held-out week, and then scores each vehicle's most recent week.

Features are aggregates per vehicle and week, so the training set grows
with vehicles times weeks, not with readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.functions.calendar import week_start
from fleetlake.operators import telemetry as tel

# Work types that are repairs rather than scheduled services.
UNPLANNED_WORK_TYPES = ["Brake Service", "Coolant Flush", "Electrical Repair",
                        "Transmission Repair", "Engine Overhaul"]

FEATURES = ["readings", "reporting_days", "avg_engine_temp_c", "max_engine_temp_c",
            "high_temp_readings", "min_fuel_pct", "low_fuel_readings", "harsh_braking_events",
            "avg_speed_kmph", "fault_codes", "coolant_faults", "work_orders_this_week",
            "unplanned_this_week", "unplanned_last_week", "unplanned_before", "weeks_seen"]


def weekly_telemetry(wide: DataFrame) -> DataFrame:
    """Per known vehicle and week of reading: the telemetry features."""
    rows = wide.where(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
    return (rows.groupBy("vehicle_id", week_start(F.to_date("event_ts")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct(F.to_date("event_ts")).alias("reporting_days"),
                 F.avg("engine_temp_c").alias("avg_engine_temp_c"),
                 F.max("engine_temp_c").alias("max_engine_temp_c"),
                 F.count_if(tel.high_temp(F.col("engine_temp_c"))).alias("high_temp_readings"),
                 F.min("fuel_pct").alias("min_fuel_pct"),
                 F.count_if(tel.low_fuel(F.col("fuel_pct"))).alias("low_fuel_readings"),
                 F.count_if(F.col("harsh_braking")).alias("harsh_braking_events"),
                 F.avg("speed_kmph").alias("avg_speed_kmph"),
                 F.sum(F.coalesce(F.size("dtc_codes"), F.lit(0))).alias("fault_codes"),
                 F.count_if(~F.col("coolant_ok")).alias("coolant_faults")))


def weekly_maintenance(maintenance: DataFrame) -> DataFrame:
    """Per vehicle and week of service: work orders and unplanned repairs."""
    unplanned = F.col("work_type").isin(*UNPLANNED_WORK_TYPES)
    return (maintenance.where(F.col("vehicle_id").isNotNull() & F.col("service_date").isNotNull())
            .groupBy("vehicle_id", week_start(F.col("service_date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("work_orders"),
                 F.count_if(unplanned).alias("unplanned")))


def feature_rows(wide: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Feature row per vehicle-week with the next week's unplanned-repair label.

    `label` is NULL for weeks whose following week is not yet fully observed.
    """
    telemetry = weekly_telemetry(wide)
    work = weekly_maintenance(maintenance)
    this = work.select("vehicle_id", "week_start",
                       F.col("work_orders").alias("work_orders_this_week"),
                       F.col("unplanned").alias("unplanned_this_week"))
    last = work.select("vehicle_id", F.date_add("week_start", 7).alias("week_start"),
                       F.col("unplanned").alias("unplanned_last_week"))
    following = work.select("vehicle_id", F.date_sub("week_start", 7).alias("week_start"),
                            (F.col("unplanned") > 0).cast("double").alias("_next"))
    # The last day with service records: a week is labelled only when the
    # whole week after it has been observed.
    last_day = maintenance.agg(F.max("service_date")).first()[0]
    rows = (telemetry.join(this, ["vehicle_id", "week_start"], "left")
            .join(last, ["vehicle_id", "week_start"], "left")
            .join(following, ["vehicle_id", "week_start"], "left"))
    observed = F.date_add(F.col("week_start"), 13) <= F.lit(last_day)
    label = F.when(observed, F.coalesce("_next", F.lit(0.0)))
    # History of the vehicle up to this week (one row per vehicle and week,
    # so each window partition is bounded by the weeks a vehicle reported).
    history = Window.partitionBy("vehicle_id").orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("unplanned_before",
                            F.sum(F.coalesce("unplanned_this_week", F.lit(0))).over(history))
            .withColumn("weeks_seen", F.count(F.lit(1)).over(history)))
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    return rows.select("vehicle_id", "week_start", *filled, label.alias("label"))


@dataclass
class RiskModel:
    model: PipelineModel
    holdout_week: object
    holdout_auc: float | None


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def train(features: DataFrame) -> RiskModel:
    """Fit on every labelled week but the last; report the held-out AUC."""
    labelled = features.where(F.col("label").isNotNull())
    holdout_week = labelled.agg(F.max("week_start")).first()[0]
    fit_rows = labelled.where(F.col("week_start") < holdout_week)
    model = _pipeline().fit(fit_rows)
    held = labelled.where(F.col("week_start") == holdout_week)
    auc = None
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held))
    return RiskModel(model, holdout_week, auc)


def score_latest(model: RiskModel, features: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Risk of an unplanned repair next week, from each vehicle's latest week."""
    latest = (features.groupBy("vehicle_id").agg(F.max("week_start").alias("week_start")))
    rows = features.join(latest, ["vehicle_id", "week_start"], "left_semi")
    scored = model.model.transform(rows).select(
        "vehicle_id", "week_start",
        vector_to_array("probability")[1].alias("risk_score"))
    dim = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "depot", "make",
                                                                  "model")
    band = (F.when(F.col("risk_score") >= 0.5, F.lit("high"))
            .when(F.col("risk_score") >= 0.25, F.lit("medium")).otherwise(F.lit("low")))
    return (scored.join(dim, "vehicle_id", "inner")
            .select("vehicle_id", "depot", "make", "model", "week_start", "risk_score",
                    band.alias("risk_band")))


def evaluate(model: RiskModel, features: DataFrame) -> DataFrame:
    """Held-out quality of a trained model, as one row.

    Over the held-out week: vehicles scored, vehicles that did need an
    unplanned repair the week after (and their share, the base rate), the
    area under the ROC curve, and the share of repairs among the tenth of
    vehicles with the highest scores (all that tie with the last of them).
    """
    held = features.where(F.col("label").isNotNull()
                          & (F.col("week_start") == F.lit(model.holdout_week)))
    scored = model.model.transform(held).select(
        "label", vector_to_array("probability")[1].alias("score"))
    top_tenth = scored.agg(F.percentile_approx("score", 0.9, 10000)).first()[0]
    return (scored.agg(F.count(F.lit(1)).alias("vehicles"),
                    F.sum("label").cast("bigint").alias("repairs"),
                    F.avg("label").alias("base_rate"),
                    F.avg(F.when(F.col("score") >= F.lit(top_tenth), F.col("label"))).alias("top_decile_rate"))
            .select(F.lit(model.holdout_week).cast("date").alias("holdout_week"), "vehicles",
                    "repairs", "base_rate", F.lit(model.holdout_auc).cast("double").alias("auc"),
                    "top_decile_rate"))

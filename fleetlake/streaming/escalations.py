"""Escalates vehicles that keep reporting fault codes, while their telemetry streams in.

Each micro-batch keeps its fault reports and works out the episodes of the
vehicles it touches anew, from all their reports. A report that comes late so
corrects episodes already published, no watermark drops it, and a vehicle is
escalated as soon as its report number `min_reports` has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators import telemetry as tel
from fleetlake.sources import stage
from fleetlake.storage import TableStore
from fleetlake.streaming import incremental, runlog, tables

REPORTS, ESCALATIONS = "fault_reports", "fault_escalations"
REPORTS_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()), T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("codes", T.ArrayType(T.StringType())),
])
ESCALATIONS_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()), T.StructField("episode_start", T.TimestampNTZType()),
    T.StructField("escalated_at", T.TimestampNTZType()), T.StructField("last_report", T.TimestampNTZType()),
    T.StructField("reports", T.LongType()), T.StructField("codes", T.ArrayType(T.StringType())),
])


def fault_reports(wide: DataFrame) -> DataFrame:
    """Readings with a vehicle, a time and at least one fault code."""
    codes = F.filter("dtc_codes", lambda code: code.isNotNull())
    return (wide.select("vehicle_id", "event_ts", codes.alias("codes"))
            .where("vehicle_id is not null and event_ts is not null and size(codes) > 0"))


def episodes(reports: DataFrame, quiet_hours: int = 24, min_reports: int = 3) -> DataFrame:
    """Escalated episodes: runs of `min_reports` or more reports without `quiet_hours` between two of them.

    Reports of one vehicle and time count once.  Reports of an hour belong
    together whatever comes before, so they are combined first and the window runs over
    a vehicle's hours, not over its reports.
    """
    if quiet_hours < 1:
        raise ValueError("quiet_hours must be 1 or more")
    hours = (reports.groupBy("vehicle_id", F.date_trunc("hour", F.col("event_ts").cast("timestamp")).alias("hour"))
             .agg(F.array_sort(F.collect_set("event_ts")).alias("times"),
                  F.array_distinct(F.flatten(F.collect_set("codes"))).alias("codes"))
             .select("vehicle_id", F.element_at("times", 1).alias("first"), F.element_at("times", -1).alias("last"),
                     F.size("times").cast("bigint").alias("reports"), F.slice("times", 1, min_reports).alias("times"), "codes"))
    vehicle = Window.partitionBy("vehicle_id").orderBy("first")
    quiet = F.col("first") > F.lag("last").over(vehicle) + F.make_dt_interval(hours=F.lit(quiet_hours))
    numbered = hours.withColumn("begins", F.coalesce(quiet, F.lit(True)).cast("int")).withColumn(
        "episode", F.sum("begins").over(vehicle))
    # The first few times of an episode lie in its first few hours.
    place = Window.partitionBy("vehicle_id", "episode").orderBy("first")
    early = F.when(F.row_number().over(place) <= min_reports, F.col("times"))
    return (numbered.withColumn("early", early).groupBy("vehicle_id", "episode")
            .agg(F.min("first").alias("episode_start"),
                 F.get(F.array_sort(F.flatten(F.collect_list("early"))), F.lit(min_reports - 1)).alias("escalated_at"),
                 F.max("last").alias("last_report"), F.sum("reports").alias("reports"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes")))).alias("codes"))
            .where(F.col("reports") >= min_reports).drop("episode"))


def start_fault_escalation(spark: SparkSession, store: TableStore, checkpoint: str, *, quiet_hours: int = 24,
                           min_reports: int = 3, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the escalated episodes current as raw documents land."""
    documents = incremental.landing_stream(spark, store, stage.TELEMETRY_TARGET, max_files_per_trigger)

    def escalate(batch: DataFrame, key: str) -> None:
        rows = tables.take(store, REPORTS, batch, key)
        store.append(REPORTS, fault_reports(tel.flatten(rows)).distinct(), key)
        touched = spark.read.schema(REPORTS_SCHEMA).parquet(store.batch_path(REPORTS, key)).select("vehicle_id").distinct()

        def corrected(latest: int | None) -> DataFrame:
            reports = store.read_appended(REPORTS, REPORTS_SCHEMA).join(touched, "vehicle_id", "left_semi")
            others = store.read_version(ESCALATIONS, ESCALATIONS_SCHEMA, latest).join(touched, "vehicle_id", "left_anti")
            return others.unionByName(episodes(reports, quiet_hours, min_reports))

        store.write_version(ESCALATIONS, corrected, key=key)

    return (documents.writeStream.queryName("fault_escalation").option("checkpointLocation", checkpoint)
            .foreachBatch(runlog.logged(store, "fault_escalation", checkpoint, escalate))
            .trigger(**(trigger or incremental.FIVE_MINUTES)).start())


def read_escalations(store: TableStore) -> DataFrame:
    """All escalated episodes so far, ended or not."""
    return store.read_version(ESCALATIONS, ESCALATIONS_SCHEMA)

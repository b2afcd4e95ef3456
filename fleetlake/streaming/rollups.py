"""Streaming rollups: the daily telemetry fact and the active alerts.

Curated readings are read as a stream.  Each micro-batch is reduced to
mergeable per vehicle-day partials (sums, counts, extremes) and merged into
the stored rollup, written as a new version keyed by the micro-batch.
No watermark is used: a reading that arrives days late simply updates its
own day, exactly as the batch fact counts it.  The stored rollup is the
state, so a restart resumes from the last committed version and a replayed
micro-batch finds its version already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake import schemas
from fleetlake.storage import TableStore
from fleetlake.streaming import runlog, tables

FIVE_MINUTES = {"processingTime": "5 minutes"}


def curated_stream(spark: SparkSession, store: TableStore,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The current generation of curated readings as a stream."""
    reader = spark.readStream.schema(schemas.CURATED_TELEMETRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return tables.with_source(reader.parquet(tables.telemetry_stream_glob(store)))


def _merge(store: TableStore, rollup: str, batch: DataFrame, key: str) -> list[str]:
    """Merge readings that the rollup lacks; returns the days they touch."""
    rows = tables.take(store, rollup, batch, key)
    return tables.update_rollup_days(store, rollup, rows, key)[1]


def start_daily_rollup(spark: SparkSession, store: TableStore, checkpoint: str, *,
                       table: str = tables.DAILY_ROLLUP, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the per vehicle-day rollup current as curated readings stream in.

    Readings that a refresh or a backfill has merged are skipped.
    """
    rollup = tables.rollup_of(table, tables.telemetry_generation(store))

    def merge(batch: DataFrame, key: str) -> None:
        _merge(store, rollup, batch, key)

    return (curated_stream(spark, store, max_files_per_trigger)
            .writeStream.queryName("telemetry_daily_stream")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(runlog.logged(store, "telemetry_daily_stream", checkpoint, merge))
            .trigger(**(trigger or FIVE_MINUTES)).start())


ALERTS_ROLLUP = "alerts_daily_rollup"


def start_active_alerts(spark: SparkSession, store: TableStore, checkpoint: str, *,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Republish each vehicle's active alert after every micro-batch of readings.

    A micro-batch merges its readings into the rollup, advances the
    per-vehicle alert state from the days it touched and publishes the
    state joined with the newest curated vehicles, so vehicle upserts are
    picked up at the next publish; call :func:`republish_active_alerts`
    after a vehicle version to publish at once.
    """
    rollup = tables.rollup_of(ALERTS_ROLLUP, tables.telemetry_generation(store))

    def merge_and_publish(batch: DataFrame, key: str) -> None:
        days = _merge(store, rollup, batch, key)
        tables.advance_alerts(store, rollup, days, key)
        tables.publish_alert_state(store, key)

    return (curated_stream(spark, store, max_files_per_trigger)
            .writeStream.queryName("active_alerts_stream")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(runlog.logged(store, "active_alerts_stream", checkpoint, merge_and_publish))
            .trigger(**(trigger or FIVE_MINUTES)).start())


def republish_active_alerts(store: TableStore) -> int:
    """Publish a new version of the active alerts with the newest vehicles."""
    return tables.publish_alert_state(store)

"""Five-minute refreshes of the curated tables from the landing tables.

Each job reads a landing table as an append-only stream from its first row,
so rows landed by bulk loads before the job started are included.  The
stream checkpoint records consumed files only after the micro-batch has
committed its output, and every output is keyed by stream and micro-batch, so a
restart or a replayed micro-batch neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators import maintenance as mt
from fleetlake.operators import telemetry as tel
from fleetlake.sources import feeds, landing, stage
from fleetlake.storage import TableStore
from fleetlake.streaming import runlog, tables

FIVE_MINUTES = {"processingTime": "5 minutes"}


def landing_stream(spark: SparkSession, store: TableStore, target: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table as a stream of its rows, with the landing batch name."""
    reader = spark.readStream.schema(landing.LANDING_SCHEMAS[target])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return tables.with_source(reader.parquet(f"{store.path(target)}/batch-*"))


def _start(df: DataFrame, name: str, checkpoint: str, fn, trigger,
           store: TableStore) -> StreamingQuery:
    return (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
            .foreachBatch(runlog.logged(store, name, checkpoint, fn))
            .trigger(**(trigger or FIVE_MINUTES)).start())


def start_telemetry_incremental(spark: SparkSession, store: TableStore, checkpoint: str, *,
                                since=None, trigger: dict | None = None,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Type newly landed raw documents and append them to the curated readings.

    Batches that a refresh or the newest backfill has claimed are skipped, and
    `since` (a load time) restricts the feed to rows landed after it.
    """
    src = landing_stream(spark, store, stage.TELEMETRY_TARGET, max_files_per_trigger)
    if since is not None:
        src = src.where(F.col("load_ts") > feeds.timestamp_literal(since))

    def append(batch: DataFrame, key: str) -> None:
        generation = tables.telemetry_generation(store)
        prefix = tables.generation_prefix(generation)
        rows = tables.take(store, tables.TELEMETRY_CURATED, batch, f"incr-{key}", prefix)
        store.append(tables.TELEMETRY_CURATED, tel.backfill(rows), f"{prefix}incr-{key}")
        # A backfill that ended meanwhile may have missed these rows.
        while (now := tables.telemetry_generation(store)) != generation:
            generation = now
            rows = tables.take(store, tables.TELEMETRY_CURATED, batch, f"incr-{key}", tables.generation_prefix(now))
            tables.add_readings(store, now, tel.backfill(rows), f"incr-{key}")

    return _start(src, "telemetry_incremental", checkpoint, append, trigger, store)


def _landed_documents(store: TableStore, batches: list[str]) -> DataFrame:
    """Raw documents of some landed batches, with the batch and file of each."""
    schema = landing.LANDING_SCHEMAS[stage.TELEMETRY_TARGET]
    paths = [store.batch_path(stage.TELEMETRY_TARGET, b) for b in batches]
    raw = store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)
    return tables.with_source(raw) if paths else raw


def rebuild_telemetry(store: TableStore) -> int:
    """Replace the curated readings as a whole from every landed raw document.

    The rebuild starts a new generation with a daily rollup of its own, so
    readers never see doubled rows.  It claims the batches landed so far; those
    that land while it runs go to the generation before it and, once the new one
    is there, to the new one too.  Streams over the readings turn to the new
    generation when they are restarted.
    """
    generation = tables.next_generation(store)
    prefix = tables.generation_prefix(generation)
    batches = store.batches(stage.TELEMETRY_TARGET)
    tables.claim_batches(store, tables.TELEMETRY_CURATED, batches, "full", prefix)
    tables.add_readings(store, generation, tel.backfill(_landed_documents(store, batches)), "full")
    later = sorted(set(store.batches(stage.TELEMETRY_TARGET)) - set(batches))
    if later:
        rows = tables.take(store, tables.TELEMETRY_CURATED, _landed_documents(store, later), "later", prefix)
        tables.add_readings(store, generation, tel.backfill(rows), "later")
    return generation


def start_maintenance_incremental(spark: SparkSession, store: TableStore, checkpoint: str, *,
                                  trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append newly landed work orders to the curated table, load time dropped."""
    src = landing_stream(spark, store, stage.MAINTENANCE_TARGET, max_files_per_trigger)

    def append(batch: DataFrame, key: str) -> None:
        rows = tables.take(store, tables.MAINTENANCE_CURATED, batch, f"incr-{key}")
        store.append(tables.MAINTENANCE_CURATED, mt.curate(rows), f"incr-{key}")

    return _start(src, "maintenance_incremental", checkpoint, append, trigger, store)


def start_vehicles_incremental(spark: SparkSession, store: TableStore, checkpoint: str, *,
                               trigger: dict | None = None,
                               max_files_per_trigger: int | None = None,
                               on_version=None) -> StreamingQuery:
    """Upsert newly landed vehicle rows, writing one curated version per batch.

    Landed rows are ordered by their load time, file and line.  `on_version`
    is called with each new version number, e.g. to republish the alerts.
    """
    src = landing_stream(spark, store, stage.VEHICLES_TARGET, max_files_per_trigger)

    def upsert(batch: DataFrame, key: str) -> None:
        arrivals = batch.withColumnRenamed("load_ts", "arrived_ts")
        version = tables.upsert_vehicles(store, arrivals, key)
        if on_version is not None:
            on_version(version)

    return _start(src, "vehicles_incremental", checkpoint, upsert, trigger, store)

"""Landing new stage files into append-only landing tables.

One call lands one batch of lines (a bulk load, a refresh or a micro-batch
of a standing ingest) into a :class:`~fleetlake.storage.TableStore`:

1. files that the load history already records for the target are dropped
   (decided per file, then applied to the lines), so bulk and streamed
   loads never land a file twice;
2. the lines are classified once and the result is written as a staged
   table, which cuts the lineage and lets the three outputs reuse it;
3. accepted rows are appended to the landing table, rejected lines to the
   rejects table with the load id, and every landed file to the history.

With ``on_error="skip_file"`` a file with any rejected line lands nothing and
all its data lines are reported, so a half-good file never lands partially.
Every append is keyed by the batch name, so replaying a batch changes
nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake import schemas
from fleetlake.sources import feeds, stage
from fleetlake.storage import TableStore

HISTORY_TABLE = "load_history"
REJECTS_TABLE = "load_rejects"
CONTINUE, SKIP_FILE = "continue", "skip_file"

HISTORY_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("loaded_ts", T.TimestampNTZType()),
])

REJECTS_SCHEMA = T.StructType(
    [T.StructField("load_id", T.LongType())] + list(schemas.REJECT_SCHEMA.fields))

LANDING_SCHEMAS = {
    stage.VEHICLES_TARGET: schemas.VEHICLE_LANDING_SCHEMA,
    stage.MAINTENANCE_TARGET: schemas.MAINTENANCE_LANDING_SCHEMA,
    stage.TELEMETRY_TARGET: schemas.TELEMETRY_RAW_SCHEMA,
    stage.SALES_TARGET: schemas.SALES_LANDING_SCHEMA,
}

LANDING_COLUMNS = {
    stage.VEHICLES_TARGET: schemas.VEHICLE_COLUMNS,
    stage.MAINTENANCE_TARGET: schemas.MAINTENANCE_COLUMNS,
    stage.TELEMETRY_TARGET: ["data"],
    stage.SALES_TARGET: list(schemas.SALES_TYPES),
}

CSV_FEEDS = {feed.target: feed for feed in (feeds.VEHICLES_FEED, feeds.MAINTENANCE_FEED, feeds.SALES_FEED)}


def classify(lines: DataFrame, target: str) -> DataFrame:
    """Classified lines of one feed, carrying the typed columns."""
    if target in CSV_FEEDS:
        return feeds.classify_csv_lines(lines, CSV_FEEDS[target])
    if target == stage.TELEMETRY_TARGET:
        return feeds.classify_json_lines(lines)
    raise ValueError(f"unknown target {target!r}")


def _recorded(store: TableStore) -> DataFrame:
    """The load history with the files that were skipped whole."""
    log = store.read_log(HISTORY_TABLE, HISTORY_SCHEMA)
    if store.batches(HISTORY_TABLE):  # a store that began before the history was a log
        rejects = store.read_appended(REJECTS_TABLE, REJECTS_SCHEMA).select("load_id")
        return (log.unionByName(store.read_appended(HISTORY_TABLE, HISTORY_SCHEMA))
                .unionByName(rejects, allowMissingColumns=True))
    return log


def read_history(store: TableStore) -> DataFrame:
    """One row per landed file and load."""
    return _recorded(store).where("path is not null")


def add_history(store: TableStore, files: DataFrame, key: str) -> None:
    """Record files of a load; a file that was skipped whole has no path, so a later load may take it."""
    store.add_entry(HISTORY_TABLE, lambda _: files, HISTORY_SCHEMA, key)


def read_landing(store: TableStore, target: str) -> DataFrame:
    return store.read_appended(target, LANDING_SCHEMAS[target])


def latest_load_id(store: TableStore) -> int:
    """The id of the newest load that landed or rejected anything; 0 if there is none."""
    return _recorded(store).agg(F.max("load_id")).first()[0] or 0


def next_load_id(store: TableStore) -> int:
    """Ids of all loads, refreshes and ingests form one ascending sequence."""
    return latest_load_id(store) + 1


def latest_rejects(store: TableStore) -> DataFrame:
    """Rejected lines of the newest load: none if it rejected nothing."""
    rejects = store.read_appended(REJECTS_TABLE, REJECTS_SCHEMA)
    return rejects.where(F.col("load_id") == latest_load_id(store)).drop("load_id")


def staged_table(target: str) -> str:
    return f"_staged_{target}"


def land(store: TableStore, lines: DataFrame, target: str, *, batch: str, load_id: int,
         load_ts: dt.datetime | None = None, on_error: str = CONTINUE,
         keep_staged: bool = False, feed: feeds.CsvFeed | None = None,
         paths: DataFrame | None = None) -> DataFrame:
    """Land one batch of lines of a feed; returns the landed rows as stored.

    `target` names a known feed; any other CSV feed is described by `feed`.
    `paths` has the path of every line, if that is cheaper to get than `lines`.

    Rows are stamped with `load_ts`, or with their file's arrival when it is
    None (each file counted as loaded the moment it landed).  The staged
    classification is named after the batch, so a replayed batch finds its
    work already done; `keep_staged` leaves it, with typed readings, for
    :func:`arrivals` and :func:`landed_readings`.
    """
    if on_error not in (CONTINUE, SKIP_FILE):
        raise ValueError(f"on_error must be {CONTINUE!r} or {SKIP_FILE!r}")
    # Work out new files at file level (one row per path) so that the history,
    # which grows with every file ever loaded, never meets the lines; the
    # lines then meet only the new files, usually few enough to broadcast.
    loaded = read_history(store).where(F.col("target") == target).select("path")
    new_paths = (lines if paths is None else paths).select("path").distinct().join(loaded, "path", "left_anti")
    fresh_lines = lines.join(new_paths, "path", "left_semi")
    classified = feeds.classify_csv_lines(fresh_lines, feed) if feed else classify(fresh_lines, target)
    if target == stage.TELEMETRY_TARGET and keep_staged:
        # Type the readings from the document parsed for classification, so
        # curating them later needs no second parse.
        from fleetlake.operators import telemetry as tel
        others = tuple(c for c in classified.columns if c not in ("file_path", "line_no"))
        classified = tel.flatten_docs(classified, keep=others).select(
            "file_path", "line_no", *others,
            *[F.col(c).alias(f"_typed_{c}") for c in schemas.CURATED_TELEMETRY_COLUMNS])
    # Keep the text once: as landed data for accepted lines, as the reject
    # record for rejected ones; the parsed variant is not needed downstream.
    fresh = classified.select(*[
        F.when(F.col("kind") == feeds.REJECTED, F.col("record")).alias("record")
        if c == "record" else F.col(c) for c in classified.columns if c != "_doc"])
    made = store.append(staged_table(target), fresh, batch)
    staged = store.spark.read.schema(fresh.schema).parquet(store.batch_path(staged_table(target), batch))

    data_kinds = F.col("kind").isin(feeds.ACCEPTED, feeds.REJECTED)
    if on_error == SKIP_FILE:
        bad = staged.where(F.col("kind") == feeds.REJECTED).select("file_path").distinct()
        accepted = staged.where(F.col("kind") == feeds.ACCEPTED).join(bad, "file_path", "left_anti")
        rejected = (staged.where(data_kinds).join(bad, "file_path", "left_semi")
                    .withColumn("error", F.coalesce(
                        "error", F.lit("file skipped: another line was rejected"))))
        whole = F.max((F.col("kind") == feeds.REJECTED).cast("int")) == 0
    else:
        accepted = staged.where(F.col("kind") == feeds.ACCEPTED)
        rejected = staged.where(F.col("kind") == feeds.REJECTED)
        whole = F.lit(True)
    files = staged.groupBy("file_path").agg(F.max("arrived_ts").alias("arrived_ts"), whole.alias("landed"))

    ts = F.col("arrived_ts") if load_ts is None else feeds.timestamp_literal(load_ts)
    rows = accepted.select("file_path", "line_no", *(feed.names if feed else LANDING_COLUMNS[target]), ts.alias("load_ts"))
    rejects = rejected.select(F.lit(load_id).cast("bigint").alias("load_id"), "target", "file_path", "line_no",
                              "record", "error")
    # Side by side; the history comes last, so a file in it has landed.
    append = inheritable_thread_target(store.spark)(store.append)
    with ThreadPoolExecutor(1) as beside:
        rejecting = beside.submit(append, REJECTS_TABLE, rejects, f"{target}-{batch}")
        store.append(target, rows, batch)
        rejecting.result()
    add_history(store, files.select(
        F.lit(load_id).cast("bigint").alias("load_id"), F.when(F.col("landed"), F.col("file_path")).alias("path"),
        F.lit(target).alias("target"), ts.alias("loaded_ts")), f"{target}-{batch}")
    if made and not keep_staged:
        store.remove_batch(staged_table(target), batch)
    return store.spark.read.schema(rows.schema if feed else LANDING_SCHEMAS[target]).parquet(
        store.batch_path(target, batch))


def remove_staged(store: TableStore, target: str, batch: str) -> None:
    """Drop a staged classification once the run that wrote it has finished."""
    if store.has_batch(staged_table(target), batch):
        store.remove_batch(staged_table(target), batch)


def landed_readings(store: TableStore, batch: str) -> DataFrame:
    """Curated readings of a landed telemetry batch, typed when it was landed."""
    staged = store.spark.read.parquet(store.batch_path(staged_table(stage.TELEMETRY_TARGET), batch))
    landed = store.spark.read.parquet(store.batch_path(stage.TELEMETRY_TARGET, batch)).select(
        "file_path", "line_no")
    return (staged.where(F.col("kind") == feeds.ACCEPTED)
            .join(landed, ["file_path", "line_no"], "left_semi")
            .select("file_path", "line_no",
                    *[F.col(f"_typed_{c}").alias(c) for c in schemas.CURATED_TELEMETRY_COLUMNS]))


def arrivals(store: TableStore, target: str, batch: str) -> DataFrame:
    """Landed rows of a batch with their file arrival, for the vehicle upsert."""
    staged = store.spark.read.parquet(store.batch_path(staged_table(target), batch))
    landed = store.spark.read.parquet(store.batch_path(target, batch)).select(
        "file_path", "line_no")
    return staged.where(F.col("kind") == feeds.ACCEPTED).join(
        landed, ["file_path", "line_no"], "left_semi")

"""Curated and published tables shared by the streaming and refresh jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake import schemas
from fleetlake.operators import alerts as al
from fleetlake.operators import telemetry as tel
from fleetlake.operators import vehicles as vh
from fleetlake.storage import TableStore

VEHICLES_CURATED = "vehicles_curated"
TELEMETRY_CURATED = "telemetry_curated"
MAINTENANCE_CURATED = "maintenance_curated"
DAILY_ROLLUP = "telemetry_daily_rollup"
ACTIVE_ALERTS = "active_alerts"

# Curated vehicles keep each row's arrival order so that upserts commute.
VEHICLES_CURATED_SCHEMA = T.StructType(
    [T.StructField("arrived_ts", T.TimestampNTZType()),
     T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [f for f in schemas.VEHICLE_LANDING_SCHEMA.fields
       if f.name in schemas.VEHICLE_COLUMNS])

MAINTENANCE_CURATED_SCHEMA = T.StructType(
    [f for f in schemas.MAINTENANCE_LANDING_SCHEMA.fields if f.name != "load_ts"])

ACTIVE_ALERTS_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()), T.StructField("depot", T.StringType()),
    T.StructField("make", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("alert_type", T.StringType()), T.StructField("event_date", T.DateType()),
])

# What a table has taken from another: whole batches, or single files of them.
COVER_SCHEMA = T.StructType([T.StructField("scope", T.StringType()),
                             T.StructField("raw_batch", T.StringType()),
                             T.StructField("raw_file", T.StringType())])


def read_vehicles(store: TableStore) -> DataFrame:
    """The newest complete version of the curated vehicles."""
    return store.read_version(VEHICLES_CURATED, VEHICLES_CURATED_SCHEMA).select(
        *schemas.VEHICLE_COLUMNS)


def upsert_vehicles(store: TableStore, arrivals: DataFrame, key: str | None = None) -> int:
    """Write a new version of the curated vehicles with `arrivals` applied.

    `arrivals` carries arrived_ts, file_path, line_no and the vehicle columns.
    A repeated upsert under the same `key` changes nothing.
    """
    def applied(latest: int | None) -> DataFrame:
        current = store.read_version(VEHICLES_CURATED, VEHICLES_CURATED_SCHEMA, latest)
        return vh.apply_upsert(current, arrivals)

    return store.write_version(VEHICLES_CURATED, applied, key=key)


# -- what has been taken from which batch -------------------------------------------
# Refreshes, streams and backfills all feed the same tables.  Each first claims the
# batches or files it is going to take: claims are numbered entries of a log, of which
# two writers can't write the same, so whoever comes second sees the claim of the first.

def _cover_table(table: str) -> str:
    return f"{table}_cover"


def take(store: TableStore, table: str, rows: DataFrame, key: str, scope: str = "") -> DataFrame:
    """Those of `rows` (with _raw_batch and _raw_file) that `table` lacks, claimed for the caller.

    No other writer gets them from then on.  The same `key` always gets the same
    rows, so a writer that stopped after its claim finishes its work when it is
    repeated.  `scope` keeps the claims of one generation apart.
    """
    cover = _cover_table(table)
    files = rows.select(F.col("_raw_batch").alias("raw_batch"), F.col("_raw_file").alias("raw_file")).distinct()

    def lacking(earlier: int) -> DataFrame:
        left = files
        if earlier:
            claims = store.read_log(cover, COVER_SCHEMA, earlier).where(F.col("scope") == scope)
            whole = claims.where("raw_file is null").select("raw_batch").distinct()
            single = claims.where("raw_file is not null").select("raw_file").distinct()
            left = left.join(whole, "raw_batch", "left_anti").join(single, "raw_file", "left_anti")
        return left.select(F.lit(scope).alias("scope"), "raw_batch", "raw_file").coalesce(1)

    claim = store.add_entry(cover, lacking, COVER_SCHEMA, f"{scope}{key}")
    own = store.read_version(cover, COVER_SCHEMA, claim).select(F.col("raw_file").alias("_raw_file"))
    # A few large files are read by as few tasks; typing their documents is work for all cores.
    return rows.join(own, "_raw_file", "left_semi").repartition(store.spark.sparkContext.defaultParallelism)


def claim_batches(store: TableStore, table: str, batches: list[str], key: str, scope: str = "") -> None:
    """Claim whole batches that no other writer can have seen yet, or that a new generation starts with."""
    claimed = store.spark.createDataFrame([(scope, b, None) for b in batches], COVER_SCHEMA)
    store.add_entry(_cover_table(table), lambda _: claimed.coalesce(1), COVER_SCHEMA, f"{scope}{key}")


def with_source(rows: DataFrame) -> DataFrame:
    """Streamed rows with the batch and file that each comes from."""
    path = F.col("_metadata.file_path")
    return rows.withColumns({"_raw_batch": raw_batch_of(path),
                             "_raw_file": F.regexp_extract(path, "/batch-([^/]+/[^/]+)$", 1)})


# -- curated telemetry: generations of appended batches ---------------------------
# A backfill starts a new generation holding every reading; incremental
# batches append to the newest generation.  Readers see one generation.

def telemetry_generation(store: TableStore) -> int:
    gens = [int(b[1:7]) for b in store.batches(TELEMETRY_CURATED) if b.startswith("g")]
    return max(gens) if gens else 0


def next_generation(store: TableStore) -> int:
    """A number that no backfill has used, be it one that stopped part-way."""
    begun = store.keys(_cover_table(TELEMETRY_CURATED)) + store.batches(TELEMETRY_CURATED)
    return 1 + max((int(b[1:7]) for b in begun), default=0)


def generation_prefix(generation: int) -> str:
    return f"g{generation:06d}-"


def read_telemetry(store: TableStore) -> DataFrame:
    prefix = generation_prefix(telemetry_generation(store))
    paths = [store.batch_path(TELEMETRY_CURATED, b) for b in store.batches(TELEMETRY_CURATED)
             if b.startswith(prefix)]
    if not paths:
        return store.spark.createDataFrame([], schemas.CURATED_TELEMETRY_SCHEMA)
    return store.spark.read.schema(schemas.CURATED_TELEMETRY_SCHEMA).parquet(*paths)


def telemetry_stream_glob(store: TableStore) -> str:
    """Path glob of the batches of the current generation, for stream readers."""
    prefix = generation_prefix(telemetry_generation(store))
    return f"{store.path(TELEMETRY_CURATED)}/batch-{prefix}*"


def read_maintenance(store: TableStore) -> DataFrame:
    return store.read_appended(MAINTENANCE_CURATED, MAINTENANCE_CURATED_SCHEMA)


# -- daily rollup and alerts ----------------------------------------------------------

def rollup_of(table: str, generation: int) -> str:
    """Each generation of readings has its own rollup."""
    return table if generation == 0 else f"{table}_{generation_prefix(generation)[:-1]}"


def update_rollup(store: TableStore, table: str, readings: DataFrame, key: str) -> int:
    """Merge the partial aggregates of new readings into the rollup.

    Only the days the readings touch are read, merged and rewritten, so a
    micro-batch costs in proportion to the days it covers (late readings
    included), not to the whole history.
    """
    return update_rollup_days(store, table, readings, key)[0]


def update_rollup_days(store: TableStore, table: str, readings: DataFrame,
                       key: str) -> tuple[int, list[str]]:
    """As :func:`update_rollup`, also returning the days the readings touched."""
    partials = tel.daily_partials(readings).cache()
    days = [("null" if r[0] is None else str(r[0]))
            for r in partials.select("event_date").distinct().collect()]
    version = store.replace_days(table, days, lambda current: tel.merge_partials(current, partials),
                                 tel.PARTIALS_SCHEMA, "event_date", key)
    partials.unpersist()
    return version, days


def add_readings(store: TableStore, generation: int, readings: DataFrame, name: str) -> None:
    """Add a batch of readings to a generation and to its daily rollup."""
    batch = f"{generation_prefix(generation)}{name}"
    rollup = rollup_of(DAILY_ROLLUP, generation)
    claim_batches(store, rollup, [batch], batch)
    # The rollup reads what was written, so each document is typed once.
    store.append_after(TELEMETRY_CURATED, readings, batch,
                       lambda written: update_rollup(store, rollup, written, batch))


def read_partials(store: TableStore, table: str = DAILY_ROLLUP) -> DataFrame:
    """The rollup of the current generation of readings."""
    return store.read_days(rollup_of(table, telemetry_generation(store)), tel.PARTIALS_SCHEMA)


def read_daily(store: TableStore, table: str = DAILY_ROLLUP) -> DataFrame:
    return tel.daily_from_partials(read_partials(store, table))


ALERT_STATE = "alert_state"
ALERT_STATE_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("alert_type", T.StringType()),
])


def advance_alerts(store: TableStore, rollup_table: str, days: list[str], key: str) -> int:
    """Advance the per-vehicle latest alerting day from the days a batch touched.

    Appending readings can only raise a day's maximum temperature and
    braking count and lower its minimum fuel, so a day that alerts keeps
    alerting; only its label can move up the priority order.  The state
    therefore needs only the touched days: a vehicle's latest alerting day
    is the later of its stored day and its latest touched alerting day (the
    touched one when the dates are equal, a NULL date counting as latest).
    The state covers every vehicle id; the vehicle table is joined when the
    alerts are published, so vehicles that arrive later are picked up then.
    """
    touched = tel.daily_from_partials(store.read_days(rollup_table, tel.PARTIALS_SCHEMA, days))
    fresh = (touched.where(F.col("vehicle_id").isNotNull())
             .select("vehicle_id", "event_date", al.alert_type().alias("alert_type"))
             .where(F.col("alert_type").isNotNull()).withColumn("_fresh", F.lit(1)))
    order = F.struct(F.col("event_date").isNull(), F.col("event_date"), F.col("_fresh"))

    def advanced(version: int | None) -> DataFrame:
        state = store.read_version(ALERT_STATE, ALERT_STATE_SCHEMA, version).withColumn("_fresh", F.lit(0))
        return (state.unionByName(fresh).groupBy("vehicle_id")
                .agg(F.max_by(F.struct("event_date", "alert_type"), order).alias("a"))
                .select("vehicle_id", "a.event_date", "a.alert_type"))

    return store.write_version(ALERT_STATE, advanced, key=key)


def publish_alert_state(store: TableStore, key: str | None = None) -> int:
    """Publish the active alerts of known vehicles from the alert state."""
    def published(latest: int | None) -> DataFrame:
        state = store.read_version(ALERT_STATE, ALERT_STATE_SCHEMA)
        dim = read_vehicles(store).where(F.col("vehicle_id").isNotNull()).select(
            "vehicle_id", "depot", "make", "model")
        return state.join(dim, "vehicle_id", "inner").select(
            "vehicle_id", "depot", "make", "model", "alert_type", "event_date")

    return store.write_version(ACTIVE_ALERTS, published, key=key)


def read_active_alerts(store: TableStore) -> DataFrame:
    return store.read_version(ACTIVE_ALERTS, ACTIVE_ALERTS_SCHEMA)


def raw_batch_of(path_col) -> F.Column:
    """Name of the landing batch a file belongs to, from its path."""
    return F.regexp_extract(path_col, "/batch-([^/]+)/[^/]*$", 1)

"""Vehicles: type-1 upsert, time travel, snapshot comparison and quality.

The curated vehicle table holds the last landed version of every vehicle.
Landed rows apply in arrival order (file arrival, then file path, then line
number); a later row overwrites every other column, NULLs included, and a
vehicle missing from later snapshots keeps its last values.

The newest row per key is found with an aggregate (``max_by`` over the
ordering), not a window: Spark runs it as a partial aggregate before the
shuffle, so a vehicle listed in many files never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlake import schemas
from fleetlake.functions import masking

ARRIVAL_ORDER = ["arrived_ts", "file_path", "line_no"]
VALUE_COLUMNS = [c for c in schemas.VEHICLE_COLUMNS if c != "vehicle_id"]


def latest_per_key(rows: DataFrame, key: str, order: list[str],
                   values: list[str]) -> DataFrame:
    """The last row per non-NULL key in `order`; NULL-key rows stay as they are.

    One aggregate does both: a NULL-key row is grouped with its own position
    in `order` (which identifies a row), so it forms a group of one.  The
    input is therefore read once.
    """
    own_row = F.when(F.col(key).isNull(), F.struct(*order))
    return (rows.groupBy(key, own_row.alias("_own_row"))
            .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
            .select(key, *[F.col("_last")[c].alias(c) for c in values]))


def vehicle_upsert(landed: DataFrame) -> DataFrame:
    """Curated vehicles from landed rows carrying arrived_ts, file_path, line_no."""
    return latest_per_key(landed, "vehicle_id", ARRIVAL_ORDER, VALUE_COLUMNS).select(
        *schemas.VEHICLE_COLUMNS)


def apply_upsert(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert one batch of landed rows into a curated table that keeps order.

    Both sides carry the arrival order (arrived_ts, file_path, line_no) of
    each row, and the newest row per key wins.  Matched keys are overwritten,
    new keys inserted and nothing is deleted; because the order travels with
    the rows, any split of the landed rows into batches, applied in any
    order, gives the same table as one upsert of all of them.
    """
    cols = ARRIVAL_ORDER + schemas.VEHICLE_COLUMNS
    rows = current.select(*cols).unionByName(batch.select(*cols))
    return latest_per_key(rows, "vehicle_id", ARRIVAL_ORDER,
                          ARRIVAL_ORDER + VALUE_COLUMNS).select(*cols)


def vehicles_as_of(landed: DataFrame, as_of) -> DataFrame:
    """The curated table as it stood at `as_of`: only files arrived by then."""
    from fleetlake.sources.feeds import timestamp_literal
    return vehicle_upsert(landed.where(F.col("arrived_ts") <= timestamp_literal(as_of)))


def landing_as_of(landing: DataFrame, as_of) -> DataFrame:
    """The append-only landing table as it stood at `as_of`."""
    from fleetlake.sources.feeds import timestamp_literal
    return landing.where(F.col("load_ts") <= timestamp_literal(as_of))


def masked_read(landing: DataFrame, role: str | None) -> DataFrame:
    """Landing rows as a role sees them."""
    return masking.masked(landing, role)


DIM_VEHICLE_COLUMNS = ["vehicle_id", "vin", "registration_no", "make", "model", "year",
                       "depot", "fuel_type", "odometer_km", "status", "last_updated"]


def dim_vehicle(curated: DataFrame, role: str | None) -> DataFrame:
    """Vehicle dimension of the star schema, masked for the reader's role."""
    return masking.masked(curated, role).select(*DIM_VEHICLE_COLUMNS)


def vehicles_per_depot(landing: DataFrame) -> DataFrame:
    """Landing rows per depot (row versions, not vehicles), largest first."""
    return (landing.groupBy("depot").agg(F.count(F.lit(1)).alias("vehicle_count"))
            .orderBy(F.col("vehicle_count").desc()))


def fleet_status_by_depot(curated: DataFrame) -> DataFrame:
    """Current fleet size per depot, status and fuel type."""
    return (curated.groupBy("depot", "status", "fuel_type")
            .agg(F.count(F.lit(1)).alias("vehicles")))


def vehicle_records(curated: DataFrame, readings: DataFrame, orders: DataFrame) -> DataFrame:
    """What the curated tables hold of each vehicle id that occurs in any of them.

    Depot, status and odometer are NULL for ids that the vehicle table lacks;
    readings and work orders are counted with their repeats.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.where("vehicle_id is not null").groupBy("vehicle_id").agg(F.count(F.lit(1)).alias(name))

    return (curated.where("vehicle_id is not null").select("vehicle_id", "depot", "status", "odometer_km")
            .join(counted(readings, "readings"), "vehicle_id", "full")
            .join(counted(orders, "work_orders"), "vehicle_id", "full").fillna(0, ["readings", "work_orders"]))


def _changed_columns(cur, prev) -> F.Column:
    """Names of the value columns that differ (NULL equals NULL), in file order."""
    flags = F.array(*[F.when(~cur[c].eqNullSafe(prev[c]), F.lit(c)) for c in VALUE_COLUMNS])
    return F.filter(flags, lambda x: x.isNotNull())


def snapshot_date_of(path) -> F.Column:
    """Snapshot date token (yyyyMMdd) in a vehicle file name."""
    return F.regexp_extract(path, "vehicles_master_([0-9]{8})", 1)


def snapshot_diff(landed: DataFrame, before: str, after: str) -> DataFrame:
    """Compare two snapshot dates: new, dropped, changed or unchanged vehicles."""
    def snap(token: str, tag: str) -> DataFrame:
        rows = landed.where((snapshot_date_of(F.col("file_path")) == str(token))
                            & F.col("vehicle_id").isNotNull())
        last = latest_per_key(rows, "vehicle_id", ARRIVAL_ORDER, VALUE_COLUMNS)
        return last.select("vehicle_id", F.struct(*VALUE_COLUMNS).alias(tag))

    joined = snap(before, "b").join(snap(after, "a"), "vehicle_id", "full_outer")
    b, a = F.col("b"), F.col("a")
    changed = _changed_columns(a, b)
    change = (F.when(b.isNull(), F.lit("new")).when(a.isNull(), F.lit("dropped"))
              .when(F.size(changed) > 0, F.lit("changed")).otherwise(F.lit("unchanged")))
    return joined.select(
        "vehicle_id", change.alias("change"),
        F.when(b.isNotNull() & a.isNotNull(), changed)
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"))


CHUNK_LINES = 10_000


def vehicle_change_log(landed: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Insert and update events per vehicle across landed rows in arrival order.

    Each row is compared with the vehicle's previous row.  To keep every
    window partition small even when one vehicle holds a large share of the
    rows, rows are cut into chunks (a vehicle's rows within `chunk_lines`
    consecutive lines of one file): rows are compared within their chunk,
    and the first row of a chunk is compared with the last row of the
    vehicle's previous chunk, found in a window over one summary row per
    chunk.
    """
    chunk = F.struct("arrived_ts", "file_path",
                     F.floor(F.col("line_no") / chunk_lines).alias("part"))
    rows = (landed.where(F.col("vehicle_id").isNotNull())
            .select("vehicle_id", *ARRIVAL_ORDER, chunk.alias("chunk"),
                    F.struct(*VALUE_COLUMNS).alias("cur")))
    within = Window.partitionBy("vehicle_id", "chunk").orderBy("line_no")
    rows = (rows.withColumn("_prev_in_chunk", F.lag("cur").over(within))
            .withColumn("_first_in_chunk", F.row_number().over(within) == 1))
    chunks = (rows.groupBy("vehicle_id", "chunk")
              .agg(F.max_by("cur", "line_no").alias("_last")))
    across = Window.partitionBy("vehicle_id").orderBy("chunk")
    before = chunks.select("vehicle_id", "chunk",
                           F.lag("_last").over(across).alias("_prev_chunk_last"))
    rows = rows.join(before, ["vehicle_id", "chunk"], "left").withColumn(
        "prev", F.when(F.col("_first_in_chunk"), F.col("_prev_chunk_last"))
        .otherwise(F.col("_prev_in_chunk")))
    changed = _changed_columns(F.col("cur"), F.col("prev"))
    out = rows.select(
        "vehicle_id", "file_path", "line_no", "arrived_ts",
        F.when(F.col("prev").isNull(), F.lit("insert"))
        .when(F.size(changed) > 0, F.lit("update")).alias("change_type"),
        F.when(F.col("prev").isNull(), F.array().cast("array<string>"))
        .otherwise(changed).alias("changed_columns"))
    return out.where(F.col("change_type").isNotNull())


# Status values the fleet uses; anything else is reported as unknown.
KNOWN_STATUSES = ["ACTIVE", "IDLE", "MAINTENANCE", "DECOMMISSIONED"]
MIN_PLAUSIBLE_YEAR = 1980
MAX_PLAUSIBLE_YEAR = 2030


def vehicle_data_quality(curated: DataFrame) -> DataFrame:
    """Well-typed but implausible or missing values, one row per vehicle and issue."""
    c = F.col
    issues = F.array(
        F.when(c("odometer_km") < 0, F.struct(F.lit("negative_odometer").alias("issue"),
                                               c("odometer_km").cast("string").alias("value"))),
        F.when((c("year") < MIN_PLAUSIBLE_YEAR) | (c("year") > MAX_PLAUSIBLE_YEAR),
               F.struct(F.lit("implausible_year").alias("issue"),
                        c("year").cast("string").alias("value"))),
        F.when(c("registration_no").isNull(),
               F.struct(F.lit("missing_registration").alias("issue"),
                        F.lit(None).cast("string").alias("value"))),
        F.when(c("vin").isNull(), F.struct(F.lit("missing_vin").alias("issue"),
                                           F.lit(None).cast("string").alias("value"))),
        F.when(~F.coalesce(c("status").isin(*KNOWN_STATUSES), F.lit(False)),
               F.struct(F.lit("unknown_status").alias("issue"),
                        c("status").alias("value"))),
    )
    return (curated.where(c("vehicle_id").isNotNull())
            .select("vehicle_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
            .select("vehicle_id", "i.issue", "i.value"))

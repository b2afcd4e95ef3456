"""Telemetry: raw documents to wide readings, curated readings and facts.

The same typing serves the batch backfill and the incremental stream, so a
reading is typed identically however it reaches the curated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake import schemas
from fleetlake.functions import json_fields as J
from fleetlake.functions.once import compute_once

# Alert and diagnostic thresholds of the reporting layer.
HIGH_TEMP_C = 105.0
LOW_FUEL_PCT = 15.0
HARSH_BRAKING_EVENTS = 4


def flatten_docs(docs: DataFrame, keep: tuple[str, ...] = (),
                 fields: tuple[str, ...] = ()) -> DataFrame:
    """Parsed documents (file_path, line_no, `_doc` variant) to wide readings.

    Field lookups are computed once per document; the typing rules then
    work on those values.  Columns named in `keep` are carried along; `fields`
    names the reading columns to look up and return, all of them by default.
    """
    base = ["file_path", "line_no", *keep]
    looked_up = compute_once(docs, base, J.field_lookups(F.col("_doc"), fields))
    return looked_up.select("file_path", "line_no", *J.typed_fields(fields), *keep)


def flatten(raw: DataFrame, keep: tuple[str, ...] = (), fields: tuple[str, ...] = ()) -> DataFrame:
    """Raw landed documents (file_path, line_no, data) to wide readings, or to some of their columns."""
    J.accept_repeated_keys(raw)
    parsed = compute_once(raw, ["file_path", "line_no", *keep],
                          [F.try_parse_json("data").alias("_doc")])
    return flatten_docs(parsed, keep, fields)


def curate(wide: DataFrame) -> DataFrame:
    """Wide readings to the seven curated columns, matched by name."""
    return wide.select(*schemas.SOURCE_COLUMNS, *schemas.CURATED_TELEMETRY_COLUMNS)


def backfill(raw: DataFrame) -> DataFrame:
    """Rebuild the whole curated table from every landed raw document."""
    return curate(flatten(raw, fields=tuple(schemas.CURATED_TELEMETRY_COLUMNS)))


def judged(curated: DataFrame) -> DataFrame:
    """Readings with vehicle ids in one spelling and, if they are set aside, the `reason`."""
    vehicle = F.nullif(F.upper(F.trim("vehicle_id")), F.lit(""))
    reason = (F.when(F.col("vehicle_id").isNull(), "no vehicle")
              .when(F.col("event_ts").isNull(), "no time")
              .when(F.col("fuel_pct") > 100, "fuel above 100")
              .when(F.col("engine_temp_c") > 150, "temperature above 150"))
    return curated.withColumn("vehicle_id", vehicle).withColumn("reason", reason)


def clean(readings: DataFrame) -> DataFrame:
    """Each usable reading of :func:`judged` once, however often and in how many files it was sent."""
    return readings.where("reason is null").select(*schemas.CURATED_TELEMETRY_COLUMNS).distinct()


def high_temp(temp) -> F.Column:
    return temp > F.lit(HIGH_TEMP_C)


def low_fuel(fuel) -> F.Column:
    return fuel < F.lit(LOW_FUEL_PCT)


def fct_telemetry(curated: DataFrame) -> DataFrame:
    """Reading-level fact: each curated reading with its date and 0/1 flags."""
    return curated.select(
        "vehicle_id", "event_ts", F.to_date("event_ts").alias("event_date"),
        "speed_kmph", "engine_temp_c", "fuel_pct", "rpm", "harsh_braking",
        F.when(high_temp(F.col("engine_temp_c")), 1).otherwise(0).alias("high_temp_flag"),
        F.when(low_fuel(F.col("fuel_pct")), 1).otherwise(0).alias("low_fuel_flag"))


DAILY_COLUMNS = [
    "vehicle_id", "event_date", "avg_speed_kmph", "max_speed_kmph", "avg_engine_temp_c",
    "max_engine_temp_c", "avg_fuel_pct", "min_fuel_pct", "harsh_braking_events",
    "high_temp_events",
]


def daily_measures() -> list:
    """Aggregates of one vehicle-day; NULL measures are ignored, NULL flags count 0."""
    return [
        F.avg("speed_kmph").alias("avg_speed_kmph"),
        F.max("speed_kmph").alias("max_speed_kmph"),
        F.avg("engine_temp_c").alias("avg_engine_temp_c"),
        F.max("engine_temp_c").alias("max_engine_temp_c"),
        F.avg("fuel_pct").alias("avg_fuel_pct"),
        F.min("fuel_pct").alias("min_fuel_pct"),
        F.count_if(F.col("harsh_braking")).alias("harsh_braking_events"),
        F.count_if(high_temp(F.col("engine_temp_c"))).alias("high_temp_events"),
    ]


def fct_telemetry_daily(curated: DataFrame) -> DataFrame:
    """Per vehicle and calendar day; a NULL vehicle or date forms its own group.

    A partial aggregate runs before the shuffle, so a vehicle that sends a
    large share of all readings still reaches the reducers as one row per
    map task and day.
    """
    return (curated.groupBy("vehicle_id", F.to_date("event_ts").alias("event_date"))
            .agg(*daily_measures()))


# ---- incremental daily rollup ---------------------------------------------------
# The daily fact is kept current by merging mergeable partial aggregates
# (sums, counts, extremes) rather than recomputing it from every reading.

PARTIAL_KEYS = ["vehicle_id", "event_date"]


def daily_partials(curated: DataFrame) -> DataFrame:
    """Mergeable per vehicle-day aggregates of a set of curated readings."""
    return (curated.groupBy("vehicle_id", F.to_date("event_ts").alias("event_date"))
            .agg(F.sum("speed_kmph").alias("speed_sum"), F.count("speed_kmph").alias("speed_n"),
                 F.max("speed_kmph").alias("speed_max"),
                 F.sum("engine_temp_c").alias("temp_sum"), F.count("engine_temp_c").alias("temp_n"),
                 F.max("engine_temp_c").alias("temp_max"),
                 F.sum("fuel_pct").alias("fuel_sum"), F.count("fuel_pct").alias("fuel_n"),
                 F.min("fuel_pct").alias("fuel_min"),
                 F.count_if(F.col("harsh_braking")).alias("harsh_braking_events"),
                 F.count_if(high_temp(F.col("engine_temp_c"))).alias("high_temp_events")))


def merge_partials(current: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two partial rollups; NULL keys group together as in the fact."""
    both = current.unionByName(new)
    return (both.groupBy(*PARTIAL_KEYS)
            .agg(F.sum("speed_sum").alias("speed_sum"), F.sum("speed_n").alias("speed_n"),
                 F.max("speed_max").alias("speed_max"),
                 F.sum("temp_sum").alias("temp_sum"), F.sum("temp_n").alias("temp_n"),
                 F.max("temp_max").alias("temp_max"),
                 F.sum("fuel_sum").alias("fuel_sum"), F.sum("fuel_n").alias("fuel_n"),
                 F.min("fuel_min").alias("fuel_min"),
                 F.sum("harsh_braking_events").alias("harsh_braking_events"),
                 F.sum("high_temp_events").alias("high_temp_events")))


def daily_from_partials(partials: DataFrame) -> DataFrame:
    """The daily fact from a partial rollup."""
    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))
    return partials.select(
        "vehicle_id", "event_date", mean("speed_sum", "speed_n").alias("avg_speed_kmph"),
        F.col("speed_max").alias("max_speed_kmph"),
        mean("temp_sum", "temp_n").alias("avg_engine_temp_c"),
        F.col("temp_max").alias("max_engine_temp_c"),
        mean("fuel_sum", "fuel_n").alias("avg_fuel_pct"), F.col("fuel_min").alias("min_fuel_pct"),
        F.col("harsh_braking_events").cast("bigint").alias("harsh_braking_events"),
        F.col("high_temp_events").cast("bigint").alias("high_temp_events"))


PARTIALS_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("speed_sum", T.DoubleType()), T.StructField("speed_n", T.LongType()),
    T.StructField("speed_max", T.DoubleType()),
    T.StructField("temp_sum", T.DoubleType()), T.StructField("temp_n", T.LongType()),
    T.StructField("temp_max", T.DoubleType()),
    T.StructField("fuel_sum", T.DoubleType()), T.StructField("fuel_n", T.LongType()),
    T.StructField("fuel_min", T.DoubleType()),
    T.StructField("harsh_braking_events", T.LongType()),
    T.StructField("high_temp_events", T.LongType()),
])

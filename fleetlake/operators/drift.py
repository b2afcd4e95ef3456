"""Change of a sensor's level: the time that best parts its readings in two."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Temperatures are summed as whole millionths, so that sums are exact and equal splits tie.
MILLIONTHS = 1_000_000


def level_shifts(readings: DataFrame, min_readings: int = 30, min_shift: float = 5.0) -> DataFrame:
    """Per vehicle, the split of its engine temperatures into two levels that fits best.

    A split at one reading's time parts the readings before it from the others.
    The best one leaves the smallest squared differences from the mean of each
    side; of equal ones the earliest counts.  Each side has `min_readings` or more.
    `shifted` tells whether the means differ by more than `min_shift` degrees.
    Vehicles whose readings are all equal, or too few, have no row.

    Running sums are taken within each hour and linked through one row per hour,
    so a vehicle that sends much of all readings is spread over many tasks.
    """
    value = F.round(F.col("engine_temp_c") * MILLIONTHS).cast("bigint")
    hour = F.date_trunc("hour", F.col("event_ts").cast("timestamp")).cast("timestamp_ntz").alias("hour")
    times = (readings.where("vehicle_id is not null and event_ts is not null and engine_temp_c is not null")
             .groupBy("vehicle_id", hour, "event_ts")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"),
                  F.min("engine_temp_c").alias("low"), F.max("engine_temp_c").alias("high")))
    before_hour = Window.partitionBy("vehicle_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("vehicle_id")
    hours = (times.groupBy("vehicle_id", "hour")
             .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))
             .select("vehicle_id", "hour",
                     F.coalesce(F.sum("n").over(before_hour), F.lit(0)).alias("n_hours"),
                     F.coalesce(F.sum("total").over(before_hour), F.lit(0)).alias("total_hours"),
                     F.sum("n").over(whole).alias("n_all"), F.sum("total").over(whole).alias("total_all"),
                     (F.min("low").over(whole) < F.max("high").over(whole)).alias("varies"))
             .where("varies"))
    before = Window.partitionBy("vehicle_id", "hour").orderBy("event_ts").rowsBetween(Window.unboundedPreceding, -1)
    running = times.select("vehicle_id", "hour", "event_ts",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_here"),
                           F.coalesce(F.sum("total").over(before), F.lit(0)).alias("total_here"))
    splits = running.join(hours, ["vehicle_id", "hour"]).select(
        "vehicle_id", "event_ts", "n_all", "total_all",
        (F.col("n_hours") + F.col("n_here")).alias("n"), (F.col("total_hours") + F.col("total_here")).alias("total"))
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    # Squared differences are least where this is greatest.
    apart = (exact("total") * exact("n_all") - exact("total_all") * exact("n")).cast("double")
    after = F.col("n_all") - F.col("n")
    gain = apart * apart / F.col("n") / after
    possible = splits.where((F.col("n") >= max(min_readings, 1)) & (after >= max(min_readings, 1)))
    earliest = -F.unix_micros(F.col("event_ts").cast("timestamp"))
    best = (possible.groupBy("vehicle_id")
            .agg(F.max_by(F.struct("event_ts", "n", "total", "n_all", "total_all"), F.struct(gain, earliest)).alias("s"))
            .select("vehicle_id", F.col("s.event_ts").alias("split_at"),
                    (F.col("s.total") / F.col("s.n") / MILLIONTHS).alias("mean_before"),
                    ((F.col("s.total_all") - F.col("s.total")) / (F.col("s.n_all") - F.col("s.n")) / MILLIONTHS).alias("mean_after"),
                    F.col("s.n_all").alias("readings")))
    return best.withColumn("shifted", F.abs(F.col("mean_after") - F.col("mean_before")) > min_shift)

"""Trips: runs of readings without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.places import distance_km


def vehicle_trips(wide: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Each vehicle's trips with duration, distance, top speed and harsh brakings.

    A trip starts at a vehicle's first reading and at each one more than
    `gap_minutes` after the one before.  Readings are first reduced to one row
    per vehicle and time; these are compared within an hour, and one summary
    row per vehicle and hour carries the last time, place and trip start over
    to later hours, so a busy vehicle is spread over its hours.
    """
    place = F.when(F.col("gps_lat").isNotNull() & F.col("gps_lon").isNotNull(), F.struct("gps_lat", "gps_lon"))
    points = (wide.where("vehicle_id is not null and event_ts is not null")
              .select("vehicle_id", "event_ts", "speed_kmph", "harsh_braking", place.alias("place"),
                      F.when(place.isNotNull(), F.struct("file_path", "line_no")).alias("source"))
              .groupBy("vehicle_id", "event_ts")
              .agg(F.count(F.lit(1)).alias("readings"), F.max("speed_kmph").alias("speed"),
                   F.count_if("harsh_braking").alias("brakings"), F.min_by("place", "source").alias("place")))
    pause = F.expr(f"interval {int(gap_minutes)} minutes")
    own = Window.partitionBy("vehicle_id", "hour").orderBy("event_ts")
    so_far, until = own.rowsBetween(Window.unboundedPreceding, 0), own.rowsBetween(Window.unboundedPreceding, -1)
    seen = F.when(F.col("place").isNotNull(), F.struct("event_ts", "place"))
    rows = (points.withColumn("hour", F.date_trunc("hour", "event_ts"))
            .withColumn("start", F.when(F.col("event_ts") > F.lag("event_ts").over(own) + pause, F.col("event_ts")))
            .withColumn("seen", seen)
            .withColumn("last_start", F.max("start").over(so_far))
            .withColumn("last_seen", F.last("seen", ignorenulls=True).over(until)))

    hours = rows.groupBy("vehicle_id", "hour").agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.max("start").alias("start"),
        F.max_by("seen", F.when(F.col("seen").isNotNull(), F.col("event_ts"))).alias("seen"))
    across = Window.partitionBy("vehicle_id").orderBy("hour")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    last = F.lag("last").over(across)
    hours = hours.withColumn("opens", F.when(last.isNull() | (F.col("first") > last + pause), F.col("first")))
    hours = hours.select(
        "vehicle_id", "hour",
        F.coalesce("opens", F.max(F.coalesce("start", "opens")).over(before)).alias("hour_start"),
        F.last("seen", ignorenulls=True).over(before).alias("hour_seen"))

    joined = (rows.join(hours, ["vehicle_id", "hour"])
              .withColumn("trip_start", F.coalesce("last_start", "hour_start"))
              .withColumn("from", F.coalesce("last_seen", "hour_seen")))
    step = F.when(F.col("from.event_ts") >= F.col("trip_start"), distance_km(
        F.col("from.place.gps_lat"), F.col("from.place.gps_lon"), F.col("place.gps_lat"), F.col("place.gps_lon")))
    return (joined.groupBy("vehicle_id", "trip_start")
            .agg(F.max("event_ts").alias("trip_end"), F.sum("readings").alias("readings"),
                 F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_km"), F.max("speed").alias("max_speed_kmph"),
                 F.sum("brakings").alias("harsh_braking_events")))

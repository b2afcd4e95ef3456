"""How many vehicles are in the workshop at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.vehicles import ARRIVAL_ORDER, latest_per_key


def downtime_spans(orders: DataFrame, vehicles: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """When each vehicle is out: (vehicle_id, depot, start, end) in minutes since `first_day`.

    Both sides are landed rows with their arrival.  A work order keeps its vehicle
    off the road from midnight of the service date for its downtime, rounded up to
    minutes.  Where orders of a vehicle overlap, the later one adds only what lies
    behind the earlier ones, so spans of one vehicle never overlap.  The depot is
    that of the vehicle's last row that had arrived by the end of the service date,
    NULL if there was none.
    """
    first = F.lit(first_day).cast("date")
    length = F.date_diff(F.date_add(F.lit(last_day).cast("date"), 1), first) * 1440
    longest = (latest_per_key(orders, "work_order_id", ARRIVAL_ORDER, ["vehicle_id", "service_date", "downtime_hours"])
               .where("vehicle_id is not null and service_date is not null and downtime_hours > 0")
               .groupBy("vehicle_id", F.col("service_date").alias("day")).agg(F.max("downtime_hours").alias("hours")))
    held = (vehicles.where("vehicle_id is not null and arrived_ts is not null")
            .groupBy("vehicle_id", F.to_date("arrived_ts").alias("day"))
            .agg(F.struct(F.max_by("depot", F.struct(*ARRIVAL_ORDER)).alias("name")).alias("depot")))
    by_day = Window.partitionBy("vehicle_id").orderBy("day")
    midnight = F.date_diff("day", first) * 1440
    # Compared as doubles first, so that absurd downtimes end with the last day.
    end = F.least(midnight + F.ceil(F.least(F.col("hours") * 60, (length - midnight).cast("double"))), length)
    spans = (longest.unionByName(held, allowMissingColumns=True)
             .withColumn("depot", F.last("depot", ignorenulls=True).over(by_day))
             .where("hours is not null")
             .select("vehicle_id", "day", F.col("depot.name").alias("depot"), midnight.alias("start"), end.alias("end")))
    reached = F.max("end").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("start", F.greatest("start", reached, F.lit(0))).where("start < end")
            .select("vehicle_id", "depot", F.col("start").cast("int"), F.col("end").cast("int")))


def workshop_load(orders: DataFrame, vehicles: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per depot and month: the most vehicles out at once, since when, for how long, and all vehicle hours lost.

    `since` is the first time in the month at which that many were out, and
    `hours_at_most` sums all its times of that height.  Months without a vehicle
    out have no row.  Vehicles that leave and return in the same minute are summed
    first, so the running count sees one row per depot and minute at most, however
    many orders there are.
    """
    changes = (downtime_spans(orders, vehicles, first_day, last_day)
               .select("depot", F.explode(F.array(F.struct(F.col("start").alias("minute"), F.lit(1).alias("change")),
                                                  F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("depot", "c.minute").agg(F.sum("c.change").alias("change")).where("change <> 0"))
    of_depot = Window.partitionBy("depot").orderBy("minute")

    def time(minute):
        return F.timestamp_add("MINUTE", minute, F.lit(first_day).cast("timestamp_ntz"))

    levels = (changes.select("depot", F.sum("change").over(of_depot).alias("out"), time(F.col("minute")).alias("since"),
                             time(F.lead("minute").over(of_depot)).alias("until"))
              .where("out > 0"))
    months = F.sequence(F.trunc("since", "month"), F.trunc(F.col("until") - F.expr("interval 1 minute"), "month"),
                        F.expr("interval 1 month"))
    next_month = F.add_months("month", 1).cast("timestamp_ntz")
    steps = levels.withColumn("month", F.explode(months)).select(
        "depot", "month", "out", F.greatest("since", F.col("month").cast("timestamp_ntz")).alias("since"),
        F.least("until", next_month).alias("until"))
    hours = F.timestamp_diff("MINUTE", F.col("since"), F.col("until")) / 60
    per_level = steps.groupBy("depot", "month", "out").agg(F.min("since").alias("since"), F.sum(hours).alias("hours"))
    return (per_level.groupBy("depot", "month")
            .agg(F.max(F.struct("out", "since", "hours")).alias("top"), F.sum(F.col("out") * F.col("hours")).alias("vehicle_hours"))
            .select("depot", "month", F.col("top.out").alias("most_out"), "top.since",
                    F.col("top.hours").alias("hours_at_most"), "vehicle_hours"))

"""Maintenance: the work-order fact and workload and cost reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlake import schemas
from fleetlake.functions.calendar import month_start
from fleetlake.operators.vehicles import ARRIVAL_ORDER, latest_per_key

FCT_MAINTENANCE_COLUMNS = ["work_order_id", "vehicle_id", "service_date", "work_type",
                           "technician", "labour_hours", "downtime_hours", "parts_cost_inr",
                           "notes"]


def curate(landing: DataFrame) -> DataFrame:
    """Curated work orders: every landed row without its load time."""
    return landing.select(*schemas.SOURCE_COLUMNS, *schemas.MAINTENANCE_COLUMNS)


def fct_maintenance(curated: DataFrame) -> DataFrame:
    """Work-order fact with downtime before parts cost; repeats are kept."""
    return curated.select(*FCT_MAINTENANCE_COLUMNS)


def _known(fact: DataFrame, vehicles: DataFrame) -> DataFrame:
    dim = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "depot")
    return fact.join(dim, "vehicle_id", "inner")


def by_depot_month(fact: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Work orders, labour, parts cost and downtime per depot and month.

    Work orders are summed per vehicle and month before meeting the vehicle
    table, so the join sees one row per vehicle-month, not per work order.
    """
    per_vehicle = (fact.groupBy("vehicle_id", month_start(F.col("service_date")).alias("month"))
                   .agg(F.count(F.lit(1)).alias("work_orders"),
                        F.sum("labour_hours").alias("labour_hours"),
                        F.sum("parts_cost_inr").alias("parts_cost_inr"),
                        F.sum("downtime_hours").alias("downtime_hours")))
    return (_known(per_vehicle, vehicles).groupBy("depot", "month")
            .agg(F.sum("work_orders").alias("work_orders"),
                 F.sum("labour_hours").alias("labour_hours"),
                 F.sum("parts_cost_inr").cast("decimal(38,0)").alias("parts_cost_inr"),
                 F.sum("downtime_hours").alias("downtime_hours")))


def depot_chargeback(orders: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Work, cost and downtime per month and depot that held the vehicle on the service date.

    Both sides are landed rows with their arrival.  Of a work order that came
    several times only the last version counts.  The depot is that of the last
    vehicle row from a file that had arrived by the end of the service date, so
    later vehicle files change no earlier charge.  Orders are summed and vehicle
    rows reduced per vehicle and day before they are compared over time.
    """
    values = ["vehicle_id", "service_date", "labour_hours", "parts_cost_inr", "downtime_hours"]
    sums = [F.sum(c).alias(c) for c in values[2:]]
    charged = (latest_per_key(orders, "work_order_id", ARRIVAL_ORDER, values)
               .groupBy("vehicle_id", F.col("service_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("work_orders"), *sums))
    held = (vehicles.where("vehicle_id is not null and arrived_ts is not null")
            .groupBy("vehicle_id", F.to_date("arrived_ts").alias("day"))
            .agg(F.struct(F.max_by("depot", F.struct(*ARRIVAL_ORDER)).alias("name")).alias("depot")))
    so_far = Window.partitionBy("vehicle_id").orderBy("day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    dated = charged.unionByName(held, allowMissingColumns=True).withColumn(
        "depot", F.last("depot", ignorenulls=True).over(so_far))
    return (dated.where("work_orders is not null")
            .groupBy(F.col("depot.name").alias("depot"), month_start(F.col("day")).alias("month"))
            .agg(F.sum("work_orders").alias("work_orders"), F.sum("labour_hours").alias("labour_hours"),
                 F.sum("parts_cost_inr").cast("decimal(38,0)").alias("parts_cost_inr"),
                 F.sum("downtime_hours").alias("downtime_hours")))


def fleet_availability(orders: DataFrame, vehicles: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Share of each depot's fleet that was fit for the road, per day.

    Both sides are landed rows with their arrival.  A work order keeps its vehicle
    off the road from midnight of the service date for its downtime, into later
    days if need be.  As every order starts at midnight, the hours that a vehicle
    is out on a day are those of its longest order there.  A vehicle belongs to
    the depot of its last row that had arrived by the end of the day.  The fleet
    is counted from the days on which vehicles join and leave a depot, not from a
    row per vehicle and day.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    arrival = F.struct(*ARRIVAL_ORDER)
    held = (vehicles.where("vehicle_id is not null and arrived_ts is not null")
            .groupBy("vehicle_id", F.to_date("arrived_ts").alias("day"))
            .agg(F.struct(F.max_by("depot", arrival).alias("name")).alias("depot")))

    by_day = Window.partitionBy("vehicle_id").orderBy("day")
    moves = held.withColumn("left", F.lag("depot").over(by_day)).select("day", F.explode(F.array(
        F.struct(F.col("depot.name").alias("depot"), F.lit(1).alias("change")),
        F.struct(F.col("left.name").alias("depot"), F.when(F.col("left").isNotNull(), -1).alias("change")))).alias("m"))
    changes = moves.where("m.change is not null").groupBy("m.depot", "day").agg(F.sum("m.change").alias("change"))
    of_depot = Window.partitionBy("depot").orderBy("day")
    fleet = (changes.withColumns({
                 "vehicles": F.sum("change").over(of_depot), "from": F.greatest("day", first),
                 "to": F.least(F.coalesce(F.date_sub(F.lead("day").over(of_depot), 1), last), last)})
             .where("vehicles > 0 and from <= to")
             .select(F.explode(F.sequence("from", "to")).alias("day"), "depot", "vehicles"))

    longest = (latest_per_key(orders, "work_order_id", ARRIVAL_ORDER, ["vehicle_id", "service_date", "downtime_hours"])
               .where("vehicle_id is not null and service_date is not null and downtime_hours > 0")
               .groupBy("vehicle_id", "service_date").agg(F.max("downtime_hours").alias("hours")))
    until_first = F.greatest(F.date_diff(first, "service_date"), F.lit(0))
    until_last = F.least(F.ceil(F.col("hours") / 24) - 1, F.date_diff(last, "service_date")).cast("int")
    out = (longest.withColumns({"skip": until_first, "span": until_last}).where("skip <= span")
           .withColumn("n", F.explode(F.sequence("skip", "span")))
           .groupBy("vehicle_id", F.date_add("service_date", F.col("n")).alias("day"))
           .agg(F.max(F.least(F.lit(24.0), F.col("hours") - 24 * F.col("n"))).alias("hours_out")))
    so_far = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (out.unionByName(held, allowMissingColumns=True)
              .withColumn("depot", F.last("depot", ignorenulls=True).over(so_far))
              .where("hours_out is not null and depot is not null")
              .groupBy("day", F.col("depot.name").alias("depot")).agg(F.sum("hours_out").alias("hours_out")))
    return (fleet.unionByName(placed, allowMissingColumns=True).groupBy("day", "depot")
            .agg(F.sum("vehicles").alias("vehicles"), F.coalesce(F.sum("hours_out"), F.lit(0.0)).alias("hours_out"))
            .withColumn("availability", 1 - F.col("hours_out") / (24 * F.col("vehicles"))))


def by_work_type(fact: DataFrame) -> DataFrame:
    """Orders, mean labour and downtime hours, and total parts cost per kind of work."""
    return (fact.groupBy("work_type")
            .agg(F.count(F.lit(1)).alias("work_orders"),
                 F.avg("labour_hours").alias("avg_labour_hours"),
                 F.avg("downtime_hours").alias("avg_downtime_hours"),
                 F.sum("parts_cost_inr").cast("decimal(38,0)").alias("total_parts_cost")))


def technician_workload(fact: DataFrame) -> DataFrame:
    """Work orders, labour hours and distinct vehicles per technician and month.

    Distinct vehicles are counted after a first aggregate per technician,
    month and vehicle, which also absorbs a technician with a huge share.
    """
    month = month_start(F.col("service_date")).alias("month")
    per_vehicle = (fact.groupBy("technician", month, "vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("labour_hours").alias("h")))
    return (per_vehicle.groupBy("technician", "month")
            .agg(F.sum("n").alias("work_orders"), F.sum("h").alias("labour_hours"),
                 F.count("vehicle_id").alias("vehicles")))


def downtime_ranking(fact: DataFrame, n: int = 10) -> DataFrame:
    """The `n` vehicles with the most downtime hours, ranked 1 to n."""
    totals = (fact.where(F.col("vehicle_id").isNotNull())
              .groupBy("vehicle_id")
              .agg(F.sum("downtime_hours").alias("total_downtime_hours"),
                   F.count(F.lit(1)).alias("work_orders"))
              .where(F.col("total_downtime_hours").isNotNull()))
    top = totals.orderBy(F.col("total_downtime_hours").desc(), "vehicle_id").limit(n)
    w = Window.orderBy(F.col("total_downtime_hours").desc(), "vehicle_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "vehicle_id",
                      "total_downtime_hours", "work_orders")


def duplicate_work_orders(landing: DataFrame) -> DataFrame:
    """Work order ids landed more than once: copies, distinct versions and files."""
    versions = F.struct(*schemas.MAINTENANCE_COLUMNS)
    per_version = (landing.where(F.col("work_order_id").isNotNull())
                   .groupBy("work_order_id", versions.alias("v"), "file_path")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_version.groupBy("work_order_id")
            .agg(F.sum("n").alias("copies"), F.count_distinct("v").alias("versions"),
                 F.count_distinct("file_path").alias("files"))
            .where(F.col("copies") > 1))


def service_intervals(fact: DataFrame) -> DataFrame:
    """Distinct service days and the mean gap between them, per vehicle."""
    days = (fact.where(F.col("vehicle_id").isNotNull() & F.col("service_date").isNotNull())
            .select("vehicle_id", "service_date").distinct())
    return (days.groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("services"),
                 F.min("service_date").alias("first_service"),
                 F.max("service_date").alias("last_service"))
            .where(F.col("services") >= 2)
            .withColumn("mean_interval_days",
                        F.date_diff("last_service", "first_service").cast("double")
                        / (F.col("services") - 1)))


def orphan_work_orders(fact: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Work orders whose vehicle id matches no curated vehicle, per id."""
    per_id = (fact.groupBy("vehicle_id")
              .agg(F.count(F.lit(1)).alias("work_orders"),
                   F.min("service_date").alias("first_service_date"),
                   F.max("service_date").alias("last_service_date")))
    known = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id")
    return per_id.join(known, "vehicle_id", "left_anti")

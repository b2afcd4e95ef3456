"""Alerts: classify vehicle-days and keep each vehicle's latest alert.

A vehicle-day alerts when its maximum engine temperature is above 105, its
minimum fuel below 15, or it had four or more harsh brakings; the label is
the first condition that holds in that order.  The active alert is the most
recent alerting day of a known vehicle, a NULL date counting as the latest.
An old alert stays active after later healthy days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlake.operators import telemetry as tel

HIGH_TEMP, LOW_FUEL, HARSH_BRAKING = "High Temp", "Low Fuel", "Harsh Braking"


def alert_type(max_temp="max_engine_temp_c", min_fuel="min_fuel_pct",
               braking="harsh_braking_events") -> F.Column:
    """Label of an alerting day, NULL for a healthy one."""
    return (F.when(tel.high_temp(F.col(max_temp)), F.lit(HIGH_TEMP))
            .when(tel.low_fuel(F.col(min_fuel)), F.lit(LOW_FUEL))
            .when(F.col(braking) >= tel.HARSH_BRAKING_EVENTS, F.lit(HARSH_BRAKING)))


def daily_with_vehicle(daily: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Daily facts of known vehicles with their current depot, make and model.

    The vehicle side has one row per vehicle; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    dim = vehicles.where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", "depot", "make", "model")
    return daily.join(dim, "vehicle_id", "inner").select(
        "vehicle_id", "event_date", "depot", "make", "model",
        *[c for c in tel.DAILY_COLUMNS if c not in ("vehicle_id", "event_date")])


def alert_history(daily_vehicle: DataFrame) -> DataFrame:
    """Every alerting vehicle-day with its label and the measures behind it."""
    return (daily_vehicle.select(
        "vehicle_id", "event_date", "depot", "make", "model",
        alert_type().alias("alert_type"), "max_engine_temp_c", "min_fuel_pct",
        "harsh_braking_events")
        .where(F.col("alert_type").isNotNull()))


def latest_alert(history: DataFrame) -> DataFrame:
    """Each vehicle's most recent alerting day (NULL date first).

    Spark plans this as a per-group limit on both sides of the shuffle, so at
    most one row per vehicle and map task is exchanged.
    """
    w = Window.partitionBy("vehicle_id").orderBy(F.col("event_date").desc_nulls_first())
    return (history.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def active_alerts(history: DataFrame) -> DataFrame:
    """The flagship alert view: vehicle, depot, make, model, alert type, date."""
    return latest_alert(history).select("vehicle_id", "depot", "make", "model",
                                        "alert_type", "event_date")


def alerts_by_depot(active: DataFrame) -> DataFrame:
    """Active alerts per depot and alert type."""
    return active.groupBy("depot", "alert_type").agg(F.count(F.lit(1)).alias("alerts"))


def next_service(events: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Forward as-of join: for each (vehicle_id, day) event, the vehicle's first
    work order on or after that day (least service date, then least id).

    `events` has vehicle_id and day plus any other columns; the result adds
    work_order_id, service_date and days_to_service (NULL when none follows).
    Work orders are first reduced to one row per vehicle and service day,
    then events and service days are merged in one date-ordered window per
    vehicle, so no pairs of events and work orders are ever formed and a
    window partition holds at most the vehicle's event and service days.
    """
    extra = [c for c in events.columns if c not in ("vehicle_id", "day")]
    ev = events.select("vehicle_id", "day", F.lit(0).alias("_kind"),
                       F.struct(*extra).alias("_payload") if extra else
                       F.lit(None).cast("struct<x:int>").alias("_payload"),
                       F.lit(None).cast("string").alias("_wo"))
    services = (maintenance.where(F.col("vehicle_id").isNotNull()
                                  & F.col("service_date").isNotNull())
                .groupBy("vehicle_id", F.col("service_date").alias("day"))
                .agg(F.min("work_order_id").alias("_wo")))
    sv = services.select("vehicle_id", "day", F.lit(1).alias("_kind"),
                         F.lit(None).cast(ev.schema["_payload"].dataType).alias("_payload"),
                         "_wo")
    # Events sort before service days of the same date, so a frame from the
    # event onwards sees same-day and later services in date order.
    w = (Window.partitionBy("vehicle_id").orderBy("day", "_kind")
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nxt = F.first(F.when(F.col("_kind") == 1, F.struct("day", "_wo")), ignorenulls=True).over(w)
    merged = ev.unionByName(sv).withColumn("_next", nxt).where(F.col("_kind") == 0)
    return merged.select(
        "vehicle_id", "day", *[F.col("_payload")[c].alias(c) for c in extra],
        F.col("_next._wo").alias("work_order_id"), F.col("_next.day").alias("service_date"),
        F.date_diff(F.col("_next.day"), F.col("day")).cast("int").alias("days_to_service"))


def alert_to_service(history: DataFrame, maintenance: DataFrame) -> DataFrame:
    """For each dated alert, the first work order of the vehicle on or after it."""
    alerts = (history.where(F.col("event_date").isNotNull())
              .select("vehicle_id", F.col("event_date").alias("day"), "alert_type"))
    return next_service(alerts, maintenance).select(
        "vehicle_id", F.col("day").alias("event_date"), "alert_type", "work_order_id",
        "service_date", "days_to_service")


def depot_service_backlog(history: DataFrame, maintenance: DataFrame,
                          within_days: int = 7) -> DataFrame:
    """Per depot and alert week: dated alerts, those serviced within `within_days`
    days, and the backlog left without a work order in that time."""
    from fleetlake.functions.calendar import week_start
    served = alert_to_service(history.where(F.col("event_date").isNotNull()), maintenance)
    depots = history.select("vehicle_id", "event_date", "depot")
    rows = served.join(depots, ["vehicle_id", "event_date"], "inner")
    on_time = F.coalesce(F.col("days_to_service") <= within_days, F.lit(False))
    return (rows.groupBy("depot", week_start(F.col("event_date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(on_time).alias("serviced"),
                 F.count_if(~on_time).alias("backlog")))


def depot_weekly_kpis(daily_vehicle: DataFrame, maintenance: DataFrame,
                      vehicles: DataFrame) -> DataFrame:
    """Per depot and week with readings: vehicles reporting, alert days, alert
    days per vehicle, mean days from a dated alert to its first work order
    (alerts without one are left out), and the downtime of the depot's work
    orders serviced that week, in total and per reporting vehicle."""
    from fleetlake.functions.calendar import week_start
    dated = daily_vehicle.where(F.col("event_date").isNotNull()).withColumn(
        "week_start", week_start(F.col("event_date")))
    base = (dated.groupBy("depot", "week_start")
            .agg(F.count_distinct("vehicle_id").alias("vehicles"),
                 F.count_if(alert_type().isNotNull()).alias("alert_days")))
    history = alert_history(daily_vehicle).where(F.col("event_date").isNotNull())
    lead = (alert_to_service(history, maintenance)
            .join(history.select("vehicle_id", "event_date", "depot"),
                  ["vehicle_id", "event_date"], "inner")
            .groupBy("depot", week_start(F.col("event_date")).alias("week_start"))
            .agg(F.avg("days_to_service").alias("mean_days_to_service")))
    dim = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "depot")
    downtime = (maintenance.where(F.col("service_date").isNotNull())
                .groupBy("vehicle_id", week_start(F.col("service_date")).alias("week_start"))
                .agg(F.sum("downtime_hours").alias("h"))
                .join(dim, "vehicle_id", "inner")
                .groupBy("depot", "week_start").agg(F.sum("h").alias("downtime_hours")))
    b, le, d = base.alias("b"), lead.alias("l"), downtime.alias("d")

    def same(other):
        return (F.col("b.depot").eqNullSafe(F.col(f"{other}.depot"))
                & (F.col("b.week_start") == F.col(f"{other}.week_start")))

    out = (b.join(le, same("l"), "left").join(d, same("d"), "left")
           .select("b.depot", "b.week_start", "b.vehicles", "b.alert_days",
                   "l.mean_days_to_service", "d.downtime_hours"))
    return out.select(
        "depot", "week_start", "vehicles", "alert_days",
        (F.col("alert_days") / F.col("vehicles")).alias("alert_days_per_vehicle"),
        "mean_days_to_service", "downtime_hours",
        (F.col("downtime_hours") / F.col("vehicles")).alias("downtime_per_vehicle"))

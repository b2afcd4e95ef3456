"""Diagnostics and fleet reports over the telemetry facts.

Every report that meets the vehicle table first aggregates the readings to
one row per vehicle and group, so skew in the readings (one vehicle may send
a large share of them) is absorbed by partial aggregation before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlake.functions.calendar import month_start
from fleetlake.operators import alerts as al
from fleetlake.operators import telemetry as tel

_MICROS_PER_HOUR = 3600.0 * 1_000_000


def hours_between(start, end) -> F.Column:
    """Wall-clock hours from `start` to `end`, with fractions."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / _MICROS_PER_HOUR


def round_half_away(x, places: int) -> F.Column:
    """Round half away from zero at the decimal value the mean stands for.

    The mean of decimal readings is computed in binary floating point, so an
    exact midpoint such as 85.025 may arrive as 85.02499999; rounding its
    six-place decimal form restores the midpoint before rounding.
    """
    exact = F.round(x.try_cast("decimal(38,6)"), places).cast("double")
    return F.coalesce(exact, F.round(x, places))


# ---- checks over the daily fact -------------------------------------------------

def hot_days(daily: DataFrame, threshold: float = 90.0, n: int = 10) -> DataFrame:
    """Up to `n` vehicle-days whose maximum engine temperature exceeded `threshold`."""
    return (daily.where(F.col("max_engine_temp_c") > threshold)
            .orderBy("vehicle_id", "event_date").limit(n))


def preview(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """`n` rows of a table, the first in key order so a preview is repeatable."""
    return df.orderBy(*order).limit(n)


def risky_days(daily: DataFrame) -> DataFrame:
    """Days with four or more harsh brakings, temperature above 105 or minimum
    fuel above 100 (the diagnostic test as written), newest first."""
    cond = ((F.col("harsh_braking_events") >= tel.HARSH_BRAKING_EVENTS)
            | tel.high_temp(F.col("max_engine_temp_c"))
            | (F.col("min_fuel_pct") > 100))
    return (daily.where(cond)
            .select("vehicle_id", "event_date", "harsh_braking_events", "max_engine_temp_c",
                    "min_fuel_pct")
            .orderBy(F.col("event_date").desc_nulls_first()))


def fleet_extremes(daily: DataFrame) -> DataFrame:
    """Hottest daily maximum, lowest daily minimum fuel, most brakings in a day."""
    return daily.agg(F.max("max_engine_temp_c").alias("hottest_temp"),
                     F.min("min_fuel_pct").alias("lowest_fuel"),
                     F.max("harsh_braking_events").alias("most_braking_events"))


# ---- checks over curated readings -----------------------------------------------

def sensor_outliers(curated: DataFrame) -> DataFrame:
    """Readings with fuel above 100 or engine temperature above 150, highest fuel first."""
    return (curated.where((F.col("fuel_pct") > 100) | (F.col("engine_temp_c") > 150))
            .orderBy(F.col("fuel_pct").desc_nulls_first()))


def telemetry_freshness(curated: DataFrame) -> DataFrame:
    """The newest reading time in the curated table."""
    return curated.agg(F.max("event_ts").alias("latest_event_ts"))


def duplicate_readings(curated: DataFrame) -> DataFrame:
    """Curated readings that occur more than once, with their number of copies."""
    return (curated.groupBy("vehicle_id", "event_ts", "speed_kmph", "engine_temp_c", "rpm",
                            "fuel_pct", "harsh_braking")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def orphan_readings(curated: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Readings whose vehicle id matches no curated vehicle, per id."""
    per_id = (curated.groupBy("vehicle_id")
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.min("event_ts").alias("first_event_ts"),
                   F.max("event_ts").alias("last_event_ts")))
    known = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id")
    return per_id.join(known, "vehicle_id", "left_anti")


def vehicle_temp_speed(wide: DataFrame) -> DataFrame:
    """Mean engine temperature (2 places) and top speed per vehicle, hottest first."""
    return (wide.groupBy("vehicle_id")
            .agg(F.avg("engine_temp_c").alias("_mean"), F.max("speed_kmph").alias("max_speed"))
            .select("vehicle_id", round_half_away(F.col("_mean"), 2).alias("avg_temp"),
                    "max_speed")
            .orderBy(F.col("avg_temp").desc()))


def late_readings(wide: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Readings whose file arrived more than `max_lag_hours` after they were taken."""
    lag = hours_between(F.col("event_ts"), F.col("arrived_ts"))
    return (wide.where(F.col("event_ts").isNotNull())
            .select("file_path", "line_no", "vehicle_id", "event_ts", "arrived_ts",
                    lag.alias("lag_hours"))
            .where(F.col("lag_hours") > max_lag_hours))


def time_key_audit(parsed: DataFrame) -> DataFrame:
    """Which time key documents carry, and how many of them yield a time.

    `parsed` has the document variant `_doc` and the typed `event_ts`.
    """
    from fleetlake.functions import json_fields as J
    doc = F.col("_doc")
    is_object = F.startswith(F.schema_of_variant(doc), F.lit("OBJECT"))
    has_ev, has_ts = J.has_key(doc, "event_ts"), J.has_key(doc, "timestamp")
    key = (F.when(~is_object, F.lit("not_object"))
           .when(has_ev & has_ts, F.lit("both"))
           .when(has_ev, F.lit("event_ts"))
           .when(has_ts, F.lit("timestamp"))
           .otherwise(F.lit("neither")))
    return (parsed.groupBy(key.alias("time_key"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count("event_ts").alias("with_time")))


def fault_code_counts(wide: DataFrame) -> DataFrame:
    """Occurrences, reporting vehicles and first and last time of each fault code."""
    codes = (wide.select("vehicle_id", "event_ts", F.explode("dtc_codes").alias("code"))
             .where(F.col("code").isNotNull()))
    per_vehicle = (codes.groupBy("code", "vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("lo"),
                        F.max("event_ts").alias("hi")))
    return (per_vehicle.groupBy("code")
            .agg(F.sum("n").alias("occurrences"), F.count("vehicle_id").alias("vehicles"),
                 F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen")))


def last_known_position(wide: DataFrame) -> DataFrame:
    """Each vehicle's latest GPS fix (ties: later file, greater path, greater line)."""
    fixes = wide.where(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull()
                       & F.col("gps_lat").isNotNull() & F.col("gps_lon").isNotNull())
    order = F.struct("event_ts", "arrived_ts", "file_path", "line_no")
    return (fixes.groupBy("vehicle_id")
            .agg(F.max_by(F.struct("event_ts", "gps_lat", "gps_lon"), order).alias("p"))
            .select("vehicle_id", "p.event_ts", "p.gps_lat", "p.gps_lon"))


def reporting_gaps(curated: DataFrame, min_gap_hours: float = 24.0) -> DataFrame:
    """Periods longer than `min_gap_hours` in which a vehicle sent no reading.

    Two readings more than a day apart lie on different dates with no
    reading between them, so they are the last reading of one reporting day
    and the first of the next.  Readings are therefore reduced to one row per
    vehicle and day (first and last time) before the per-vehicle window; a
    window partition holds one row per reporting day, however many readings
    a vehicle sends.  This holds for `min_gap_hours` of 24 or more.
    """
    if min_gap_hours < 24:
        raise ValueError("min_gap_hours must be at least 24")
    days = (curated.where(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
            .groupBy("vehicle_id", F.to_date("event_ts").alias("d"))
            .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")))
    w = Window.partitionBy("vehicle_id").orderBy("d")
    pairs = days.select("vehicle_id", F.lag("last_ts").over(w).alias("gap_start"),
                        F.col("first_ts").alias("gap_end"))
    gaps = pairs.select("vehicle_id", "gap_start", "gap_end",
                        hours_between(F.col("gap_start"), F.col("gap_end")).alias("gap_hours"))
    return gaps.where(F.col("gap_hours") > min_gap_hours)


# ---- fleet-wide summaries -------------------------------------------------------

def daily_fleet_summary(fact: DataFrame) -> DataFrame:
    """Per day: vehicles reporting, readings, harsh brakings, hot and low-fuel readings."""
    per_vehicle = (fact.groupBy("event_date", "vehicle_id")
                   .agg(F.count(F.lit(1)).alias("r"),
                        F.count_if(F.col("harsh_braking")).alias("hb"),
                        F.sum("high_temp_flag").alias("ht"),
                        F.sum("low_fuel_flag").alias("lf")))
    return (per_vehicle.groupBy("event_date")
            .agg(F.count("vehicle_id").alias("vehicles_reporting"),
                 F.sum("r").alias("readings"),
                 F.sum("hb").alias("harsh_braking_events"),
                 F.sum("ht").cast("bigint").alias("high_temp_readings"),
                 F.sum("lf").cast("bigint").alias("low_fuel_readings")))


def reporting_vehicles_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per day with a mergeable HyperLogLog++ sketch."""
    return (fact.groupBy("event_date")
            .agg(F.approx_count_distinct("vehicle_id", rsd).alias("vehicles_estimate")))


def depot_daily_summary(daily_vehicle: DataFrame) -> DataFrame:
    """Per depot and day: vehicles, brakings, hot readings and vehicles on an alerting day."""
    return (daily_vehicle.groupBy("depot", "event_date")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.sum("harsh_braking_events").alias("harsh_braking_events"),
                 F.sum("high_temp_events").alias("high_temp_events"),
                 F.count_if(al.alert_type().isNotNull()).alias("alerting_vehicles")))


def harsh_braking_rates(fact: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Harsh brakings per thousand readings, per depot and month."""
    per_vehicle = (fact.groupBy("vehicle_id", month_start(F.col("event_date")).alias("month"))
                   .agg(F.count(F.lit(1)).alias("r"),
                        F.count_if(F.col("harsh_braking")).alias("hb")))
    dim = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "depot")
    return (per_vehicle.join(dim, "vehicle_id", "inner")
            .groupBy("depot", "month")
            .agg(F.sum("r").alias("readings"), F.sum("hb").alias("harsh_braking_events"))
            .withColumn("per_1000",
                        F.col("harsh_braking_events") * 1000.0 / F.col("readings")))


def engine_temp_quantiles_approx(fact: DataFrame, vehicles: DataFrame,
                                 k: int = 1000) -> DataFrame:
    """Approximate median, 95th and 99th percentile engine temperature per make.

    Readings are first summarised per vehicle into mergeable KLL quantile
    sketches (combined map-side, so a vehicle with a large share of the
    readings costs no more than any other); only one sketch per vehicle meets
    the vehicle table, and the sketches of a make are merged.  With k = 1000
    the rank error stays well inside 1% of the readings; the count is exact.
    """
    per_vehicle = (fact.where(F.col("engine_temp_c").isNotNull())
                   .groupBy("vehicle_id")
                   .agg(F.kll_sketch_agg_double("engine_temp_c", F.lit(k)).alias("sketch")))
    dim = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "make")
    per_make = (per_vehicle.join(dim, "vehicle_id", "inner").groupBy("make")
                .agg(F.kll_merge_agg_double("sketch").alias("sketch")))
    sketch = F.col("sketch")
    return per_make.select(
        "make", F.kll_sketch_get_n_double(sketch).cast("bigint").alias("readings"),
        *[F.kll_sketch_get_quantile_double(sketch, F.lit(q)).alias(name)
          for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99"))])


def vehicle_health_scorecard(vehicles: DataFrame, daily: DataFrame,
                             maintenance: DataFrame) -> DataFrame:
    """One line per curated vehicle: reporting days, alert days, work orders and costs."""
    days = (daily.groupBy("vehicle_id")
            .agg(F.count("event_date").alias("reporting_days"),
                 F.count_if(al.alert_type().isNotNull()).alias("alert_days")))
    work = (maintenance.groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("work_orders"),
                 F.sum("downtime_hours").alias("total_downtime_hours"),
                 F.sum("parts_cost_inr").alias("total_parts_cost")))
    base = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "depot", "status")
    out = base.join(days, "vehicle_id", "left").join(work, "vehicle_id", "left")
    return out.select(
        "vehicle_id", "depot", "status",
        F.coalesce("reporting_days", F.lit(0)).cast("bigint").alias("reporting_days"),
        F.coalesce("alert_days", F.lit(0)).cast("bigint").alias("alert_days"),
        F.coalesce("work_orders", F.lit(0)).cast("bigint").alias("work_orders"),
        F.coalesce("total_downtime_hours", F.lit(0.0)).alias("total_downtime_hours"),
        F.coalesce("total_parts_cost", F.lit(0)).cast("decimal(38,0)").alias("total_parts_cost"))


def fault_code_follow_up(wide: DataFrame, maintenance: DataFrame,
                         within_days: int = 14) -> DataFrame:
    """Per fault code: vehicle-days reporting it, how many were followed by a
    work order within `within_days` days, the rate, and the mean lead time."""
    reports = (wide.where(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
               .select("vehicle_id", F.to_date("event_ts").alias("day"),
                       F.explode("dtc_codes").alias("code"))
               .where(F.col("code").isNotNull()).distinct())
    days = reports.select("vehicle_id", "day").distinct()
    served = al.next_service(days, maintenance).select("vehicle_id", "day", "days_to_service")
    rows = reports.join(served, ["vehicle_id", "day"], "inner")
    followed = F.coalesce(F.col("days_to_service") <= within_days, F.lit(False))
    return (rows.groupBy("code")
            .agg(F.count(F.lit(1)).alias("vehicle_days"),
                 F.count_if(followed).alias("followed_up"),
                 F.avg(F.when(followed, F.col("days_to_service"))).alias("avg_days_to_service"))
            .withColumn("follow_up_rate", F.col("followed_up") / F.col("vehicle_days"))
            .select("code", "vehicle_days", "followed_up", "follow_up_rate",
                    "avg_days_to_service"))


def fault_code_work_types(wide: DataFrame, maintenance: DataFrame,
                          within_days: int = 14) -> DataFrame:
    """Per fault code and work type: how many reporting vehicle-days had that
    type as their first work order within `within_days` days, and the share
    of the code's followed-up vehicle-days it makes up."""
    reports = (wide.where(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
               .select("vehicle_id", F.to_date("event_ts").alias("day"),
                       F.explode("dtc_codes").alias("code"))
               .where(F.col("code").isNotNull()).distinct())
    days = reports.select("vehicle_id", "day").distinct()
    served = (al.next_service(days, maintenance)
              .where(F.col("days_to_service") <= within_days)
              .select("vehicle_id", "day", "work_order_id", "service_date"))
    # The work type of the chosen order (least id on its first service day).
    types = (maintenance.where(F.col("vehicle_id").isNotNull()
                               & F.col("service_date").isNotNull())
             .select("vehicle_id", "work_order_id", "service_date", "work_type")
             .groupBy("vehicle_id", "service_date", "work_order_id")
             .agg(F.min("work_type").alias("work_type")))
    hits = reports.join(served, ["vehicle_id", "day"], "inner")
    t = types.alias("t")
    followed = hits.alias("h").join(
        t, (F.col("h.vehicle_id") == F.col("t.vehicle_id"))
        & (F.col("h.service_date") == F.col("t.service_date"))
        & F.col("h.work_order_id").eqNullSafe(F.col("t.work_order_id")), "left").select(
        "h.code", "t.work_type")
    per_type = followed.groupBy("code", "work_type").agg(F.count(F.lit(1)).alias("vehicle_days"))
    totals = per_type.groupBy("code").agg(F.sum("vehicle_days").alias("_total"))
    return (per_type.join(totals, "code", "inner")
            .select("code", "work_type", "vehicle_days",
                    (F.col("vehicle_days") / F.col("_total")).alias("share")))


MOVING_KMPH = 5.0


def vehicle_utilisation(curated: DataFrame) -> DataFrame:
    """Per vehicle and day: readings, moving and idle readings, the span
    between first and last reading in hours, and the moving share."""
    rows = curated.where(F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull())
    return (rows.groupBy("vehicle_id", F.to_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("speed_kmph") > MOVING_KMPH).alias("moving_readings"),
                 F.count_if(F.col("speed_kmph") == 0).alias("idle_readings"),
                 F.min("event_ts").alias("first_reading"),
                 F.max("event_ts").alias("last_reading"))
            .withColumn("active_span_hours",
                        hours_between(F.col("first_reading"), F.col("last_reading")))
            .withColumn("moving_share", F.col("moving_readings") / F.col("readings")))


def telemetry_quality_by_file(classified: DataFrame, wide: DataFrame,
                              max_lag_hours: float = 24.0) -> DataFrame:
    """Per telemetry file: how clean its documents are.

    data_lines are non-blank lines and rejected those that are not one JSON
    value; of the accepted documents: not_objects (arrays or scalars),
    without_vehicle and without_time (no usable vehicle id or time),
    implausible (fuel above 100 or temperature above 150), late (the file
    arrived more than `max_lag_hours` after the reading) and
    repeated_documents (exact copies of a document earlier in the file).
    """
    from fleetlake.sources import feeds
    kind = F.col("kind")
    accepted = kind == feeds.ACCEPTED
    lines = (classified.groupBy("file_path")
             .agg(F.max("arrived_ts").alias("arrived_ts"),
                  F.count_if(kind.isin(feeds.ACCEPTED, feeds.REJECTED)).alias("data_lines"),
                  F.count_if(kind == feeds.REJECTED).alias("rejected"),
                  F.count_if(accepted).alias("documents"),
                  F.count_if(accepted & ~F.ltrim("data").startswith("{")).alias("not_objects")))
    lag = hours_between(F.col("event_ts"), F.col("arrived_ts"))
    docs = (wide.groupBy("file_path")
            .agg(F.count_if(F.col("vehicle_id").isNull()).alias("without_vehicle"),
                 F.count_if(F.col("event_ts").isNull()).alias("without_time"),
                 F.count_if((F.col("fuel_pct") > 100) | (F.col("engine_temp_c") > 150))
                 .alias("implausible"),
                 F.count_if(lag > max_lag_hours).alias("late")))
    copies = (classified.where(accepted)
              .groupBy("file_path", F.sha2(F.col("data").cast("binary"), 256))
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("file_path").agg(F.sum(F.col("n") - 1).alias("repeated_documents")))
    out = lines.join(docs, "file_path", "left").join(copies, "file_path", "left")
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("without_vehicle", "without_time", "implausible", "late",
                      "repeated_documents")]
    return out.select("file_path", "arrived_ts", "data_lines", "rejected", "documents",
                      "not_objects", *zero)


# Fuel anomaly thresholds: a rise of more than 5 points while moving, or a
# drop of more than 10 points within an hour, between consecutive readings.
FUEL_RISE_PCT = 5.0
FUEL_DROP_PCT = 10.0
FUEL_DROP_WITHIN_HOURS = 1.0


def reading_pairs(curated: DataFrame, required: list[str], carried: list[str]) -> DataFrame:
    """Consecutive readings of each vehicle as (previous, current) pairs.

    Readings need a vehicle, a time and the `required` columns; they are
    ordered by time, then file and line.  Returns vehicle_id, event_date and
    event_ts of the current reading, its `carried` columns, and `_prev`, a
    struct of the previous reading's event_ts and `carried` columns.  Pairs
    are formed within windows of one vehicle and hour; an hour's first reading
    is paired with the last one of the vehicle's previous reporting hour, found
    in a window over one summary row per vehicle and hour, so no window
    partition grows with a vehicle's share of the readings.
    """
    cond = F.col("vehicle_id").isNotNull() & F.col("event_ts").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    order = F.struct("event_ts", "file_path", "line_no")
    rows = curated.where(cond).select("vehicle_id", F.date_trunc("hour", "event_ts").alias("_hour"),
                                      order.alias("o"), "event_ts", *carried)
    within = Window.partitionBy("vehicle_id", "_hour").orderBy("o")
    point = F.struct("event_ts", *carried)
    rows = (rows.withColumn("_prev_in_hour", F.lag(point).over(within))
            .withColumn("_first_in_hour", F.row_number().over(within) == 1))
    hours = (rows.groupBy("vehicle_id", "_hour")
             .agg(F.max_by(point, F.col("o")).alias("_last")))
    across = Window.partitionBy("vehicle_id").orderBy("_hour")
    before = hours.select("vehicle_id", "_hour",
                          F.lag("_last").over(across).alias("_prev_hour_last"))
    prev = F.when(F.col("_first_in_hour"), F.col("_prev_hour_last")).otherwise(
        F.col("_prev_in_hour"))
    return (rows.join(before, ["vehicle_id", "_hour"], "left")
            .withColumn("_prev", prev).where(F.col("_prev").isNotNull())
            .select("vehicle_id", F.to_date("event_ts").alias("event_date"), "event_ts",
                    *carried, "_prev"))


def fuel_anomalies(curated: DataFrame) -> DataFrame:
    """Per vehicle and day: consecutive-reading pairs where fuel rose while the
    vehicle was moving, or fell steeply, counted under the later reading's day."""
    pairs = reading_pairs(curated, ["fuel_pct"], ["fuel_pct", "speed_kmph"])
    delta = F.col("fuel_pct") - F.col("_prev.fuel_pct")
    hours = hours_between(F.col("_prev.event_ts"), F.col("event_ts"))
    rise = (delta > FUEL_RISE_PCT) & F.coalesce(F.col("speed_kmph") > 5.0, F.lit(False))
    drop = (delta < -FUEL_DROP_PCT) & (hours <= FUEL_DROP_WITHIN_HOURS)
    return (pairs.groupBy("vehicle_id", "event_date")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(rise).alias("rises_while_moving"),
                 F.count_if(drop).alias("steep_drops"))
            .where((F.col("rises_while_moving") > 0) | (F.col("steep_drops") > 0)))


def idle_fuel_burn(curated: DataFrame) -> DataFrame:
    """Per vehicle and day: fuel used between consecutive readings that both
    show the engine idling (speed 0, rpm above 0), counted under the later
    reading's day; only falls in fuel count as use."""
    pairs = reading_pairs(curated, ["fuel_pct", "speed_kmph", "rpm"],
                          ["fuel_pct", "speed_kmph", "rpm"])
    idle = ((F.col("speed_kmph") == 0) & (F.col("rpm") > 0)
            & (F.col("_prev.speed_kmph") == 0) & (F.col("_prev.rpm") > 0))
    used = F.greatest(F.col("_prev.fuel_pct") - F.col("fuel_pct"), F.lit(0.0))
    hours = hours_between(F.col("_prev.event_ts"), F.col("event_ts"))
    return (pairs.where(idle).groupBy("vehicle_id", "event_date")
            .agg(F.count(F.lit(1)).alias("idle_pairs"), F.sum(hours).alias("idle_hours"),
                 F.sum(used).alias("idle_fuel_used_pct")))

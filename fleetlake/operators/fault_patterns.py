"""Fault codes that vehicles report in the same order before they break down."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import work_dir

#: Stands for the breakdown at the end of a history; no fault code is empty.
BREAKDOWN = ""


def fault_histories(wide: DataFrame, breakdowns: DataFrame, days: int = 14) -> DataFrame:
    """Fault codes of each vehicle in each period of `days` days: (vehicle_id, period, sequence).

    A sequence holds one set of codes per day with reports, in order.  If the
    vehicle breaks down in the period, only earlier reports count and the sequence
    ends in BREAKDOWN.  Periods without a report have no row.  Repeated codes of a
    day are reduced before the shuffle, so a history has `days` sets at most.
    """
    period = F.floor(F.unix_date("day") / days)
    first_failure = (breakdowns.where("vehicle_id is not null and reported_ts is not null")
                     .withColumn("day", F.to_date("reported_ts"))
                     .groupBy("vehicle_id", period.alias("period")).agg(F.min("reported_ts").alias("failed_at")))
    codes = (wide.where("vehicle_id is not null and event_ts is not null")
             .select("vehicle_id", F.to_date("event_ts").alias("day"), "event_ts", F.explode("dtc_codes").alias("code"))
             .where(F.col("code") != BREAKDOWN)
             .groupBy("vehicle_id", "day", "code").agg(F.min("event_ts").alias("reported_at")))
    before = F.col("failed_at").isNull() | (F.col("reported_at") < F.col("failed_at"))
    per_day = (codes.withColumn("period", period).join(first_failure, ["vehicle_id", "period"], "left").where(before)
               .groupBy("vehicle_id", "period", "day")
               .agg(F.collect_set("code").alias("codes"), F.first("failed_at").alias("failed_at")))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("day", "codes"))), lambda d: d["codes"])
    end = F.when(F.first("failed_at").isNotNull(), F.array(F.array(F.lit(BREAKDOWN)))).otherwise(F.array())
    return per_day.groupBy("vehicle_id", "period").agg(F.concat(ordered, end).alias("sequence"))


def fault_sequences(wide: DataFrame, breakdowns: DataFrame, days: int = 14, min_share: float = 0.005,
                    max_codes: int = 3) -> DataFrame:
    """Ordered patterns of up to `max_codes` fault codes that end in a breakdown, and how telling they are.

    A pattern is a list of sets of codes: codes of one set came on one day, those of
    the next set on a later day.  It is reported if at least `min_share` of all
    histories hold it before a breakdown.  `failure_rate` is the share of histories
    with the pattern that end in a breakdown, and `lift` compares it with that share
    among all histories.
    """
    path = work_dir(wide.sparkSession, "fault-histories")
    fault_histories(wide, breakdowns, days).write.parquet(path)
    histories = wide.sparkSession.read.parquet(path)
    found = PrefixSpan(minSupport=min_share, maxPatternLength=max_codes + 1).findFrequentSequentialPatterns(
        histories.select("sequence"))
    found = found.select(F.transform("sequence", lambda codes: F.array_sort(codes)).alias("pattern"), "freq")
    fails = F.element_at("pattern", -1) == F.array(F.lit(BREAKDOWN))
    # Whatever is frequent before a breakdown is frequent anyway, so each pattern is found without it too.
    failed = (found.where(fails & (F.size("pattern") > 1))
              .select(F.slice("pattern", F.lit(1), F.size("pattern") - 1).alias("pattern"), F.col("freq").alias("breakdowns")))
    overall = histories.agg(F.avg((F.element_at("sequence", -1) == F.array(F.lit(BREAKDOWN))).cast("int"))).first()[0]
    rate = F.col("breakdowns") / F.col("freq")
    return (failed.join(found, "pattern")
            .select("pattern", F.col("freq").alias("histories"), "breakdowns", rate.alias("failure_rate"),
                    (rate / F.lit(overall)).alias("lift")))

"""Bulk loads of the three feeds and the reports that reconcile them.

Each load is a pure function of the stage lines: it selects the files of its
feed, types every line and returns the rows that land.  Rejected lines are
reported by :func:`load_rejects`, and :func:`file_load_summary` proves that
header, blank, accepted and rejected lines add up to each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.sources import feeds, stage


def classify_vehicles(stage_lines: DataFrame) -> DataFrame:
    return feeds.classify_csv_lines(stage_lines, feeds.VEHICLES_FEED)


def classify_maintenance(stage_lines: DataFrame) -> DataFrame:
    return feeds.classify_csv_lines(stage_lines, feeds.MAINTENANCE_FEED)


def classify_telemetry(telemetry_lines: DataFrame) -> DataFrame:
    return feeds.classify_json_lines(telemetry_lines)


def load_vehicles(stage_lines: DataFrame, load_ts) -> DataFrame:
    """Vehicle snapshot rows that land, one per accepted line."""
    return feeds.landed_rows(classify_vehicles(stage_lines), schemas.VEHICLE_COLUMNS, load_ts)


def load_maintenance(stage_lines: DataFrame, load_ts) -> DataFrame:
    """Work-order rows that land, one per accepted line; nothing is deduplicated."""
    return feeds.landed_rows(classify_maintenance(stage_lines), schemas.MAINTENANCE_COLUMNS,
                             load_ts)


def load_telemetry_raw(telemetry_lines: DataFrame, load_ts) -> DataFrame:
    """Raw telemetry documents that land, unparsed, one per accepted line."""
    return feeds.landed_rows(classify_telemetry(telemetry_lines), ["data"], load_ts)


def landed_at_arrival(classified: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted rows stamped with their file's arrival, as if each file had
    been loaded the moment it landed."""
    return (classified.where(F.col("kind") == feeds.ACCEPTED)
            .select("file_path", "line_no", *columns,
                    F.col("arrived_ts").alias("load_ts")))


def load_table(lines: DataFrame, target: str, pattern: str, columns: str, load_ts,
               date_formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> DataFrame:
    """Generic positional CSV load of any feed of a stage.

    `columns` is a column list such as ``"txn_id string, amount double"``;
    the rules are those of the vehicle and maintenance loads.
    """
    feed = feeds.feed_from_ddl(target, pattern, columns, date_formats)
    return feeds.landed_rows(feeds.classify_csv_lines(lines, feed), feed.names, load_ts)


def all_classified(stage_lines: DataFrame, telemetry_lines: DataFrame) -> DataFrame:
    """Every line of every feed file with its kind, over the three feeds."""
    cols = ["target", "file_path", "line_no", "arrived_ts", "record", "kind", "error"]
    return (classify_vehicles(stage_lines).select(*cols)
            .unionByName(classify_maintenance(stage_lines).select(*cols))
            .unionByName(classify_telemetry(telemetry_lines).select(*cols)))


def load_rejects(stage_lines: DataFrame, telemetry_lines: DataFrame) -> DataFrame:
    """Lines rejected by a load of the three feeds, with a short reason."""
    return feeds.rejected_rows(all_classified(stage_lines, telemetry_lines))


def file_load_summary(stage_lines: DataFrame, telemetry_lines: DataFrame) -> DataFrame:
    """Per feed file: data lines, accepted rows and rejected rows."""
    kind = F.col("kind")
    return (all_classified(stage_lines, telemetry_lines)
            .groupBy("target", "file_path")
            .agg(F.count_if(kind.isin(feeds.ACCEPTED, feeds.REJECTED)).alias("data_lines"),
                 F.count_if(kind == feeds.ACCEPTED).alias("accepted"),
                 F.count_if(kind == feeds.REJECTED).alias("rejected")))


def feed_files(stage_lines: DataFrame, telemetry_lines: DataFrame) -> DataFrame:
    """Distinct feed files (target, file_path, arrived_ts) present in the stages."""
    lines = stage_lines.unionByName(telemetry_lines)
    files = lines.groupBy("path").agg(F.max("arrived_ts").alias("arrived_ts"))
    target = None
    for name, pattern in stage.FEED_PATTERNS.items():
        cond = stage.matches_pattern(F.col("path"), pattern)
        target = F.when(cond, F.lit(name)) if target is None else target.when(cond, F.lit(name))
    return (files.select(target.alias("target"), F.col("path").alias("file_path"), "arrived_ts")
            .where(F.col("target").isNotNull()))


def new_files(stage_lines: DataFrame, telemetry_lines: DataFrame,
              load_history: DataFrame) -> DataFrame:
    """Feed files that the load history has not recorded for their target."""
    loaded = load_history.select(F.col("path").alias("file_path"), "target").distinct()
    return (feed_files(stage_lines, telemetry_lines)
            .join(loaded, ["file_path", "target"], "left_anti")
            .select("target", "file_path", "arrived_ts"))


def recent_runs(load_history: DataFrame, n: int = 20) -> DataFrame:
    """The `n` most recent load runs, newest first."""
    runs = (load_history.groupBy("load_id")
            .agg(F.max("loaded_ts").alias("run_ts"),
                 F.count(F.lit(1)).alias("files"),
                 F.count_distinct("target").alias("targets")))
    return runs.orderBy(F.col("run_ts").desc(), F.col("load_id").desc()).limit(n)

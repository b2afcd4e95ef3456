"""Stage access: files as rows of lines, feed patterns and listings.

A stage is a folder of an object store where feed files land.  The loaders
work on a *lines* DataFrame with one row per text line of a file::

    path string, line_no bigint, line string, arrived_ts timestamp_ntz

Such a table can be read from Parquet (a line table kept by an upstream
collector) or built from the files themselves with :func:`read_stage_files`.
Either way every later step is a narrow, per-line projection, so loads scale
with the number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# File-name patterns of the three feeds, matched against the whole
# stage-relative path (the landing rules of the original loads).
VEHICLES_PATTERN = ".*vehicles_master.*[.]csv"
MAINTENANCE_PATTERN = ".*maintenance_log.*[.]csv"
TELEMETRY_PATTERN = ".*telemetry_batch.*[.]json"
# Fuel-card sales, which have a stage and a loader call of their own.
SALES_PATTERN = ".*pos.*[.]csv"

# Landing table names, used as the `target` of loads and load history rows.
VEHICLES_TARGET = "vehicles"
MAINTENANCE_TARGET = "maintenance"
TELEMETRY_TARGET = "telemetry_raw"
SALES_TARGET = "pos_transactions"

FEED_PATTERNS = {
    VEHICLES_TARGET: VEHICLES_PATTERN,
    MAINTENANCE_TARGET: MAINTENANCE_PATTERN,
    TELEMETRY_TARGET: TELEMETRY_PATTERN,
}


def matches_pattern(path: Column, pattern: str) -> Column:
    """True when the whole path matches the regex (anchored at both ends)."""
    return path.rlike(f"^(?:{pattern})\\z")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table (path, line_no, line, arrived_ts) from Parquet.

    Parsing lines costs far more than reading them, so a table that the
    scan splits into fewer tasks than the cluster has cores (a small file
    written as one row group, say) is spread round-robin over the cores
    first.  Large tables already scan in many splits and are left alone.
    """
    df = spark.read.parquet(path).select(
        F.col("path").cast("string").alias("path"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("line").cast("string").alias("line"),
        F.col("arrived_ts").cast("timestamp_ntz").alias("arrived_ts"),
    )
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin `df` over the default parallelism when it has fewer splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def blocks_of(files: DataFrame) -> DataFrame:
    """The lines of text files as Spark reads them: path, arrived_ts, block and line.

    `block` is where the split that holds the line begins in its file.  A
    file's arrival time is its modification time in the store.
    """
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_ts"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(blocks: DataFrame, root: str) -> DataFrame:
    """Lines with their 1-based number in the file, from :func:`blocks_of`.

    The lines of one block stand together in one partition, so a line's number
    is its distance from the first line of its block plus the lines of the
    blocks before.  Only the blocks are counted and summed per file; a file of
    any size is read in parallel.  `root` is cut from the front of each path
    so that patterns see stage-relative paths.  Empty files have no lines.
    """
    placed = blocks.withColumn("_at", F.monotonically_increasing_id())
    counted = placed.groupBy("path", "block").agg(F.min("_at").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("path", "block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                                               - F.col("_first") + 1).alias("_offset"))
    return (placed.join(offsets, ["path", "block"])
            .select(below(root, "path").alias("path"),
                    (F.col("_at") + F.col("_offset")).alias("line_no"), "line", "arrived_ts"))


def read_stage_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under a stage folder as numbered lines.

    Like every Spark file source, the listing skips names that start with
    ``_`` or ``.``; no feed pattern matches such names, so loads are unaffected.
    """
    files = (spark.read.format("text").option("lineSep", "\n")
             .option("recursiveFileLookup", "true").load(root))
    return number_lines(blocks_of(files), _qualified_root(spark, root))


def below(root: str, path: str) -> Column:
    """A path without the root folder in front."""
    prefix = root.rstrip("/") + "/"
    return F.when(F.startswith(path, F.lit(prefix)),
                  F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(F.col(path))


def _qualified_root(spark: SparkSession, root: str) -> str:
    """The root as Spark reports it in `_metadata.file_path` (a URI)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    return p.getFileSystem(conf).makeQualified(p).toString()


def stage_listing(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per file of the given stages, with arrival, lines and size.

    `stages` maps a stage name to its lines.  The size counts the bytes of
    every line plus one line end each.
    """
    out = None
    for name, lines in stages.items():
        listing = (lines.groupBy("path")
                   .agg(F.max("arrived_ts").alias("arrived_ts"),
                        F.count(F.lit(1)).alias("line_count"),
                        (F.sum(F.octet_length("line")) + F.count(F.lit(1)))
                        .cast("bigint").alias("size_bytes"))
                   .select(F.lit(name).alias("stage"),
                           F.col("path").alias("file_path"), "arrived_ts",
                           "line_count", "size_bytes"))
        out = listing if out is None else out.unionByName(listing)
    return out


def list_stage(spark: SparkSession, root: str) -> DataFrame:
    """The files of a real stage folder: relative path, arrival and size.

    Only file metadata is read (the binary-file source skips the content
    when it is not selected), so listing a large stage is cheap.  Names that
    start with ``_`` or ``.`` are hidden from Spark's file listing.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "modificationTime", "length"))
    return files.select(
        below(_qualified_root(spark, root), "path").alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_ts"),
        F.col("length").alias("size_bytes"))

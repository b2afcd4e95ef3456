"""Numbers the rows of a table in one order over all machines."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import work_dir

#: monotonically_increasing_id has the partition above these bits and the row in it below.
ROW_BITS = 33


def by_part(numbers: dict[int, int], part: Column) -> Column:
    """The number that belongs to a written part, from one number for each part."""
    listed = ",".join(str(numbers.get(i, 0)) for i in range(max(numbers, default=0) + 1))
    return F.split(F.lit(listed), ",").cast("array<bigint>")[part.cast("int")]


def starts(totals: dict[int, int]) -> dict[int, int]:
    """For each part, the sum over all parts before it."""
    parts = sorted(totals)
    return dict(zip(parts, accumulate((totals[part] for part in parts), initial=0)))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`rows` with the column position, from 0 in the given order.

    The sorted rows are written to the shared working folder, so that every
    later read sees the same numbers. One count per written part is collected.
    Rows that are equal in `order` get any of their positions; give a column
    that tells them apart where a third of all rows may be equal.
    """
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "ordered")
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.withColumn("position", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    part = F.shiftright("position", ROW_BITS)
    counts = stored.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")).collect()
    before = starts({row["part"]: row["rows"] for row in counts})
    return stored.withColumn(
        "position", by_part(before, part) + F.col("position").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    )

"""Joins that stay spread over many tasks where one key holds much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Over how many tasks the rows of one key are spread.
PARTS = 16


def join_spread(rows: DataFrame, ones: DataFrame, keys: list[str], by: list[str], how: str = "inner") -> DataFrame:
    """`rows` joined to `ones`, which has at most one row for each value of `keys`.

    Each row of `ones` is repeated for PARTS parts, and `rows` are dealt over them
    by a hash of the columns `by`, so keep `ones` to the keys that are needed.
    Null keys match nothing.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(PARTS)).cast("int"))
    repeated = ones.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(repeated, [*keys, "_part"], how).drop("_part")

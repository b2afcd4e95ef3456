"""Evaluate costly column expressions exactly once per row.

Catalyst pushes filters through projections by substituting each column
with the expression that defines it.  For cheap expressions that is a win;
for a JSON parse or a regular-expression split it means the work is done
again in the filter, possibly before a shuffle that was meant to spread it.
Columns produced by a generator are not substituted, so emitting the costly
values through a one-element ``inline`` keeps them computed once, after any
repartitioning, while filters on other columns still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, keep: list[str], exprs: list[Column]) -> DataFrame:
    """`df`'s `keep` columns plus the named `exprs`, each evaluated once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))

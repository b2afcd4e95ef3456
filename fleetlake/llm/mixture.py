"""Mixes the sources of a corpus to target weights by entropy balancing.

Each source has a target number of words. Among all document rates that meet
it, the balanced ones have the greatest entropy: a document of z times the mean
size is taken exp(tilt * z) times, up to a limit. The tilt of each source solves a
convex dual, here by Newton's method; each iteration is one aggregation over
the number of documents of each size. The rates are then rounded to whole
copies so that a source misses its target by less than its largest document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import cycle, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.positions import by_part, starts
from fleetlake.session import work_dir

WORD = "[^\\x20\\x09-\\x0D]+"
#: How often a document may be taken.
MOST = 3
#: Rates are counted in 2 ** SHARE_BITS shares of a copy, so that sums are exact.
SHARE_BITS = 20
#: A tilt beyond which every document is taken MOST times, or never below its negative.
STEEPEST = 1e12
#: A source counts as balanced within this part of its target.
CLOSE = 1e-6


def repeated_weights(names: list[str | None], weights: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights given out in turn to sources by name, null last."""
    ordered = sorted(names, key=lambda name: (name is None, name or ""))
    return dict(zip(ordered, islice(cycle(weights), len(ordered))))


def word_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: int = MOST) -> dict[str | None, float]:
    """Words to take from each source: all words shared by weight, at most `most` times a source's own.

    What a source can't give is shared among the others by weight.
    """
    targets: dict[str | None, float] = {}
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        others = [name for name in sizes if name not in targets]
        total = sum(weights[name] for name in others)
        shares = {name: left * weights[name] / total if total else 0.0 for name in others}
        full = {name: float(most * sizes[name]) for name in others if shares[name] > most * sizes[name]}
        if not full:
            return targets | shares
        targets |= full


def _numbers(values: list[float]) -> Column:
    """A number for each source, by its place."""
    return F.split(F.lit(",".join(map(repr, values or [0.0]))), ",").cast("array<double>")[F.col("place")]


def rate(tilts: list[float], means: list[float], most: int = MOST) -> Column:
    """How often a document is taken, from its size and the place of its source."""
    power = _numbers(tilts) * F.col("size") / _numbers(means)
    return F.least(F.exp(F.least(power, F.lit(math.log(most)))), F.lit(float(most)))


def balance(counts: DataFrame, targets: list[float], means: list[float], totals: list[int], most: int = MOST) -> list[float]:
    """The tilt of each source, from `counts` (place, size, docs).

    A Newton step on the logarithm of the words taken; where it would leave the
    interval known to hold the solution, the interval is halved instead.
    """
    tilts, low, high = [0.0] * len(targets), [-math.inf] * len(targets), [math.inf] * len(targets)
    solved = set()
    for place, (target, total) in enumerate(zip(targets, totals, strict=True)):
        if not 0 < target < most * total:
            tilts[place] = -STEEPEST if target <= 0 else STEEPEST
            solved.add(place)
    while len(solved) < len(targets):
        size, times = F.col("size").cast("double"), rate(tilts, means, most)
        moving = F.when(times < most, F.col("docs") * size * size / _numbers(means) * times).otherwise(0.0)
        sums = counts.groupBy("place").agg(F.sum(F.col("docs") * size * times).alias("taken"), F.sum(moving).alias("slope"))
        for place, taken, slope in sums.collect():
            target, tilt = targets[place], tilts[place]
            if place in solved or abs(taken - target) <= max(CLOSE * target, 0.5):
                solved.add(place)
                continue
            (high if taken > target else low)[place] = tilt
            step = math.log(target / taken) * taken / slope if taken and slope else math.inf
            between = _between(low[place], high[place])
            tilts[place] = tilt + step if low[place] < tilt + step < high[place] and math.isfinite(step) else between
            if tilts[place] in (low[place], high[place]):
                solved.add(place)
    return tilts


def _between(low: float, high: float) -> float:
    """The middle of an interval, or a number further out where one end is unknown."""
    if math.isinf(high):
        return max(2 * low, 1.0)
    return min(2 * high, -1.0) if math.isinf(low) else (low + high) / 2


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up shares over the rows of a task."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            sums = pc.cumulative_sum(batch["shares"], start=total)
            total = sums[-1].as_py()
            yield pa.RecordBatch.from_arrays([*batch.columns, sums], names=[*batch.schema.names, "upto"])


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    most: int = MOST,
) -> DataFrame:
    """One row per document: id, source, size (words), source_size, target, copies.

    `weights` states the part of each source in the mixture; without it sources
    get 5, 2 and 1 in turn. As weights are stated by source, the driver holds one
    row for each. Null and empty texts have size 0 and one copy or more: they
    add no words. Rows with equal ids are taken one by one, and null is a
    source like others. The same table always gives the same copies.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "mixture")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
    docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), size.alias("size")).write.parquet(f"{path}/sizes")
    sized = spark.read.parquet(f"{path}/sizes")

    sizes = {row["source"]: row["words"] for row in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    weights = repeated_weights(list(sizes)) if weights is None else weights
    targets = word_targets(sizes, weights, most)
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    rows = [(place, name, sizes[name], float(targets[name])) for place, name in enumerate(names)]
    sources = spark.createDataFrame(rows, "place int, name string, source_size bigint, target double")
    placed = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    placed.groupBy("place", "size").agg(F.count(F.lit(1)).alias("docs")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    documents = dict(counts.groupBy("place").agg(F.sum("docs")).collect())
    means = [max(sizes[name], 1) / documents[place] for place, name in enumerate(names)]
    tilts = balance(counts, [targets[name] for name in names], means, [sizes[name] for name in names], most)

    shares = F.round(rate(tilts, means, most) * (1 << SHARE_BITS)).cast("bigint")
    by_source = counts.withColumn("shares", shares * F.col("docs")).groupBy("place").agg(F.sum("shares")).collect()
    # Large documents come first, so that what rounding leaves over at the end is small.
    order = ["place", "negative", "mixed", "id"]
    ranged = (
        placed.withColumn("shares", shares)
        .withColumn("negative", -F.col("size"))
        .withColumn("mixed", F.xxhash64("id"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("negative", "mixed")
        .withColumn("part", F.spark_partition_id())
    )
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in ranged.schema)
    ranged.mapInArrow(_running, f"{columns}, upto bigint").write.parquet(f"{path}/shares")
    summed = spark.read.parquet(f"{path}/shares")
    before = by_part(starts(dict(summed.groupBy("part").agg(F.max("upto")).collect())), F.col("part"))
    upto = before + F.col("upto") - by_part(starts(dict(by_source)), F.col("place")) + F.lit(1 << (SHARE_BITS - 1))
    whole = lambda shares: F.shiftright(shares, SHARE_BITS)
    return summed.select(
        "id", "source", "size", "source_size", "target", (whole(upto) - whole(upto - F.col("shares"))).alias("copies")
    )

"""Matches of regular expressions with their places, in Spark's own functions.

``regexp_extract_all`` gives the matched strings and ``split`` the text between
them, so places follow from running lengths. Places count code points.

Patterns for texts of any length repeat groups possessively (``++``): Java
handles those in a loop, while a greedy group recurses for each repetition.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.once import compute_once

BLOCK = 256
#: Characters of context on either side of a span, and the fewest that a match of any kind has.
CONTEXT, SHORTEST = 40, 5
SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string,score:double>>"


@dataclass(frozen=True)
class Kind:
    """A kind of span: what proposes it, and what it scores (null: no span).

    `score` takes the matched string and its context: up to 40 characters
    before it and up to 40 behind it, with a line break between them.
    """

    name: str
    pattern: str
    score: Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sums(steps: Column, first: Column) -> Column:
    """`first`, then `first` plus each running total of `steps`."""
    return F.aggregate(
        steps, F.array(first), lambda done, step: F.concat(done, F.array(F.element_at(done, -1) + step))
    )


def running_totals(steps: Column) -> Column:
    """For each of `steps`, the total of those before it.

    Works in blocks, as an array that grows step by step is copied each time.
    """
    zero = F.lit(0).cast("bigint")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(steps, i * BLOCK + 1, F.lit(BLOCK)),
    )

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, zero, lambda a, b: a + b))
        return let(
            _sums(totals, zero),
            lambda firsts: F.flatten(
                F.transform(
                    parts,
                    lambda part, i: F.slice(_sums(part, F.element_at(firsts, i + 1)), F.lit(1), F.size(part)),
                )
            ),
        )

    return let(blocks, joined)


def _context(values: Column, gaps: Column, i: Column) -> Column:
    """The text around match `i`, across other matches.

    Put together from the nearest matches and gaps, as cutting it out of the
    text would read the text from its start for each match.
    """
    most, near = F.lit(CONTEXT), CONTEXT // SHORTEST
    first = F.greatest(i - near, F.lit(0))
    before = F.transform(
        F.slice(values, first + 1, i - first),
        lambda v, j: F.concat(F.right(gaps[first + j], most), F.right(v, most)),
    )
    behind = F.transform(
        F.slice(values, i + 2, F.lit(near)),
        lambda v, j: F.concat(F.left(v, most), F.left(gaps[i + j + 2], most)),
    )
    return F.concat(
        F.right(F.concat(F.array_join(before, ""), F.right(gaps[i], most)), most),
        F.lit("\n"),
        F.left(F.concat(F.left(gaps[i + 1], most), F.array_join(behind, "")), most),
    )


def _located(kind: Kind, values: Column, gaps: Column) -> Column:
    """Spans of one kind that have a score."""
    steps = F.transform(values, lambda v, i: (F.char_length(v) + F.char_length(gaps[i])).cast("bigint"))

    def spans(before: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            start = before[i] + F.char_length(gaps[i])
            return F.struct(
                F.lit(kind.name).alias("kind"),
                start.alias("start"),
                (start + F.char_length(value)).alias("end"),
                value.alias("value"),
                kind.score(value, _context(values, gaps, i)).cast("double").alias("score"),
            )

        return F.filter(F.transform(values, span), lambda s: s["score"].isNotNull())

    return let(steps, lambda s: let(running_totals(s), spans))


def find_spans(docs: DataFrame, keep: list[str], text: str, kinds: list[Kind], minimum: float = 0.0) -> DataFrame:
    """`docs`' `keep` columns and one array of spans per kind, named as the kind.

    Each pattern's matches are leftmost and do not overlap; null text has none.
    Spans below the `minimum` score are left out. Texts without a match of a kind
    are read once for it, others twice. A kept column may be named like a kind;
    the result then has both, the kept one first.
    """
    own = [f"_k{i}" for i in range(len(keep))]
    source = docs.select(
        *[F.col(name).alias(alias) for name, alias in zip(keep, own, strict=True)],
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
    )
    values = compute_once(
        source,
        [*own, "_text"],
        [F.regexp_extract_all("_text", F.lit(k.pattern), F.lit(0)).alias(f"_v{i}") for i, k in enumerate(kinds)],
    )
    names = [f"_v{i}" for i in range(len(kinds))]
    gaps = compute_once(
        values,
        [*own, *names],
        [
            F.when(F.size(n) > 0, F.split("_text", k.pattern, -1)).alias(f"_g{n[2:]}")
            for n, k in zip(names, kinds, strict=True)
        ],
    )

    def found(name: str, kind: Kind) -> Column:
        spans = _located(kind, F.col(name), F.col(f"_g{name[2:]}"))
        if minimum:
            spans = F.filter(spans, lambda s: s["score"] >= minimum)
        return F.when(F.size(name) > 0, spans).otherwise(F.array().cast(SPAN)).alias(kind.name)

    return gaps.select(
        *[F.col(alias).alias(name) for name, alias in zip(keep, own, strict=True)],
        *[found(name, kind) for name, kind in zip(names, kinds, strict=True)],
    )


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

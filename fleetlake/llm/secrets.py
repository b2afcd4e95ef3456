"""Finds credentials in texts: known forms, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples; a long token whose mean
log-likelihood ratio is high enough is reported as `random`. Runs in Spark's
own functions only.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.spans import Kind, find_spans, let

BASE = ("assign", "access", "hex")
ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Ids written in a known form, of which no part is secret.
UUID = "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
#: Character codes; a pair of characters is one place in the table of ratios.
CODES = 128
#: Natural logarithms per character above which a token counts as random.
THRESHOLD = 1.5


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text: str = "text", rows: int = 2000) -> DataFrame:
    """Strings to train on: (value, is_random).

    Ordinary identifiers are made of neighbouring words of `rows` documents,
    spread over all by a hash of their id, in the forms that code and addresses
    use: snake and camel case, slugs, paths, versions and numbered names. Random
    strings are base64 digests of as many numbers. `rows` bounds the sample.
    """
    own = docs.where(F.col(id_col).isNotNull()).select(F.xxhash64(id_col).alias("place"), F.col(text).alias("text"))
    last = own.select("place").orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    words = (
        own.where(F.col("place") <= F.lit(last))
        .limit(rows)
        .select(F.regexp_extract_all("text", F.lit("[A-Za-z]+"), F.lit(0)).alias("words"))
    )

    def identifier(word: Column, i: Column) -> Column:
        after, number = F.coalesce(F.get("words", i + 1), F.lit("")), F.pmod(F.xxhash64(word), F.lit(2100)).cast("string")
        forms = [
            F.concat_ws("_", word, after),
            F.concat(F.initcap(word), F.initcap(after), F.initcap(F.coalesce(F.get("words", i + 2), F.lit("")))),
            F.lower(F.concat_ws("-", word, after, number)),
            F.lower(F.concat(F.lit("/"), word, F.lit("/"), after, number)),
            F.concat(word, F.initcap(after), F.right(number, F.lit(1))),
            F.upper(F.concat_ws("_", word, after, number)),
        ]
        return F.get(F.array(*forms), i % len(forms))

    ordinary = words.select(F.explode(F.transform("words", identifier)).alias("value"), F.lit(False).alias("is_random"))
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    random = docs.sparkSession.range(rows).select(F.base64(digest).alias("value"), F.lit(True).alias("is_random"))
    return ordinary.union(random)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random to ordinary) of each character after another.

    Place `CODES * first + second`. Unseen pairs count half, so an empty sample gives zeros.
    """
    chars = F.filter(F.split("value", ""), lambda c: F.ascii(c).between(1, CODES - 1))
    pairs = samples.select("is_random", F.transform(chars, lambda c: F.ascii(c)).alias("codes")).select(
        "is_random",
        F.explode(
            F.transform("codes", lambda c, i: c * CODES + F.get("codes", i + 1))
        ).alias("pair"),
    )
    counts = {
        (row["is_random"], row["pair"]): row["count"]
        for row in pairs.where("pair is not null").groupBy("is_random", "pair").count().collect()
    }
    totals = {
        (label, first): CODES / 2 + sum(counts.get((label, first * CODES + c), 0) for c in range(CODES))
        for label in (True, False)
        for first in range(CODES)
    }

    def likelihood(label: bool, pair: int) -> float:
        return log((counts.get((label, pair), 0) + 0.5) / totals[label, pair // CODES])

    return [round(likelihood(True, p) - likelihood(False, p), 4) for p in range(CODES * CODES)]


def mean_ratio(value: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio of a string's characters, each given the one before."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c))
    return let(
        codes,
        lambda own: F.aggregate(
            F.transform(own, lambda c, i: F.coalesce(F.get(ratios, c * CODES + F.get(own, i + 1)), F.lit(0.0))),
            F.lit(0.0),
            lambda a, b: a + b,
        )
        / F.greatest(F.size(own) - 1, F.lit(1)),
    )


def ratio_table(ratios: list[float]) -> Column:
    """The trained table as a constant array."""
    return F.from_json(F.lit(json.dumps(ratios)), "array<double>")


def find_secrets(docs: DataFrame, keep: list[str], ratios: list[float], text: str = "text") -> DataFrame:
    """`docs`' `keep` columns and, per kind, an array of its scored spans.

    Kinds: assign, access, hex, random. A random span may overlap one of
    another kind. Null and empty texts have no spans; repeated rows are each
    scanned.
    """
    table = ratio_table(ratios)
    kinds = [
        Kind("assign", ASSIGN, lambda v, _: F.when(F.length(F.regexp_extract(v, ASSIGN, 1)) >= 8, 0.9)),
        # The length is part of the pattern: a run is matched whole or not at all.
        Kind("access", "AKIA[A-Z0-9]{12,}+", lambda v, _: F.lit(1.0)),
        Kind("hex", "[0-9a-f]{32,}+", lambda v, _: F.lit(0.8)),
        Kind(
            "random",
            TOKEN,
            lambda v, _: let(
                F.when(v.rlike("[0-9]") & v.rlike("[A-Za-z]") & ~v.rlike(rf"^(?:{UUID})\z"), mean_ratio(v, table)),
                lambda r: F.when(r > THRESHOLD, 1 / (1 + F.exp(-r))),
            ),
        ),
    ]
    return find_spans(docs, keep, text, kinds)

"""Scores texts for quality with a factorisation machine.

Each text becomes weighted features: hashed words, figures on its structure,
and its recorded length. The model adds up their weights and, through low-rank
factors, the weights of all pairs; with the sum-of-squares identity pairs cost
no more time than single features.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import spaced_words, utf8

WORD_BUCKETS = 1 << 14
#: Figures per text, after the word buckets.
FIGURES = 12
FACTORS = 8
#: Bytes added to each text's length, so that a full stop doesn't mark a text of two words.
PRIOR_BYTES = 20
#: Most labelled documents that a model is fitted on.
MAX_LABELLED = 6000
STEPS, BATCH, RATE, DECAY = 1200, 64, 0.1, 1e-5
#: Score of a text as long as nothing is learnt: good until labels say otherwise.
INTERCEPT = 2.0
ACCEPTED = 0.7

_LETTERS = bytes(c for c in range(256) if chr(c).isalpha() and c < 128 or c >= 128)
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_SPACES = b" \t\n\v\f\r"
_STOPS = b".,;:?'\"()-"


def features(text: bytes | None, recorded_length: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights of a text's features; the empty text has figures only."""
    text = text or b""
    words = spaced_words(text)
    counts = Counter(words)
    size = len(text) + PRIOR_BYTES
    share = lambda octets: (len(text) - len(text.translate(None, octets))) / size
    letters, spaces, stops, digits = share(_LETTERS), share(_SPACES), share(_STOPS), share(_DIGITS)
    lines = text.split(b"\n")
    known = recorded_length if recorded_length is not None and recorded_length >= 0 else len(text)
    figures = [
        1.0,
        letters,
        share(_CAPITALS),
        digits,
        spaces,
        stops,
        len(text) / size - letters - spaces - stops - digits,
        len(counts) / max(1, len(words)),
        (max(counts.values(), default=1) - 1) / max(1, len(words)),
        len(set(lines)) / len(lines),
        np.log1p(len(words)) / 10,
        np.log1p(known) / 12,
    ]
    places = np.fromiter((zlib.crc32(word) % WORD_BUCKETS for word in counts), dtype=np.int32, count=len(counts))
    weights = np.sqrt(np.fromiter(counts.values(), dtype=np.float32, count=len(counts)))
    weights /= max(1.0, float(np.sqrt((weights**2).sum())))
    return (
        np.concatenate([places, np.arange(WORD_BUCKETS, WORD_BUCKETS + FIGURES, dtype=np.int32)]),
        np.concatenate([weights, np.array(figures, dtype=np.float32)]),
    )


@dataclass
class FactorisationMachine:
    """bias + sum of w_i x_i + sum over pairs of (v_i . v_j) x_i x_j, as a probability."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> FactorisationMachine:
        """Fitted by AdaGrad on features and labels (0 or 1)."""
        random = np.random.default_rng(seed)
        size = WORD_BUCKETS + FIGURES
        model = cls(INTERCEPT, np.zeros(size), random.normal(0, 0.05, (size, FACTORS)))
        seen_bias, seen_weights, seen_factors = 1e-3, np.full(size, 1e-4), np.full((size, FACTORS), 1e-4)
        for _ in range(STEPS if rows else 0):
            chosen = random.integers(len(rows), size=BATCH)
            places = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen]).astype(np.float64)
            sizes = np.array([len(rows[i][0]) for i in chosen])
            begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            scaled = model.factors[places] * values[:, None]
            sums = np.add.reduceat(scaled, begins)
            linear = np.add.reduceat(model.weights[places] * values, begins)
            margin = model._margin(linear, sums, np.add.reduceat(scaled**2, begins))
            error = (1 / (1 + np.exp(-np.clip(margin, -60, 60))) - labels[chosen]) / BATCH
            each = np.repeat(error, sizes) * values
            used, own = np.unique(places, return_inverse=True)
            slope = np.bincount(own, each, len(used)) + DECAY * model.weights[used]
            pairs = each[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
            slopes = np.stack([np.bincount(own, pair, len(used)) for pair in pairs.T], axis=1)
            slopes += DECAY * model.factors[used]
            seen_bias += error.sum() ** 2
            seen_weights[used] += slope**2
            seen_factors[used] += slopes**2
            model.bias -= RATE * error.sum() / np.sqrt(seen_bias)
            model.weights[used] -= RATE * slope / np.sqrt(seen_weights[used])
            model.factors[used] -= RATE * slopes / np.sqrt(seen_factors[used])
        return model

    def _margin(self, linear: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Pairs by the identity: half of (square of the sum less sum of the squares)."""
        return self.bias + linear + 0.5 * (sums**2 - squares).sum(axis=-1)

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1."""
        scaled = self.factors[places] * values[:, None]
        margin = self._margin(self.weights[places] @ values, scaled.sum(axis=0), (scaled**2).sum(axis=0))
        return float(1 / (1 + np.exp(-np.clip(margin, -60, 60))))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    label_col: str = "quality",
    recorded_length: str = "n_chars",
    max_labelled: int = MAX_LABELLED,
) -> Broadcast:
    """A model fitted on at most `max_labelled` labelled documents, spread over all by a hash of their id.

    Labels without an id or value are left out.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled)
    )

    @F.pandas_udf("places array<int>, weights array<float>")
    def extract(texts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [features(t, None if pd.isna(n) else n) for t, n in zip(texts, lengths, strict=True)],
            columns=["places", "weights"],
        )

    own = docs.select(F.col(id_col).alias("id"), utf8(text).alias("text"), F.col(recorded_length).alias("length"))
    # Of rows that repeat an id one counts, so that what is collected stays bounded.
    single = own.join(chosen, "id").groupBy("id", "label").agg(F.min(F.struct("text", "length")).alias("own"))
    rows = single.select("id", "label", extract("own.text", F.col("own.length").cast("double")).alias("own"))
    found = sorted(rows.select("id", "label", "own.places", "own.weights").collect())
    pairs = [(np.array(r["places"], np.int32), np.array(r["weights"], np.float32)) for r in found]
    model = FactorisationMachine.fit(pairs, np.array([r["label"] for r in found]))
    return docs.sparkSession.sparkContext.broadcast(model)


def quality(model: Broadcast, text: str = "text", recorded_length: str = "n_chars") -> Column:
    """A column with each text's score from 0 to 1; null counts as the empty text.

    Texts without a recorded length are measured.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        own = model.value
        return pd.Series(
            [own.score(*features(t, None if pd.isna(n) else n)) for t, n in zip(texts, lengths, strict=True)],
            dtype="float64",
        )

    return score.asNondeterministic()(utf8(text), F.col(recorded_length).cast("double"))

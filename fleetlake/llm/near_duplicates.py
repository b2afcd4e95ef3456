"""Near duplicates by SimHash fingerprints, found with a Golay code.

Fingerprints that differ in up to three bits are linked. A fingerprint is cut
into three segments. Three errors either hit each segment once at most, or
leave two segments of which one is intact and the other has one error at most.
A segment with up to one error is matched through the Golay code: words one
bit apart share a codeword near both, so a few codeword indices stand for the
segment, while intact segments are matched as they are. Each key holds 33 bits
or more, and pairs that share one are verified by counting bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.exact_duplicates import row_key
from fleetlake.llm.golay import nearby_indices
from fleetlake.llm.words import spaced_words, utf8
from fleetlake.session import work_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Bits of the three segments, lowest first.
WIDTHS = (22, 21, 21)
#: Hashes that are counted at a time.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of all shingles.

    Repeated shingles count each time. A text of fewer words is one shingle;
    one without words has fingerprint zero.
    """
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    span = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - span] + 1).tolist()]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[span - 1 :].tolist(), strict=True)),
        dtype="<u8",
        count=len(starts),
    )
    votes = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), CHUNK):
        octets = hashes[first : first + CHUNK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS):
    """A column with the fingerprint of each text, as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return of.asNondeterministic()(utf8(text))


def segment_keys(prints: np.ndarray) -> pd.DataFrame:
    """Keys of fingerprints: any two within three bits share one.

    Of two segment values one bit apart one has an even number of ones, so only
    odd ones need the codewords around them. `spare` flags the segments whose
    index isn't their own: equal values meet in their own index already.
    """
    unsigned = prints.view(np.uint64)
    segments, nearby = [], []
    for shift, width in zip(np.cumsum((0, *WIDTHS[:-1])), WIDTHS, strict=True):
        segment = (unsigned >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.uint32)
        indices = nearby_indices(segment, width)
        indices[np.bitwise_count(segment) % 2 == 0, 1:] = -1
        segments.append(segment.astype(np.int64))
        nearby.append(_listed(indices))
    frames = []
    for spared, exact in ((s, e) for s in range(3) for e in range(3) if s != e):
        rows, index, own = nearby[3 - spared - exact]
        key = (np.int64(1 + 3 * spared + exact) << 40) | (segments[exact][rows] << 12) | index
        frames.append((prints[rows], key, np.where(own, 0, 1 << (3 - spared - exact))))
    frames.extend(_triples(prints, nearby))
    parts = [np.concatenate(column) for column in zip(*frames, strict=True)]
    return pd.DataFrame({"print": parts[0], "key": parts[1], "spare": parts[2].astype(np.int32)})


def _listed(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, index and whether it is the row's own, of all indices."""
    rows, columns = np.nonzero(indices >= 0)
    return rows, indices[rows, columns].astype(np.int64), columns == 0


def _triples(prints: np.ndarray, nearby: list) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys that join an index of each segment."""
    ranked = []
    for rows, index, own in nearby:
        table = np.full((len(prints), 24), -1, dtype=np.int64)
        first = np.searchsorted(rows, np.arange(len(prints)))
        table[rows, np.arange(len(rows)) - first[rows]] = index
        ranked.append(table[:, : int((table >= 0).sum(axis=1).max(initial=0))])
    for a, b, c in product(*(range(table.shape[1]) for table in ranked)):
        parts = ranked[0][:, a], ranked[1][:, b], ranked[2][:, c]
        there = (parts[0] >= 0) & (parts[1] >= 0) & (parts[2] >= 0)
        if there.any():
            key = parts[0][there] << 24 | parts[1][there] << 12 | parts[2][there]
            spare = (a > 0) | (b > 0) << 1 | (c > 0) << 2
            yield prints[there], key, np.full(int(there.sum()), spare)


def similar_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints `print` that differ in at most `max_distance` bits (up to 3).

    A pair is taken from a key whose indices are its own wherever both segments are equal.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the keys find pairs of up to 3 differing bits")

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield segment_keys(batch["print"].to_numpy())

    path = work_dir(prints.sparkSession, "fingerprint-keys")
    prints.select("print").mapInPandas(keys, "print bigint, key bigint, spare int").write.parquet(path)
    rows = prints.sparkSession.read.parquet(path)
    a = rows.select("key", F.col("print").alias("a"), F.col("spare").alias("spare_a"))
    b = rows.select("key", F.col("print").alias("b"), F.col("spare").alias("spare_b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    equal, shift = F.lit(0), 0
    for place, width in enumerate(WIDTHS):
        segment = F.shiftrightunsigned(differing, shift).bitwiseAND(F.lit((1 << width) - 1))
        equal = equal + F.when(segment == 0, 1 << place).otherwise(0)
        shift += width
    own = F.col("spare_a").bitwiseOR(F.col("spare_b")).bitwiseAND(equal) == 0
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_distance)
    return a.join(b, (a["key"] == b["key"]) & near & own).select("a", "b").distinct()


def near_duplicate_groups(prints: DataFrame) -> DataFrame:
    """Rows (id, print) to (print, component_id, keep_print): the group of each fingerprint.

    component_id is the smallest id of the group (null if it has none), and
    keep_print the smallest fingerprint with that id.
    """
    distinct = prints.groupBy("print").agg(F.min("id").alias("least"))
    members = connected_components(similar_fingerprints(distinct))
    labelled = distinct.join(members.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    first = F.struct(F.col("least").isNull().alias("missing"), F.col("least").alias("id"), "print")
    best = labelled.groupBy("component").agg(F.min(first).alias("first"))
    return labelled.join(best, "component").select(
        "print", F.col("first.id").alias("component_id"), F.col("first.print").alias("keep_print")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, print (signed 64 bits), component_id.

    component_id is the smallest id that links reach from the document. Null
    and empty texts share fingerprint zero; repeated rows are each returned.
    """
    path = work_dir(docs.sparkSession, "fingerprints")
    docs.select(F.col(id_col).alias("id"), fingerprints(docs, text).alias("print")).write.parquet(path)
    prints = docs.sparkSession.read.parquet(path)
    return prints.join(near_duplicate_groups(prints), "print").select("id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each group of near duplicates, that with the smallest id; all columns stay.

    Writes the rows with their fingerprints to the shared working folder, which the result reads.
    """
    path = work_dir(docs.sparkSession, "fingerprints")
    docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), fingerprints(docs, text).alias("print")
    ).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    prints = rows.select("id", "print")
    dropped = (
        prints.join(near_duplicate_groups(prints), "print")
        .where(~F.col("id").eqNullSafe(F.col("component_id")) | (F.col("print") != F.col("keep_print")))
        .select(row_key("id", "print"))
        .distinct()
    )
    left = rows.select("row", row_key("id", "print")).join(dropped, "key", "left_anti")
    return left.dropDuplicates(["key"]).select("row.*")

"""Packs tokenized documents into sequences of a fixed number of tokens.

Documents are tokenized once; only how many pieces have which length reaches
the planner (one number per possible length). Each piece then finds its place
from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.packing_plan import Run, plan_sequences
from fleetlake.llm.tokens import share_tokenizer, word_ids
from fleetlake.llm.words import utf8
from fleetlake.session import work_dir

CAPACITY, END_ID = 2048, 0
#: Ranks of one length stay below this.
RANKS = 1 << 44


def document_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per piece of a document: id, piece, start, length, ids, part, place.

    A document is its tokens and `end_id`; only longer ones than `capacity` are
    cut. ids are little-endian unsigned 32-bit numbers. place counts the pieces
    of the same length before this one in the same part of the input.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    end, size = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, places = word_ids(definition.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for own_id, found in zip(batch["id"], encoder.encode_all(batch["text"]), strict=True):
                ids = found + end
                for piece, first in enumerate(range(0, len(ids), size)):
                    own = ids[first : first + size]
                    length = len(own) // 4
                    rows.append((own_id, piece, first // 4, length, own, part, places[length]))
                    places[length] += 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids", "part", "place"])

    # Ids go through Python as text: pandas would turn large numbers beside a null into floating point.
    source = docs.select(F.col(id_col).cast("string").alias("id"), utf8(text).alias("text"))
    pieces = source.mapInPandas(
        cut, "id string, piece int, start bigint, length bigint, ids binary, part int, place bigint"
    )
    return pieces.withColumn("id", F.col("id").cast(docs.select(id_col).schema[0].dataType))


def places_of(runs: list[Run]) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces go: sorted keys (length and first rank) and their (rank, sequence, offset)."""
    rows, used, sequence = [], Counter(), 0
    for times, lengths in runs:
        offset = 0
        for length in lengths:
            rows.append((length * RANKS + used[length], used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1:]


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with the columns sequence_id and offset for part and place.

    What is collected and sent to the tasks depends on the capacity only.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(places_of(plan_sequences(totals, capacity)))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, places = plan.value
        found = places[np.searchsorted(keys, length.to_numpy() * RANKS + rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": found[:, 1] + rank.to_numpy() - found[:, 0], "offset": found[:, 2]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        F.col("part").alias("in_part"),
        F.col("length").alias("of_length"),
        F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"),
    )
    ranked = pieces.join(before, (F.col("part") == F.col("in_part")) & (F.col("length") == F.col("of_length")))
    placed = ranked.withColumn("at", find.asNondeterministic()("length", F.col("before") + F.col("place")))
    names = [name for name in pieces.columns if name not in ("part", "place")]
    return placed.select(*names, "at.sequence_id", "at.offset")


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids, sequence_id, offset.

    Sequences have no gaps and at most `capacity` tokens. Null and empty texts
    are packed as their end token alone; rows with equal or null ids are packed
    one by one. ids are the piece's tokens as little-endian unsigned 32-bit
    numbers. The pieces are kept in the shared working folder.
    """
    path = work_dir(docs.sparkSession, "pieces")
    document_pieces(docs, id_col, text, capacity, tokenizer=tokenizer).write.parquet(path)
    return assign_sequences(docs.sparkSession.read.parquet(path), capacity)

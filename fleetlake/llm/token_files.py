"""Token files: the ids of all documents one after another, and where each ends.

A file holds blocks, stored as rows of Parquet so that any store Spark reaches
can keep them and lost executors leave no half files. A block has the ids of
consecutive documents as one little-endian array (16 bits each if the
vocabulary allows), their document ids, and the ends of the documents in
Elias-Fano coding. Any document's ids are found without reading the others':

    ids = document_ids(row, i)
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm.elias_fano import EliasFano
from fleetlake.llm.tokens import share_tokenizer, word_ids
from fleetlake.llm.words import utf8

END_ID = 1
#: Ids after which a block is closed; a longer document is a block of its own.
BLOCK_IDS = 1 << 20

ENDS = "struct<count:bigint,low_bits:int,low:binary,high:binary,samples:binary>"


def document_ids(block: Row, place: int) -> np.ndarray:
    """The ids of the document at `place` (from 0) of a stored block, found without reading the others."""
    ends = EliasFano(**block["ends"].asDict())
    begin = ends.select(place - 1) if place else 0
    return np.frombuffer(block["ids"], f"<u{block['width']}")[begin : ends.select(place)]


def write_token_files(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> None:
    """Writes all documents to `path` by ascending id, each closed by `end_id`.

    Null and empty texts are their end token alone. Rows without an id come
    first; rows with equal ids follow each other by text.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    largest = max(Tokenizer.from_str(definition.value).get_vocab_size(), end_id + 1)
    width = 2 if largest <= 1 << 16 else 4
    end = end_id.to_bytes(4, "little")

    def block(ids: list[bytes], own: list, first: int) -> dict:
        joined = np.frombuffer(b"".join(ids), "<u4")
        return {
            "part": TaskContext.get().partitionId(),
            "first": first,
            "n_ids": len(joined),
            "width": width,
            "ids": joined.astype(f"<u{width}").tobytes(),
            "doc_ids": own,
            "ends": asdict(EliasFano.encode(np.cumsum([len(i) // 4 for i in ids]))),
        }

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(definition.value)
        ids, own, size, first = [], [], 0, 0
        for batch in batches:
            for doc, found in zip(batch["id"], encoder.encode_all(batch["text"]), strict=True):
                ids.append(found + end)
                own.append(None if doc is None else int(doc))
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    yield pd.DataFrame([block(ids, own, first)])
                    ids, own, size, first = [], [], 0, first + size
        if ids:
            yield pd.DataFrame([block(ids, own, first)])

    source = docs.select(F.col(id_col).cast("bigint").alias("id"), utf8(text).alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id", "text")
    # Ids go through Python as text: pandas would turn large numbers beside a null into floating point.
    ordered.withColumn("id", F.col("id").cast("string")).mapInPandas(
        blocks,
        f"part int, first bigint, n_ids bigint, width int, ids binary, doc_ids array<bigint>, ends {ENDS}",
    ).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: id, start (ids of all documents before it), n_ids and ids.

    ids are little-endian unsigned 32-bit numbers, the end token included. One
    number per written part is collected to find where each part starts.
    """
    stored = spark.read.parquet(path)
    sizes = sorted(stored.groupBy("part").agg(F.sum("n_ids")).collect())
    starts = dict(zip([part for part, _ in sizes], accumulate((n for _, n in sizes), initial=0)))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = EliasFano(**row.ends).decode()
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row.ids, f"<u{row.width}").astype("<u4").tobytes()
                yield pd.DataFrame(
                    {
                        "id": list(row.doc_ids),
                        "start": starts[row.part] + row.first + begins,
                        "n_ids": ends - begins,
                        "ids": [ids[4 * a : 4 * b] for a, b in zip(begins, ends, strict=True)],
                    }
                )

    named = stored.withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    found = named.mapInPandas(documents, "id string, start bigint, n_ids bigint, ids binary")
    return found.withColumn("id", F.col("id").cast("bigint"))

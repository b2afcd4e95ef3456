"""Exact deduplication that no popular text can slow down.

Equal texts are combined in three steps, each comparing whole texts beside
their digests: within a task (Spark's partial aggregation), within a salted
share of a digest, and over the winners of all shares. A text that makes up a
third of the corpus thus reaches the last step as one row for each salt. Runs
in Spark's own functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def row_key(id_col: str, content: str) -> Column:
    """A column `key` that tells rows apart by id and content; never null, so that one shuffle serves all steps."""
    return F.concat_ws(":", id_col, content).alias("key")


def text_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct normalised text: digest (SHA-256), keep_id, group_size.

    keep_id is the smallest id, null only if no row of the text has one.
    """
    own = docs.select(F.col(id_col).alias("id"), normalised(text).alias("content"))
    salted = (
        own.select("id", "content", F.sha2("content", 256).alias("digest"))
        .groupBy("digest", "content", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt"))
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return (
        salted.groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("digest", "keep_id", "group_size")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, digest, keep_id, group_size, kept.

    Of the rows with equal normalised texts exactly one is kept, that with the
    smallest id; rows that repeat this id as well count as copies of it. Rows
    without an id are kept only where no row of their text has one.
    """
    rows = (
        docs.select(F.col(id_col).alias("id"), F.sha2(normalised(text), 256).alias("digest"))
        .groupBy("id", "digest")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))).alias("copy")
    return (
        rows.join(text_groups(docs, id_col, text), "digest")
        .select("id", "digest", "keep_id", "group_size", copy)
        .select("id", "digest", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"))
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each normalised text, that with the smallest id; all columns stay.

    Dropped copies are looked up by id and digest, which spreads the copies of
    a popular text over all tasks.
    """
    digest = F.sha2(normalised(text), 256)
    groups = text_groups(docs, id_col, text).where("group_size > 1")
    dropped = (
        docs.select(F.col(id_col).alias("id"), digest.alias("digest"))
        .join(groups, "digest")
        .where(~F.col("id").eqNullSafe(F.col("keep_id")))
        .select(row_key("id", "digest"))
        .distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), digest.alias("digest"))
    left = rows.select("row", row_key("id", "digest")).join(dropped, "key", "left_anti")
    return left.dropDuplicates(["key"]).select("row.*")


#: The same result in DuckDB's SQL, over a view named documents.
EXACT_DUPLICATES_SQL = r"""
with texts as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents
),
ranked as (
    select *, min(doc_id) over same as keep_id, count(*) over same as group_size,
           row_number() over (partition by text_sha256 order by doc_id nulls last) = 1 as kept
    from texts window same as (partition by text_sha256)
)
select doc_id, keep_id, group_size, kept, text_sha256 from ranked
"""

"""Corpus jobs over the tables documents, pages, benchmark and labels.

Each takes the folder of the tables and returns one row per document, page or
piece, with digests of what the operator found where that is long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (
    contamination,
    exact_duplicates as exact,
    licenses,
    mixture,
    near_duplicates as near,
    packing,
    personal_data,
    quality,
    secrets,
    token_files,
    web_archive,
)
from fleetlake.llm.spans import listed
from fleetlake.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", licenses.licenses(docs).alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("bigint").alias("n_base"),
        F.array_min("phrase_starts").cast("bigint").alias("first_word"),
        F.array_max("phrase_starts").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrase_labels")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = near.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _digest(spans: Column) -> Column:
    return F.sha2(listed(spans), 256)


def _counts(kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in kinds]


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: spans by kind, then start."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select(
        "doc_id",
        *_counts(personal_data.BASE),
        _digest(F.concat(*personal_data.BASE)).alias("base_sha256"),
        listed(F.concat(*[kind.name for kind in personal_data.KINDS])).alias("spans"),
    )


def _by_start(kinds: tuple[str, ...]) -> Column:
    """Spans of several kinds by start, then kind as given."""
    ranked = [
        F.transform(kind, lambda s, at=place: F.struct(s["start"].alias("start"), F.lit(at).alias("rank"), s.alias("span")))
        for place, kind in enumerate(kinds)
    ]
    return F.transform(F.array_sort(F.concat(*ranked)), lambda s: s["span"])


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: spans by start, then kind."""
    docs = _table(spark, tables_dir, "documents")
    found = secrets.find_secrets(docs, ["doc_id"], secrets.train_ratios(secrets.labelled_samples(docs)))
    return found.select(
        "doc_id",
        *_counts(secrets.BASE),
        _digest(_by_start(secrets.BASE)).alias("base_sha256"),
        listed(_by_start((*secrets.BASE, "random"))).alias("spans"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to deduplicated WARC files and returns the headers read back from them."""
    path = work_dir(spark, "archives")
    web_archive.write_archives(_table(spark, tables_dir, "pages"), path)
    found = web_archive.resolve_revisits(web_archive.read_records(spark, path))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document piece in sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"))
    return packed.select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of equal texts stays, for each document."""
    found = exact.exact_duplicates(_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document by a model that never saw the held-out labels."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.train_quality(docs, _table(spark, tables_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    docs, benchmark = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = contamination.find_contamination(docs, benchmark).select("row.doc_id", "found.*")
    hits = contamination.covered_words(F.col("spans"))
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to token files and returns what each holds when read back."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path)
    found = token_files.read_token_files(spark, path)
    return found.select(F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mixture of all sources, repeats counted."""
    found = mixture.mix_sources(_table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )

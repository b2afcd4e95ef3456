"""Writes web pages as WARC archives in which equal pages are stored once.

Headers are grouped by payload digest; all but one page of a digest become
revisit records, which name the page that holds the payload. Records are rows
of text, so Spark's writer commits them and a lost executor leaves no half
archive behind. Reading resolves revisits by joining them to their originals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.hot_keys import join_spread

#: Payloads of fewer bytes are always stored: a revisit record would save nothing.
MINIMUM_BYTES = 1000
VERSION, END = "WARC/1.1\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def _record(kind: str, fields: dict[str, Column], payload: Column) -> Column:
    """A record without its final END; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields.items()]
    return F.concat(F.lit(f"{VERSION}WARC-Type: {kind}\r\n"), F.concat_ws("", *lines), F.lit("\r\n"), payload)


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record for each row (page_id, url, html) of `pages` to gzipped WARC files under `path`.

    Of pages with equal payloads of at least MINIMUM_BYTES the one with the
    largest id is a response and the others revisit it; rows that repeat this
    id and payload are responses too, and so are payloads without any id. Null
    html is an empty payload.
    """
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    html = F.coalesce(F.col("html"), F.lit(""))
    headers = pages.select(
        "page_id",
        F.regexp_replace("url", "[\r\n]", "").alias("url"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).alias("bytes"),
    )
    shared = (
        headers.where(F.col("bytes") >= MINIMUM_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1 and original is not null")
    )
    large = headers.where(F.col("bytes") >= MINIMUM_BYTES)
    revisits = join_spread(large, shared, ["digest"], by=["page_id", "url"]).where(
        ~F.col("page_id").eqNullSafe(F.col("original"))
    )
    common = {"WARC-Date": now, "WARC-Target-URI": F.col("url")}
    revisit_records = revisits.select(
        _record(
            "revisit",
            {"WARC-Record-ID": _urn(F.col("page_id"))}
            | common
            | {
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
                "WARC-Profile": F.lit(PROFILE),
                "WARC-Refers-To": _urn(F.col("original")),
                "Content-Length": F.lit(0),
            },
            F.lit(""),
        ).alias("record")
    )
    gone = revisits.select(F.col("page_id").alias("gone_id"), F.col("digest").alias("gone_digest")).distinct()
    kept = pages.select(
        "page_id", F.regexp_replace("url", "[\r\n]", "").alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest")
    ).join(gone, F.col("page_id").eqNullSafe(F.col("gone_id")) & (F.col("digest") == F.col("gone_digest")), "left_anti")
    responses = kept.select(
        _record(
            "response",
            {"WARC-Record-ID": _urn(F.col("page_id"))}
            | common
            | {
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
                "Content-Type": F.lit("text/html; charset=utf-8"),
                "Content-Length": F.octet_length("html"),
            },
            F.col("html"),
        ).alias("record")
    )
    responses.union(revisit_records).write.option("lineSep", END).option("compression", "gzip").text(path)


def _parse(record: bytes) -> tuple:
    """A whole record without its version line."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    number = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    payload = rest[: int(fields["Content-Length"])]
    stored = fields["WARC-Type"] == "response"
    digest = hashlib.sha1(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return (
        number("WARC-Record-ID"),
        fields["WARC-Type"],
        number("WARC-Refers-To"),
        digest,
        len(payload) if stored else None,
        payload if stored else None,
    )


def _record_size(record: bytes) -> int | None:
    """Bytes of a record with its END, by its header; None if the header isn't complete yet."""
    head, found, _ = record.partition(b"\r\n\r\n")
    if not found:
        return None
    length = next(int(line[15:]) for line in head.split(b"\r\n") if line.startswith(b"Content-Length:"))
    return len(head) + len(found) + length + len(END)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records from the pieces between version lines, which arrive in the order of the file.

    Addresses and payloads may hold the text of a version line, so a record
    ends where its header says and not at the next piece.
    """
    version = VERSION.encode()
    parts: list[bytes] = []
    size, whole_size = 0, None
    for batch in batches:
        rows = []
        for piece in batch["value"]:
            if not parts and not piece:
                continue  # what stands before the first record of a file
            size += len(piece) + (len(version) if parts else 0)
            parts.append(bytes(piece))
            if whole_size is None:
                whole_size = _record_size(version.join(parts))
            if whole_size is not None and size >= whole_size:
                rows.append(_parse(version.join(parts)))
                parts, size, whole_size = [], 0, None
        yield pd.DataFrame(rows, columns=["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under `path`; a revisit has no payload of its own."""
    pieces = spark.read.option("lineSep", VERSION).text(path)
    return pieces.select(F.col("value").cast("binary").alias("value")).mapInPandas(_records, RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Headers of all records, with the payload size that revisits take from their originals.

    Only originals that some record revisits are joined, and a page that makes up
    much of a crawl is spread over many tasks.
    """
    headers = records.drop("payload")
    stored = (F.col("record_type") == "response") & (F.col("payload_bytes") >= MINIMUM_BYTES)
    originals = (
        headers.groupBy("payload_digest", F.coalesce("refers_to", "page_id").alias("refers_to"))
        .agg(F.max(F.when(stored, F.col("payload_bytes"))).alias("full_bytes"), F.count("refers_to").alias("revisits"))
        .where("revisits > 0 and full_bytes is not null")
        .drop("revisits")
    )
    return join_spread(headers, originals, ["payload_digest", "refers_to"], by=["page_id"], how="left").select(
        "page_id",
        F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )

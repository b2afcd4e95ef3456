"""Finds benchmark passages in documents by Wu-Manber search over words.

All windows of ten consecutive benchmark words are searched at once. The last
two words under the search position tell how far it may move on without missing
a window; only where they end a window are whole windows compared.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import letter_words, utf8
from fleetlake.session import checkpoint_root

WINDOW_WORDS = 10
#: Benchmark words whose windows are searched in one pass; larger benchmarks take more passes.
PASS_WORDS = 1_000_000

RESULT = "n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"


class WindowSearch:
    """Search tables for the windows of `size` words in `items` (id, words), held in flat arrays.

    The benchmark's text is kept once; windows are places in it. A million words
    take about 50 MB.
    """

    def __init__(self, size: int, items: list[tuple[str | None, list[bytes]]]):
        self.size, self.block = size, min(2, size)
        self.names = [item for item, _ in items]
        self.text = b" ".join(word for _, words in items for word in words)
        lengths = np.fromiter((len(word) + 1 for _, words in items for word in words), np.int64)
        #: Where each word begins in the text, and where one more would.
        self.places = array("q", np.concatenate([[0], np.cumsum(lengths)]).tobytes())
        #: How far a search may move on from each block, by the block's hash; eight slots a word keep most of them free.
        self.mask = (1 << (8 * len(lengths)).bit_length()) - 1
        self.shifts = bytearray([size - self.block + 1]) * (self.mask + 1)

        starts, blocks, hashes, owners, base = array("i"), array("I"), array("q"), array("i"), 0
        for owner, (_, words) in enumerate(items):
            for end in range(self.block, len(words) + 1):
                block = crc32(b" ".join(words[end - self.block : end]))
                # A block ends a window wherever a whole window fits before it.
                slot = block & self.mask
                self.shifts[slot] = min(self.shifts[slot], max(0, size - end))
                if end >= size:
                    starts.append(base + end - size)
                    blocks.append(block)
                    hashes.append(hash(self.window(starts[-1])))
                    owners.append(owner)
            base += len(words)

        #: Distinct windows by the hash of their last block; those of window n belong to owners[first[n]:first[n + 1]].
        self.blocks, self.starts, self.first, self.owners = array("I"), array("i"), array("i"), array("i")
        for n in np.lexsort((owners, hashes, blocks)).tolist():
            known = len(self.starts) > 0 and self.window(self.starts[-1]) == self.window(starts[n])
            if not known:
                self.blocks.append(blocks[n])
                self.starts.append(starts[n])
                self.first.append(len(self.owners))
            if not known or self.owners[-1] != owners[n]:
                self.owners.append(owners[n])
        self.first.append(len(self.owners))

    def window(self, start: int) -> bytes:
        return self.text[self.places[start] : self.places[start + self.size] - 1]

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """End and items of each window that occurs."""
        size, shifts, mask, pair = self.size, self.shifts, self.mask, self.block == 2
        end = size
        while end <= len(words):
            block = crc32(words[end - 2] + b" " + words[end - 1] if pair else words[end - 1])
            step = shifts[block & mask]
            if not step:
                step = 1
                n = bisect_left(self.blocks, block)
                if n < len(self.blocks) and self.blocks[n] == block:
                    passage = b" ".join(words[end - size : end])
                    while n < len(self.blocks) and self.blocks[n] == block:
                        if self.window(self.starts[n]) == passage:
                            owners = self.owners[self.first[n] : self.first[n + 1]]
                            yield end, {self.names[o] for o in owners if self.names[o] is not None}
                        n += 1
            end += step


def search_tables(items: Iterable[tuple[str | None, bytes]], window_words: int = WINDOW_WORDS) -> list[WindowSearch]:
    """Tables for items (id, text); an item shorter than a window is one window of its own length."""
    by_size: dict[int, list[tuple[str | None, list[bytes]]]] = defaultdict(list)
    for item, text in items:
        words = letter_words(text)
        if words:
            by_size[min(window_words, len(words))].append((item, words))
    return [WindowSearch(size, own) for size, own in by_size.items()]


def hit_spans(words: list[bytes], searches: list[WindowSearch]) -> tuple[list[tuple[int, int]], list[str]]:
    """Merged word ranges inside occurring windows, and the ids of their items, sorted."""
    found, items = [], set()
    for search in searches:
        for end, own in search.occurrences(words):
            found.append((end - search.size, end))
            items |= own
    return merged(found), sorted(items)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges without overlaps, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def benchmark_passes(
    benchmark: DataFrame, item_col: str = "item_id", text: str = "text", pass_words: int = PASS_WORDS
) -> Iterator[Broadcast]:
    """Search tables of at most `pass_words` benchmark words each, or of one longer item."""
    context = benchmark.sparkSession.sparkContext
    items, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), utf8(text).alias("text"))
    for row in rows.where("text is not null").toLocalIterator():
        words = len(letter_words(row["text"]))
        if items and size + words > pass_words:
            yield context.broadcast(search_tables(items))
            items, size = [], 0
        items.append((row["item"], bytes(row["text"])))
        size += words
    yield context.broadcast(search_tables(items))


def _searched(text: str, tables: Broadcast) -> Column:
    @F.pandas_udf(RESULT)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            words = letter_words(content)
            spans, items = hit_spans(words, tables.value)
            rows.append((len(words), [{"start": a, "end": b} for a, b in spans], items))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search.asNondeterministic()(utf8(text))


def _joined(both: Column) -> Column:
    """Two results for the same text as one; overlapping ranges stay apart."""
    first, second = both[0], both[1]
    return F.struct(
        first["n_words"].alias("n_words"),
        F.concat(first["spans"], second["spans"]).alias("spans"),
        F.array_sort(F.array_union(first["items"], second["items"])).alias("items"),
    )


def covered_words(spans: Column) -> Column:
    """How many words lie in any of the ranges."""
    reached = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words"))
    return F.aggregate(
        F.array_sort(spans),
        reached,
        lambda at, span: F.struct(
            F.greatest(at["end"], span["end"]).alias("end"),
            (at["words"] + F.greatest(span["end"] - F.greatest(at["end"], span["start"]), F.lit(0))).alias("words"),
        ),
        lambda at: at["words"],
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", pass_words: int = PASS_WORDS
) -> DataFrame:
    """Rows (row, found): each row of `docs` as a struct, and the benchmark passages in its text.

    found holds n_words, spans (ranges of words inside occurring windows) and
    items (their ids as strings, sorted and distinct). Null texts have no
    words; benchmark rows without an id are searched but add nothing to items.
    """
    result = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    for number, tables in enumerate(benchmark_passes(benchmark, pass_words=pass_words)):
        if number == 0:
            result = result.withColumn("found", _searched("text", tables))
        else:
            checkpoint_root(docs.sparkSession)
            result = result.checkpoint().withColumn("more", _searched("text", tables))
            result = result.select("row", "text", _joined(F.array("found", "more")).alias("found"))
    return result.select("row", "found")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without the documents that hold a benchmark passage; all columns stay."""
    return find_contamination(docs, benchmark, text).where(F.size("found.spans") == 0).select("row.*")

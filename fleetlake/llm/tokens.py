"""Token ids of whole texts with a tokenizer of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

TOKENIZER = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers.
REMEMBERED = 700_000
#: Bytes of text after which a group of texts is encoded.
GROUP_BYTES = 16 << 20


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file at `path` (default: TOKENIZER in the folder TOKENIZER_DIR) for all executors."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


#: Letters without marks to combine, of which each has one lower-case form.
LATIN = "".join(letter for letter in map(chr, range(0x250)) if letter.isalpha() and len(letter.lower()) == 1)
#: A word of these letters, perhaps with marks behind them.
PLAIN = f"^[{LATIN}]+[{re.escape(punctuation)}]*$"


class WordIds:
    """Ids of texts as unsigned 32-bit numbers (little-endian, as on all of Spark's platforms).

    For tokenizers that drop white space and join nothing across it: the ids of
    a text are then those of its words, and most words of a corpus are repeats.
    Each word is looked up once for a group of texts. Words of Latin letters are
    remembered in lower case and without the marks behind them, and new ones skip
    the tokenizer's steps before the vocabulary's merges; trial words tell at the
    start whether the tokenizer gives the same ids that way.
    """

    TRIALS = ("the", "Word", "\u00c9t\u00e9", "Stra\u00dfe", "end.", "\u00f1o,", "So?!", "it'")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = Tokenizer.from_str(definition)
        self.merges.normalizer = None
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.recent: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.plain = PLAIN
        trials = [word.encode() for word in self.TRIALS]
        if list(self.encode_all(trials)) != list(self._whole(trials)):
            self.plain = "^$."  # no word
        self.recent.clear()

    def _whole(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word, by all steps of the tokenizer."""
        for word in words:
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            yield array("I", ids).tobytes()

    def _merged(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word of lower-case Latin letters."""
        for run in batched(words, 256):
            found = self.merges.encode(b" ".join(run).decode(), add_special_tokens=False)
            ids = array("I", found.ids).tobytes()
            ends = 4 * np.cumsum(np.bincount(found.word_ids, minlength=len(run)))
            yield from (ids[begin:end] for begin, end in pairwise([0, *ends.tolist()]))

    def _look_up(self, words: pa.Array, encode: Callable[[list[bytes]], Iterator[bytes]]) -> pa.Array:
        """The ids of each word, those of new ones by `encode`."""
        numbered = words.view(pa.binary()).dictionary_encode()
        own = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        recent, earlier = self.recent, self.earlier
        missing = [word for word in own if word not in recent]
        recent.update((word, earlier[word]) for word in missing if word in earlier)
        new = [word for word in missing if word not in earlier]
        recent.update(zip(new, encode(new), strict=True))
        return pa.array([recent[word] for word in own], pa.large_binary()).take(numbered.indices)

    def _encode_group(self, texts: list[bytes]) -> Iterator[bytes]:
        if len(self.recent) > REMEMBERED // 2:
            self.recent, self.earlier = {}, self.recent
        words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        numbered = words.values.dictionary_encode()
        is_plain = pc.match_substring_regex(numbered.dictionary, self.plain)
        plain, others = numbered.dictionary.filter(is_plain), numbered.dictionary.filter(pc.invert(is_plain))
        letters = self._look_up(pc.utf8_lower(pc.ascii_rtrim(plain, characters=punctuation)), self._merged)
        marks = self._look_up(pc.utf8_ltrim(plain, characters=LATIN), self._whole)
        both = pc.binary_join_element_wise(letters, marks, pa.scalar(b"", pa.large_binary()))
        found = pa.concat_arrays([both, self._look_up(others, self._whole)])
        # Plain words come first in `found`: where each word of the dictionary went.
        places = np.argsort(np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable"))
        ids = found.take(pa.array(places.astype(np.int32)[numbered.indices.to_numpy()]))
        if not len(ids):
            return iter([b""] * len(texts))
        _, offsets, joined = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()]
        joined = memoryview(joined or b"")
        return (bytes(joined[begin:end]) for begin, end in pairwise(ends.tolist()))

    def encode_all(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """All ids of each text; null has none."""
        group, size = [], 0
        for text in texts:
            group.append(text or b"")
            size += len(group[-1])
            if size >= GROUP_BYTES:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)

    def encode(self, text: bytes | None) -> bytes:
        """All ids of one text."""
        return next(self.encode_all([text]))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """One memory for all tasks of a Python worker."""
    return WordIds(definition)

"""Finds licence phrases, references and notices through their rarest words.

Document frequencies over the whole corpus tell which words are rare. An index
holds every place of every word of the templates. A text's own rarest licence
words are looked up in it: each says where a template would start, and where
enough of them agree, a template is proposed. Phrases are then verified word by
word, notices by a key phrase that must stand there. A shortened notice is found
by the words that it still has.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.license_texts import NOTICES, PHRASES, REFERENCES
from fleetlake.llm.words import letter_words, utf8

#: How many of a text's rarest words of a notice are looked up, how many must agree on its place, and the share that
#: these are of the looked-up words that stand there.
RARE_WORDS, LEAST_WORDS, AGREEMENT = 24, 6, 0.6
#: Words by which parts of a notice may be moved against its template.
DRIFT = 8

RESULT = (
    "n_words bigint, phrase_starts array<int>, phrase_labels array<string>, labels array<string>, score double"
)


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    #: Phrases of a notice, one of which it must hold; none: the template is a phrase itself.
    keys: tuple[tuple[bytes, ...], ...] = ()
    #: Whether the places of a phrase are reported.
    placed: bool = False

    @cached_property
    def postings(self) -> dict[bytes, list[int]]:
        """The places of each word."""
        found = defaultdict(list)
        for place, word in enumerate(self.words):
            found[word].append(place)
        return dict(found)


def templates() -> list[Template]:
    """All phrases, then all references, then all notices."""
    split = lambda text: tuple(text.encode().split())
    return [
        *(Template(label, split(phrase), placed=True) for phrase, label in PHRASES.items()),
        *(Template(label, split(phrase)) for phrase, label in REFERENCES.items()),
        *(Template(label, split(notice), tuple(map(split, keys))) for label, (notice, keys) in NOTICES.items()),
    ]


def word_frequencies(docs: DataFrame, text: str = "text") -> dict[bytes, int]:
    """In how many documents each word of the templates occurs; at most one row per such word is collected."""
    wanted = frozenset(word for template in templates() for word in template.words)

    @F.pandas_udf("array<string>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w.decode() for w in wanted.intersection(letter_words(t))])

    counts = docs.select(F.explode(present(utf8(text))).alias("word")).groupBy("word").count()
    return {row["word"].encode(): row["count"] for row in counts.collect()}


class LicenseIndex:
    """All words of the templates with their places, and how rare each is."""

    def __init__(self, frequencies: dict[bytes, int], known: Iterable[Template]):
        self.frequencies = frequencies
        self.notices: list[Template] = []
        self.phrases: dict[bytes, list[tuple[int, Template]]] = defaultdict(list)
        for template in known:
            if template.keys:
                self.notices.append(template)
            # A phrase with a word that no text has is in no text.
            elif all(word in frequencies for word in template.words):
                place = min(range(len(template.words)), key=lambda i: frequencies[template.words[i]])
                self.phrases[template.words[place]].append((place, template))

    def scan(self, words: list[bytes]) -> tuple[int, list[int], list[str], list[str], float]:
        """Word count, starts and labels of phrases, all labels, and the best match's score."""
        present = set(words)
        phrases = {
            word: own
            for word in self.phrases.keys() & present
            if (own := [posting for posting in self.phrases[word] if present.issuperset(posting[1].words)])
        }
        notices = [notice for notice in self.notices if any(map(present.issuperset, notice.keys))]
        rare = {notice.label: self._rarest(notice, present) for notice in notices}
        wanted = phrases.keys() | {word for own in rare.values() for word in own}
        places: dict[bytes, list[int]] = defaultdict(list)
        for at, word in enumerate(words if wanted else ()):
            if word in wanted:
                places[word].append(at)

        found = sorted(
            (start, template.label, template.placed)
            for word, own in phrases.items()
            for place, template in own
            for at in places[word]
            if (start := at - place) >= 0 and tuple(words[start : start + len(template.words)]) == template.words
        )
        scores = {notice.label: self._notice(notice, rare[notice.label], places, words) for notice in notices}
        scores = {label: score for label, score in scores.items() if score} | {label: 1.0 for _, label, _ in found}
        return (
            len(words),
            [start for start, _, placed in found if placed],
            [label for _, label, placed in found if placed],
            sorted(scores),
            max(scores.values(), default=0.0),
        )

    def _rarest(self, notice: Template, present: set[bytes]) -> list[bytes]:
        """The rarest words of a notice that a text has."""
        own = notice.postings.keys() & present
        return sorted(own, key=lambda word: (self.frequencies.get(word, 0), word))[:RARE_WORDS]

    def _notice(self, notice: Template, rare: list[bytes], places: dict[bytes, list[int]], words: list[bytes]) -> float:
        """The best share of rare words that agree where the notice starts, with a key phrase there; else 0."""
        votes = sorted((at - place, at, word) for word in rare for at in places[word] for place in notice.postings[word])
        agreeing, first, best = Counter(), 0, 0.0
        for last, (start, _, word) in enumerate(votes):
            agreeing[word] += 1
            if last + 1 < len(votes) and votes[last + 1][0] - votes[first][0] <= DRIFT:
                continue
            if len(agreeing) >= LEAST_WORDS:
                own = [at for _, at, _ in votes[first : last + 1]]
                begin, end = max(0, min(own) - DRIFT), max(own) + DRIFT
                there = len(set(words[min(own) : max(own) + 1]).intersection(rare))
                if len(agreeing) / there > max(best, AGREEMENT) and self._verified(notice, words[begin:end]):
                    best = len(agreeing) / there
            while first <= last and last + 1 < len(votes) and votes[last + 1][0] - votes[first][0] > DRIFT:
                agreeing -= Counter([votes[first][2]])
                first += 1
        return best

    @staticmethod
    def _verified(notice: Template, words: list[bytes]) -> bool:
        """Whether one of the notice's key phrases stands among the words."""
        return any(tuple(words[i : i + len(key)]) == key for key in notice.keys for i in range(len(words) - len(key) + 1))


def licenses(docs: DataFrame, text: str = "text") -> Column:
    """A struct column with what each text of `docs` says about licences.

    n_words; phrase_starts and phrase_labels, one entry per place of a phrase,
    by place; labels, sorted and distinct, of phrases, references and notices;
    score, 1 for a phrase or reference, else the share of the best notice's rare
    words that stand in its wording, else 0.
    Null and empty texts have no words and no labels.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenseIndex(word_frequencies(docs, text), templates()))

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [index.value.scan(letter_words(t)) for t in texts]
        return pd.DataFrame(rows, columns=["n_words", "phrase_starts", "phrase_labels", "labels", "score"])

    return scan.asNondeterministic()(utf8(text))

"""Find licence wordings in documents with a generalised suffix automaton of licence texts.

The automaton holds every run of words that occurs in a known phrase or notice. A document's
words are streamed through it; after each word its state tells the longest run ending there
that some licence text contains. Where such a run is long, or is a whole notice, it is a
match; matches of one notice that follow one another closely are chained, so that a notice
with a few changed words is still one span.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_texts import NOTICES, PHRASES

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_UPPER = {c: c + 32 for c in range(65, 91)}
#: Words in a row that make a match, unless a shorter notice stands there whole.
LONG = 6
#: Words between two matches of one notice that still belong to one span.
GAP = 4


def words_of(text: str | None) -> list[str]:
    """Words of letters and digits, with A-Z in lower case; characters beyond ASCII count as letters."""
    return _WORD.findall((text or "").translate(_UPPER))


class Automaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, texts: list[list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.texts: list[set[int]] = [set()]
        for n, text in enumerate(texts):
            last = 0
            for word in text:
                last = self._add(last, word)
            state = 0
            for word in text:  # every prefix, and so every run through its suffix links, occurs in text n
                state = self.next[state][word]
                up = state
                while up > 0 and n not in self.texts[up]:
                    self.texts[up].add(n)
                    up = self.link[up]

    def _state(self, length: int, link: int, follow: dict[str, int]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.texts.append(set())
        return len(self.next) - 1

    def _split(self, state: int, onto: int, word: str) -> int:
        """Gives the runs of ``onto`` that extend ``state`` by a word a state of their own, if they need one."""
        if self.length[onto] == self.length[state] + 1:
            return onto
        copy = self._state(self.length[state] + 1, self.link[onto], dict(self.next[onto]))
        self.link[onto] = copy
        while state >= 0 and self.next[state].get(word) == onto:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, self.next[last][word], word)
        return new

    def step(self, state: int, length: int, word: str) -> tuple[int, int]:
        """The state and length of the longest known run that ends in ``word``."""
        while word not in self.next[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            length = self.length[state]
        return self.next[state][word], length + 1


class Scanner:
    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]):
        texts = [(words_of(p), label, True) for p, label in phrases.items()]
        texts += [(words_of(t), label, False) for label, each in notices.items() for t in each]
        self.labels = [label for _, label, _ in texts]
        self.sizes = [len(words) for words, _, _ in texts]
        self.automaton = Automaton([words for words, _, _ in texts])
        self.known = self.automaton.next[0].keys()
        # By state: the whole phrases and the whole notices that end there.
        self.whole: dict[int, list[tuple[int, bool]]] = {}
        for n, (words, _, phrase) in enumerate(texts):
            state = length = 0
            for word in words:
                state, length = self.automaton.step(state, length, word)
            self.whole.setdefault(state, []).append((n, phrase))

    def scan(self, text: str | None) -> tuple[int, int, int | None, int | None, str, str, float, list[dict]]:
        words = words_of(text)
        auto, base, matches = self.automaton, [], []
        state = length = 0
        if self.known.isdisjoint(words):
            return len(words), 0, None, None, "", "", 0.0, []
        for at, word in enumerate(words):
            if word not in self.known:
                state = length = 0
                continue
            state, length = auto.step(state, length, word)
            if length < 2:
                continue
            up = state
            while up > 0:
                for n, phrase in self.whole.get(up, ()):
                    if self.sizes[n] <= length:
                        (base if phrase else matches).append((n, at + 1 - self.sizes[n], at + 1))
                up = auto.link[up]
            if length >= LONG:
                matches += [(n, at + 1 - length, at + 1) for n in auto.texts[state]]
        spans = self._chained(matches)
        covered = set().union(*(range(a, b) for _, a, b in base), *(range(s["first_word"], s["end_word"]) for s in spans))
        labels = {self.labels[n] for n, _, _ in base}
        starts = [a for _, a, _ in base]
        return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
                ",".join(sorted(labels | {s["label"] for s in spans})), len(covered) / len(words), spans)

    def _chained(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        """Spans of text covered by one notice each, the longest where several notices cover the same words."""
        spans: list[list[int]] = []
        for n, a, b in sorted(matches):
            if spans and spans[-1][0] == n and a <= spans[-1][2] + GAP:
                spans[-1][2] = max(b, spans[-1][2])
            else:
                spans.append([n, a, b])
        kept: list[list[int]] = []
        for n, a, b in sorted(spans, key=lambda s: (s[1] - s[2], s[1], s[0])):
            if all(b <= x or y <= a for _, x, y in kept):
                kept.append([n, a, b])
        return [{"label": self.labels[n], "first_word": a, "end_word": b} for n, a, b in sorted(kept, key=lambda s: s[1])]


@lru_cache(1)
def scanner() -> Scanner:
    return Scanner(PHRASES, NOTICES)


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What licence wordings each row of ``docs`` holds.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for the places
    where a phrase that names a licence stands (words count from 0, null if there is none);
    ``labels`` with those of covered notices too; ``score``, the share of words covered; and
    ``spans``, the covered stretches with their labels. Null texts count as empty: no words, no
    labels, score 0. Repeated rows and null ids get a row each.
    """
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    schema = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double, spans array<struct<label: string, first_word: long, end_word: long>>")

    @F.pandas_udf(schema)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scanner().scan(t) for t in texts], columns=columns)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col)).alias("s")).select("doc_id", "s.*")

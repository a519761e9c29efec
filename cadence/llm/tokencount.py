"""Exact token counts of byte-level BPE, for a text and for each of its prefixes.

The encoding of a prefix ends in exactly one token, and what stands before that token is the
encoding of a shorter prefix. So one pass over a word finds the count at every prefix: the
last token is the one that fits the encoding before it, and the count is one more than the
count there. The counts at all prefixes are stored with each text, in about one byte a character:
"how many tokens are the first n characters" is then a lookup. What they say about budgets is stored
too, in about one byte a token: so is "how much of this text fits into n tokens", for any n.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the tokenizer splits texts before it merges bytes.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACES = regex.compile(r"\s+")
_DOUBLE = re.compile(r"\s\s")
#: Words, and parts of texts, whose counts one Python worker keeps.
_KEPT = 400_000


def byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write each byte as a printable character: itself if it is one, else the next one from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Results of a function by its argument, the first ``_KEPT`` of them kept: frequent words come early."""

    def __init__(self, function: Callable[[str], object]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> object:
        found = self.function(key)
        if len(self) < _KEPT:
            self[key] = found
        return found


class PrefixCounter:
    """Counts tokens as the vocabulary file at ``path`` (byte-level BPE, JSON) gives them.

    Special tokens of the file that stand in a text count as one token each.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = byte_of_symbol()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self._split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        ids = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.tokens = {bytes(symbols[c] for c in t): i for t, i in ids.items()}
        self.text_of = {i: t for t, i in self.tokens.items()}
        self.ending = ahocorasick.Automaton()
        for token, i in self.tokens.items():
            self.ending.add_word(token.decode("latin-1"), (len(token), i))
        self.ending.make_automaton()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (n, ids[a + b]) for n, (a, b) in enumerate(pairs)}
        self.stay_apart = lru_cache(1 << 18)(self._stay_apart)
        self.word = Remembered(lambda word: self.word_prefixes(word.encode())).__getitem__
        self.part = Remembered(self._part).__getitem__

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens together gives those two tokens again."""
        units = [self.tokens[bytes([b])] for b in self.text_of[left] + self.text_of[right]]
        while len(units) > 1:
            best = min(range(len(units) - 1), key=lambda i: self.merges.get((units[i], units[i + 1]), (1 << 30,))[0])
            merged = self.merges.get((units[best], units[best + 1]))
            if merged is None:
                break
            units[best:best + 2] = [merged[1]]
        return units == [left, right]

    def word_prefixes(self, word: bytes) -> list[int]:
        """Token counts of ``word[:0]``, ``word[:1]``, ... ``word``, for a word that the tokenizer does not split."""
        counts, last = [0] * (len(word) + 1), [-1] * (len(word) + 1)
        for end, (size, token) in self.ending.iter(word.decode("latin-1")):  # at each end, the longest first
            start = end + 1 - size
            if not counts[end + 1] and (start == 0 or self.stay_apart(last[start], token)):
                counts[end + 1], last[end + 1] = counts[start] + 1, token
        return counts

    def _stretches(self, text: str) -> Iterator[tuple[int, str, bool]]:
        """``text`` as ordinary stretches and special tokens, each with its start."""
        at = 0
        for m in self._split.finditer(text) if self._split else ():
            yield at, text[at:m.start()], False
            yield m.start(), m[0], True
            at = m.end()
        yield at, text[at:], False

    def prefixes(self, text: str) -> np.ndarray:
        """Token counts of ``text[:0]``, ``text[:1]``, ... ``text``."""
        counts = np.zeros(len(text) + 1, np.int64)
        base, open_text, before_open = 0, "", 0  # the ordinary text since the last special token, and the count before it
        for at, stretch, special in self._stretches(text):
            if special:
                for i in range(1, len(stretch)):  # until it is complete, it is ordinary text
                    counts[at + i] = before_open + sum(self.word(w)[-1] for w in _WORDS.findall(open_text + stretch[:i]))
                base += 1
                counts[at + len(stretch)] = base
                continue
            open_text, before_open = stretch, base
            spaces, before = "", 0
            for word in _WORDS.findall(stretch):
                table = self.word(word)
                for i, size in enumerate(accumulate(len(c.encode()) for c in word), 1):
                    counts[at + i] = base + table[size]
                if spaces and _SPACES.match(word):  # white space at the end of a prefix stays together
                    counts[at + 1] = before + self.word(spaces + word[0])[-1]
                spaces, before = word if _SPACES.fullmatch(word) else "", base
                base += table[-1]
                at += len(word)
        return counts

    def _part(self, part: str) -> bytes:
        """Token counts of ``part[:1]``, ``part[:2]``, ... ``part``, as 32-bit integers; white space stands at its start only."""
        counts, base = array("I"), 0
        for word in _WORDS.findall(part):
            table = self.word(word)
            ends = range(1, len(table)) if word.isascii() else accumulate(len(c.encode()) for c in word)
            counts.extend([base + table[i] for i in ends])
            base += table[-1]
        return counts.tobytes()

    def _parts(self, text: str) -> list[str] | None:
        """``text`` in parts that the tokenizer treats one by one, or None if it has no such simple form."""
        if not text or text[0].isspace() or text[-1].isspace() or _DOUBLE.search(text) or any(map(text.__contains__, self.special)):
            return None
        first, *others = text.replace("\n", " \n").split(" ")
        return [first, *map(_with_space, others)]

    def stored(self, text: str) -> np.ndarray:
        """The same as ``prefixes``, put together from the counts kept for parts of earlier texts."""
        parts = self._parts(text)
        if parts is None:
            return self.prefixes(text)
        tables = list(map(self.part, parts))
        counts = np.zeros(len(text) + 1, np.int64)
        counts[1:] = np.frombuffer(b"".join(tables), "<u4")
        ends = np.cumsum([len(p) for p in parts])
        last = np.cumsum(counts[ends])  # so far, each part's own count stands at its end
        counts[ends[0] + 1:] += np.repeat(last[:-1], np.diff(ends))
        return counts


def _with_space(part: str) -> str:
    return part if part[0] == "\n" else " " + part


def prefix_steps(counts: np.ndarray) -> bytes:
    """The token counts of all prefixes, as the change that each character brings: a longer prefix can have fewer tokens.

    A change is one signed byte, after a byte 127 (or -127) for every 127 tokens more (or fewer).
    """
    changes = np.diff(counts)
    if not len(changes) or max(changes.max(), -changes.min()) < 127:
        return changes.astype(np.int8).tobytes()
    full, rest = np.divmod(np.abs(changes), 127)
    steps = np.repeat(127 * np.sign(changes), full + 1)
    steps[np.cumsum(full + 1) - 1] = np.sign(changes) * rest
    return steps.astype(np.int8).tobytes()


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token counts of ``text[:0]``, ``text[:1]``, ... ``text``, from its ``prefix_steps``."""
    changes = np.frombuffer(steps, np.int8)
    return np.concatenate([[0], np.cumsum(changes, dtype=np.int64)[np.abs(changes) != 127]])


def tokens_of_prefix(steps: Column, chars: Column) -> Column:
    """Tokens of the first ``chars`` characters of each text (all, if it has no more), from the column ``prefix_steps`` of ``token_counts``."""
    @F.pandas_udf("long")
    def looked_up(found: pd.Series, ends: pd.Series) -> pd.Series:
        tables = map(prefix_counts, found)
        return pd.Series([int(t[min(end, len(t) - 1)]) for t, end in zip(tables, ends)], dtype="int64")

    return looked_up(steps, chars)


def budget_steps(counts: np.ndarray) -> bytes:
    """From the token counts of all prefixes: by how many characters the longest prefix grows with each further token allowed.

    A step is one byte, after a byte 255 for every 255 characters. The first step is for no token at all.
    """
    longest = np.zeros(counts[-1] + 1, np.int64)
    within = np.flatnonzero(counts <= counts[-1])
    np.maximum.at(longest, counts[within], within)
    full, rest = np.divmod(np.diff(np.maximum.accumulate(longest), prepend=0), 255)
    steps = np.full(full.sum() + len(rest), 255, np.uint8)
    steps[np.cumsum(full + 1) - 1] = rest
    return steps.tobytes()


def longest_prefix(steps: bytes, limit: int) -> int:
    """Characters of the longest prefix with at most ``limit`` tokens."""
    found = np.frombuffer(steps, np.uint8)
    ends = np.flatnonzero(found != 255)
    return int(found[:ends[min(limit, len(ends) - 1)] + 1].sum(dtype=np.int64))


def fitting_chars(steps: Column, limit: int) -> Column:
    """Characters of each text that fit into ``limit`` tokens, from the column ``budget_steps`` of ``token_counts``."""
    @F.pandas_udf("long")
    def looked_up(found: pd.Series) -> pd.Series:
        return pd.Series([longest_prefix(s, limit) for s in found], dtype="int64")

    return looked_up(steps)


@lru_cache(1)
def counter(path: str) -> PrefixCounter:
    """The counter of a vocabulary file, kept by each Python worker."""
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, budget_steps, prefix_steps`` of each row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE vocabulary (JSON) that every worker can
    read. ``n_bytes`` is the UTF-8 length; ``over_limit`` says whether the text has more than
    ``limit`` tokens. ``budget_steps`` tells ``fitting_chars`` how much of the text fits into any
    number of tokens, and ``prefix_steps`` tells ``tokens_of_prefix`` how many tokens any prefix has, both without
    the text. Null texts count as empty ones. Repeated rows and null ids get a row each.
    """
    @F.pandas_udf("n_tokens long, budget_steps binary, prefix_steps binary")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counts = map(counter(tokenizer).stored, texts)
        return pd.DataFrame([(int(c[-1]), budget_steps(c), prefix_steps(c)) for c in counts], columns=["n_tokens", "budget_steps", "prefix_steps"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("c"))
            .select("doc_id", "n_bytes", "c.n_tokens", (F.col("c.n_tokens") > limit).alias("over_limit"), "c.budget_steps", "c.prefix_steps"))

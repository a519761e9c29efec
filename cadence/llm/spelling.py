"""Group spelling variants: words that differ by one letter, and the frequent word that a rare one stands for.

Comparing all words with each other would be quadratic. Instead every word's possible edits are
generated and looked up in a Bloom filter of the vocabulary, which every task holds. The filter
is sharded by word length, since an edit has a known length, and blocked: all bits of a word lie
in one 64-bit block, so that a lookup touches memory once. Only edits that may be words are
shuffled, as keys, to an exact join with the vocabulary.

A word's letters give a polynomial as its key, so the key of an edit follows from that of the
word without building the text. Words of any length are cheap that way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import freeze

#: Runs of Latin letters, with and without accents.
WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits of the filter per word, and its largest size in blocks of 64 bits (32 MB). A fuller filter lets more edits through to the join.
BITS_PER_WORD = 32
MAX_BLOCKS = 1 << 22
#: Words of this length and longer ones share a shard.
LAST_SHARD = 64
_AT_ONCE = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: words of ``min_chars`` letters or more, A-Z in lower case, that occur ``min_count`` times or more in all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0))).alias("word")).where(F.length("word") >= min_chars)
    return (words.select(F.translate("word", UPPER, LOWER).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


@dataclass
class Letters:
    """The letters of some words in a row: ``code`` of each, its word's number and its place there."""

    code: np.ndarray
    word: np.ndarray
    place: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Letters:
        size = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), size)
        place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
        return cls(np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64), word, place, size)

    def powers(self) -> np.ndarray:
        base = np.full(int(self.size.max(initial=0)) + 1, _BASE, np.uint64)
        base[0] = 1
        return np.cumprod(base, dtype=np.uint64)


def keys(words: list[str]) -> np.ndarray:
    """The polynomial of each word's letters modulo 2^64."""
    letters = Letters.of(words)
    ends = np.cumsum(letters.size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters.code + np.uint64(1)) * letters.powers()[letters.place], dtype=np.uint64)])
    return sums[ends] - sums[ends - letters.size]


def edits(words: list[str], alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The edits of ``words`` in parts: number of the word, key of the edit, and its length.

    Every letter is deleted, and replaced by each later one of the sorted ``alphabet``. The other
    replacements and all insertions are edits of the word on the other side.
    """
    letters = Letters.of(words)
    powers, one = letters.powers(), np.uint64(1)
    terms = (letters.code + one) * powers[letters.place]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    ends = np.cumsum(letters.size)
    first, last = sums[ends - letters.size], sums[ends]
    for start in range(0, len(terms), max(1, _AT_ONCE // (len(alphabet) + 1))):
        at = np.arange(start, min(len(terms), start + max(1, _AT_ONCE // (len(alphabet) + 1))))
        word, place, code = letters.word[at], letters.place[at], letters.code[at]
        # Of equal letters in a row, deleting one or another gives the same.
        new = (place == 0) | (code != letters.code[at - 1])
        deleted = (sums[at] - first[word]) + (last[word] - sums[at + 1]) * _INVERSE
        yield word[new], deleted[new], letters.size[word[new]] - 1
        row, letter = np.nonzero(alphabet[None, :] > code[:, None])
        replaced = (last[word] - first[word])[row] + (alphabet[letter] - code[row]) * powers[place[row]]
        yield word[row], replaced, letters.size[word[row]]


@dataclass
class Filter:
    """A Bloom filter with a shard per word length, of ``blocks[length]`` blocks from ``first[length]`` on."""

    first: np.ndarray
    blocks: np.ndarray
    bits: np.ndarray

    @classmethod
    def sized(cls, words_by_length: dict[int, int], max_blocks: int = MAX_BLOCKS) -> Filter:
        count = np.zeros(LAST_SHARD + 1)
        for length, n in words_by_length.items():
            count[length] = n
        share = min(1.0, (max_blocks - LAST_SHARD - 1) / max(1.0, count.sum() * BITS_PER_WORD / 64))
        blocks = (count * BITS_PER_WORD / 64 * share).astype(np.int64) + 1
        return cls(np.cumsum(blocks) - blocks, blocks, np.zeros(int(blocks.sum()), np.uint64))

    def places(self, key: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each key, and its bits there."""
        shard = np.minimum(size, LAST_SHARD)
        mixed = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        block = self.first[shard] + ((mixed >> np.uint64(32)) * self.blocks[shard].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(len(key), np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
        return block, bits

    def may_hold(self, key: np.ndarray, size: np.ndarray) -> np.ndarray:
        block, bits = self.places(key, size)
        return self.bits[block] & bits == bits


def _filter(vocabulary: DataFrame) -> Filter:
    """The filter of ``vocabulary(word, key)``. Bits are joined per block by Spark, so at most ``MAX_BLOCKS`` small rows come back."""
    shard = F.least(F.length("word"), F.lit(LAST_SHARD)).alias("size")
    found = Filter.sized({r["size"]: r["n"] for r in vocabulary.groupBy(shard).agg(F.count(F.lit(1)).alias("n")).collect()})
    layout = Filter(found.first, found.blocks, np.zeros(0, np.uint64))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block, bits = layout.places(batch["key"].to_numpy().view(np.uint64), batch["size"].to_numpy())
            yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})

    rows = (vocabulary.select("key", shard).mapInPandas(placed, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))).toPandas()
    found.bits[rows["block"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return found


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of words in ``vocabulary(word, n)`` that are one inserted, deleted or replaced letter apart,
    both ways round. Words must be distinct and consist of letters as in ``WORD``."""
    @F.pandas_udf("long")
    def key(words: pd.Series) -> pd.Series:
        return pd.Series(keys(list(words)).view(np.int64))

    known = freeze(vocabulary.select("word", "n", key("word").alias("key")))
    letters = known.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters), np.uint64)
    shared = known.sparkSession.sparkContext.broadcast(_filter(known))

    def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["key"].to_numpy()
            for word, edit, size in edits(list(batch["word"]), alphabet):
                hit = shared.value.may_hold(edit, size)
                yield pd.DataFrame({"key": own[word[hit]], "near_key": edit[hit].view(np.int64)})

    maybe = known.select("word", "key").mapInPandas(probed, "key long, near_key long")
    other = known.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("key").alias("near_key"))
    pairs = maybe.join(other, "near_key").join(known, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where one arrives by going on from form to form. The way doubles with every step."""
    found = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        on = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = freeze(found.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if found.where("moved").isEmpty():
            return found.drop("moved")
        found = found.drop("moved")


def variants(docs: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``word_counts``.

    ``n`` counts its occurrences and ``n_near`` the words one letter apart from it. ``form`` is the
    most frequent of these (of equally frequent ones the first in code-point order), with its count
    ``form_n``, if it occurs at least ``times`` times as often as the word; else both are null.
    ``root`` is where one arrives by following forms, the word itself if it has none. Null and
    empty texts have no words; repeated rows count each.
    """
    counts = freeze(word_counts(docs, text_col, min_chars, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("best.less") >= times * F.col("n")
    formed = freeze(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.word")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

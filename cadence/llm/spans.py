"""Remove passages that stand in several documents, or several times in one.

Windows of equally many words are hashed, in lower case, and joined across all documents; words
covered by any window but the first of its kind are cut out. Windows begin and end at marks that
the text itself sets: where sentences start and, in long sentences, at the word whose hash is
lowest nearby. Two copies of a passage so have the same marks, whatever stands around them and
wherever they begin and end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .graph import freeze, row_key

#: No stretch of this many words is without a mark. A power of two.
MARK_EVERY = 16
#: Texts that are hashed at once.
TEXTS = 256

_BREAK = re.compile(r"(?<=[.!?])\s+|(?<!\s)\s*\n\s*|(?<=[\u3002\uff01\uff1f])\s*")
#: Chinese and Japanese characters: each counts as a word.
_SIGNS = "\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: One in four characters of Thai, Lao, Tibetan, Burmese and Khmer, whose words are not spaced either: a word is counted from each.
_LETTERS = "".join(chr(c) for first, end in ((0x0E00, 0x10A0), (0x1780, 0x1800)) for c in range(first, end, 4))
_UNSPACED = re.compile(f"[{_SIGNS}{_LETTERS}]")
_WORD = re.compile(f"[{_SIGNS}]|[{_LETTERS}][^\\s{_SIGNS}{_LETTERS}]*|[^\\s{_SIGNS}{_LETTERS}]+")
_BASE = 0x9E3779B97F4A7C15


def _sentences(text: str) -> list[list[str]]:
    """The words of each sentence, in lower case."""
    words = str.split if text.isascii() or not _UNSPACED.search(text) else _WORD.findall
    return [words(s) for s in _BREAK.split(text.lower())]


def _marks(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The words that are marks: all in ``starts``, and the lowest hash of every ``MARK_EVERY`` words without one of those."""
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    lowest[starts] = starts
    width = 1
    while width < MARK_EVERY:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    return np.union1d(starts, (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64))


def runs(texts: list[str], min_words: int) -> dict[str, np.ndarray]:
    """The windows of ``min_words`` words from each mark and up to each end of a sentence, of all texts: ``row`` of the text,
    first and last word, ``hash``.

    A window's hash is a polynomial of its words' hashes modulo 2^64, taken from running sums.
    """
    size, starts = [0], [0]

    def words() -> Iterator[list[str]]:
        for text in texts:
            for sentence in _sentences(text):
                starts.append(starts[-1] + len(sentence))
                yield sentence
            size.append(starts[-1])

    hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words())), np.uint64)
    n, past = len(hashes), np.array(size)
    edges = np.unique(starts)
    marks = _marks(hashes, edges[edges < n])
    forward = marks[marks + min_words <= past[np.searchsorted(past, marks, side="right")]]
    backward = edges[1:][edges[1:] - min_words >= past[np.searchsorted(past, edges[1:]) - 1]]
    at = np.union1d(forward, backward - min_words)
    power, inverse = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]), dtype=np.uint64)
                      for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:n], dtype=np.uint64)])
    row = np.searchsorted(past, at, side="right") - 1
    i = (at - past[row]).astype(np.int32)
    return {"row": row, "i": i, "j": i + np.int32(min_words - 1), "hash": ((sums[at + min_words] - sums[at]) * inverse[at]).view(np.int64)}


def cut(text: str, covered: list[int], min_words: int) -> tuple[str, int]:
    """``text`` without the ``min_words`` words from each in ``covered`` on, and how many sentences lost words."""
    starts = np.array([m.start() for m in _WORD.finditer(text)])
    gone = np.zeros(len(starts) + 1, np.int64)
    for i in covered:
        gone[i] += 1
        gone[i + min_words] -= 1
    gone = np.cumsum(gone[:-1]) > 0
    sentences = np.searchsorted([m.end() for m in _BREAK.finditer(text)], starts[gone], side="right")
    # Kept and cut stretches take turns; white space goes with the word before it.
    turns = np.flatnonzero(np.diff(gone)) + 1
    places = [0, *starts[turns].tolist(), len(text)]
    kept = "".join(text[a:b] for a, b in list(zip(places, places[1:]))[int(gone[0])::2])
    return kept.rstrip() if gone[-1] else kept, len(np.unique(sentences))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and a column ``cut_sentences``.

    ``cut_sentences`` counts the sentences that lost words. Whole sentences that stand elsewhere
    too are cut if they have ``min_words`` words or more together. So is any other stretch with
    ``min_words + MARK_EVERY`` words or more, up to a rest of fewer than ``MARK_EVERY`` words where
    it begins or ends within a sentence. The first place stays:
    that of the smallest id, then the earliest in its text. A document made of repeats alone
    keeps its row with an empty text, and one that says the same over and over keeps it once.
    Null texts stay null. Rows with equal id and text are one
    document, delivered twice, and keep the same passages. Null ids come before all others.
    """
    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    kind = docs.schema[id_col].dataType.simpleString()

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.iloc[at:at + TEXTS]
                found = runs(list(part["text"]), min_words)
                row = found["row"]
                yield pd.DataFrame({"_id": part["_id"].array[row], "_text": part["_text"].array[row], "i": found["i"], "hash": found["hash"]})

    found = texts.mapInPandas(spans, f"_id {kind}, _text long, i int, hash long")
    # Most windows stand in one place only: their hashes alone are counted, and places looked at for the others.
    repeated = freeze(found.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    found = freeze(found.join(repeated, "hash", "left_semi"))
    place = F.struct("_id", "_text", "i")
    first = freeze(found.groupBy("hash").agg(F.min(place).alias("first")))
    covered = (found.join(first, "hash").where(~place.eqNullSafe(F.col("first")))
               .groupBy(F.col("_id").alias("_cid"), F.col("_text").alias("_ctext"))
               .agg(F.collect_set("i").alias("_covered")))
    covered = freeze(covered)

    @F.pandas_udf("text string, n int")
    def shortened(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        done = [(t, 0) if s is None else cut(t, s, min_words) for t, s in zip(text, spans)]
        return pd.DataFrame(done, columns=["text", "n"])

    joined = docs.join(covered, docs[id_col].eqNullSafe(covered._cid) & (F.xxhash64(docs[text_col]) == covered._ctext), "left")
    new = joined.withColumn("_new", shortened(F.col(text_col), F.col("_covered")))
    others = [F.col(c) for c in docs.columns if c not in (text_col, "cut_sentences")]
    return new.select(*others, F.col("_new.text").alias(text_col), F.col("_new.n").alias("cut_sentences"))

"""Find benchmark items that occur in training documents, with a few edits allowed.

An item may differ from a passage by a share of its length. With an error budget of k edits,
the item is cut into k + 1 pieces; k edits cannot touch them all, so at least one piece
stands in the passage unchanged. All pieces are looked for at once, and around each hit the
item is compared with the text by Myers' bit-parallel edit distance; where many hits lie close
together, in one go. Short items must stand unchanged: anywhere if they have several words, but
those of one or two words could be part of any prose and count only as whole lines or sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import row_key, rows_of

#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000
#: Short items with fewer words count only as whole lines or sentences.
FEW_WORDS = 3

_STOP = re.compile(r"([.!?]+)(?:\s+|$)|([\u3002\uff01\uff1f]+)\s*")


def normal(text: str | None) -> str:
    """Lower case, with runs of white space as one space."""
    return " ".join((text or "").lower().split())


def edges(text: str) -> tuple[set[int], set[int]]:
    """Where lines and sentences of ``text`` start and end in its normal form; a sentence ends before its full stop and behind it."""
    starts, ends, at = set(), set(), 0
    for line in filter(None, map(normal, text.splitlines())):
        starts.add(at)
        for stop in _STOP.finditer(line):
            ends |= {at + stop.start(), at + stop.end(stop.lastindex)}
            starts.add(at + stop.end())
        ends.add(at + len(line))
        at += len(line) + 1
    return starts, ends


def budget(length: int, max_error: float) -> int:
    return int(length * max_error)


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` consecutive pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def nearest(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance between ``item`` and any substring of ``text``, and where the first such substring ends."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score, best, end = full, 0, len(item), len(item), 0
    for at, c in enumerate(text, 1):
        same = where.get(c, 0) | down
        diagonal = (((same & up) + up) ^ up) | same
        right, left = down | ~(diagonal | up) & full, up & diagonal
        if right & top:
            score += 1
        elif left & top:
            score -= 1
            if score < best:
                best, end = score, at
        right <<= 1
        up, down = (left << 1 | ~(diagonal | right)) & full, right & diagonal & full
    return best, end


def joined(text: str, at: int) -> bool:
    """Whether the characters before and at ``at`` belong to one word or number."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def stretches(starts: set[int], length: int, errors: int) -> list[tuple[int, int]]:
    """Where passages that start near ``starts`` can lie. Those that mostly overlap are one stretch, so that no part of a
    text is compared more than a few times however many hits it has."""
    found: list[tuple[int, int]] = []
    for start in sorted(starts):
        low, high = max(0, start - errors), start + length + errors
        if found and low <= found[-1][1] - length // 2:
            found[-1] = found[-1][0], high
        else:
            found.append((low, high))
    return found


class Finder:
    """Searches texts for a block of benchmark items."""

    def __init__(self, items: list[tuple[int | None, str]], max_error: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(key, text, budget(len(text), max_error) if len(text) >= min_chars else 0) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, errors) in enumerate(self.items):
            for offset, piece in pieces(text, errors):
                places.setdefault(piece, []).append((n, offset))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()
        self.nearest = lru_cache(1 << 14)(nearest)

    def search(self, text: str) -> dict[int, tuple[int, int]]:
        """Item number -> (distance, end in the normal text) of its best passage within budget."""
        raw, text, whole = text or "", normal(text), None
        best: dict[int, tuple[int, int]] = {}
        starts: dict[int, set[int]] = {}
        for last, (length, found) in self.pieces.iter(text):
            for n, offset in found:
                item = self.items[n][1]
                if len(item) >= self.min_chars:
                    start, errors = last + 1 - length - offset, self.items[n][2]
                    if -errors <= start <= len(text) - len(item) + errors:  # else too much of the item lies outside the text
                        starts.setdefault(n, set()).add(start)
                elif n not in best:
                    if item.count(" ") + 1 >= FEW_WORDS:
                        apart = not (joined(text, last + 1 - length) or joined(text, last + 1))
                    else:
                        whole = whole or edges(raw)
                        apart = last + 1 - length in whole[0] and last + 1 in whole[1]
                    if apart:
                        best[n] = 0, last + 1
        for n, places in starts.items():
            _, item, errors = self.items[n]
            for low, high in stretches(places, len(item), errors):
                distance, end = self.nearest(item, text[low:high])
                if distance <= errors and (n not in best or distance < best[n][0]):
                    best[n] = distance, low + end
                    if distance == 0:
                        break
        return best


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for key, text in benchmark.select(id_col, text_col).toLocalIterator():
        text = normal(text)
        if text:
            block.append((key, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_id_col: str = "item_id", item_text_col: str = "text", max_error: float = 0.05,
          min_chars: int = 24) -> DataFrame:
    """One row per document and benchmark item it holds: ``doc_id, item_id, distance, ends_at, text_key``.

    ``distance`` is the smallest number of edits between the item and a passage of the
    document, at most ``max_error`` times the item's length; ``ends_at`` is where that passage
    ends in the lower-cased text with single spaces. Items under ``min_chars`` characters
    match only unchanged; with fewer than ``FEW_WORDS`` words, only lines and sentences (one or
    several) that equal them. Null and empty texts match nothing.
    Repeated rows on either side are reported each. The benchmark is read in blocks of
    bounded size, each with its own pass over the documents, so its size is not limited.
    """
    spark = docs.sparkSession
    schema = "_id {}, _text long, item_id {}, distance int, ends_at long".format(
        docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString())
    texts = docs.select(*row_key(id_col, text_col), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, item_id_col, item_text_col):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            finder = Finder(shared.value, max_error, min_chars)
            for batch in batches:
                rows = [(key, text_key, finder.items[n][0], distance, end)
                        for key, text_key, text in zip(batch["_id"].astype(object), batch["_text"], batch["text"])
                        for n, (distance, end) in finder.search(text).items()]
                yield pd.DataFrame(rows, columns=["_id", "_text", "item_id", "distance", "ends_at"])

        found = found.union(texts.mapInPandas(search, schema))
    return found.select(F.col("_id").alias("doc_id"), "item_id", "distance", "ends_at", F.col("_text").alias("text_key"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_error: float = 0.05) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = leaks(docs, benchmark, id_col, text_col, max_error=max_error)
    return rows_of(docs, found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).distinct(),
                   id_col, text_col, "left_anti")

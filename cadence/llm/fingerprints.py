"""Fingerprints that show how much two texts have in common, and a search for near ones.

The words and word pairs of a text are hashed, and every hash votes on each bit with the weight
of its term: pairs count more than single words, and repeats less and less. Texts that share much
agree in most bits, so the share of equal bits tells the cosine between their weighted terms
(SimHash).

Near fingerprints are found by tables of permuted blocks: of ``BLOCKS`` blocks at least one is
equal in fingerprints that differ in fewer bits, so each table lists all fingerprints under
another block, and those that meet there are compared.
"""

from __future__ import annotations

import re
from math import pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

BITS = 128
#: Blocks of a fingerprint, 32 bits each: a search finds all that differ in fewer bits than there are blocks.
BLOCKS = 4
#: Weights of a word and of a pair of words that occur once.
WORD_WEIGHT, PAIR_WEIGHT = 2, 8
#: Parts that an entry of a block table is dealt to, in case very many fingerprints share a block.
PARTS = 16

#: Characters of scripts without spaces between words: each is taken for a word.
_SIGNS = "฀-໿က-႟ក-៿々-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"
_SIGN = re.compile(f"[{_SIGNS}]")
_WORD = re.compile(f"[{_SIGNS}]|[^\\s{_SIGNS}]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_CHUNK = 1 << 15


def _mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(32))


def fingerprint(text: str | None) -> str:
    """``BITS`` bits as hex digits. Equal texts have equal fingerprints; that of null, empty and blank texts is zero."""
    text = (text or "").lower()
    words = _WORD.findall(text) if not text.isascii() and _SIGN.search(text) else text.split()
    if not words:
        return "0" * (BITS // 4)
    single = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    pairs = _mixed(single[:-1] * _ODD + single[1:])
    votes, total = np.zeros(BITS, np.int64), 0
    for hashes, weight in ((single, WORD_WEIGHT), (pairs, PAIR_WEIGHT)):
        terms, times = np.unique(hashes, return_counts=True)
        # Whole numbers below 2^24 in a chunk's sums: exact in any order.
        weights = np.rint(weight * (1 + np.log(times))).astype(np.float32)
        total += int(weights.sum(dtype=np.float64))
        for at in range(0, len(terms), _CHUNK):
            part = terms[at:at + _CHUNK]
            bits = np.unpackbits(np.stack([part, _mixed(part + _ODD)], axis=1).view(np.uint8), axis=1)
            votes += (weights[at:at + _CHUNK] @ bits.astype(np.float32)).astype(np.int64)
    return np.packbits(2 * votes > total).tobytes().hex()


def fingerprints_of(text: Column | str) -> Column:
    """The fingerprints of a column of texts."""
    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype=object)

    return fingerprints(text)


def _halves(fp: Column) -> list[Column]:
    """A fingerprint's bits as four whole numbers, one per block."""
    digits = BITS // 4 // BLOCKS
    return [F.conv(F.substring(fp, n * digits + 1, digits), 16, 10).cast("long") for n in range(BLOCKS)]


def _bits_apart(a: list[Column], b: list[Column]) -> Column:
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a[1:], b[1:])), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: str, b: str) -> Column:
    """How much the texts behind two columns of fingerprints share, from 0 to 1: the cosine that their equal bits suggest."""
    apart = _bits_apart(_halves(F.col(a)), _halves(F.col(b)))
    return F.greatest(F.lit(0.0), F.cos(apart * F.lit(pi / BITS)))


def near_fingerprints(queries: DataFrame, known: DataFrame, max_bits: int = BLOCKS - 1) -> DataFrame:
    """``query, fingerprint, bits``: for every distinct ``fingerprint`` of ``queries`` all distinct ones of ``known`` that differ in at
    most ``max_bits`` bits, itself included. Null fingerprints match nothing.

    A pair that shares several blocks is kept in the first of their tables only. Entries are dealt
    to ``PARTS`` parts, each with all queries, so that a block which very many share is split.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be below the number of blocks, {BLOCKS}")
    parts = F.array(*map(F.lit, range(PARTS)))

    def entries(fps: DataFrame, side: str, part: Column) -> DataFrame:
        values = [F.col(f"{side}{n}") for n in range(BLOCKS)]
        blocks = fps.select("fingerprint").where("fingerprint is not null").distinct().select(
            *[v.alias(f"{side}{n}") for n, v in enumerate(_halves(F.col("fingerprint")))])
        return blocks.select(*values, F.posexplode(F.array(*values)).alias("table", "block")).withColumn("part", part)

    listed = entries(known, "k", F.pmod(F.xxhash64(*[f"k{n}" for n in range(BLOCKS)]), F.lit(PARTS)).cast("int"))
    asked = entries(queries, "q", F.explode(parts))
    q, k = ([F.col(f"{side}{n}") for n in range(BLOCKS)] for side in "qk")
    first = F.array_position(F.array(*[x == y for x, y in zip(q, k)]), True) - 1

    def text(blocks: list[Column]) -> Column:
        return F.concat(*[F.lpad(F.lower(F.hex(b)), BITS // 4 // BLOCKS, "0") for b in blocks])

    met = listed.join(asked, ["table", "block", "part"]).withColumn("bits", _bits_apart(q, k))
    return met.where((F.col("bits") <= max_bits) & (first == F.col("table"))).select(text(q).alias("query"), text(k).alias("fingerprint"), "bits")


def near_counts(queries: DataFrame, docs: DataFrame, max_bits: int = BLOCKS - 1) -> DataFrame:
    """``queries`` with ``n_near``: how many rows of ``docs`` have a ``fingerprint`` at most ``max_bits`` bits from the row's own."""
    copies = docs.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    found = near_fingerprints(queries, copies, max_bits).join(copies, "fingerprint")
    counts = found.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("copies").alias("n_near"))
    return queries.join(counts, "fingerprint", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)).cast("long")).select(*queries.columns, "n_near")

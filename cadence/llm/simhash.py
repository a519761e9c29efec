"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in at most two bits.

Fingerprints are looked up by the bytes they hold at each position. Two fingerprints that
differ in two bits differ in two bytes at most, so they share at least six positional
bytes. An index on single bytes would list one document in 256 under every entry; here the
eight positions form four pairs, of which two stay intact, and the index lists fingerprints
under the four bytes of every two pairs (six entries each). Candidates that meet there have
their shared positional bytes tallied, those with six or more are kept, and their bits are
compared.

Equal fingerprints are one entry, so copies never meet as pairs. An entry with very many
different fingerprints (a template filled in thousands of ways) is not paired up either: its
members are grouped by every value one bit flip away from them. Members of such a group, at
most 65, are within two bits of one another, and any two fingerprints within two bits share
a group, so the links stay complete while rows grow in proportion to the members.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .graph import connected_components, freeze, row_key, rows_of

MAX_BITS = 2
#: Members up to which an index entry is compared pair by pair.
PAIRED_UP_TO = 32
_CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of one text, as a signed 64-bit integer.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and every run of
    ``shingle_words`` words counts, repeats included (the whole text if it has fewer words).
    Null, empty and blank texts have fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at:at + _CHUNK].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(docs[text_col])


def _entries(fp: str = "fp") -> Column:
    """The index entries of a fingerprint: which two pairs of positions, and the bytes there."""
    pairs = [0xFFFF << (16 * i) for i in range(4)]
    masks = [a | b for a, b in combinations(pairs, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("at"), F.col(fp).bitwiseAND(F.lit(m)).alias("bytes"))
                     for i, m in enumerate(signed)])


def links(fingerprints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct, non-null values of column ``fp`` within ``MAX_BITS`` bits of each other."""
    index = fingerprints.select("fp", F.explode(_entries()).alias("e")).select("fp", "e.at", "e.bytes")
    filled = freeze(index.groupBy("at", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    met = freeze(index.join(filled, ["at", "bytes"]))

    few = met.where(F.col("n") <= PAIRED_UP_TO)
    apart = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((F.shiftrightunsigned(apart, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))
    paired = (few.select("at", "bytes", F.col("fp").alias("a"))
              .join(few.select("at", "bytes", F.col("fp").alias("b")), ["at", "bytes"])
              .where((F.col("a") < F.col("b")) & (shared >= 8 - MAX_BITS) & (F.bit_count(apart) <= MAX_BITS))
              .select("a", "b"))

    flips = [F.lit(0)] + [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    crowded = met.where(F.col("n") > PAIRED_UP_TO).select("fp").distinct()
    around = (crowded.select("fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(f) for f in flips])).alias("near"))
              .groupBy("near").agg(F.min("fp").alias("b"), F.collect_list("fp").alias("members")).where("size(members) > 1")
              .select(F.explode("members").alias("a"), "b").where("a <> b"))
    return paired.union(around).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id, group`` and the hash of the row's text, ``text_key``.

    component_id is the smallest id that can be reached over fingerprints at most two bits
    apart, the row's own included; ``group`` tells groups apart even if ids are repeated. Texts without words share fingerprint 0 and are linked
    like any others. Repeated rows each get a row; null ids get a component but never name
    one (it is null if a component has no other ids). Other columns of ``docs`` are ignored.
    """
    marked = freeze(docs.select(*row_key(id_col, text_col), with_fingerprint(docs, text_col, shingle_words).alias("fp")))
    nodes = freeze(marked.groupBy("fp").agg(F.min("_id").alias("first_id")))
    grouped = connected_components(links(nodes)).select(F.col("id").alias("fp"), F.col("component").alias("root"))
    linked = freeze(grouped.join(nodes, "fp"))
    smallest = freeze(linked.groupBy("root").agg(F.min("first_id").alias("component_id")))
    within = linked.join(smallest, "root").select("fp", "root", "component_id", F.lit(True).alias("linked"))
    component = freeze(nodes.join(within, "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("group"), F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first_id")).alias("component_id")))
    return marked.join(component, "fp").select(
        F.col("_id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id",
        "group", F.col("_text").alias("text_key"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Ties between rows with the same id are settled by the hash of the text; of exact repeats
    one stays. A group without any id keeps one row too.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("_id"),
                           F.col("text_key").alias("_text")))
    best = freeze(groups.groupBy("group").agg(first.alias("k")).select("k._id", "k._text"))
    kept = rows_of(docs, best, id_col, text_col)
    repeats = groups.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if repeats.isEmpty():
        return kept
    return (kept.withColumn("_text_key", F.xxhash64(F.col(text_col))).dropDuplicates([id_col, "_text_key"])
            .drop("_text_key"))

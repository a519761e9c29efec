"""Near-duplicate vectors by spherical-cap filters, with every link checked by exact cosine.

A filter is a direction; a vector belongs to it if it lies in the cap around it. Directions
are a product code: the vector's dimensions are split into blocks, each block has a small
book of random directions, and every combination of one entry per block is a filter. A
vector's filters are found by list decoding: combinations are extended block by block and
dropped once even the best remaining entries cannot lift them over the cap's height. Vectors
with a filter in common are compared. Two near vectors share about half their filters, two
unrelated ones rarely any.

Equal vectors are compared as one. Filters with many members are split into chunks, and each
pair of chunks is a task of its own, so no task grows with a popular filter. Tasks return link
counts and a forest, never all pairs.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components, freeze

BLOCKS = 2
#: Filters per vector on average, at a share of 1 / 64 of all vectors in each filter; narrower filters need more of them.
FILTERS_EACH = 48
#: Members of a filter that its share of a label should not exceed by much, and at which it is split.
MEMBERS, CHUNK = 200, 512


@lru_cache(4)
def books(dims: int, size: int) -> list[np.ndarray]:
    """``size`` random unit directions for each block of dimensions, in an order of dimensions fixed by their number."""
    rng = np.random.default_rng(dims)
    return [(b / np.linalg.norm(b, axis=1, keepdims=True)).T / math.sqrt(BLOCKS)
            for b in (rng.standard_normal((size, len(part))) for part in np.array_split(np.arange(dims), BLOCKS))]


def filters(unit: np.ndarray, size: int, height: float) -> tuple[np.ndarray, np.ndarray]:
    """All filters whose caps hold the rows of ``unit``: (row, filter) pairs, by row."""
    parts = np.array_split(np.arange(unit.shape[1]), BLOCKS)
    scores = [unit[:, part] @ book for part, book in zip(parts, books(unit.shape[1], size))]
    rest = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]
    row, code, sofar = np.arange(len(unit)), np.zeros(len(unit), np.int64), np.zeros(len(unit))
    for k, score in enumerate(scores):
        reach = sofar[:, None] + score[row]
        ahead = rest[k + 1][row] if k + 1 < BLOCKS else 0.0
        at, entry = np.nonzero(reach + np.reshape(ahead, (-1, 1)) >= height)
        row, code, sofar = row[at], code[at] * size + entry, reach[at, entry]
    return row, code


def _compared(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two chunks of a filter's members (or within one), counted where the filter is the first that a pair shares."""
    this, i, j = rows["filter"].iat[0], rows["i"].iat[0], rows["j"].iat[0]
    left = rows[rows["chunk"] == i]
    right = left if i == j else rows[rows["chunk"] == j]
    nothing = pd.DataFrame({"vec": [], "root": [], "links": []}).astype("int64")
    if not len(left) or not len(right):
        return nothing
    a, b = (np.stack(side["unit"].to_numpy()) for side in (left, right))
    near = a @ b.T >= least
    if i == j:
        np.fill_diagonal(near, False)
    in_a, in_b = near.any(axis=1), near.any(axis=0)
    if not in_a.any():
        return nothing
    left, right, near = left[in_a], right[in_b], near[np.ix_(in_a, in_b)]
    earlier = [[np.array(f)[np.array(f) < this] for f in side["filters"]] for side in (left, right)]
    seen = np.unique(np.concatenate([x for side in earlier for x in side]))
    held = []
    for side in earlier:
        m = np.zeros((len(side), len(seen)), np.float32)
        for n, f in enumerate(side):
            m[n, np.searchsorted(seen, f)] = 1
        held.append(m)
    first = near & (held[0] @ held[1].T == 0)
    ids = [side["vec"].to_numpy() for side in (left, right)]
    links = [first @ right["copies"].to_numpy(), first.T @ left["copies"].to_numpy()]
    root, most = [ids[0].copy(), ids[1].copy()], np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(root[1], np.where(near, root[0][:, None], most).min(axis=0))
        new_a = np.minimum(root[0], np.where(near, new_b, most).min(axis=1))
        if (new_a == root[0]).all() and (new_b == root[1]).all():
            break
        root = [new_a, new_b]
    if i == j:  # both sides are the same vectors
        return pd.DataFrame({"vec": ids[0], "root": np.minimum(root[0], root[1]), "links": links[0]})
    return pd.DataFrame({"vec": np.concatenate(ids), "root": np.concatenate(root), "links": np.concatenate(links)})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Two rows are linked if their labels are equal and their cosine is at least ``least``.
    ``n_links`` counts the rows linked directly, ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks the row that has it. Rows whose label, id or vector is null,
    or whose vector is empty, zero or has null or non-finite components, link with nothing.
    Vectors of different length never link. Ids must be integers.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False)))
    distinct = freeze(rows.where(sound).groupBy("label", "v").agg(F.min("vec_id").alias("vec"), F.count(F.lit(1)).alias("copies")))

    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    share = min(1 / 4, MEMBERS / most)
    each = FILTERS_EACH * (1 / 64 / share) ** 0.25
    size = math.ceil((each / share) ** (1 / BLOCKS))
    sigmas = NormalDist().inv_cdf(1 - share)

    @F.pandas_udf("unit array<double>, filters array<long>")
    def decoded(v: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"unit": [None] * len(v), "filters": [None] * len(v)}, dtype=object)
        for dims, at in v.groupby(v.map(len)).groups.items():
            unit = np.stack(v[at].to_numpy()).astype(np.float64)
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            row, code = filters(unit, size, sigmas / math.sqrt(dims))
            out.loc[at, "unit"] = pd.Series(list(unit), index=at)
            out.loc[at, "filters"] = pd.Series(np.split(code, np.searchsorted(row, np.arange(1, len(at)))), index=at)
        return out

    member = freeze(distinct.select("label", F.size("v").alias("dims"), "vec", "copies", decoded("v").alias("d"))
                    .select("label", "dims", "vec", "copies", "d.unit", "d.filters"))
    key = ["label", "dims", "filter"]
    entries = member.select("label", "dims", "vec", F.explode("filters").alias("filter"))
    chunks = freeze(entries.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                    .select(*key, F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    dealt = (member.select("*", F.explode("filters").alias("filter")).join(chunks, key)
             .withColumn("chunk", F.pmod(F.xxhash64("vec"), "chunks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumns({"i": F.least("chunk", "other"), "j": F.greatest("chunk", "other")}))
    found = freeze(dealt.groupBy(*key, "i", "j").applyInPandas(lambda rows: _compared(rows, least), "vec long, root long, links long"))

    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("vec").alias("a"), F.col("root").alias("b")))
    about = freeze(distinct.join(links, "vec", "left").join(component, distinct.vec == component.id, "left")
                   .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "vec").alias("component_id")))
    linked = rows.where(sound).join(about, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

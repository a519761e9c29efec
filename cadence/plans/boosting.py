"""Boosted trees from sums per bin, returned as an MLlib model.

The numbers of all rows are put into bins once. For each level of a tree, every task sums the residuals and
weights of its rows by node and bin; the splits follow from these sums alone. Features are summed in groups, by
the cells that their bins form together, which reads rows less often. Of two sister nodes only the lighter one is
summed; the other has the rest of their parent's sums. Rows and their scores stay in memory between trees. Few
rows fit into one task, which then grows all trees without a Spark job for each level.

The method is that of MLlib's boosted trees: the first tree is fitted to the label, each further one to what
the loss still leaves over, splits reduce the variance most, and leaves hold means. Features are drawn per
level. Residuals are rounded to a fixed grid, so that their sums, and with them the trees, do not depend on
how rows are spread over tasks.
"""

from __future__ import annotations

import json
import math
import pickle
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_work_path

#: Rows from which the borders of bins are read; bins only say where a tree may split.
BORDER_ROWS = 50_000
#: Rows that are worked on at a time, few enough for the processor's cache.
CHUNK = 65_536
#: Features are grouped as long as their bins form no more cells than this.
CELLS = 1024
#: Up to so many rows are fitted by one task; starting tasks for each level would take longer than the work.
ONE_TASK = 250_000
#: More rows than these times the usual number of tasks are spread over more tasks.
ROWS_PER_TASK = 1_000_000
#: After so many trees the scores are checkpointed, so that a lost executor costs few trees.
TREES_PER_CHECKPOINT = 25
#: Residuals are multiples of 1 / GRID. Sums of such numbers are exact.
GRID = 2.0 ** 18

NODES = ("tree int, node int, value double, weight double, gain double, left int, right int, feature int, "
         "cut array<double>, categories int, loss double")


@dataclass
class Settings:
    """What the tasks need to know; ``borders`` has one sorted array per feature, ``arity`` the number of categories or 0."""

    classifier: bool
    rounds: int
    depth: int
    rate: float
    row_share: float
    feature_share: float
    leaf_share: float
    seed: int
    patience: int | None
    borders: list[np.ndarray]
    arity: list[int]

    @cached_property
    def sizes(self) -> list[int]:
        """The number of bins of each feature."""
        return [a or len(b) + 1 for a, b in zip(self.arity, self.borders)]

    @cached_property
    def bins(self) -> int:
        return max(2, *self.sizes)

    @cached_property
    def groups(self) -> list[list[int]]:
        """Features that are summed together."""
        found: list[list[int]] = []
        for feature in sorted(range(len(self.sizes)), key=lambda f: -self.sizes[f]):
            room = [g for g in found if math.prod(self.sizes[f] for f in g) * self.sizes[feature] <= CELLS]
            if room:
                room[0].append(feature)
            else:
                found.append([feature])
        return found

    @cached_property
    def cells(self) -> int:
        return max(math.prod(self.sizes[f] for f in g) for g in self.groups)

    @cached_property
    def places(self) -> list[tuple[int, int, int]]:
        """For each feature its group, and how many cells the features before and after it in that group form."""
        found = {f: (n, math.prod(self.sizes[o] for o in g[:i]), math.prod(self.sizes[o] for o in g[i + 1:]))
                 for n, g in enumerate(self.groups) for i, f in enumerate(g)}
        return [found[f] for f in range(len(self.sizes))]


# ---------------------------------------------------------------- rows

class Chunk:
    """Some of a task's rows: their cells, one row of numbers per group of features, and their scores so far."""

    def __init__(self, values: np.ndarray, label: np.ndarray, weight: np.ndarray, key: np.ndarray, held: np.ndarray, s: Settings):
        self.cells = np.zeros((len(s.groups), len(label)), np.uint16 if s.cells <= 2 ** 16 else np.int64)
        for v, b, a, (group, _, after) in zip(values.T, s.borders, s.arity, s.places):
            self.cells[group] += ((v if a else np.searchsorted(b, v)) * after).astype(self.cells.dtype)
        self.label = 2.0 * label - 1.0 if s.classifier else label
        self.weight, self.key, self.held = np.rint(weight * GRID) / GRID, key.view(np.uint64), held
        self.score = np.zeros(len(label))

    def __getstate__(self) -> dict:
        """What stays between two trees."""
        return {name: getattr(self, name) for name in ("cells", "label", "weight", "key", "held", "score")}

    def start_tree(self, tree: int, s: Settings) -> None:
        """Draw rows by a hash of their key, and take what the loss leaves over of them."""
        mixed = self.key ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 + s.seed & 0xFFFFFFFFFFFFFFFF)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        self.drawn = np.flatnonzero((mixed >> np.uint64(32) < np.uint64(s.row_share * 2 ** 32)) & ~self.held)
        label, score = self.label[self.drawn], self.score[self.drawn]
        if tree == 0:
            left_over = label
        else:
            left_over = 4.0 * label / (1.0 + np.exp(np.minimum(2.0 * label * score, 700.0))) if s.classifier else 2.0 * (label - score)
        self.w = self.weight[self.drawn]
        self.r = np.rint(self.w * left_over * GRID)
        self.at = np.zeros(len(self.label), np.int64)

    def add_sums(self, sums: np.ndarray, slot: np.ndarray) -> None:
        """Add weights and residuals to ``sums[:, group, slot, cell]``; rows in nodes without a slot have -1 there."""
        _, _, slots, cells = sums.shape
        found = slot[self.at[self.drawn]]
        chosen = np.flatnonzero(found >= 0)
        rows, start, w, r = self.drawn[chosen], found[chosen] * cells, self.w[chosen], self.r[chosen]
        for group, of_rows in enumerate(self.cells):
            place = start + of_rows.take(rows)
            for kind, values in enumerate((w, r)):
                sums[kind, group] += np.bincount(place, values, slots * cells).reshape(slots, cells)

    def go_down(self, group: np.ndarray, child: np.ndarray) -> None:
        """Move every row to the ``child`` that its node has for the row's cell in the node's ``group``; leaves are their own children."""
        found = self.cells.ravel().take((group * len(self.at))[self.at] + np.arange(len(self.at)))
        self.at = child.ravel().take(self.at * child.shape[1] + found).astype(np.int64)

    def loss(self, s: Settings) -> np.ndarray:
        """Weighted loss and weight of the rows held out."""
        label, score, weight = self.label[self.held], self.score[self.held], self.weight[self.held]
        each = 2.0 * np.logaddexp(0.0, -2.0 * label * score) if s.classifier else (label - score) ** 2
        return np.array([np.rint(weight * each * GRID).sum(), weight.sum()])


def read_chunks(batches: Iterator[pa.RecordBatch], s: Settings) -> Iterator[Chunk]:
    waiting, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            values, *rest = batch.columns
            waiting.append([values.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1), *[c.to_numpy(zero_copy_only=False) for c in rest]])
            rows += batch.num_rows
            if rows >= CHUNK:
                yield Chunk(*map(np.concatenate, zip(*waiting)), s)
                waiting, rows = [], 0
    if waiting:
        yield Chunk(*map(np.concatenate, zip(*waiting)), s)


class RowsOfOneTask:
    """All rows within the task that grows the trees."""

    def __init__(self, chunks: list[Chunk], s: Settings):
        self.chunks, self.s = chunks, s

    def start_tree(self, tree: int) -> None:
        for chunk in self.chunks:
            chunk.start_tree(tree, self.s)

    def sums(self, slot: np.ndarray, slots: int) -> np.ndarray:
        """Weights and residuals by feature, slot and bin."""
        s = self.s
        by_cell, found = np.zeros((2, len(s.groups), slots, s.cells)), np.zeros((2, len(s.sizes), slots, s.bins))
        for chunk in self.chunks:
            chunk.add_sums(by_cell, slot)
        for feature, (size, (group, before, after)) in enumerate(zip(s.sizes, s.places)):
            found[:, feature, :, :size] = by_cell[:, group, :, :before * size * after].reshape(2, slots, before, size, after).sum((2, 4))
        return found

    def go_down(self, *step: np.ndarray) -> None:
        for chunk in self.chunks:
            chunk.go_down(*step)

    def end_tree(self, value: np.ndarray) -> None:
        for chunk in self.chunks:
            chunk.score += value[chunk.at]

    def loss(self) -> np.ndarray:
        return sum((chunk.loss(self.s) for chunk in self.chunks), np.zeros(2))


def grown(chunk: Chunk, tree: int, steps: list[tuple], s: Settings) -> Chunk:
    """``chunk`` with its rows where the levels so far have put them."""
    chunk.start_tree(tree, s)
    for step in steps:
        chunk.go_down(*step)
    return chunk


class RowsOfManyTasks:
    """Rows kept by the executors. Each level of a tree is one Spark job, which returns only sums; the job that
    ends a tree also returns the loss and the sums at the next tree's root."""

    def __init__(self, chunks: RDD, s: Settings):
        self.s, self.chunks = s, chunks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._look_ahead(0)

    def _look_ahead(self, tree: int) -> None:
        s = self.s

        def one_task(chunks: Iterator[Chunk]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            loss = np.zeros(2)

            def started() -> Iterator[Chunk]:
                for chunk in chunks:
                    loss[:] += chunk.loss(s)
                    yield grown(chunk, tree, [], s)

            yield RowsOfOneTask(started(), s).sums(np.zeros(1, np.int64), 1), loss

        self.at_root, self.lost = map(sum, zip(*self.chunks.mapPartitions(one_task).collect()))

    def start_tree(self, tree: int) -> None:
        self.tree, self.steps = tree, []

    def sums(self, slot: np.ndarray, slots: int) -> np.ndarray:
        s, tree, steps = self.s, self.tree, self.steps
        if not steps:
            return self.at_root
        return sum(self.chunks.mapPartitions(lambda chunks: iter([RowsOfOneTask((grown(c, tree, steps, s) for c in chunks), s).sums(slot, slots)])).collect())

    def go_down(self, *step: np.ndarray) -> None:
        self.steps = [*self.steps, step]

    def end_tree(self, value: np.ndarray) -> None:
        s, tree, steps = self.s, self.tree, self.steps

        def scored(chunk: Chunk) -> Chunk:
            grown(chunk, tree, steps, s).score += value[chunk.at]
            return chunk

        before, self.chunks = self.chunks, self.chunks.map(scored).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if (tree + 1) % TREES_PER_CHECKPOINT == 0:
            self.chunks.checkpoint()
        self._look_ahead(tree + 1)
        before.unpersist()

    def release(self) -> None:
        self.chunks.unpersist()

    def loss(self) -> np.ndarray:
        return self.lost


# ---------------------------------------------------------------- trees

def best_splits(sums: np.ndarray, features: np.ndarray, least: float, s: Settings) -> list[tuple | None]:
    """For each node the split that reduces the variance most, if any: feature, the bins that go left, gain, and both sides' sums."""
    weight, residual = sums.transpose(0, 2, 1, 3)
    order = np.broadcast_to(np.arange(weight.shape[-1]), weight.shape).copy()
    for n, feature in enumerate(features):
        if s.arity[feature]:  # categories stand in the order of their means
            means = np.divide(residual[:, n], weight[:, n], out=np.full(weight[:, n].shape, np.inf), where=weight[:, n] > 0)
            order[:, n] = np.argsort(means, axis=-1, kind="stable")
    w, r = (np.take_along_axis(x, order, -1).cumsum(-1) for x in (weight, residual))
    all_w, all_r, w, r = w[..., -1:], r[..., -1:], w[..., :-1], r[..., :-1]
    allowed = (np.minimum(w, all_w - w) >= least) & (w > 0) & (all_w > w)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(allowed, r ** 2 / w + (all_r - r) ** 2 / (all_w - w) - all_r ** 2 / all_w, 0.0)
    found = []
    for node, flat in enumerate(gain.reshape(len(gain), -1)):
        n, cut = divmod(int(flat.argmax()), gain.shape[-1])
        if flat.max() <= 1e-9 * GRID ** 2:
            found.append(None)
            continue
        sides = w[node, n, cut], r[node, n, cut], all_w[node, n, 0] - w[node, n, cut], all_r[node, n, 0] - r[node, n, cut]
        found.append((int(features[n]), order[node, n, :cut + 1], flat.max() / GRID ** 2 / all_w[node, n, 0], *map(float, sides)))
    return found


def one_tree(rows: RowsOfOneTask | RowsOfManyTasks, tree: int, s: Settings) -> list[list]:
    """Grow a tree level by level and add it to the rows' scores; return its nodes as rows of ``NODES``."""
    draw = np.random.default_rng([s.seed, tree])
    nodes, open_nodes, least = [[tree, 0, 0.0, 0.0, 0.0, -1, -1, None, None, None, None]], [0], 0.0
    summed, parents = [0], None
    rows.start_tree(tree)
    for level in range(s.depth):
        features = np.sort(draw.choice(len(s.arity), max(1, int(np.ceil(s.feature_share * len(s.arity)))), replace=False))
        slot = np.full(len(nodes), -1)
        slot[summed] = np.arange(len(summed))
        sums = rows.sums(slot, len(summed))
        if parents is not None:
            is_summed = np.isin(open_nodes, summed)
            sums = np.where(is_summed[:, None], sums.repeat(2, 2), (parents - sums).repeat(2, 2))
        if level == 0:
            weight, residual = sums[:, 0, 0].sum(-1)
            nodes[0][2:4] = residual / GRID / weight if weight else 0.0, weight
            least = s.leaf_share * weight / s.row_share  # a share of all rows, not only of those drawn
        splits = best_splits(sums[:, features], features, least, s)
        group, grown, summed = np.zeros(len(nodes), np.int64), [], []
        child = np.arange(len(nodes), dtype=np.min_scalar_type(2 * len(nodes) + 1))[:, None].repeat(s.cells, 1)
        for node, split in zip(open_nodes, splits):
            if split is None:
                continue
            feature, bins, gain, *sides = split
            group[node], _, after = s.places[feature]
            goes_left = np.isin(np.arange(s.cells) // after % s.sizes[feature], bins)
            child[node] = np.where(goes_left, len(nodes), len(nodes) + 1)
            arity = s.arity[feature]
            cut = sorted(map(float, bins)) if arity else [float(s.borders[feature][len(bins) - 1])]
            nodes[node][4:10] = gain, len(nodes), len(nodes) + 1, feature, cut, arity or -1
            summed.append(len(nodes) + int(sides[2] < sides[0]))
            for weight, residual in (sides[:2], sides[2:]):
                grown.append(len(nodes))
                nodes.append([tree, len(nodes), residual / GRID / weight, weight, 0.0, -1, -1, None, None, None, None])
        if not grown:
            break
        rows.go_down(group, child)
        parents = sums[:, :, [split is not None for split in splits]]
        open_nodes = grown
    rows.end_tree(np.array([n[2] for n in nodes]) * (s.rate if tree else 1.0))
    return nodes


def boost(rows: RowsOfOneTask | RowsOfManyTasks, s: Settings) -> pa.RecordBatch:
    """The nodes of all trees up to the best round, and every round's loss."""
    trees, losses, best = [], [], 0
    for tree in range(s.rounds):
        trees.append(one_tree(rows, tree, s))
        if s.patience is not None:
            loss, weight = rows.loss()
            losses.append(loss / GRID / weight if weight else 0.0)
            best = tree if losses[tree] < losses[best] else best
            if tree - best >= s.patience:
                break
    kept = trees if s.patience is None else trees[:best + 1]
    found = [n for t in kept for n in t] + [[n, *[None] * 9, loss] for n, loss in enumerate(losses)]
    types = [pa.int32(), pa.int32(), *[pa.float64()] * 3, *[pa.int32()] * 3, pa.list_(pa.float64()), pa.int32(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], [f.split()[0] for f in NODES.split(", ")])


# ---------------------------------------------------------------- fitting

def _borders(values: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins`` - 1 borders, halfway between neighbouring values, with about as many values between each two."""
    found, counts = np.unique(values, return_counts=True)
    if len(found) > bins:
        last = np.unique(np.searchsorted(counts.cumsum(), np.arange(1, bins) * len(values) / bins))
        last = last[last < len(found) - 1]
    else:
        last = np.arange(len(found) - 1)
    return (found[last] + found[last + 1]) / 2


def fit(estimator: GBTClassifier | GBTRegressor, rows: DataFrame, held: DataFrame | None = None,
        patience: int | None = None) -> tuple[GBTClassificationModel | GBTRegressionModel, list[float]]:
    """The model that ``estimator`` describes. With ``held`` rows, fitting ends ``patience`` rounds after their smallest loss;
    the model then has the trees up to that loss, and the loss of every round is returned too."""
    spark, e = rows.sparkSession, estimator
    classifier, weighted = isinstance(e, GBTClassifier), e.isDefined("weightCol") and bool(e.getWeightCol())
    values = vector_to_array(e.getFeaturesCol())

    def plain(part: DataFrame, is_held: bool) -> DataFrame:
        return part.select(values.alias("values"), F.col(e.getLabelCol()).cast("double").alias("label"), (F.col(e.getWeightCol()) if weighted else F.lit(1.0)).alias("weight"),
                           F.xxhash64("cohort", "user_id", values).alias("key"), F.lit(is_held).alias("held"))

    data, count = plain(rows, False), rows.count()
    if count == 0:
        raise ValueError("no rows to fit a model on")
    seen = data.where(F.pmod("key", F.lit(max(1, count // BORDER_ROWS))) == 0).select("values").toArrow()["values"].combine_chunks()
    sample = seen.flatten().to_numpy().reshape(len(seen), -1)
    nominal = rows.schema[e.getFeaturesCol()].metadata.get("ml_attr", {}).get("attrs", {}).get("nominal", [])
    arity = {a["idx"]: len(a["vals"]) for a in nominal}
    features = sample.shape[1]
    settings = Settings(classifier, e.getMaxIter(), e.getMaxDepth(), e.getStepSize(), e.getSubsamplingRate(), float(e.getFeatureSubsetStrategy()),
                        e.getMinWeightFractionPerNode(), e.getSeed(), None if held is None else patience,
                        [_borders(sample[:, n], e.getMaxBins()) for n in range(features)], [arity.get(n, 0) for n in range(features)])
    everything = data if held is None else data.union(plain(held, True))
    if count <= ONE_TASK:
        found = everything.coalesce(1).mapInArrow(lambda b: iter([boost(RowsOfOneTask(list(read_chunks(b, settings)), settings), settings)]), NODES).toArrow()
    else:
        tasks = max(spark.sparkContext.defaultParallelism, math.ceil(count / ROWS_PER_TASK))
        chunks = everything.repartition(tasks).mapInArrow(lambda b: (pa.RecordBatch.from_pydict({"chunk": [pickle.dumps(c)]}) for c in read_chunks(b, settings)), "chunk binary")
        spread = RowsOfManyTasks(chunks.rdd.map(lambda r: pickle.loads(r.chunk)), settings)
        found = pa.Table.from_batches([boost(spread, settings)])
        spread.release()
    is_loss = found["node"].is_null()
    return _as_model(e, spark.createDataFrame(found.filter(found["node"].is_valid()), NODES), features), found.filter(is_loss)["loss"].to_pylist()


def _as_model(estimator: GBTClassifier | GBTRegressor, nodes: DataFrame, features: int) -> GBTClassificationModel | GBTRegressionModel:
    """Store trees the way MLlib stores its models, and load them as one."""
    spark = nodes.sparkSession
    kind, package = (GBTClassificationModel, "classification") if isinstance(estimator, GBTClassifier) else (GBTRegressionModel, "regression")
    path = fresh_work_path(spark, "boosted")
    nodes = nodes.coalesce(1)
    count = nodes.agg(F.max("tree")).first()[0] + 1

    def about(name: str, uid: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{name}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": uid, "paramMap": params, "defaultParamMap": {}, "numFeatures": features, **more})

    params = {p.name: v for p, v in estimator.extractParamMap().items()}
    spark.createDataFrame([(about(f"{package}.{kind.__name__}", estimator.uid, params, numTrees=count),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    trees = [(n, about("regression.DecisionTreeRegressionModel", f"{estimator.uid}_{n}", {}), estimator.getStepSize() if n else 1.0) for n in range(count)]
    spark.createDataFrame(trees, "treeID int, metadata string, weights double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    none = F.array().cast("array<double>")
    split = F.struct(F.coalesce("feature", F.lit(-1)).alias("featureIndex"), F.coalesce("cut", none).alias("leftCategoriesOrThreshold"),
                     F.coalesce("categories", F.lit(-1)).alias("numCategories"))
    node = F.struct(F.col("node").alias("id"), F.col("value").alias("prediction"), F.lit(0.0).alias("impurity"),
                    F.array("weight", F.col("weight") * F.col("value"), F.col("weight") * F.col("value") ** 2).alias("impurityStats"),
                    F.col("weight").cast("long").alias("rawCount"), "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split"))
    nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/data")
    return kind.load(path)

"""Boosted-tree purchase and purchase-day models, as MLlib models.

Settings follow the original job: at most 200 rounds, learning rate 0.1, depth 5,
70 % row sampling, half the features per split, seed 666, buyers weighted 20 in the
purchase model. Membership level is a categorical feature: a StringIndexer over a
zero-padded text key orders levels numerically, and unseen levels get their own index.

Training rows are hash-partitioned on (cohort, user_id), sorted and checkpointed before
fitting: the fit reads the same rows in the same places every time (same seed, same
model) and the many passes of boosting never recompute the feature build.

Early stopping: the fit keeps the loss on validation rows after every tree, ends ``patience``
rounds after the smallest one and returns the model of that round.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.features import FEATURES
from . import boosting
from .ensembles import Boosted, cut, penalised, score

T = TypeVar("T")

GBT_SETTINGS = dict(maxDepth=5, stepSize=0.1, subsamplingRate=0.7, featureSubsetStrategy="0.5", seed=666)
ROUNDS = 200
BUYER_WEIGHT = 20.0
PATIENCE = 100
MAX_ROUNDS = 2000
LEAF_PENALTY = 10.0
# Smallest share of the rows in a leaf of the day model. MLlib has no penalty on leaf values,
# and its first tree enters at full weight, so small leaves would fit single buyers.
DAY_LEAF_SHARE = 0.1
# Vector layout: level replaces user_lv_cd in third place.
VECTOR_COLUMNS = ["age", "sex", "level"] + FEATURES[3:]
#: Names of the vector's numbers.
FEATURE_NAMES = FEATURES
_LEVEL_KEY = "_level_key"


def level_key(col: str = "user_lv_cd"):
    """Zero-padded text of the level (offset to be non-negative), so text order is numeric order."""
    return F.lpad((F.col(col).cast("long") + F.lit(2 ** 31)).cast("string"), 11, "0")


def fit_feature_pipeline(fit_rows: DataFrame) -> PipelineModel:
    """Level indexer (levels seen in ``fit_rows``, ascending; unseen -> their count) and vector assembler."""
    indexer = StringIndexer(inputCol=_LEVEL_KEY, outputCol="level", stringOrderType="alphabetAsc",
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=VECTOR_COLUMNS, outputCol="features")
    return Pipeline(stages=[indexer, assembler]).fit(fit_rows.withColumn(_LEVEL_KEY, level_key()))


def assemble(pipeline: PipelineModel, rows: DataFrame) -> DataFrame:
    return pipeline.transform(rows.withColumn(_LEVEL_KEY, level_key())).drop(_LEVEL_KEY)


def assemble_arrays(split_rows: DataFrame) -> DataFrame:
    """cohort, user_id, buy, day, features (27 doubles) with levels learnt on train and valid rows."""
    pipeline = fit_feature_pipeline(split_rows.where(F.col("part").isin("train", "valid")))
    return assemble(pipeline, split_rows).select("cohort", "user_id", "buy", "day",
                                                 vector_to_array("features").alias("features"))


def level_count(pipeline: PipelineModel) -> int:
    return len(pipeline.stages[0].labels)


ROWS_PER_PARTITION = 60_000


def frozen(rows: DataFrame) -> DataFrame:
    """Rows placed and ordered by key, checkpointed: a stable input for iterative fitting.

    Boosting samples rows by partition, so their places must not depend on the session.
    Boosting also runs several jobs per round; on few rows the task count, not the data, sets
    the time. So rows are hashed into one partition per ``ROWS_PER_PARTITION`` of them.
    """
    partitions = max(1, math.ceil(rows.count() / ROWS_PER_PARTITION))
    return rows.repartition(partitions, "cohort", "user_id").sortWithinPartitions("cohort", "user_id").checkpoint(eager=True)


def in_parallel(*tasks: Callable[[], T]) -> list[T]:
    """Run independent fits concurrently from driver threads (each is its own Spark jobs),
    as MLlib's CrossValidator does with ``parallelism``."""
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def with_buy_weight(rows: DataFrame) -> DataFrame:
    return rows.withColumn("w", F.when(F.col("buy") == 1, F.lit(BUYER_WEIGHT)).otherwise(F.lit(1.0)))


def buy_classifier(rounds: int, max_bins: int = 32, **settings) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="buy", weightCol="w", maxIter=rounds, maxBins=max_bins,
                         **GBT_SETTINGS | settings)


def day_regressor(rounds: int, max_bins: int = 32, leaf_share: float = DAY_LEAF_SHARE, **settings) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="day", maxIter=rounds, maxBins=max_bins,
                        lossType="squared", minWeightFractionPerNode=leaf_share, **GBT_SETTINGS | settings)


@dataclass
class Prepared:
    """Assembled, weighted, frozen training rows and the pipeline that made them."""

    pipeline: PipelineModel
    rows: DataFrame

    @property
    def max_bins(self) -> int:
        return max(32, level_count(self.pipeline) + 2)

    def apply(self, rows: DataFrame) -> DataFrame:
        return assemble(self.pipeline, rows)


def prepare(train: DataFrame, levels_from: DataFrame | None = None, buyers_only: bool = False) -> Prepared:
    pipeline = fit_feature_pipeline(levels_from if levels_from is not None else train)
    rows = train.where(F.col("buy") == 1) if buyers_only else train
    return Prepared(pipeline, fitting_rows(assemble(pipeline, rows)))


def fitting_rows(assembled: DataFrame) -> DataFrame:
    """Frozen rows with what the models read: the vector, both labels as doubles, and the weight."""
    rows = with_buy_weight(assembled.withColumn("buy", F.col("buy").cast("double")).withColumn("day", F.col("day").cast("double")))
    return frozen(rows.select("cohort", "user_id", "features", "buy", "day", "w"))


def fit_buy(prep: Prepared, rounds: int = ROUNDS, **settings) -> GBTClassificationModel:
    return boosting.fit(buy_classifier(rounds, prep.max_bins, **settings), prep.rows)[0]


def fit_day(prep: Prepared, rounds: int = ROUNDS, leaf_share: float = DAY_LEAF_SHARE, **settings) -> GBTRegressionModel:
    return boosting.fit(day_regressor(rounds, prep.max_bins, leaf_share, **settings), prep.rows)[0]


#: Trees of the day model of buyers. The penalty, not their number, keeps it from fitting single buyers.
BUYER_ROUNDS = 100
#: Penalties on leaf values that the day model of buyers chooses from.
PENALTIES = (1.0, 10.0, 100.0, 1000.0)


def fit_day_of_buyers(train: DataFrame, rounds: int = BUYER_ROUNDS, penalties: tuple[float, ...] = PENALTIES,
                      folds: int = 3) -> tuple[PipelineModel, PipelineModel, float]:
    """A day model on the buyers among ``train`` only, its feature pipeline, and the penalty on its leaf values.

    Buyers are few, so leaves hold single ones of them. The penalty is the one with the smallest
    squared error on buyers left out, over folds drawn by a hash of the row key.
    """
    buyers = train.where(F.col("buy") == 1).withColumn("_fold", F.pmod(F.xxhash64("cohort", "user_id"), F.lit(folds))).checkpoint(eager=True)

    def trees(rows: DataFrame) -> tuple[Prepared, GBTRegressionModel | None]:
        prep = prepare(rows, levels_from=train)
        return prep, None if prep.rows.isEmpty() else day_regressor(rounds, prep.max_bins, 0.0).fit(prep.rows)

    whole, *parts = in_parallel(lambda: trees(buyers), *[(lambda f=f: trees(buyers.where(F.col("_fold") != f))) for f in range(folds)])

    def error(fold: int, penalty: float) -> float:
        prep, model = parts[fold]
        held = prep.apply(buyers.where(F.col("_fold") == fold)).withColumn("day", F.col("day").cast("double"))
        if model is None or held.isEmpty():
            return 0.0
        return score(penalised(model, prep.rows, penalty), held, "_day").agg(F.sum((F.col("_day") - F.col("day")) ** 2)).first()[0]

    errors = in_parallel(*[(lambda f=f, p=p: error(f, p)) for p in penalties for f in range(folds)])
    _, penalty = min((sum(errors[n * folds:(n + 1) * folds]), p) for n, p in enumerate(penalties))
    return penalised(whole[1], whole[0].rows, penalty), whole[0].pipeline, penalty


def predict_buy(model: GBTClassificationModel, assembled: DataFrame, out: str = "preds") -> DataFrame:
    scored = model.transform(assembled)
    return scored.withColumn(out, vector_to_array("probability")[1]) \
        .drop("rawPrediction", "probability", "prediction")


def predict_day(model: GBTRegressionModel, assembled: DataFrame, out: str = "pred_day") -> DataFrame:
    return model.transform(assembled).withColumnRenamed("prediction", out)


def stop_early(losses: list[float], patience: int) -> tuple[int, int | None]:
    """(best round, stopping round) as rounds are evaluated one by one: stop at the first
    round that is ``patience`` rounds past the best so far (earliest best on ties). The
    stopping round is None when the losses end before that happens."""
    best = 0
    for r, loss in enumerate(losses):
        if loss < losses[best]:
            best = r
        if r - best >= patience:
            return best + 1, r + 1
    return best + 1, None


#: By how much the number of rounds grows if they were too few. Such a fit does not go on from a shorter one, so few
#: long steps cost least: 200, 633 and 2000 rounds, where doubling would fit 5000 in all.
CAP_GROWTH = math.sqrt(10)


def stopped_early(fit: Callable[[int], Boosted], held: DataFrame, patience: int = PATIENCE, max_rounds: int = MAX_ROUNDS,
                  first_cap: int = ROUNDS) -> tuple[list[float], int, Boosted]:
    """Loss on the ``held`` rows per round up to the stopping round, the best round, and the model of that many rounds.

    For any ``fit`` that takes a number of rounds; ``stopped_within`` needs one fit only.
    """
    cap = min(first_cap, max_rounds)
    while True:
        model = fit(cap)
        losses = model.evaluateEachIteration(held, "squared") if isinstance(model, GBTRegressionModel) else model.evaluateEachIteration(held)
        best, last = stop_early(losses, patience)
        if last is not None or cap >= max_rounds:
            return losses[:last or cap], best, cut(model, best)
        cap = min(max_rounds, max(math.ceil(cap * CAP_GROWTH), best + patience))


def stopped_within(prep: Prepared, held: DataFrame, kind: str, patience: int = PATIENCE,
                   max_rounds: int = MAX_ROUNDS) -> tuple[list[float], int, Boosted]:
    """What ``stopped_early`` returns, from one fit of the "buy" or "day" model that watches the loss on the ``held`` rows."""
    settings = buy_classifier if kind == "buy" else day_regressor
    model, losses = boosting.fit(settings(max_rounds, prep.max_bins), prep.rows, held, patience)
    return losses, model.getNumTrees, model


def early_stopping(prep: Prepared, valid: DataFrame, kind: str, patience: int = PATIENCE,
                   max_rounds: int = MAX_ROUNDS, first_cap: int | None = None) -> tuple[list[float], int, Boosted]:
    """The "buy" model (log loss, weighted) or the "day" model (squared error), stopped on ``valid`` rows.

    With ``first_cap``, that many rounds are fitted before the loss is looked at, and more if they were too few.
    """
    held = fitting_rows(prep.apply(valid))
    if first_cap is None:
        return stopped_within(prep, held, kind, patience, max_rounds)
    fit = fit_buy if kind == "buy" else fit_day
    return stopped_early(lambda rounds: fit(prep, rounds), held, patience, max_rounds, first_cap)


def feature_importances(model) -> list[tuple[str, float]]:
    vec = model.featureImportances
    return [(name, float(vec[i])) for i, name in enumerate(VECTOR_COLUMNS)]


def save(model, path: str) -> None:
    model.write().overwrite().save(path)

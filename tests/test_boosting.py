"""Boosted trees from sums per bin: as good as MLlib's own, and the same however the rows are spread."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import dataset as ds
from cadence.plans import boosting as bo
from cadence.plans import models as ml


@pytest.fixture(scope="module")
def parts(shop):
    split = ds.split_offline(shop).checkpoint()
    prep = ml.prepare(split.where("part = 'train'"))
    return prep, ml.fitting_rows(prep.apply(split.where("part = 'valid'")))


def scores(model, rows):
    return sorted(map(tuple, model.transform(rows).select("cohort", "user_id", "prediction").collect()))


@pytest.mark.parametrize("kind", ["buy", "day"])
def test_one_fit_stops_where_repeated_fits_do(parts, kind):
    prep, held = parts
    fit = ml.fit_buy if kind == "buy" else ml.fit_day
    losses, best, model = ml.stopped_within(prep, held, kind, patience=4, max_rounds=25)
    again, best_again, cut = ml.stopped_early(lambda rounds: fit(prep, rounds), held, patience=4, max_rounds=25, first_cap=25)
    assert best == best_again and losses == pytest.approx(again, abs=1e-5)
    assert scores(model, held) == scores(cut, held)


def test_many_tasks_grow_the_trees_of_one_task(parts, monkeypatch):
    prep, held = parts
    monkeypatch.setattr(bo, "TREES_PER_CHECKPOINT", 2)
    for settings in (ml.buy_classifier(5, prep.max_bins), ml.day_regressor(5, prep.max_bins)):
        monkeypatch.setattr(bo, "ONE_TASK", 250_000)
        one, losses = bo.fit(settings, prep.rows, held, 5)
        monkeypatch.setattr(bo, "ONE_TASK", 0)
        many, losses_of_many = bo.fit(settings, prep.rows, held, 5)
        assert scores(one, held) == scores(many, held) and losses == losses_of_many and len(losses) == 5


def test_the_loss_is_near_that_of_mllib(parts):
    prep, _ = parts
    for settings, loss in ((ml.buy_classifier(10, prep.max_bins), ()), (ml.day_regressor(10, prep.max_bins), ("squared",))):
        ours, theirs = (m.evaluateEachIteration(prep.rows, *loss)[-1] for m in (bo.fit(settings, prep.rows)[0], settings.fit(prep.rows)))
        assert ours == pytest.approx(theirs, rel=0.05)


def test_categories_and_thresholds(spark):
    """Category 1 stands between two others that have the same label, so only a set of categories can part them."""
    rows = spark.range(600).select(F.lit(1).alias("cohort"), F.col("id").alias("user_id"), F.lit(0).alias("sex"), (F.col("id") % 3).alias("user_lv_cd"))
    zeros = [F.lit(0).alias(c) for c in ml.FEATURE_NAMES if c not in ("sex", "user_lv_cd")]
    table = rows.select("*", *zeros, (F.col("user_lv_cd") == 1).cast("int").alias("buy"), F.lit(0).alias("day"))
    prep = ml.prepare(table)
    model = bo.fit(ml.buy_classifier(1, prep.max_bins, maxDepth=1, featureSubsetStrategy="1.0"), prep.rows)[0]
    assert model.transform(prep.rows).where("prediction <> buy").isEmpty() and model.totalNumNodes == 3


def test_sums_by_cell_are_those_by_bin_and_only_lighter_sisters_are_read(monkeypatch):
    draw, rows, read = np.random.default_rng(1), 5000, []
    values = np.column_stack([draw.integers(0, n, rows) for n in (4, 40, 2, 40, 3, 40)]).astype(float)
    label, weight = (values[:, 1] > 25) * 1.0, draw.choice([1.0, 20.0], rows)
    borders = [np.arange(n - 1) + 0.5 for n in (4, 40, 2, 40, 3, 40)]
    s = bo.Settings(False, 2, 4, 0.1, 0.7, 0.5, 0.0, 7, None, borders, [0, 0, 0, 0, 3, 0])
    chunk = bo.Chunk(values, label, weight, np.arange(rows), np.zeros(rows, bool), s)
    task = bo.RowsOfOneTask([chunk], s)
    task.start_tree(0)
    sums = task.sums(np.zeros(1, int), 1)
    for feature in range(6):
        of_drawn = values[chunk.drawn, feature].astype(int)
        assert sums[0, feature, 0].tolist() == np.bincount(of_drawn, weight[chunk.drawn], s.bins).tolist()
    add_sums = bo.Chunk.add_sums
    monkeypatch.setattr(bo.Chunk, "add_sums", lambda c, found, slot: (read.append((c.w * (slot[c.at[c.drawn]] >= 0)).sum()), add_sums(c, found, slot)))
    bo.one_tree(task, 0, s)
    assert len(s.groups) < 6 and len(read) > 1 and all(level <= read[0] / 2 for level in read[1:])

"""What is read from the trees' nodes, and the odds of days, against plain counts. Few rounds keep it fast."""

import math
import re

import numpy as np

from cadence.operators import day_odds as do
from cadence.operators import dataset as ds
from cadence.operators.cohorts import CohortRange
from cadence.plans import models as ml
from cadence.plans import runs

EARLIER, TEST = CohortRange.of("2016-11", "2017-04"), 24209


def test_split_counts_equal_the_printed_trees(spark, shop, tmp_path):
    rows = runs.feature_split_counts(shop, str(tmp_path), rounds=5).collect()
    assert len(rows) == 54
    for kind, loader in (("buy", ml.GBTClassificationModel), ("day", ml.GBTRegressionModel)):
        trees = [t.toDebugString for t in loader.load(str(tmp_path / f"{kind}_model")).trees]
        tested = [re.findall(r"If \(feature (\d+)", t) for t in trees]
        for r in (r for r in rows if r.model == kind):
            n = str(ml.FEATURE_NAMES.index(r.feature))
            assert (r.splits, r.trees) == (sum(t.count(n) for t in tested), sum(n in t for t in tested))
        ranked = sorted((r for r in rows if r.model == kind), key=lambda r: r["rank"])
        assert ranked == sorted(ranked, key=lambda r: (-r.splits, r.feature)) and ranked[0].splits > 0


def test_forecasts_do_not_see_the_month_itself(shop):
    found = do.area_demand(shop, TEST, EARLIER).checkpoint()
    table = ds.training_set(shop, CohortRange(TEST, TEST))
    actual = {(r.o_area, r.day): r["count"] for r in table.where("buy = 1").groupBy("o_area", "day").count().collect()}
    users = {r.o_area: r["count"] for r in table.groupBy("o_area").count().collect()}
    rows = found.collect()
    assert len(rows) == 31 * len(users) == len({(r.o_area, r.date) for r in rows})
    assert all(r.actual == actual.get((r.o_area, r.date.day), 0) and r.users == users[r.o_area] and r.expected >= 0 for r in rows)
    bought, expected = sum(actual.values()), sum(r.expected for r in rows)
    assert abs(expected - bought) <= max(bought / 10, 3 * math.sqrt(bought))
    before = shop.with_facts(orders=shop.orders.where("o_date < '2017-08-01'"), actions=shop.actions.where("a_date < '2017-08-01'"))
    blind = {(r.o_area, r.date): r.expected for r in do.area_demand(before, TEST, EARLIER).collect()}
    assert all(abs(blind[r.o_area, r.date] - r.expected) < 1e-12 for r in rows)

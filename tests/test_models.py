"""Model runs: every row scored once, probabilities in [0, 1], determinism, out-of-fold
separation and importances. Few rounds keep these fast; quality is not asserted."""

import pytest
from pyspark.sql import functions as F

from cadence.operators import dataset as ds
from cadence.operators import labels as lb
from cadence.plans import models as ml
from cadence.plans import runs

ROUNDS = 8


@pytest.fixture(scope="module")
def offline(shop):
    return ds.split_offline(shop).checkpoint()


def test_assembled_vector_layout(shop):
    split = ds.split_online(shop)
    out = ml.assemble_arrays(split)
    assert out.count() == split.count()
    assert out.select(F.min(F.size("features")), F.max(F.size("features"))).first() == (27, 27)
    levels = sorted(r[0] for r in split.where(F.col("part").isin("train", "valid")).select("user_lv_cd").distinct()
                    .collect())
    lv = out.join(split.select("cohort", "user_id", "user_lv_cd"), ["cohort", "user_id"]) \
        .select("user_lv_cd", F.col("features")[2].alias("level")).distinct().collect()
    for r in lv:
        expect = levels.index(r.user_lv_cd) if r.user_lv_cd in levels else len(levels)
        assert r.level == expect


def test_buy_model_scores_each_valid_row_once(offline):
    prep = ml.prepare(offline.where(F.col("part") == "train"))
    model = ml.fit_buy(prep, ROUNDS)
    valid = offline.where(F.col("part") == "valid")
    scored = ml.predict_buy(model, prep.apply(valid)).select("cohort", "user_id", "preds")
    again = ml.predict_buy(ml.fit_buy(prep, ROUNDS), prep.apply(valid)).select("cohort", "user_id", "preds")
    assert scored.count() == valid.count() == scored.select("cohort", "user_id").distinct().count()
    lo, hi = scored.select(F.min("preds"), F.max("preds")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert scored.exceptAll(again).count() == 0


def test_early_stopping_rows(offline):
    prep = ml.prepare(offline.where(F.col("part") == "train"))
    valid = offline.where(F.col("part") == "valid")
    losses, best, model = ml.early_stopping(prep, valid, "day", patience=3, max_rounds=30, first_cap=10)
    assert 1 <= best <= len(losses) <= 30
    assert losses[best - 1] == min(losses)
    assert len(losses) == 30 or len(losses) == best + 3
    again = ml.fit_day(prep, best)
    assert model.getNumTrees == best
    assert ml.predict_day(model, prep.apply(valid)).select("user_id", "pred_day").exceptAll(
        ml.predict_day(again, prep.apply(valid)).select("user_id", "pred_day")).isEmpty()


def test_a_loss_that_keeps_falling_takes_few_fits(offline):
    prep, fitted = ml.prepare(offline.where(F.col("part") == "train")), []

    def fit(rounds):
        fitted.append(rounds)
        return ml.fit_day(prep, rounds)

    losses, best, _ = ml.stopped_early(fit, prep.rows, patience=2, max_rounds=20, first_cap=2)
    assert len(losses) == best == 20
    assert fitted == [2, 7, 20]


def test_many_fitting_rows_are_spread_over_several_tasks(spark):
    rows = spark.range(150_000).selectExpr("1 as cohort", "id as user_id")
    placed = ml.frozen(rows)
    assert placed.count() == 150_000
    assert placed.groupBy(F.spark_partition_id()).count().where("count < 70000").count() >= 3


def test_oof_scores_come_from_other_folds(shop):
    oof, side = runs.oof_scores(shop, k=3, rounds=ROUNDS)
    fit_rows = ds.train_plus_valid(shop)
    assert oof.count() == fit_rows.count() == oof.select("cohort", "user_id").distinct().count()
    assert oof.where((F.col("oof") < 0) | (F.col("oof") > 1) | F.col("oof").isNull()).count() == 0
    assert side.select("cohort").distinct().collect()[0][0] == 24210


def test_feature_importance_table(shop):
    imp = runs.feature_importance(shop, rounds=ROUNDS)
    rows = imp.collect()
    assert len(rows) == 27 and sorted(r["rank"] for r in rows) == list(range(1, 28))
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9


def test_fits_do_not_depend_on_the_session(spark, offline):
    """Equal predictions of both models whatever the number of shuffle partitions."""
    valid, usual = offline.where(F.col("part") == "valid"), spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("4", "7", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            prep = ml.prepare(offline.where(F.col("part") == "train"))
            scored = ml.predict_day(ml.fit_day(prep, 4), ml.predict_buy(ml.fit_buy(prep, 4), prep.apply(valid)))
            found.append(sorted(map(tuple, scored.select("cohort", "user_id", "preds", "pred_day").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert found[0] == found[1] == found[2]


def test_backtest_of_one_month(shop):
    row = runs.rolling_backtest(shop, tests=("2017-05",)).first()
    truth = lb.truth_first_buy(shop, "2017-08").count()
    assert 0 < row.s < 1 and 0.5 < row.auc < 1 and row.n_truth == truth
    assert abs(row.s - (0.4 * row.s1 + 0.6 * row.s2)) < 1e-9


def test_bags_without_the_stack_score_each_row_once(shop, tmp_path):
    scored = runs.bagged_scores_without_stack(shop, str(tmp_path), bags=2, test_share=0.25, rounds_cap=6, patience=3).checkpoint()
    expected = ds.split_online(shop).where(F.col("part") == "score").select("cohort", "user_id")
    assert scored.count() == expected.count() and scored.select("cohort", "user_id").exceptAll(expected).isEmpty()
    assert scored.where("preds is null or preds < 0 or preds > 1").isEmpty()
    assert sorted(p.name for p in tmp_path.iterdir()) == ["bag_0", "bag_1"]


def test_search_confirms_only_the_chosen_settings(shop, tmp_path):
    rows = runs.parameter_search(shop, str(tmp_path), rounds=4).collect()
    assert len({(r.model, r.depth, r.learning_rate) for r in rows}) == len(rows) == 8
    for kind, better in (("buy", max), ("day", min)):
        tried = [r for r in rows if r.model == kind]
        chosen, = [r for r in tried if r.chosen]
        assert chosen.valid_score == better(r.valid_score for r in tried)
        assert all((r.test_score is not None) == (r is chosen) for r in tried)


def test_a_replayed_run_ignores_what_lands_later(shop, tmp_path):
    row = runs.monthly_run_replay(shop, str(tmp_path / "all"), months=("2017-07",), rounds=4).first()
    truth = lb.truth_first_buy(shop, "2017-07").count()
    assert row.n_truth == truth and 0 <= row.n_hit <= row.n_list and row.late_users > 0
    # The same run when nothing later has landed yet: the same list, nobody late and no truth.
    known = shop.with_facts(shop.orders.where("ingest_ts < '2017-07-01'"), shop.actions.where("ingest_ts < '2017-07-01'"))
    early = runs.monthly_run_replay(known, str(tmp_path / "known"), months=("2017-07",), rounds=4).first()
    assert (early.n_list, early.late_users, early.n_truth) == (row.n_list, 0, 0)
    lists = [shop.orders.sparkSession.read.option("header", True).csv(str(tmp_path / d / "2017-07-01" / "list")).collect()
             for d in ("all", "known")]
    assert sorted(lists[0]) == sorted(lists[1]) and len(lists[0]) == row.n_list

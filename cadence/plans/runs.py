"""Model runs end to end: fit, stop early, score, rank, write, grade.

The model table is built once per run (one pass over the facts for all cohorts it
needs) and checkpointed, so the many passes of boosting and the fold loop reuse it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import day_reward, day_to_date
from ..operators import dataset as ds
from ..operators import day_odds as do
from ..operators import features as fe
from ..operators import folds as fo
from ..operators import labels as lb
from ..operators import metrics as me
from ..operators import ranking as rk
from ..operators.cohorts import CohortRange
from ..operators.shop import ShopTables
from ..functions.calendar import index_to_date, month_to_index
from . import ensembles as en
from . import models as ml
from .model_table import facts_before
from .stacking import StackedClassifier, StackedModel, mean_score, out_of_fold


def _table(shop: ShopTables, first: str | int, last: str | int) -> DataFrame:
    return ds.training_set(shop, CohortRange.of(first, last)).checkpoint(eager=True)


def _part(table: DataFrame, first, last) -> DataFrame:
    rng = CohortRange.of(first, last)
    return table.where(F.col("cohort").between(rng.begin, rng.end))


# ---------------------------------------------------------------- single models

def train_buy_classifier(shop: ShopTables, model_path: str | None = None, rounds: int = ml.ROUNDS) -> DataFrame:
    """Fit on offline train cohorts (2016-11..2017-03); preds for valid cohort 2017-04."""
    table = _table(shop, "2016-11", "2017-04")
    prep = ml.prepare(_part(table, "2016-11", "2017-03"))
    model = ml.fit_buy(prep, rounds)
    if model_path:
        ml.save(model, model_path)
    valid = prep.apply(_part(table, "2017-04", "2017-04"))
    return ml.predict_buy(model, valid).select("cohort", "user_id", "buy", "preds")


def train_day_regressor(shop: ShopTables, model_path: str | None = None, rounds: int = ml.ROUNDS,
                        buyers_only: bool = False) -> DataFrame:
    """Fit the day model on offline train cohorts (all rows with day 0 for non-buyers, or
    buyers only); predicted day for every valid row of cohort 2017-04."""
    table = _table(shop, "2016-11", "2017-04")
    train = _part(table, "2016-11", "2017-03")
    valid = _part(table, "2017-04", "2017-04")
    if buyers_only:
        model, pipeline, _ = ml.fit_day_of_buyers(train, min(rounds, ml.BUYER_ROUNDS))
        scored = en.score(model, ml.assemble(pipeline, valid), "pred_day").select("cohort", "user_id", "buy", "day", "pred_day")
    else:
        prep = ml.prepare(train)
        model = ml.fit_day(prep, rounds)
        scored = ml.predict_day(model, prep.apply(valid)).select("cohort", "user_id", "day", "pred_day")
    if model_path:
        ml.save(model, model_path)
    return scored


def best_iteration(shop: ShopTables, kind: str, model_path: str | None = None,
                   patience: int = ml.PATIENCE, max_rounds: int = ml.MAX_ROUNDS) -> DataFrame:
    """Validation loss per round (offline split), the best round flagged; the model refit at it."""
    spark = shop.orders.sparkSession
    table = _table(shop, "2016-11", "2017-04")
    train = _part(table, "2016-11", "2017-03")
    prep = ml.prepare(train)
    losses, best, model = ml.early_stopping(prep, _part(table, "2017-04", "2017-04"), kind, patience, max_rounds)
    if model_path:
        ml.save(model, model_path)
    name = "loss" if kind == "buy" else "mse"
    rows = [(i + 1, float(v), 1 if i + 1 == best else 0) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, f"round int, {name} double, best int")


def online_models(shop: ShopTables, rounds: int = ml.ROUNDS):
    """Both models fitted on the submission run's train and valid cohorts, and the score rows."""
    table = _table(shop, "2016-11", "2017-06")
    fit_rows = _part(table, "2016-11", "2017-05")
    prep = ml.prepare(fit_rows)

    buy, day = ml.in_parallel(lambda: ml.fit_buy(prep, rounds), lambda: ml.fit_day(prep, rounds))
    return prep, buy, day, _part(table, "2017-06", "2017-06")


def score_cohort(shop: ShopTables, rounds: int = ml.ROUNDS) -> DataFrame:
    prep, buy, day, score_rows = online_models(shop, rounds)
    scored = ml.predict_day(day, ml.predict_buy(buy, prep.apply(score_rows)))
    return scored.select("cohort", "user_id", "preds", "pred_day")


def feature_importance(shop: ShopTables, rounds: int = ml.ROUNDS) -> DataFrame:
    spark = shop.orders.sparkSession
    table = _table(shop, "2016-11", "2017-05")
    model = ml.fit_buy(ml.prepare(table), rounds)
    rows = ml.feature_importances(model)
    total = sum(v for _, v in rows)
    imp = spark.createDataFrame([(n, v / total if total > 0 else 0.0) for n, v in rows], "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())  # 27 rows
    return imp.withColumn("rank", F.row_number().over(order).cast("int"))


def feature_split_counts(shop: ShopTables, model_dir: str, rounds: int = ml.ROUNDS) -> DataFrame:
    """How often both models, fitted on the submission run's train and valid cohorts, split on each feature."""
    spark, prep = shop.orders.sparkSession, ml.prepare(_table(shop, "2016-11", "2017-05"))
    fitted = dict(zip(("buy", "day"), ml.in_parallel(lambda: ml.fit_buy(prep, rounds), lambda: ml.fit_day(prep, rounds))))
    counts = []
    for kind, model in fitted.items():
        ml.save(model, f"{model_dir}/{kind}_model")
        counts.append(en.split_counts(en.tree_nodes(spark, f"{model_dir}/{kind}_model"), ml.FEATURE_NAMES).select(F.lit(kind).alias("model"), "*"))
    return counts[0].union(counts[1])


def explain_scores(shop: ShopTables, model_path: str, rounds: int = ml.ROUNDS) -> DataFrame:
    """How much each feature moves the purchase score of every user of cohort 2017-06."""
    table = _table(shop, "2016-11", "2017-06")
    prep = ml.prepare(_part(table, "2016-11", "2017-05"))
    model = ml.fit_buy(prep, rounds)
    ml.save(model, model_path)
    explainer = en.Explainer(en.tree_nodes(shop.orders.sparkSession, model_path), len(ml.FEATURE_NAMES))
    scored = ml.predict_buy(model, prep.apply(_part(table, "2017-06", "2017-06")))
    return en.explained(scored, explainer, ml.FEATURE_NAMES).select("cohort", "user_id", "preds", "base", "contributions", "main_feature")


def best_reward_day(shop: ShopTables, report_path: str, rounds: int = ml.ROUNDS) -> DataFrame:
    """The day to name for each user of cohort 2017-05; how much it earns on buyers is reported next to other rules."""
    earlier = CohortRange.of("2016-11", "2017-04")
    found = do.best_days(shop, month_to_index("2017-05"), earlier).checkpoint(eager=True)
    table = _table(shop, "2016-11", "2017-05")
    prep = ml.prepare(_part(table, "2016-11", "2017-03"))
    days = ml.predict_day(ml.fit_day(prep, rounds), prep.apply(_part(table, "2017-05", "2017-05"))).select("cohort", "user_id", "pred_day")
    modelled = F.dayofmonth(day_to_date(F.col("pred_day"), F.trunc("pred_date", "MM")))
    rules = {"best_day": F.col("best_day"), "day_model": modelled, "single_day": F.lit(do.single_best_day(shop, earlier))}
    earned = found.where("day > 0").join(days, ["cohort", "user_id"]).agg(*[F.avg(day_reward(d, F.col("day"))).alias(name) for name, d in rules.items()])
    earned.write.mode("overwrite").parquet(report_path)
    return found


def _rank_and_date(scored: DataFrame, label_month: str) -> DataFrame:
    first_day = F.lit(index_to_date(month_to_index(label_month)))
    ranked = rk.rank_table(scored.select("user_id", "preds", "pred_day"))
    return ranked.select("rank", "user_id", day_to_date(F.col("pred_day"), first_day).alias("pred_date"), "preds")


def online_single_model(shop: ShopTables, out_dir: str, rounds: int = ml.ROUNDS) -> DataFrame:
    """Submission run: fit on 2016-11..2017-05, score 2017-06, rank for September 2017, write."""
    prep, buy, day, score_rows = online_models(shop, rounds)
    ml.save(buy, f"{out_dir}/buy_model")
    ml.save(day, f"{out_dir}/day_model")
    scored = ml.predict_day(day, ml.predict_buy(buy, prep.apply(score_rows)))
    ranked = _rank_and_date(scored, "2017-09")
    write_list(ranked, f"{out_dir}/ranked_list", ["user_id", "pred_date", "preds"])
    return ranked


def write_list(ranked: DataFrame, path: str, columns: list[str]) -> None:
    (ranked.repartitionByRange("rank").sortWithinPartitions("rank").select(*columns)
     .write.mode("overwrite").option("header", True).csv(path))


# ---------------------------------------------------------------- stacking and bagging

def oof_scores(shop: ShopTables, side_path: str | None = None, k: int = fo.K_FOLDS,
               rounds: int = ml.ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Out-of-fold purchase scores of the fitting rows and the mean fold score of score rows."""
    table = _table(shop, "2016-11", "2017-06")
    fit_rows = _part(table, "2016-11", "2017-05")
    pipeline = ml.fit_feature_pipeline(fit_rows)
    oof, models = out_of_fold(fit_rows, pipeline, k, rounds)
    side = mean_score(models, ml.assemble(pipeline, _part(table, "2017-06", "2017-06")), "oof").select("cohort", "user_id", "oof")
    if side_path:
        side.write.mode("overwrite").parquet(side_path)
    return oof, side


def bagged_scores(shop: ShopTables, bags: int = fo.BAGS, rounds_cap: int = ml.MAX_ROUNDS,
                  patience: int = ml.PATIENCE, fold_rounds: int = ml.ROUNDS) -> DataFrame:
    """Stacked purchase model: oof score as a 28th feature, bags stopped on their held-out rows, averaged."""
    table = _table(shop, "2016-11", "2017-06")
    model = StackedClassifier(bags=bags, rounds=fold_rounds, max_rounds=rounds_cap, patience=patience).fit(_part(table, "2016-11", "2017-05"))
    return model.transform(_part(table, "2017-06", "2017-06")).select("cohort", "user_id", "preds")


def bagged_scores_without_stack(shop: ShopTables, model_dir: str | None = None, bags: int = fo.BAGS, test_share: float = fo.TEST_SHARE,
                                rounds_cap: int = ml.MAX_ROUNDS, patience: int = ml.PATIENCE) -> DataFrame:
    """Purchase model bagged over the plain features: no out-of-fold score is made or used."""
    table = _table(shop, "2016-11", "2017-06")
    model = StackedClassifier(0, bags, test_share, max_rounds=rounds_cap, patience=patience).fit(_part(table, "2016-11", "2017-05"))
    if model_dir:
        for b, bag in enumerate(model.bag_models):
            ml.save(bag, f"{model_dir}/bag_{b}")
    return model.transform(_part(table, "2017-06", "2017-06")).select("cohort", "user_id", "preds")


def scored_by_kept_model(shop: ShopTables, model_path: str, score: tuple[str, ...] = ("2017-05", "2017-06"), folds: int = fo.K_FOLDS,
                         bags: int = fo.BAGS, test_share: float = fo.TEST_SHARE, rounds: int = ml.ROUNDS) -> DataFrame:
    """The stacked purchase model fitted on cohorts 2016-11..2017-04, kept at ``model_path``, loaded from there and applied to the
    cohorts ``score``."""
    months = sorted(map(month_to_index, score))
    table = _table(shop, "2016-11", max(months[-1], month_to_index("2017-04")))
    StackedClassifier(folds, bags, test_share, rounds, rounds).fit(_part(table, "2016-11", "2017-04")).save(model_path)
    return StackedModel.load(model_path).transform(table.where(F.col("cohort").isin(months))).select("cohort", "user_id", "stack", "preds")


def online_stacked_model(shop: ShopTables, out_dir: str, n: int = rk.SUBMISSION_SIZE) -> DataFrame:
    """Stacked purchase scores plus a day model stopped on the valid cohort; ranked and written."""
    table = _table(shop, "2016-11", "2017-06")
    prep = ml.prepare(_part(table, "2016-11", "2017-04"), levels_from=_part(table, "2016-11", "2017-05"))

    preds, (_, _, day_model) = ml.in_parallel(
        lambda: bagged_scores(shop).checkpoint(eager=True),
        lambda: ml.early_stopping(prep, _part(table, "2017-05", "2017-05"), "day"))
    ml.save(day_model, f"{out_dir}/day_model")
    days = ml.predict_day(day_model, prep.apply(_part(table, "2017-06", "2017-06"))).select("cohort", "user_id", "pred_day")
    scored = preds.join(days, ["cohort", "user_id"])
    ranked = _rank_and_date(scored, "2017-09").checkpoint(eager=True)
    write_list(ranked.where(F.col("rank") <= n), f"{out_dir}/submission", ["user_id", "pred_date"])
    write_list(ranked, f"{out_dir}/ranked_list", ["user_id", "pred_date", "preds"])
    return ranked


# ---------------------------------------------------------------- offline grading

def graded_list(shop: ShopTables, scored: DataFrame, cohort: int, n: int = rk.SUBMISSION_SIZE) -> tuple[DataFrame, DataFrame]:
    """The first ``n`` users of a scored cohort in rank order, and the list's competition score as one row."""
    label = index_to_date(cohort + 3)
    ranked = rk.rank_table(scored.select("user_id", "preds", "pred_day")).where(F.col("rank") <= n)
    lists = ranked.select(F.lit(cohort).alias("cohort"), "rank", "user_id",
                          day_to_date(F.col("pred_day"), F.lit(label)).alias("pred_date"),
                          F.lit(label).alias("month"))
    months = shop.orders.sparkSession.range(1).select(F.lit(label).alias("month"))
    truth = me.truth_for(shop, months).checkpoint(eager=True)
    n_truth = truth.groupBy().agg(F.count(F.lit(1)).alias("n_truth")).withColumn("cohort", F.lit(cohort))
    return lists, me.competition_score(lists, truth, "cohort", n_truth)


def evaluate_test_cohort(shop: ShopTables, table: DataFrame, test: int, model_dir: str | None = None,
                         n: int = rk.SUBMISSION_SIZE, history: int = 5, penalty: float | None = None) -> dict:
    """Fit on the ``history`` cohorts up to t-2, stop on t-1, score t, grade against month t+3. Returns one result row.

    With a ``penalty`` the leaf values of both models are fitted again.
    """
    train = table.where(F.col("cohort").between(test - 1 - history, test - 2))
    valid = table.where(F.col("cohort") == test - 1)
    test_rows = table.where(F.col("cohort") == test)
    prep = ml.prepare(train)

    (_, best_buy, buy), (_, best_day, day) = ml.in_parallel(lambda: ml.early_stopping(prep, valid, "buy"),
                                                            lambda: ml.early_stopping(prep, valid, "day"))
    if model_dir:
        ml.save(buy, f"{model_dir}/buy_model")
        ml.save(day, f"{model_dir}/day_model")
    if penalty is None:
        scored = ml.predict_day(day, ml.predict_buy(buy, prep.apply(test_rows)))
    else:
        buy, day = ml.in_parallel(*[(lambda m=m: en.penalised(m, prep.rows, penalty)) for m in (buy, day)])
        scored = en.score(day, en.score(buy, prep.apply(test_rows), "preds"), "pred_day")
    scored = scored.checkpoint(eager=True)
    _, graded = graded_list(shop, scored, test, n)
    labelled = scored.select(F.lit(test).alias("cohort"), F.col("preds").alias("value"), F.col("buy").alias("label"))
    auc = me.exact_auc(labelled, "cohort")
    mse = scored.groupBy(F.lit(test).alias("cohort")).agg(F.avg((F.col("pred_day") - F.col("day")) ** 2).alias("mse"))
    out = graded.join(auc, "cohort", "left").join(mse, "cohort", "left").collect()
    row = out[0].asDict() if out else {"s1": None, "s2": None, "s": None, "auc": None, "mse": None, "n_truth": 0}
    row.update(cohort=test, best_round_buy=best_buy, best_round_day=best_day)
    return row


def offline_evaluation(shop: ShopTables, model_dir: str | None = None) -> DataFrame:
    spark = shop.orders.sparkSession
    table = _table(shop, "2016-11", "2017-05")
    r = evaluate_test_cohort(shop, table, month_to_index("2017-05"), model_dir)
    return spark.createDataFrame([(r["s1"], r["s2"], r["s"], r["auc"], r["mse"], r["best_round_buy"], r["best_round_day"])],
                                 "s1 double, s2 double, s double, auc double, mse double, "
                                 "best_round_buy int, best_round_day int")


def rolling_backtest(shop: ShopTables, tests=("2017-03", "2017-04", "2017-05"), model_dir: str | None = None) -> DataFrame:
    spark = shop.orders.sparkSession
    idx = sorted(month_to_index(t) for t in tests)
    table = _table(shop, idx[0] - 6, idx[-1])
    results = ml.in_parallel(*[(lambda t=t: evaluate_test_cohort(shop, table, t, f"{model_dir}/{t}" if model_dir else None))
                               for t in idx])
    rows = [(t, r["s1"], r["s2"], r["s"], r["auc"], r["mse"], r["best_round_buy"], r["best_round_day"],
             int(r.get("n_truth") or 0)) for t, r in zip(idx, results)]
    return spark.createDataFrame(rows, "cohort int, s1 double, s2 double, s double, auc double, mse double, "
                                       "best_round_buy int, best_round_day int, n_truth bigint")


def training_history_curve(shop: ShopTables, history: tuple[int, ...] = (1, 3, 5, 9), penalty: float = ml.LEAF_PENALTY) -> DataFrame:
    """The offline check with shorter and longer training ranges, all graded on cohort 2017-05.

    ``baseline_mse`` is the error of naming the training rows' mean day for everyone.
    """
    test = month_to_index("2017-05")
    table = _table(shop, test - 1 - max(history), test)

    def one(months: int) -> tuple:
        r = evaluate_test_cohort(shop, table, test, history=months, penalty=penalty)
        train = table.where(F.col("cohort").between(test - 1 - months, test - 2))
        n, buyers, mean = train.agg(F.count(F.lit(1)), F.coalesce(F.sum("buy"), F.lit(0)), F.avg("day")).first()
        base = table.where(F.col("cohort") == test).agg(F.avg((F.col("day") - F.lit(mean)) ** 2)).first()[0]
        return months, n, buyers, r["s"], r["auc"], r["mse"], base

    rows = ml.in_parallel(*[(lambda h=h: one(h)) for h in sorted(set(history))])
    return shop.orders.sparkSession.createDataFrame(
        rows, "history int, n_train bigint, n_buyers bigint, s double, auc double, mse double, baseline_mse double")


def monthly_run_replay(shop: ShopTables, out_dir: str, months: tuple[str, ...] = ("2017-07", "2017-08"),
                       rounds: int = ml.ROUNDS) -> DataFrame:
    """The monthly run as it would have gone: each sees only facts landed before its month began, and is
    graded once that month is over. ``late_users`` bought in the scored window but landed too late to be listed."""
    def one_run(run: int) -> tuple:
        month = index_to_date(run)
        known = facts_before(shop, dt.datetime.combine(month, dt.time()))
        table = _table(known, run - 10, run - 3)
        prep = ml.prepare(_part(table, run - 10, run - 4))
        buy, day = ml.in_parallel(lambda: ml.fit_buy(prep, rounds), lambda: ml.fit_day(prep, rounds))
        ml.save(buy, f"{out_dir}/{month}/buy_model")
        ml.save(day, f"{out_dir}/{month}/day_model")
        score_rows = _part(table, run - 3, run - 3)
        scored = ml.predict_day(day, ml.predict_buy(buy, prep.apply(score_rows))).checkpoint(eager=True)
        lists, graded = graded_list(shop, scored, run - 3)
        write_list(lists, f"{out_dir}/{month}/list", ["user_id", "pred_date"])
        cohort = CohortRange.of(run - 3, run - 3)
        everyone = fe.window_users(fe.window_orders(shop, cohort))
        late = everyone.join(score_rows.select("cohort", "user_id"), ["cohort", "user_id"], "left_anti").count()
        row = graded.first()
        if row is None:  # nobody to list
            n_truth = lb.truth_first_buy(shop, f"{month:%Y-%m}").count()
            return month, None, None, None, 0, n_truth, 0, late
        return month, row["s1"], row["s2"], row["s"], row["n_list"], row["n_truth"], row["n_hit"], late

    rows = ml.in_parallel(*[(lambda r=r: one_run(r)) for r in sorted(map(month_to_index, months))])
    return shop.orders.sparkSession.createDataFrame(
        rows, "month date, s1 double, s2 double, s double, n_list bigint, n_truth bigint, n_hit bigint, late_users bigint")


# ---------------------------------------------------------------- choosing settings

def parameter_search(shop: ShopTables, model_dir: str | None = None, depths: tuple[int, ...] = (3, 5),
                     rates: tuple[float, ...] = (0.05, 0.1), rounds: int = ml.ROUNDS) -> DataFrame:
    """Both models with every pair of tree depth and learning rate: chosen on the validation cohort, confirmed on the test cohort.

    The purchase model is judged by the area under its ROC curve, the day model by squared error.
    Ties go to the shallower tree, then to the smaller rate.
    """
    table = _table(shop, "2016-11", "2017-05")
    prep = ml.prepare(_part(table, "2016-11", "2017-03"))
    valid, test = (prep.apply(_part(table, m, m)).checkpoint(eager=True) for m in ("2017-04", "2017-05"))

    def measure(kind: str, model, rows: DataFrame) -> float | None:
        if kind == "day":
            return ml.predict_day(model, rows).agg(F.avg((F.col("pred_day") - F.col("day")) ** 2)).first()[0]
        labelled = ml.predict_buy(model, rows).select(F.lit(0).alias("run"), F.col("preds").alias("value"), F.col("buy").alias("label"))
        found = me.exact_auc(labelled, "run").first()
        return found["auc"] if found else None

    def one_fit(kind: str, depth: int, rate: float) -> tuple:
        fit = ml.fit_buy if kind == "buy" else ml.fit_day
        model = fit(prep, rounds, maxDepth=depth, stepSize=rate)
        return kind, depth, rate, measure(kind, model, valid), model

    fits = ml.in_parallel(*[(lambda k=k, d=d, r=r: one_fit(k, d, r)) for k in ("buy", "day") for d in depths for r in rates])
    rows = []
    for kind, sign in (("buy", -1), ("day", 1)):
        tried = [f for f in fits if f[0] == kind]
        best = min(tried, key=lambda f: (f[3] is None, sign * (f[3] or 0.0), f[1], f[2]))
        if model_dir:
            ml.save(best[4], f"{model_dir}/{kind}_model")
        rows += [(*f[:4], int(f is best), measure(kind, f[4], test) if f is best else None) for f in tried]
    return shop.orders.sparkSession.createDataFrame(
        rows, "model string, depth int, learning_rate double, valid_score double, chosen int, test_score double")

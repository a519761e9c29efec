"""Invariants of folds, bags, ranks and approximations, checked against brute force."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.operators import dataset as ds
from cadence.operators import features as fe
from cadence.operators import reports as rp
from cadence.operators.ordering import row_number_by, running_total_by, running_totals_by
from cadence.plans import jobs


def test_row_number_matches_window(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 101).alias("v"), "id")
    ours = row_number_by(df, ["g"], [F.col("v").desc(), F.col("id")], partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))
    brute = df.withColumn("rank", F.row_number().over(w))
    assert ours.exceptAll(brute.select(*ours.columns)).count() == 0
    assert ours.count() == 5000


def test_running_total_matches_window(spark):
    df = spark.range(3000).select((F.col("id") % 2).alias("g"), (F.col("id") % 17).alias("v"), "id")
    ours = running_total_by(df, ["g"], [F.col("v"), F.col("id")], "v", "cum", partitions=5)
    w = Window.partitionBy("g").orderBy("v", "id").rowsBetween(Window.unboundedPreceding, 0)
    brute = df.withColumn("cum", F.sum("v").over(w))
    assert ours.select("g", "v", "id", "cum").exceptAll(brute).count() == 0


def test_binned_auc_close_to_exact(spark, sf_dir):
    exact = {r.run_id: r for r in jobs.auc_validation(spark, sf_dir).collect()}
    binned = {r.run_id: r for r in jobs.auc_binned(spark, sf_dir).collect()}
    assert exact.keys() == binned.keys()
    assert any(r.auc is not None for r in exact.values())
    for k in exact:
        if exact[k].auc is None:
            assert binned[k].auc is None
            continue
        assert abs(exact[k].auc - binned[k].auc) <= 0.005
        assert (exact[k].n_pos, exact[k].n_neg) == (binned[k].n_pos, binned[k].n_neg)


def test_approx_price_medians_within_rank_bounds(shop):
    lines = fe.window_orders(shop)
    approx = rp.approx_price_medians(lines)
    prices = lines.groupBy("cohort", "user_id").agg(
        F.array_sort(F.collect_list("price")).alias("p"),
        F.array_sort(F.collect_list(F.when(F.col("is_last") == 1, F.col("price")))).alias("lp"))
    for r in approx.join(prices, ["cohort", "user_id"]).collect():
        for value, ps in ((r.o_median_price, r.p), (r.lm_o_median_price, r.lp)):
            n = len(ps)
            if n == 0:
                assert value is None
                continue
            a, b = max(1, math.floor(0.49 * n)), min(n, math.ceil(0.51 * n) + 1)
            assert ps[a - 1] <= value <= ps[b - 1]


def test_approx_window_users_within_two_percent(spark, sf_dir, shop):
    approx = {r.cohort: r for r in jobs.approx_window_users(spark, sf_dir).collect()}
    buyers = {r.cohort: r[1] for r in fe.window_orders(shop).groupBy("cohort").agg(F.count_distinct("user_id")).collect()}
    browsers = {r.cohort: r[1] for r in fe.window_actions(shop).groupBy("cohort").agg(F.count_distinct("user_id")).collect()}
    for c, r in approx.items():
        assert abs(r.buyers - buyers.get(c, 0)) <= 0.02 * buyers.get(c, 0)
        assert abs(r.browsers - browsers.get(c, 0)) <= 0.02 * browsers.get(c, 0)


def test_approx_price_quantiles_rank_error(shop):
    from cadence.operators.shop import clean_catalogue
    q = rp.approx_price_quantiles(shop)
    lines = shop.orders.join(clean_catalogue(shop.sku).select("sku_id", "price", "cate"), "sku_id") \
        .where(F.col("price").isNotNull())
    sorted_prices = lines.groupBy("cate", F.trunc("o_date", "MM").alias("month")) \
        .agg(F.array_sort(F.collect_list("price")).alias("p"))
    for r in q.join(sorted_prices, ["cate", "month"]).collect():
        n = len(r.p)
        assert r.n == n
        for target, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, v in enumerate(r.p) if v == value]
            assert ranks and min(abs(k - target * n) for k in ranks) <= 0.01 * n + 1


def test_features_ignore_facts_outside_window(shop):
    """Adding facts dated in the label month or later, or before the window, changes no feature."""
    from cadence.operators.cohorts import CohortRange
    cohort = CohortRange.of("2017-01", "2017-01")
    base = ds.cohort_features(shop, cohort)
    outside_o = (F.col("o_date") >= F.lit("2017-04-01").cast("date")) | (F.col("o_date") < F.lit("2017-01-01").cast("date"))
    outside_a = (F.col("a_date") >= F.lit("2017-04-01").cast("date")) | (F.col("a_date") < F.lit("2017-01-01").cast("date"))
    noisy = shop.with_facts(orders=shop.orders.unionByName(shop.orders.where(outside_o)),
                            actions=shop.actions.unionByName(shop.actions.where(outside_a)))
    after = ds.cohort_features(noisy, cohort)
    assert base.count() == after.count()
    assert base.exceptAll(after).count() == 0


def _ks_brute(a, b):
    """Largest gap between the two empirical distribution functions, over every value seen."""
    return max(abs(sum(x <= t for x in a) / len(a) - sum(x <= t for x in b) / len(b)) for t in set(a) | set(b))


def test_feature_drift_matches_brute_force(spark):
    # Small made-up split: ties across parts, repeated values, a constant feature,
    # and a part ("valid") that must be ignored.
    ref_x = [0.0, 0.0, 1.0, 2.5, 2.5, 7.0, 3.0]
    cur_x = [2.5, 2.5, 9.0, 0.0]
    ref_y = [1.0] * 7
    cur_y = [1.0] * 4
    rows = ([("train", x, y) for x, y in zip(ref_x, ref_y)] + [("score", x, y) for x, y in zip(cur_x, cur_y)]
            + [("valid", 100.0, 5.0)])
    split = spark.createDataFrame(rows, "part string, x double, y double").repartition(3)
    out = {r["feature"]: r for r in rp.feature_drift(split, features=["x", "y"]).collect()}
    assert set(out) == {"x", "y"}
    assert math.isclose(out["x"]["ks"], _ks_brute(ref_x, cur_x), abs_tol=1e-12)
    assert out["y"]["ks"] == 0.0 and not out["y"]["shifted"]
    assert (out["x"]["n_ref"], out["x"]["n_cur"]) == (7, 4)
    assert math.isclose(out["x"]["mean_ref"], sum(ref_x) / 7) and math.isclose(out["x"]["mean_cur"], sum(cur_x) / 4)
    critical = rp.KS_COEFFICIENT_05 * math.sqrt((7 + 4) / (7 * 4))
    assert math.isclose(out["x"]["ks_critical_05"], critical)
    assert out["x"]["shifted"] == (out["x"]["ks"] > critical)


def test_running_totals_share_one_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 4).alias("g"), F.col("id"), (F.col("id") % 7).alias("a"),
                                    (F.col("id") % 3 - 1).alias("b"))
    ours = running_totals_by(df, ["g"], [F.col("id")], {"ca": "a", "cb": F.col("b") * 2}, partitions=6)
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "id", F.sum("a").over(w).alias("ca"), F.sum(F.col("b") * 2).over(w).alias("cb"))
    got = ours.select("g", "id", "ca", "cb")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert ours.columns == ["g", "id", "a", "b", "ca", "cb"]

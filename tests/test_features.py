"""Window features, labels and the model table against reference SQL."""

import datetime as dt
import random

from pyspark.sql import functions as F
from sql_checks import assert_matches, duck

from cadence.operators import dataset as ds
from cadence.operators import features as fe
from cadence.operators import labels as lb
from cadence.operators import reports as rp
from cadence.operators.cohorts import CohortRange, assign_window_cohorts, count_distinct_in_windows
from cadence.operators.shop import ShopTables

KEY = ["cohort", "user_id"]


def test_window_orders(shop, con):
    assert_matches(fe.window_orders(shop), con, fe.WINDOW_ORDERS_SQL,
                   ["cohort", "user_id", "o_id", "sku_id", "o_date", "o_sku_num", "o_area"])


def test_window_orders_month_only(shop, con):
    assert_matches(fe.window_orders(shop, calendar="month_only"), con, fe.WINDOW_ORDERS_MONTH_ONLY_SQL,
                   ["cohort", "user_id", "o_id", "sku_id", "o_date", "o_sku_num", "o_area"])


def test_order_features(shop, con):
    assert_matches(fe.order_features(shop), con, fe.ORDER_FEATURES_SQL, KEY)


def test_lm_features(shop, con):
    assert_matches(fe.lm_features(shop), con, fe.LM_FEATURES_SQL, KEY)


def test_lm_features_direct_agrees(shop, con):
    assert_matches(fe.lm_features_direct(fe.window_orders(shop)).select("cohort", "user_id", *fe.LM_FEATURES),
                   con, fe.LM_FEATURES_SQL, KEY)


def test_action_features(shop, con):
    assert_matches(fe.action_features(fe.window_actions(shop)), con, fe.ACTION_FEATURES_SQL, KEY)


def test_labels_and_truth(shop, con):
    assert_matches(lb.first_buy_labels(shop), con, lb.LABEL_FIRST_BUY_SQL, KEY)
    assert_matches(lb.truth_first_buy(shop), con, lb.TRUTH_FIRST_BUY_SQL, ["user_id"])


def test_cohort_features_and_training_set(shop, con):
    assert_matches(fe.cohort_features(shop), con, fe.COHORT_FEATURES_SQL, KEY)
    assert_matches(ds.training_set(shop), con, ds.TRAINING_SET_SQL, KEY)


def test_splits(shop, con):
    assert_matches(ds.split_offline(shop), con, ds.SPLIT_OFFLINE_SQL, KEY)


def test_odd_tables(spark, odd_dir):
    """Nulls, repeated rows and repeated keys: the model table still equals the SQL."""
    shop = ShopTables.read(spark, odd_dir)
    con = duck(odd_dir)
    assert_matches(ds.training_set(shop), con, ds.TRAINING_SET_SQL, KEY)
    assert_matches(fe.window_users(fe.window_orders(shop)), con, fe.WINDOW_USERS_SQL, KEY)


def test_drift_on_odd_tables(spark, odd_dir):
    """The drift report over the odd tables equals its SQL statement."""
    shop = ShopTables.read(spark, odd_dir)
    assert_matches(rp.model_table_drift(shop), duck(odd_dir), rp.MODEL_TABLE_DRIFT_SQL, ["feature"])


def test_distinct_counts_over_many_cohorts(spark):
    """More months than one number has bits, against plain distinct counts. The facts are made up."""
    rng = random.Random(1)
    rows = [(rng.randint(1, 3), rng.choice([None, *range(6)]), rng.randint(1, 4), dt.date(rng.randint(2009, 2017), rng.randint(1, 12), 9)) for _ in range(900)]
    facts = spark.createDataFrame(rows, "user_id long, o_id long, sku_id int, o_date date")
    cohorts = CohortRange.of("2009-11", "2017-06")
    for calendar in ("year_month", "month_only"):
        got = {(r.cohort, r.user_id): tuple(r)[2:] for r in count_distinct_in_windows(facts, ["o_id", "sku_id"], "o_date", cohorts, calendar).collect()}
        window = assign_window_cohorts(facts, "o_date", cohorts, calendar)
        last = F.col("is_last") == 1
        plain = window.groupBy("cohort", "user_id").agg(F.count_distinct("o_id"), F.count_distinct(F.when(last, F.col("o_id"))),
                                                        F.count_distinct("sku_id"), F.count_distinct(F.when(last, F.col("sku_id"))))
        assert got == {(r.cohort, r.user_id): tuple(r)[2:] for r in plain.collect()}

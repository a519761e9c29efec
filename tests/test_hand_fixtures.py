"""Small hand-built tables with edge rows, and values worked out by hand."""

import datetime as dt

import pytest
from cadence.operators import dataset as ds
from cadence.operators.cohorts import CohortRange
from cadence.operators.shop import ShopTables
from cadence.sources import tables as src

D = dt.date
COHORT = CohortRange.of("2016-11", "2016-11")


@pytest.fixture(scope="module")
def tiny_shop(spark):
    # Made-up rows for the test: one user with window, last-month and label orders, one with an
    # unpriced sku, one with only off-target or unknown skus, one outside the window, one browser.
    sku = spark.createDataFrame([(1, 10.0, 101, None, -1, -1), (2, 20.0, 30, None, -1, -1),
                                 (3, 99.0, 7, None, -1, -1), (4, None, 101, None, -1, -1)], src.SKU_SCHEMA)
    users = spark.createDataFrame([(1, 3, 0, 4), (2, None, 1, 2), (2, None, 1, 2)], src.USER_SCHEMA)
    ts = dt.datetime(2017, 3, 1)
    orders = spark.createDataFrame([
        (1, 1, 100, D(2016, 11, 5), 8, 2, ts), (1, 2, 100, D(2016, 11, 5), 8, 1, ts),
        (1, 1, 101, D(2017, 1, 31), 5, 4, ts), (1, 1, 102, D(2017, 2, 14), 5, 1, ts),
        (1, 2, 103, D(2017, 2, 3), 5, 1, ts), (2, 4, 110, D(2016, 12, 10), 9, 1, ts),
        (3, 3, 120, D(2016, 12, 1), 1, 9, ts), (3, 5, 121, D(2016, 12, 1), 1, 9, ts),
        (4, 1, 130, D(2015, 12, 20), 2, 1, ts)], src.ORDER_SCHEMA)
    actions = spark.createDataFrame([
        (1, 1, D(2016, 11, 3), 5, 1, ts), (1, 1, D(2016, 11, 3), 2, 1, ts), (1, 1, D(2017, 1, 30), 1, 1, ts),
        (2, 1, D(2016, 12, 2), 1, 2, ts), (9, 1, D(2016, 12, 2), 1, 1, ts)], src.ACTION_SCHEMA)
    return ShopTables(sku=sku, users=users, actions=actions, orders=orders)


def test_worked_feature_rows(tiny_shop):
    rows = {r.user_id: r.asDict() for r in ds.training_set(tiny_shop, COHORT).collect()}
    assert set(rows) == {1, 2}
    u1, u2 = rows[1], rows[2]
    expect1 = dict(age=3, sex=0, user_lv_cd=4, distance_day=1, distance_month=1, different_months_num=2,
                   sep_ave_day=33, purchase_times=2, total_purchases=7, o_median_price=10.0, o_max_price=20.0,
                   o_min_price=10.0, o_area=8, lm_is_buy=1, lm_order_times=1, lm_sku_total_num=4, lm_sku_id_num=1,
                   lm_o_mean_price=10.0, lm_o_median_price=10.0, look_days=2, look_total_times=8,
                   seq_look_ave_day=31, last_look_days=2, is_attention=0, buy=1, day=3)
    for k, v in expect1.items():
        assert u1[k] == v, (k, u1[k], v)
    assert abs(u1["o_mean_price"] - 13.333333) < 1e-6
    expect2 = dict(age=0, sex=1, user_lv_cd=2, distance_day=53, distance_month=2, different_months_num=1,
                   sep_ave_day=39, purchase_times=1, total_purchases=1, o_mean_price=0.0, o_median_price=0.0,
                   o_area=9, lm_is_buy=0, look_days=0, seq_look_ave_day=0, is_attention=1, buy=0, day=0)
    for k, v in expect2.items():
        assert u2[k] == v, (k, u2[k], v)


def test_month_only_calendar_reaches_other_years(tiny_shop):
    users = {r.user_id for r in ds.training_set(tiny_shop, COHORT, calendar="month_only").collect()}
    assert 4 in users and 1 in users

"""Rows that reach the streaming jobs very late, or with a stamp in the future, still count.
The facts are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.session import fresh_work_path
from cadence.sources import tables as src
from cadence.streaming import jobs as st

SKU = [(1, 10.0, 101, 1.0, 1, 1)]
D = dt.date


def land(spark, folder, table, rows):
    spark.createDataFrame(rows, src.SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def at(*day):
    return dt.datetime(*day, 12)


@pytest.fixture
def sku(spark):
    return spark.createDataFrame(SKU, src.SCHEMAS["sku_info"])


def test_delayed_files_land_once(spark):
    landing, out, rejected, progress = (fresh_work_path(spark, n) for n in ("in", "out", "rejected", "progress"))
    early = (1, 1, 11, D(2017, 1, 3), 5, 2, at(2017, 1, 3))
    future = (2, 1, 12, D(2017, 6, 1), 5, 1, at(2019, 1, 1))
    delayed = (3, 1, 13, D(2017, 1, 2), None, 1, at(2017, 1, 2))
    bad = (4, 1, 14, D(2017, 1, 2), 5, 0, at(2017, 1, 2))
    for batch in ([early, early], [future], [delayed, early, bad], [delayed]):
        land(spark, landing, "user_order", batch)
        found = st.land_orders(spark, landing, out, rejected, progress, max_files=1)
    assert sorted(r.o_id for r in found.collect()) == [11, 12, 13]
    assert [(r.o_id, r.reason) for r in spark.read.parquet(rejected).collect()] == [(14, "o_sku_num below 1")]


def test_a_large_batch_is_landed_by_several_tasks(spark):
    landing, out, rejected, progress = (fresh_work_path(spark, n) for n in ("in", "out", "rejected", "progress"))
    lines = spark.range(1_200_000).selectExpr("id as user_id", "1L as sku_id", "id as o_id", "date'2017-01-03' as o_date", "5 as o_area",
                                              "1L as o_sku_num", "timestamp'2017-01-03 12:00:00' as ingest_ts")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        for _ in range(2):  # the same lines again: none of them is new
            lines.write.mode("append").parquet(landing)
            assert st.land_orders(spark, landing, out, rejected, progress).count() == 1_200_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert spark.read.parquet(out).groupBy(F.input_file_name()).count().where("count > 600000").isEmpty()


def test_first_buy_moves_to_a_late_line(spark, sku):
    landing, truth, progress = (fresh_work_path(spark, n) for n in ("in", "truth", "progress"))
    for day, stamp in ((D(2017, 1, 20), at(2017, 1, 20)), (D(2018, 9, 1), at(2018, 9, 1)), (D(2017, 1, 5), at(2018, 9, 2)),
                       (D(2017, 1, 9), at(2018, 9, 3))):
        land(spark, landing, "user_order", [(7, 1, 1, day, 1, 1, stamp)])
        found = st.maintain_first_buys(spark, landing, sku, truth, progress, max_files=1)
    assert sorted(r.o_date for r in found.collect()) == [D(2017, 1, 5), D(2018, 9, 1)]


def test_late_looks_update_their_day(spark, sku):
    landing, out, progress = (fresh_work_path(spark, n) for n in ("in", "out", "progress"))
    for user, day in ((1, D(2017, 1, 1)), (1, D(2018, 1, 1)), (2, D(2017, 1, 1)), (2, D(2017, 1, 1))):
        land(spark, landing, "user_action", [(user, 1, day, 3, 1, at(2018, 1, 2))])
        found = st.maintain_daily_looks(spark, landing, sku, out, progress, max_files=1)
    assert sorted(tuple(r) for r in found.collect()) == [(D(2017, 1, 1), 101, 3, 9, 2), (D(2018, 1, 1), 101, 1, 3, 1)]

"""A streaming landing stopped half way and restarted gives the same table as one run."""

import os

from pyspark.sql import functions as F

from cadence.session import fresh_work_path
from cadence.sources import ingest
from cadence.sources import tables as src
from cadence.streaming import jobs as st


def test_landing_survives_restart(spark, sf_dir):
    raw = src.read_orders(spark, sf_dir)
    ranged = raw.repartitionByRange(4, "ingest_ts").withColumn("_slice", F.spark_partition_id()).checkpoint()
    landing = fresh_work_path(spark, "landing-restart")
    ckpt, out, rej = (fresh_work_path(spark, n) for n in ("ck", "out", "rej"))
    for i in range(2):
        ranged.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(landing)
    st.land_orders(spark, landing, out, rej, ckpt, max_files=1)
    first_pass = spark.read.parquet(out).count()
    for i in range(2, 4):
        ranged.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(landing)
    st.land_orders(spark, landing, out, rej, ckpt, max_files=1)
    st.land_orders(spark, landing, out, rej, ckpt, max_files=1)  # a rerun with nothing new changes nothing
    landed = ingest.read_landed(spark, out, ingest.ORDER_RULES)
    once = ingest.ingest_user_order(spark, sf_dir, fresh_work_path(spark, "batch"), fresh_work_path(spark, "brej"))
    assert 0 < first_pass < landed.count()
    assert landed.exceptAll(once).count() == 0 and once.exceptAll(landed).count() == 0
    assert os.path.isdir(ckpt.replace("file:", ""))

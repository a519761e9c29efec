"""The salted dimension join returns exactly what the broadcast join returns."""

from pyspark.sql import functions as F

from cadence.operators.joins import hot_keys, join_dimension
from cadence.operators.shop import clean_catalogue


def test_salted_join_equals_broadcast_join(shop):
    facts = shop.actions.select("user_id", "sku_id", "a_date", "a_num", "a_type")
    dim = clean_catalogue(shop.sku).select("sku_id", "price", "cate")
    for how in ("left", "inner"):
        broadcast = join_dimension(facts, dim, "sku_id", how, broadcast_ok=True)
        salted = join_dimension(facts, dim, "sku_id", how, broadcast_ok=False, salt_buckets=16)
        assert salted.count() == broadcast.count()
        assert salted.exceptAll(broadcast).count() == 0


def test_salted_join_spreads_a_hot_key(spark):
    # Made-up rows: one key holds most of the fact rows.
    facts = spark.range(20000).select(F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id")).alias("k"), "id")
    dim = spark.range(20000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    out = join_dimension(facts, dim, "k", "left", broadcast_ok=False, salt_buckets=8, hot_rows=1000)
    assert out.count() == 20000
    assert out.where(F.col("k") == 1).select(F.spark_partition_id().alias("p")).distinct().count() > 1


def test_only_hot_keys_are_copied(spark):
    # Made-up rows: key 1 is hot, key 2 is not, and some facts have no key.
    facts = spark.range(6000).select(
        F.when(F.col("id") < 5000, F.lit(1)).when(F.col("id") < 5500, F.lit(2))
        .when(F.col("id") < 5800, F.col("id")).otherwise(F.lit(None)).cast("long").alias("k"), "id")
    dim = spark.range(7000).select(F.col("id").alias("k"), (F.col("id") * 3).alias("v"))
    broadcast = join_dimension(facts, dim, "k", "left", broadcast_ok=True)
    salted = join_dimension(facts, dim, "k", "left", broadcast_ok=False, salt_buckets=8, hot_rows=1000)
    assert salted.count() == 6000
    assert salted.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(salted).count() == 0
    assert salted.where(F.col("k") == 1).select(F.spark_partition_id().alias("p")).distinct().count() > 1
    assert [r.k for r in hot_keys(facts, "k", 1000).collect()] == [1]
    inner = join_dimension(facts, dim, "k", "inner", broadcast_ok=False, salt_buckets=8, hot_rows=1000)
    assert inner.count() == 5800


def test_too_many_hot_keys_salts_every_key(spark):
    facts = spark.range(3000).select((F.col("id") % 30).alias("k"), "id")
    dim = spark.range(30).select(F.col("id").alias("k"), (F.col("id") + 1).alias("v"))
    broadcast = join_dimension(facts, dim, "k", "left", broadcast_ok=True)
    # Every key holds 100 rows, more hot keys than the 5 allowed: the all-keys salt is used.
    salted = join_dimension(facts, dim, "k", "left", broadcast_ok=False, salt_buckets=4, hot_rows=10, max_rows=5)
    assert salted.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(salted).count() == 0


def test_streaming_fact_salts_every_key(spark, tmp_path):
    folder = str(tmp_path / "facts")
    spark.range(200).select((F.col("id") % 7).alias("k"), "id").write.parquet(folder)
    stream = spark.readStream.schema("k long, id long").parquet(folder)
    dim = spark.range(7).select(F.col("id").alias("k"), (F.col("id") * 5).alias("v"))
    joined = join_dimension(stream, dim, "k", "left", broadcast_ok=False, salt_buckets=4)
    assert joined.isStreaming
    query = joined.writeStream.format("memory").queryName("salted_stream").trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.table("salted_stream")
    want = join_dimension(spark.read.parquet(folder), dim, "k", "left", broadcast_ok=True)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

"""Declared schemas and readers for the six shop tables.

Schemas are declared, never inferred, so a changed file fails loudly instead of
silently retyping a column. Readers return lazy DataFrames: Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SKU_SCHEMA = T.StructType([
    T.StructField("sku_id", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("cate", T.IntegerType()),
    T.StructField("para_1", T.DoubleType()),
    T.StructField("para_2", T.IntegerType()),
    T.StructField("para_3", T.IntegerType()),
])

USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("user_lv_cd", T.IntegerType()),
])

ACTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("a_date", T.DateType()),
    T.StructField("a_num", T.LongType()),
    T.StructField("a_type", T.IntegerType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

ORDER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("o_id", T.LongType()),
    T.StructField("o_date", T.DateType()),
    T.StructField("o_area", T.IntegerType()),
    T.StructField("o_sku_num", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("cohort_month", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("preds", T.DoubleType()),
    T.StructField("pred_day", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("sub_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("pred_date", T.StringType()),
])

SCHEMAS = {
    "sku_info": SKU_SCHEMA,
    "user_info": USER_SCHEMA,
    "user_action": ACTION_SCHEMA,
    "user_order": ORDER_SCHEMA,
    "model_scores": SCORES_SCHEMA,
    "submissions": SUBMISSION_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the six tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sku_info")


def read_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_info")


def read_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_action")


def read_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_order")


def read_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_scores")


def read_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "submissions")

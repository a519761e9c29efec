"""Landing raw facts into month-partitioned tables.

Rows are typed by the declared schema, exact repeats collapse to one, rows breaking a
rule go to a quarantine table with the reason, and accepted rows get their event month.
The batch landing overwrites its outputs in one commit, so a rerun after a stop
produces the same tables; the streaming landing (``cadence.streaming.jobs``) applies
the same rules per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import tables as src


@dataclass(frozen=True)
class LandingRules:
    """How one raw fact table is landed."""

    table: str
    date_col: str
    month_col: str
    reasons: tuple  # (condition builder, reason text) pairs; a row matching one is rejected

    @property
    def columns(self) -> list[str]:
        return [f.name for f in src.SCHEMAS[self.table].fields]

    def reason(self) -> Column:
        expr = None
        for build, text in self.reasons:
            cond = build()
            expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
        return expr


ACTION_RULES = LandingRules(
    "user_action", "a_date", "a_month",
    ((lambda: F.col("a_num").isNull(), "a_num missing"),
     (lambda: F.col("a_num") < 1, "a_num below 1"),
     (lambda: ~F.coalesce(F.col("a_type").isin(1, 2), F.lit(False)), "a_type not 1 or 2")))

ORDER_RULES = LandingRules(
    "user_order", "o_date", "o_month",
    ((lambda: F.col("o_sku_num") < 1, "o_sku_num below 1"),))


def split_rows(raw: DataFrame, rules: LandingRules) -> tuple[DataFrame, DataFrame]:
    """(accepted with month column, rejected with reason); no dedup here."""
    tagged = raw.select(*rules.columns).withColumn("reason", rules.reason())
    accepted = tagged.where(F.col("reason").isNull()).drop("reason") \
        .withColumn(rules.month_col, F.trunc(rules.date_col, "MM"))
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def land_table(spark: SparkSession, raw: DataFrame, rules: LandingRules, out_path: str,
               quarantine_path: str) -> DataFrame:
    """Land ``raw`` once: distinct accepted rows partitioned by month; rejects quarantined."""
    accepted, rejected = split_rows(raw, rules)
    accepted.dropDuplicates().write.mode("overwrite").partitionBy(rules.month_col).parquet(out_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return read_landed(spark, out_path, rules)


def read_landed(spark: SparkSession, path: str, rules: LandingRules) -> DataFrame:
    schema = T.StructType(list(src.SCHEMAS[rules.table].fields)).add(rules.month_col, "date")
    return spark.read.schema(schema).parquet(path).select(*rules.columns, rules.month_col)


def ingest_user_action(spark: SparkSession, base_dir: str, out_path: str, quarantine_path: str) -> DataFrame:
    return land_table(spark, src.read_actions(spark, base_dir), ACTION_RULES, out_path, quarantine_path)


def ingest_user_order(spark: SparkSession, base_dir: str, out_path: str, quarantine_path: str) -> DataFrame:
    return land_table(spark, src.read_orders(spark, base_dir), ORDER_RULES, out_path, quarantine_path)


INGEST_USER_ACTION_SQL = """
SELECT DISTINCT user_id, sku_id, a_date, a_num, a_type, ingest_ts, date_trunc('month', a_date)::DATE AS a_month
FROM user_action WHERE a_num IS NOT NULL AND a_num >= 1 AND a_type IN (1, 2)
"""

INGEST_USER_ORDER_SQL = """
SELECT DISTINCT user_id, sku_id, o_id, o_date, o_area, o_sku_num, ingest_ts, date_trunc('month', o_date)::DATE AS o_month
FROM user_order WHERE o_sku_num >= 1
"""

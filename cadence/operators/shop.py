"""Cleaning and enriching the raw shop tables.

Catalogue rows get NaN prices turned into null (Spark orders NaN above every number
and lets it poison averages). Profiles are collapsed to one row per user so that a
re-delivered profile never fans a fact row out. Target-category facts are the order
lines and browse rows whose sku is in the catalogue with one of the target categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_index, nan_to_null
from ..sources import tables as src
from .joins import join_dimension, small_enough_to_broadcast

# Category codes of the products the purchase model is about.
TARGET_CATEGORIES = (101, 30)


def clean_catalogue(sku: DataFrame) -> DataFrame:
    """Catalogue with NaN prices as null and rows without a key dropped."""
    return (sku.where(F.col("sku_id").isNotNull())
            .withColumn("price", nan_to_null("price")))


def collapse_profiles(users: DataFrame) -> DataFrame:
    """One profile row per user. Identical re-deliveries collapse; should two rows of a
    user ever differ, the smallest (age, sex, level) is kept so the result is stable."""
    best = F.min(F.struct("age", "sex", "user_lv_cd")).alias("p")
    return (users.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(best)
            .select("user_id", "p.age", "p.sex", "p.user_lv_cd"))


def target_catalogue(sku: DataFrame, categories=TARGET_CATEGORIES) -> DataFrame:
    """sku_id, price and cate of the target-category products."""
    return clean_catalogue(sku).where(F.col("cate").isin(*categories)).select("sku_id", "price", "cate")


@dataclass
class ShopTables:
    """The four fact and dimension tables of one shop snapshot, typed and lazily read."""

    sku: DataFrame
    users: DataFrame
    actions: DataFrame
    orders: DataFrame
    categories: tuple = TARGET_CATEGORIES
    _target_small: bool | None = None

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str, categories=TARGET_CATEGORIES) -> "ShopTables":
        return cls(sku=src.read_sku(spark, base_dir), users=src.read_users(spark, base_dir),
                   actions=src.read_actions(spark, base_dir), orders=src.read_orders(spark, base_dir),
                   categories=tuple(categories))

    def target_skus(self) -> DataFrame:
        return target_catalogue(self.sku, self.categories)

    def target_skus_broadcastable(self) -> bool:
        if self._target_small is None:
            self._target_small = small_enough_to_broadcast(self.target_skus())
        return self._target_small

    def with_facts(self, orders: DataFrame | None = None, actions: DataFrame | None = None) -> "ShopTables":
        return ShopTables(self.sku, self.users, actions if actions is not None else self.actions,
                          orders if orders is not None else self.orders, self.categories, self._target_small)


def target_orders(shop: ShopTables) -> DataFrame:
    """Order lines of target-category skus with price and cate; repeated lines stay."""
    lines = shop.orders.select("user_id", "sku_id", "o_id", "o_date", "o_area", "o_sku_num")
    return join_dimension(lines, shop.target_skus(), "sku_id", how="inner",
                          broadcast_ok=shop.target_skus_broadcastable())


def target_actions(shop: ShopTables) -> DataFrame:
    """Browse rows of target-category skus (null or unknown skus drop out), with cate and price."""
    rows = shop.actions.select("user_id", "sku_id", "a_date", "a_num", "a_type")
    return join_dimension(rows, shop.target_skus(), "sku_id", how="inner",
                          broadcast_ok=shop.target_skus_broadcastable())


def enrich_orders(shop: ShopTables) -> DataFrame:
    """Every order line with price and cate of its sku, the buyer's profile and calendar parts."""
    lines = shop.orders.select("user_id", "sku_id", "o_id", "o_date", "o_area", "o_sku_num")
    catalogue = clean_catalogue(shop.sku).select("sku_id", "price", "cate")
    with_sku = join_dimension(lines, catalogue, "sku_id", how="left")
    with_user = join_dimension(with_sku, collapse_profiles(shop.users), "user_id", how="left")
    return with_user.select(
        "user_id", "sku_id", "o_id", "o_date", "o_area", "o_sku_num", "price", "cate",
        "age", "sex", "user_lv_cd",
        F.year("o_date").alias("year"), F.month("o_date").alias("month"),
        F.dayofmonth("o_date").alias("day"), month_index("o_date").alias("month_index"))


def enrich_actions(shop: ShopTables) -> DataFrame:
    """Every browse row with price and cate of its sku and calendar parts."""
    rows = shop.actions.select("user_id", "sku_id", "a_date", "a_num", "a_type")
    catalogue = clean_catalogue(shop.sku).select("sku_id", "price", "cate")
    return join_dimension(rows, catalogue, "sku_id", how="left").select(
        "user_id", "sku_id", "a_date", "a_num", "a_type", "price", "cate",
        F.year("a_date").alias("year"), F.month("a_date").alias("month"),
        F.dayofmonth("a_date").alias("day"), month_index("a_date").alias("month_index"))


# Reference SQL (DuckDB, tables registered as views under their names).
CLEAN_SKU_SQL = "SELECT sku_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, cate FROM sku_info"

ENRICH_ORDERS_SQL = f"""
WITH sku AS ({CLEAN_SKU_SQL}),
prof AS (SELECT DISTINCT user_id, age, sex, user_lv_cd FROM user_info)
SELECT o.user_id, o.sku_id, o.o_id, o.o_date, o.o_area, o.o_sku_num, s.price, s.cate,
       p.age, p.sex, p.user_lv_cd, year(o.o_date)::INT AS year, month(o.o_date)::INT AS month,
       day(o.o_date)::INT AS day, (year(o.o_date) * 12 + month(o.o_date))::INT AS month_index
FROM user_order o LEFT JOIN sku s ON o.sku_id = s.sku_id LEFT JOIN prof p ON o.user_id = p.user_id
"""

ENRICH_ACTIONS_SQL = f"""
WITH sku AS ({CLEAN_SKU_SQL})
SELECT a.user_id, a.sku_id, a.a_date, a.a_num, a.a_type, s.price, s.cate,
       year(a.a_date)::INT AS year, month(a.a_date)::INT AS month, day(a.a_date)::INT AS day,
       (year(a.a_date) * 12 + month(a.a_date))::INT AS month_index
FROM user_action a LEFT JOIN sku s ON a.sku_id = s.sku_id
"""

TARGET_ORDERS_SQL = f"""
WITH sku AS ({CLEAN_SKU_SQL})
SELECT o.user_id, o.sku_id, o.o_id, o.o_date, o.o_area, o.o_sku_num, s.price, s.cate
FROM user_order o JOIN sku s ON o.sku_id = s.sku_id WHERE s.cate IN (101, 30)
"""

TARGET_ACTIONS_SQL = """
SELECT a.user_id, a.sku_id, a.a_date, a.a_num, a.a_type, s.cate
FROM user_action a JOIN sku_info s ON a.sku_id = s.sku_id WHERE s.cate IN (101, 30)
"""

"""First target purchase per user and month: labels of cohorts and the graded truth.

Both are ``min(o_date)`` per key, which combines map-side, so a heavy buyer costs one
partial row per task; repeated lines cannot change a minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import index_to_date, month_to_index
from .cohorts import DEFAULT_COHORTS, CohortRange, assign_label_cohort
from .shop import ShopTables, target_orders


def first_buy_labels(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS, calendar: str = "year_month") -> DataFrame:
    """(cohort, user) with a target line in month c+3: buy = 1, day = day of the earliest one."""
    lines = assign_label_cohort(target_orders(shop).select("user_id", "o_date"), "o_date", cohorts, calendar)
    return (lines.groupBy("cohort", "user_id").agg(F.min("o_date").alias("_first"))
            .select("cohort", "user_id", F.lit(1).alias("buy"), F.dayofmonth("_first").alias("day")))


def first_buys_by_month(lines: DataFrame) -> DataFrame:
    """Earliest target o_date per (month, user) over whatever months ``lines`` holds."""
    return (lines.groupBy(F.trunc("o_date", "MM").alias("month"), "user_id")
            .agg(F.min("o_date").alias("o_date"))
            .select("month", "user_id", "o_date", F.dayofmonth("o_date").alias("day")))


def truth_lines(shop: ShopTables, months=None) -> DataFrame:
    """Target lines (user_id, o_date), restricted to the given months when named."""
    lines = target_orders(shop).select("user_id", "o_date")
    if months is None:
        return lines
    idx = sorted({month_to_index(m) for m in months})
    cond = None
    for i in idx:
        c = (F.col("o_date") >= F.lit(index_to_date(i))) & (F.col("o_date") < F.lit(index_to_date(i + 1)))
        cond = c if cond is None else (cond | c)
    return lines.where(cond)


def truth_first_buy(shop: ShopTables, month="2017-08") -> DataFrame:
    """Each user with a target line in ``month``: the earliest such date and its day."""
    return first_buys_by_month(truth_lines(shop, [month])).select("user_id", "o_date", "day")


def truth_for_months(shop: ShopTables, months) -> DataFrame:
    """Truth rows (month, user_id, o_date, day) for several months in one pass."""
    return first_buys_by_month(truth_lines(shop, months))


def label_first_buy_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    return f"""
WITH lines AS (SELECT o.user_id, o.o_date, year(o.o_date) * 12 + month(o.o_date) AS m
               FROM user_order o JOIN sku_info s ON o.sku_id = s.sku_id WHERE s.cate IN (101, 30))
SELECT (m - 3)::INT AS cohort, user_id, 1 AS buy, day(min(o_date))::INT AS day
FROM lines WHERE m BETWEEN {cohorts.begin + 3} AND {cohorts.end + 3} GROUP BY m, user_id
"""


def label_first_buy_month_only_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    return f"""
WITH lines AS (SELECT o.user_id, o.o_date, month(o.o_date) AS moy
               FROM user_order o JOIN sku_info s ON o.sku_id = s.sku_id WHERE s.cate IN (101, 30)),
cohorts AS (SELECT range::INT AS cohort FROM range({cohorts.begin}, {cohorts.end + 1}))
SELECT c.cohort, l.user_id, 1 AS buy, day(min(l.o_date))::INT AS day
FROM lines l JOIN cohorts c ON l.moy = ((c.cohort + 3 - 1) % 12) + 1 GROUP BY c.cohort, l.user_id
"""


def truth_first_buy_sql(month: str = "2017-08") -> str:
    i = month_to_index(month)
    lo, hi = index_to_date(i), index_to_date(i + 1)
    return f"""
SELECT o.user_id, min(o.o_date) AS o_date, day(min(o.o_date))::INT AS day
FROM user_order o JOIN sku_info s ON o.sku_id = s.sku_id
WHERE s.cate IN (101, 30) AND o.o_date >= DATE '{lo}' AND o.o_date < DATE '{hi}'
GROUP BY o.user_id
"""


LABEL_FIRST_BUY_SQL = label_first_buy_sql()
TRUTH_FIRST_BUY_SQL = truth_first_buy_sql()

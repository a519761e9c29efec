"""What surrounds a purchase: the looks that led up to it, and how long the buyer then stays away.

Facts are reduced to one row per day first, so that the windows below, which order the days of
one user (or one user and product), hold no more rows than the log has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shop import ShopTables, collapse_profiles, target_actions, target_orders


def looks_before_purchase(shop: ShopTables) -> DataFrame:
    """Per target purchase (user, sku, day), the looks at that sku since the purchase before it.

    A look belongs to the first purchase of the same user and sku on or after its day; looks
    without one are left out, purchases without looks stay with 0 looks.
    """
    key = ["user_id", "sku_id", "date"]
    bought = (target_orders(shop).where(F.col("o_date").isNotNull()).select("user_id", "sku_id", F.col("o_date").alias("date"))
              .distinct().select(*key, F.col("date").alias("bought_on"), F.lit(None).cast("long").alias("times")))
    looked = (target_actions(shop).where((F.col("a_type") == 1) & F.col("user_id").isNotNull() & F.col("a_date").isNotNull())
              .groupBy("user_id", "sku_id", F.col("a_date").alias("date")).agg(F.coalesce(F.sum("a_num"), F.lit(0)).alias("times"))
              .select(*key, F.lit(None).cast("date").alias("bought_on"), "times"))
    # Going back in time, the purchase seen last is the first one on or after each look.
    back = (Window.partitionBy("user_id", "sku_id").orderBy(F.col("date").desc(), F.col("bought_on").desc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    led_to = bought.union(looked).withColumn("o_date", F.last("bought_on", ignorenulls=True).over(back))
    look_day = F.when(F.col("bought_on").isNull(), F.col("date"))
    return (led_to.where(F.col("o_date").isNotNull()).groupBy("user_id", "sku_id", "o_date")
            .agg(F.count(look_day).alias("look_days"), F.coalesce(F.sum("times"), F.lit(0)).alias("look_times"),
                 F.min(look_day).alias("first_look"), F.max(look_day).alias("last_look"))
            .withColumn("lead_days", F.datediff("o_date", "first_look")))


def repurchase_curve(shop: ShopTables) -> DataFrame:
    """Kaplan-Meier estimate, per membership level, of the share of buyers still away after so many days.

    Each purchase day starts a spell that ends at the user's next one. The last spell of a user
    runs to the latest order day in the log without a return.
    """
    until = shop.orders.agg(F.max("o_date")).first()[0]
    days = target_orders(shop).where(F.col("o_date").isNotNull()).select("user_id", "o_date").distinct()
    following = F.lead("o_date").over(Window.partitionBy("user_id").orderBy("o_date"))
    spells = days.withColumn("next", following).select(
        "user_id", F.datediff(F.coalesce("next", F.lit(until).cast("date")), "o_date").alias("days"),
        F.col("next").isNotNull().cast("long").alias("returned"))
    levels = collapse_profiles(shop.users).select("user_id", "user_lv_cd")
    lengths = (spells.join(levels, "user_id", "left").groupBy("user_lv_cd", "days")
               .agg(F.count(F.lit(1)).alias("spells"), F.sum("returned").alias("returns")))
    longer = Window.partitionBy("user_lv_cd").orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.partitionBy("user_lv_cd").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lengths.withColumn("at_risk", F.sum("spells").over(longer))
            .withColumn("away", F.product(1 - F.col("returns") / F.col("at_risk")).over(shorter))
            .where("returns > 0").select("user_lv_cd", "days", "at_risk", "returns", "away"))


# Reference SQL (DuckDB, tables registered as views under their names).
LOOKS_BEFORE_PURCHASE_SQL = """
WITH p AS (SELECT DISTINCT o.user_id, o.sku_id, o.o_date FROM user_order o JOIN sku_info s ON o.sku_id = s.sku_id
           WHERE s.cate IN (101, 30)),
l AS (SELECT a.user_id, a.sku_id, a.a_date, a.a_num, row_number() OVER () AS n FROM user_action a WHERE a.a_type = 1),
led AS (SELECT l.n, l.user_id, l.sku_id, any_value(l.a_date) AS a_date, any_value(l.a_num) AS a_num, min(p.o_date) AS o_date
        FROM l JOIN p ON p.user_id = l.user_id AND p.sku_id = l.sku_id AND p.o_date >= l.a_date GROUP BY ALL)
SELECT p.user_id, p.sku_id, p.o_date, count(DISTINCT a_date) AS look_days, coalesce(sum(a_num), 0)::BIGINT AS look_times,
       min(a_date) AS first_look, max(a_date) AS last_look, (p.o_date - min(a_date))::INT AS lead_days
FROM p LEFT JOIN led ON p.user_id = led.user_id AND p.sku_id = led.sku_id AND p.o_date = led.o_date
GROUP BY p.user_id, p.sku_id, p.o_date
"""

REPURCHASE_CURVE_SQL = """
WITH d AS (SELECT DISTINCT o.user_id, o.o_date FROM user_order o JOIN sku_info s ON o.sku_id = s.sku_id WHERE s.cate IN (101, 30)),
n AS (SELECT user_id, o_date, lead(o_date) OVER (PARTITION BY user_id ORDER BY o_date) AS next FROM d),
u AS (SELECT DISTINCT user_id, user_lv_cd FROM user_info),
sp AS (SELECT u.user_lv_cd, next IS NOT NULL AS returned,
              (coalesce(next, (SELECT max(o_date) FROM user_order)) - o_date)::INT AS days
       FROM n LEFT JOIN u ON n.user_id = u.user_id),
r AS (SELECT a.user_lv_cd, a.days, count(*) AS returns,
             (SELECT count(*) FROM sp b WHERE b.user_lv_cd IS NOT DISTINCT FROM a.user_lv_cd AND b.days >= a.days) AS at_risk
      FROM sp a WHERE returned GROUP BY a.user_lv_cd, a.days)
SELECT user_lv_cd, days, at_risk, returns,
       product(1 - returns / at_risk) OVER (PARTITION BY user_lv_cd ORDER BY days) AS away
FROM r
"""

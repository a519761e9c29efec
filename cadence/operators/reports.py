"""Monitoring reports over the raw facts and the model table.

All are single aggregates over the facts (map-side combined), joined on small
per-month or per-cohort results. Distinct counts keyed by (month, user) are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cohorts import DEFAULT_COHORTS, CohortRange
from .dataset import SPLIT_ONLINE_SQL, split_online, training_set
from .features import FEATURES, window_actions, window_orders, window_users
from .joins import join_dimension
from .labels import first_buy_labels, first_buys_by_month
from .ordering import running_totals_by
from .shop import ShopTables, clean_catalogue, target_actions, target_orders


def first_last_order_per_user(orders: DataFrame) -> DataFrame:
    """First and latest order day, the largest o_id on the latest day and distinct orders, per user."""
    latest = F.max_by(F.col("o_id"), F.struct("o_date", "o_id"))
    return (orders.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("o_date").alias("first_o_date"), F.max("o_date").alias("last_o_date"),
                                    latest.alias("last_o_id"), F.count_distinct("o_id").alias("orders")))


def monthly_activity(shop: ShopTables) -> DataFrame:
    """Per month with target activity: buyers, orders, lines, quantity, lookers, looks."""
    lines = target_orders(shop).groupBy(F.trunc("o_date", "MM").alias("month")).agg(
        F.count_distinct("user_id").alias("buyers"), F.count_distinct("o_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"), F.sum("o_sku_num").alias("quantity"))
    look = F.col("a_type") == 1
    acts = target_actions(shop).groupBy(F.trunc("a_date", "MM").alias("month")).agg(
        F.count_distinct(F.when(look, F.col("user_id"))).alias("lookers"),
        F.sum(F.when(look, F.col("a_num"))).alias("looks"))
    joined = lines.join(acts, "month", "full")
    return joined.select("month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in ["buyers", "orders", "lines", "quantity", "lookers", "looks"]])


def orphan_sku_report(shop: ShopTables) -> DataFrame:
    """Rows whose sku is null or missing from the catalogue, per source and event month."""
    known = shop.sku.where(F.col("sku_id").isNotNull()).select("sku_id", F.lit(1).alias("_known")).distinct()

    def one(df, date_col, name):
        rows = df.select("user_id", "sku_id", F.trunc(date_col, "MM").alias("month"))
        # Catalogue keys only: a left join on sku_id, measured before it is broadcast.
        tagged = join_dimension(rows, known, "sku_id", how="left")
        orphan = F.col("_known").isNull()
        return tagged.groupBy("month").agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(orphan, F.lit(1))).alias("orphan_rows"),
            F.count_distinct(F.when(orphan, F.col("sku_id"))).alias("orphan_skus"),
            F.count_distinct(F.when(orphan, F.col("user_id"))).alias("orphan_users")
        ).select(F.lit(name).alias("source"), "month", "rows", "orphan_rows", "orphan_skus", "orphan_users")

    return one(shop.orders, "o_date", "order").unionByName(one(shop.actions, "a_date", "action"))


def late_row_report(shop: ShopTables) -> DataFrame:
    """How late rows land, per source and event month."""
    def one(df, date_col, name):
        late = F.datediff(F.to_date("ingest_ts"), F.col(date_col))
        month = F.trunc(date_col, "MM")
        return df.groupBy(month.alias("month")).agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(late > 1, F.lit(1))).alias("late_rows"),
            F.max(late).alias("max_lateness"),
            F.count(F.when(F.trunc(F.to_date("ingest_ts"), "MM") > F.trunc(date_col, "MM"), F.lit(1)))
            .alias("landed_after_month")
        ).select(F.lit(name).alias("source"), "month", "rows", "late_rows",
                 F.col("max_lateness").cast("int"), "landed_after_month")

    return one(shop.orders, "o_date", "order").unionByName(one(shop.actions, "a_date", "action"))


def cohort_label_rate(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS) -> DataFrame:
    """Population, buyers among it, their rate and mean day, and label-month buyers outside it."""
    pop = window_users(window_orders(shop, cohorts)).withColumn("_in", F.lit(1))
    labels = first_buy_labels(shop, cohorts)
    both = pop.join(labels, ["cohort", "user_id"], "full")
    inside = F.col("_in").isNotNull()
    bought = F.col("buy") == 1
    agg = both.groupBy("cohort").agg(
        F.count(F.when(inside, F.lit(1))).alias("users"),
        F.count(F.when(inside & bought, F.lit(1))).alias("buyers"),
        F.avg(F.when(inside & bought, F.col("day"))).alias("mean_day"),
        F.count(F.when(~inside & bought, F.lit(1))).alias("outside_buyers"))
    return agg.where(F.col("users") > 0).select(
        "cohort", "users", "buyers", (F.col("buyers") / F.col("users")).alias("rate"), "mean_day", "outside_buyers")


def first_buy_day_profile(shop: ShopTables) -> DataFrame:
    """Per month, how many first target purchases fall on each day, and their share."""
    firsts = first_buys_by_month(target_orders(shop).select("user_id", "o_date"))
    per_day = firsts.groupBy("month", "day").agg(F.count(F.lit(1)).alias("users"))
    # At most 31 rows per month: a bounded window.
    total = F.sum("users").over(Window.partitionBy("month"))
    return per_day.select("month", "day", "users", (F.col("users") / total).alias("share"))


def feature_summary_by_cohort(table: DataFrame, features=FEATURES) -> DataFrame:
    """n, mean, sample stddev, min, max and zero share per (cohort, feature) of the model table."""
    stacked = table.select("cohort", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])).alias("x"))
    return stacked.groupBy("cohort", F.col("x.feature").alias("feature")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x.v").alias("mean"), F.stddev_samp("x.v").alias("stddev"),
        F.min("x.v").alias("min"), F.max("x.v").alias("max"),
        F.avg((F.col("x.v") == 0).cast("double")).alias("zero_share"))


def feature_summary(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS) -> DataFrame:
    return feature_summary_by_cohort(training_set(shop, cohorts))


def model_table_drift(shop: ShopTables) -> DataFrame:
    """Drift of every feature from the training cohorts to the scored cohort of the submission run."""
    return feature_drift(split_online(shop))


# Coefficient of the two-sample Kolmogorov-Smirnov test at the 5% level: sqrt(-ln(0.025) / 2).
KS_COEFFICIENT_05 = 1.3581


def feature_drift(split: DataFrame, reference: str = "train", current: str = "score", features=FEATURES) -> DataFrame:
    """Per feature: rows and mean of the ``reference`` and ``current`` parts of a split model
    table, and the exact two-sample Kolmogorov-Smirnov distance between their values.

    The values are reduced to one row per (feature, value) with a count per side
    (map-side combined), and the two empirical distribution functions are exact running
    totals of those counts in value order, computed slice by slice so that no feature's
    values are sorted in one task. ``shifted`` marks a distance above the 5% critical
    value for the two sample sizes.
    """
    rows = split.where(F.col("part").isin(reference, current))
    stacked = rows.select((F.col("part") == reference).alias("_ref"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])).alias("x"))
    counts = stacked.groupBy(F.col("x.feature").alias("feature"), F.col("x.v").alias("v")).agg(
        F.count(F.when(F.col("_ref"), F.lit(1))).alias("n_r"), F.count(F.when(~F.col("_ref"), F.lit(1))).alias("n_c"))
    # One row per feature: a size fixed by the feature list, safe to broadcast.
    sizes = counts.groupBy("feature").agg(
        F.sum("n_r").alias("n_ref"), F.sum("n_c").alias("n_cur"),
        F.try_divide(F.sum(F.col("v") * F.col("n_r")), F.sum("n_r")).alias("mean_ref"),
        F.try_divide(F.sum(F.col("v") * F.col("n_c")), F.sum("n_c")).alias("mean_cur"))
    cum = running_totals_by(counts, ["feature"], [F.col("v")], {"cum_r": "n_r", "cum_c": "n_c"})
    gap = cum.join(F.broadcast(sizes), "feature").select(
        "feature", F.abs(F.try_divide(F.col("cum_r"), F.col("n_ref")) - F.try_divide(F.col("cum_c"), F.col("n_cur")))
        .alias("gap"))
    ks = gap.groupBy("feature").agg(F.max("gap").alias("ks"))
    critical = F.lit(KS_COEFFICIENT_05) * F.sqrt(F.try_divide(F.col("n_ref") + F.col("n_cur"),
                                                              F.col("n_ref") * F.col("n_cur")))
    return sizes.join(ks, "feature").select(
        "feature", "n_ref", "n_cur", "mean_ref", "mean_cur", "ks", critical.alias("ks_critical_05"),
        (F.col("ks") > critical).alias("shifted"))


# ---------------------------------------------------------------- approximate sizing

def approx_price_medians(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate window and last-month median price per (cohort, user) (rank error <= 1/accuracy)."""
    agg = lines.groupBy("cohort", "user_id").agg(
        F.percentile_approx("price", 0.5, accuracy).alias("o_median_price"),
        F.percentile_approx(F.when(F.col("is_last") == 1, F.col("price")), 0.5, accuracy).alias("lm_o_median_price"))
    return agg


def approx_price_quantiles(shop: ShopTables, accuracy: int = 10_000) -> DataFrame:
    """Per category and month of ordered lines: exact n and approximate quartiles."""
    lines = shop.orders.select("sku_id", "o_date")
    priced = join_dimension(lines, clean_catalogue(shop.sku).select("sku_id", "price", "cate"), "sku_id", "inner") \
        .where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = priced.groupBy("cate", F.trunc("o_date", "MM").alias("month")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("cate", "month", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p75"))


def approx_window_users(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ counts of window buyers and window browsers per cohort."""
    buyers = window_orders(shop, cohorts).groupBy("cohort").agg(F.approx_count_distinct("user_id", rsd).alias("buyers"))
    browsers = window_actions(shop, cohorts).groupBy("cohort").agg(
        F.approx_count_distinct("user_id", rsd).alias("browsers"))
    return buyers.join(browsers, "cohort", "full").select(
        "cohort", F.coalesce("buyers", F.lit(0)).alias("buyers"), F.coalesce("browsers", F.lit(0)).alias("browsers"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FIRST_LAST_ORDER_PER_USER_SQL = """
SELECT user_id, min(o_date) AS first_o_date, max(o_date) AS last_o_date,
       max_by(o_id, (o_date, o_id)) AS last_o_id, count(DISTINCT o_id) AS orders
FROM user_order WHERE user_id IS NOT NULL GROUP BY user_id
"""

MONTHLY_ACTIVITY_SQL = """
WITH o AS (SELECT date_trunc('month', o.o_date)::DATE AS month, count(DISTINCT o.user_id) AS buyers,
                  count(DISTINCT o.o_id) AS orders, count(*) AS lines, sum(o.o_sku_num) AS quantity
           FROM user_order o JOIN sku_info s ON o.sku_id = s.sku_id WHERE s.cate IN (101, 30) GROUP BY 1),
a AS (SELECT date_trunc('month', a.a_date)::DATE AS month,
             count(DISTINCT a.user_id) FILTER (WHERE a.a_type = 1) AS lookers,
             sum(a.a_num) FILTER (WHERE a.a_type = 1) AS looks
      FROM user_action a JOIN sku_info s ON a.sku_id = s.sku_id WHERE s.cate IN (101, 30) GROUP BY 1)
SELECT coalesce(o.month, a.month) AS month, coalesce(buyers, 0)::BIGINT AS buyers, coalesce(orders, 0)::BIGINT AS orders,
       coalesce(lines, 0)::BIGINT AS lines, coalesce(quantity, 0)::BIGINT AS quantity,
       coalesce(lookers, 0)::BIGINT AS lookers, coalesce(looks, 0)::BIGINT AS looks
FROM o FULL JOIN a ON o.month = a.month
"""

ORPHAN_SKU_REPORT_SQL = """
WITH r AS (
  SELECT 'order' AS source, date_trunc('month', o_date)::DATE AS month, user_id, sku_id,
         sku_id IS NULL OR sku_id NOT IN (SELECT sku_id FROM sku_info WHERE sku_id IS NOT NULL) AS orphan
  FROM user_order
  UNION ALL
  SELECT 'action', date_trunc('month', a_date)::DATE, user_id, sku_id,
         sku_id IS NULL OR sku_id NOT IN (SELECT sku_id FROM sku_info WHERE sku_id IS NOT NULL)
  FROM user_action)
SELECT source, month, count(*) AS rows, count(*) FILTER (WHERE orphan) AS orphan_rows,
       count(DISTINCT sku_id) FILTER (WHERE orphan) AS orphan_skus,
       count(DISTINCT user_id) FILTER (WHERE orphan) AS orphan_users
FROM r GROUP BY source, month
"""

LATE_ROW_REPORT_SQL = """
WITH r AS (
  SELECT 'order' AS source, o_date AS d, ingest_ts FROM user_order
  UNION ALL SELECT 'action', a_date, ingest_ts FROM user_action)
SELECT source, date_trunc('month', d)::DATE AS month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', d, ingest_ts::DATE) > 1) AS late_rows,
       max(date_diff('day', d, ingest_ts::DATE))::INT AS max_lateness,
       count(*) FILTER (WHERE date_trunc('month', ingest_ts::DATE) > date_trunc('month', d)) AS landed_after_month
FROM r GROUP BY 1, 2
"""

FIRST_BUY_DAY_PROFILE_SQL = """
WITH f AS (SELECT date_trunc('month', o.o_date)::DATE AS month, o.user_id, day(min(o.o_date))::INT AS day
           FROM user_order o JOIN sku_info s ON o.sku_id = s.sku_id WHERE s.cate IN (101, 30) GROUP BY 1, 2)
SELECT month, day, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM f GROUP BY month, day
"""


def cohort_label_rate_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    from .features import window_users_sql
    from .labels import label_first_buy_sql
    return f"""
WITH p AS ({window_users_sql(cohorts)}), l AS ({label_first_buy_sql(cohorts)}),
b AS (SELECT coalesce(p.cohort, l.cohort) AS cohort, p.user_id IS NOT NULL AS inside, l.buy, l.day
      FROM p FULL JOIN l ON p.cohort = l.cohort AND p.user_id = l.user_id)
SELECT cohort, count(*) FILTER (WHERE inside) AS users, count(*) FILTER (WHERE inside AND buy = 1) AS buyers,
       (count(*) FILTER (WHERE inside AND buy = 1)) / (count(*) FILTER (WHERE inside)) AS rate,
       avg(day) FILTER (WHERE inside AND buy = 1) AS mean_day,
       count(*) FILTER (WHERE NOT inside AND buy = 1) AS outside_buyers
FROM b GROUP BY cohort HAVING count(*) FILTER (WHERE inside) > 0
"""


def feature_summary_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    from .dataset import training_set_sql
    parts = " UNION ALL ".join(f"SELECT cohort, '{f}' AS feature, {f}::DOUBLE AS v FROM t" for f in FEATURES)
    return f"""
WITH t AS ({training_set_sql(cohorts)}), s AS ({parts})
SELECT cohort, feature, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
       avg(CASE WHEN v = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
FROM s GROUP BY cohort, feature
"""


COHORT_LABEL_RATE_SQL = cohort_label_rate_sql()
FEATURE_SUMMARY_BY_COHORT_SQL = feature_summary_sql()


def feature_drift_sql(split_sql: str, reference: str = "train", current: str = "score") -> str:
    parts = " UNION ALL ".join(f"SELECT part, '{f}' AS feature, {f}::DOUBLE AS v FROM t" for f in FEATURES)
    return f"""
WITH t AS ({split_sql}), s AS (SELECT * FROM ({parts}) WHERE part IN ('{reference}', '{current}')),
z AS (SELECT feature, count(*) FILTER (WHERE part = '{reference}') AS n_ref,
             count(*) FILTER (WHERE part = '{current}') AS n_cur,
             avg(v) FILTER (WHERE part = '{reference}') AS mean_ref, avg(v) FILTER (WHERE part = '{current}') AS mean_cur
      FROM s GROUP BY feature),
c AS (SELECT feature, v, count(*) FILTER (WHERE part = '{reference}') AS c_ref,
             count(*) FILTER (WHERE part = '{current}') AS c_cur FROM s GROUP BY feature, v),
e AS (SELECT feature, sum(c_ref) OVER w AS le_ref, sum(c_cur) OVER w AS le_cur
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY v)),
k AS (SELECT e.feature, max(abs(le_ref / n_ref - le_cur / n_cur)) AS ks FROM e JOIN z USING (feature) GROUP BY 1)
SELECT feature, n_ref, n_cur, mean_ref, mean_cur, ks, {KS_COEFFICIENT_05} * sqrt((n_ref + n_cur) / (n_ref * n_cur)) AS ks_critical_05,
       ks > {KS_COEFFICIENT_05} * sqrt((n_ref + n_cur) / (n_ref * n_cur)) AS shifted
FROM z JOIN k USING (feature)
"""


MODEL_TABLE_DRIFT_SQL = feature_drift_sql(SPLIT_ONLINE_SQL)

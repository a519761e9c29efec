"""Per (cohort, user) features of the three-month window.

All order and last-month features but the counts of orders and skus come from one aggregate over
the exploded window lines; all browse features from one over the exploded browse rows. Both
aggregates combine map-side before the shuffle, so a heavy account costs one partial
row per task rather than a hot reducer. Exact medians use Spark's ``percentile``,
whose buffer is a value -> count map: per user it grows with the distinct prices
bought, not with the number of lines, and partial maps merge across tasks.
Counts of months use ``collect_set`` because they are bounded, those of look days a bit per day; order and sku counts are true distinct counts, made apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import month_index, month_start
from .cohorts import (DEFAULT_COHORTS, WINDOW_MONTHS, CohortRange, assign_window_and_label_cohorts,
                      assign_window_cohorts, count_distinct_in_windows)
from .shop import ShopTables, collapse_profiles, target_actions, target_orders

ORDER_FEATURES = ["distance_day", "distance_month", "different_months_num", "sep_ave_day", "purchase_times",
                  "total_purchases", "o_mean_price", "o_median_price", "o_max_price", "o_min_price", "o_area"]
LM_FEATURES = ["lm_is_buy", "lm_order_times", "lm_sku_total_num", "lm_sku_id_num",
               "lm_o_mean_price", "lm_o_median_price", "lm_o_max_price", "lm_o_min_price"]
ACTION_FEATURES = ["look_days", "look_total_times", "seq_look_ave_day", "last_look_days", "is_attention"]
PROFILE_FEATURES = ["age", "sex", "user_lv_cd"]
# Feature order of the model table and of the assembled vector.
FEATURES = PROFILE_FEATURES + ORDER_FEATURES + ACTION_FEATURES + LM_FEATURES


def window_orders(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS, calendar: str = "year_month") -> DataFrame:
    """Target order lines, once per cohort whose window holds them, flagged ``is_last`` in month c+2."""
    lines = assign_window_cohorts(target_orders(shop), "o_date", cohorts, calendar)
    return lines.select("cohort", "user_id", "sku_id", "o_id", "o_date", "o_area", "o_sku_num", "price", "is_last")


def window_actions(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS, calendar: str = "year_month") -> DataFrame:
    """Target browse rows, once per cohort whose window holds them."""
    rows = assign_window_cohorts(target_actions(shop), "a_date", cohorts, calendar)
    return rows.select("cohort", "user_id", "sku_id", "a_date", "a_num", "a_type")


def window_users(lines: DataFrame) -> DataFrame:
    """Distinct (cohort, user) with a window line: the population of each cohort."""
    return lines.select("cohort", "user_id").distinct()


def order_and_lm_features(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS, calendar: str = "year_month",
                          with_label: bool = False) -> DataFrame:
    """The 11 order features and the 8 last-month features.

    Last-month columns are null for users without a line in month c+2. With
    ``with_label`` the lines also carry label-month rows (``offset`` 3): they feed only
    ``_label_first`` (earliest label-month date) and users with no window line drop out,
    so features and labels come from a single pass over the order lines.
    """
    if with_label:
        lines = assign_window_and_label_cohorts(target_orders(shop), "o_date", cohorts, calendar)
    else:
        lines = window_orders(shop, cohorts, calendar)
    counts = count_distinct_in_windows(target_orders(shop), ["o_id", "sku_id"], "o_date", cohorts, calendar)
    first_day = month_start("cohort")
    label_day = month_start(F.col("cohort") + WINDOW_MONTHS)
    last = F.col("is_last") == 1
    win = (F.col("offset") < WINDOW_MONTHS) if with_label else F.lit(True)

    def w(c):
        return F.when(win, c if not isinstance(c, str) else F.col(c))

    def lm(c):
        return F.when(last, F.col(c))

    aggs = [
        F.max(w("o_date")).alias("_last_date"),
        F.collect_set(w(month_index("o_date"))).alias("_months"),
        F.avg(w(F.datediff("o_date", first_day))).alias("_sep"),
        F.sum(w("o_sku_num")).alias("total_purchases"),
        F.avg(w("price")).alias("o_mean_price"),
        F.median(w("price")).alias("o_median_price"),
        F.max(w("price")).alias("o_max_price"),
        F.min(w("price")).alias("o_min_price"),
        F.max(w("o_area")).alias("o_area"),
        F.max(F.when(last, F.lit(1))).alias("lm_is_buy"),
        F.sum(lm("o_sku_num")).alias("lm_sku_total_num"),
        F.avg(lm("price")).alias("lm_o_mean_price"),
        F.median(lm("price")).alias("lm_o_median_price"),
        F.max(lm("price")).alias("lm_o_max_price"),
        F.min(lm("price")).alias("lm_o_min_price"),
    ]
    if with_label:
        aggs.append(F.min(F.when(~win, F.col("o_date"))).alias("_label_first"))
    agg = lines.groupBy("cohort", "user_id").agg(*aggs)
    if with_label:
        agg = agg.where(F.col("_last_date").isNotNull())
    agg = agg.join(counts, ["cohort", "user_id"], "left")
    has_lm = F.col("lm_is_buy") == 1
    return agg.select(
        "cohort", "user_id",
        F.datediff(label_day, "_last_date").alias("distance_day"),
        F.pmod(F.month(label_day) - F.month("_last_date"), F.lit(12)).cast("int").alias("distance_month"),
        F.size("_months").cast("long").alias("different_months_num"),
        F.col("_sep").cast("int").alias("sep_ave_day"),
        F.coalesce("o_id_window", F.lit(0)).alias("purchase_times"), "total_purchases",
        "o_mean_price", "o_median_price", "o_max_price", "o_min_price", "o_area",
        F.col("lm_is_buy").cast("int").alias("lm_is_buy"),
        F.when(has_lm, F.coalesce("o_id_last", F.lit(0))).alias("lm_order_times"),
        "lm_sku_total_num",
        F.when(has_lm, F.coalesce("sku_id_last", F.lit(0))).alias("lm_sku_id_num"),
        "lm_o_mean_price", "lm_o_median_price", "lm_o_max_price", "lm_o_min_price",
        *([F.col("_label_first")] if with_label else []),
    )


def order_features(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS) -> DataFrame:
    return order_and_lm_features(shop, cohorts).select("cohort", "user_id", *ORDER_FEATURES)


def lm_features(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS) -> DataFrame:
    """Rows only for users with a line in month c+2."""
    return order_and_lm_features(shop, cohorts).where(F.col("lm_is_buy") == 1).select("cohort", "user_id", *LM_FEATURES)


def lm_features_direct(lines: DataFrame) -> DataFrame:
    """Last-month features from last-month lines only (no full-window aggregate)."""
    last = lines.where(F.col("is_last") == 1)
    return last.groupBy("cohort", "user_id").agg(
        F.lit(1).alias("lm_is_buy"),
        F.count_distinct("o_id").alias("lm_order_times"),
        F.sum("o_sku_num").alias("lm_sku_total_num"),
        F.count_distinct("sku_id").alias("lm_sku_id_num"),
        F.avg("price").alias("lm_o_mean_price"),
        F.median("price").alias("lm_o_median_price"),
        F.max("price").alias("lm_o_max_price"),
        F.min("price").alias("lm_o_min_price"),
    )


def _look_days(look: Column, calendar: str) -> tuple[list[Column], Column]:
    """What to aggregate for the number of different look days, and that number.

    A window of three consecutive months needs one number per month, with a bit per day. Under the
    month-of-year calendar a window can hold many years, and the days themselves are gathered.
    """
    if calendar != "year_month":
        return [F.collect_set(F.when(look, F.col("a_date"))).alias("_look_dates")], F.size("_look_dates")
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("a_date") - 1)
    month = month_index("a_date") - F.col("cohort")
    masks = [F.bit_or(F.when(look & (month == k), day)).alias(f"_look_days{k}") for k in range(WINDOW_MONTHS)]
    return masks, reduce(Column.__add__, [F.coalesce(F.bit_count(f"_look_days{k}"), F.lit(0)) for k in range(WINDOW_MONTHS)])


def action_features(rows: DataFrame, calendar: str = "year_month") -> DataFrame:
    """Look and attention features; the four look features are null without a look row."""
    first_day = month_start("cohort")
    label_day = month_start(F.col("cohort") + WINDOW_MONTHS)
    look = F.col("a_type") == 1
    gathered, look_days = _look_days(look, calendar)
    agg = rows.groupBy("cohort", "user_id").agg(
        F.count(F.when(look, F.lit(1))).alias("_looks"),
        *gathered,
        F.sum(F.when(look, F.col("a_num"))).alias("look_total_times"),
        F.avg(F.when(look, F.datediff("a_date", first_day))).alias("_look_sep"),
        F.max(F.when(look, F.col("a_date"))).alias("_last_look"),
        F.max(F.when(F.col("a_type") == 2, F.lit(1)).otherwise(F.lit(0))).alias("is_attention"),
    )
    has_look = F.col("_looks") > 0
    return agg.select(
        "cohort", "user_id",
        F.when(has_look, look_days.cast("long")).alias("look_days"),
        "look_total_times",
        F.col("_look_sep").cast("int").alias("seq_look_ave_day"),
        F.datediff(label_day, "_last_look").alias("last_look_days"),
        F.col("is_attention").cast("int").alias("is_attention"),
    )


def profile_features(population: DataFrame, users: DataFrame) -> DataFrame:
    """age, sex, user_lv_cd of each (cohort, user); null when the user has no profile."""
    return population.select("cohort", "user_id").join(collapse_profiles(users), "user_id", "left") \
        .select("cohort", "user_id", *PROFILE_FEATURES)


def cohort_features(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS, calendar: str = "year_month",
                    with_label: bool = False) -> DataFrame:
    """The 27 features per (cohort, user) of the window buyers, not filled.

    The order aggregate and the browse aggregate are both partitioned on
    (cohort, user_id), so their join needs no further exchange; the profile is joined
    last, on the already-reduced rows. With ``with_label`` the order lines are exploded
    to label months too and ``_label_first`` (earliest label-month date) is kept.
    """
    orders = order_and_lm_features(shop, cohorts, calendar, with_label)
    actions = action_features(window_actions(shop, cohorts, calendar), calendar)
    joined = orders.join(actions, ["cohort", "user_id"], "left")
    with_profile = joined.join(collapse_profiles(shop.users), "user_id", "left")
    return with_profile.select("cohort", "user_id", *FEATURES, *(["_label_first"] if with_label else []))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _cohort_values(cohorts: CohortRange) -> str:
    return f"SELECT range::INT AS cohort FROM range({cohorts.begin}, {cohorts.end + 1})"


def _first_day_sql(expr: str) -> str:
    return f"make_date((({expr}) - 1) // 12, (({expr}) - 1) % 12 + 1, 1)"


def window_orders_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    return f"""
WITH sku AS (SELECT sku_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, cate FROM sku_info),
lines AS (SELECT o.user_id, o.sku_id, o.o_id, o.o_date, o.o_area, o.o_sku_num, s.price,
                 year(o.o_date) * 12 + month(o.o_date) AS m
          FROM user_order o JOIN sku s ON o.sku_id = s.sku_id WHERE s.cate IN (101, 30)),
cohorts AS ({_cohort_values(cohorts)})
SELECT c.cohort, l.user_id, l.sku_id, l.o_id, l.o_date, l.o_area, l.o_sku_num, l.price,
       CASE WHEN l.m = c.cohort + 2 THEN 1 ELSE 0 END AS is_last
FROM lines l JOIN cohorts c ON l.m BETWEEN c.cohort AND c.cohort + 2
"""


def window_actions_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    return f"""
WITH rows_ AS (SELECT a.user_id, a.sku_id, a.a_date, a.a_num, a.a_type, year(a.a_date) * 12 + month(a.a_date) AS m
               FROM user_action a JOIN sku_info s ON a.sku_id = s.sku_id WHERE s.cate IN (101, 30)),
cohorts AS ({_cohort_values(cohorts)})
SELECT c.cohort, r.user_id, r.sku_id, r.a_date, r.a_num, r.a_type
FROM rows_ r JOIN cohorts c ON r.m BETWEEN c.cohort AND c.cohort + 2
"""


def window_orders_month_only_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    return f"""
WITH sku AS (SELECT sku_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, cate FROM sku_info),
lines AS (SELECT o.user_id, o.sku_id, o.o_id, o.o_date, o.o_area, o.o_sku_num, s.price, month(o.o_date) AS moy
          FROM user_order o JOIN sku s ON o.sku_id = s.sku_id WHERE s.cate IN (101, 30)),
cohorts AS ({_cohort_values(cohorts)}),
bridge AS (SELECT cohort, k, ((cohort + k - 1) % 12) + 1 AS moy FROM cohorts, (VALUES (0), (1), (2)) t(k))
SELECT b.cohort, l.user_id, l.sku_id, l.o_id, l.o_date, l.o_area, l.o_sku_num, l.price,
       CASE WHEN b.k = 2 THEN 1 ELSE 0 END AS is_last
FROM lines l JOIN bridge b ON l.moy = b.moy
"""


def window_actions_month_only_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    return f"""
WITH rows_ AS (SELECT a.user_id, a.sku_id, a.a_date, a.a_num, a.a_type, month(a.a_date) AS moy
               FROM user_action a JOIN sku_info s ON a.sku_id = s.sku_id WHERE s.cate IN (101, 30)),
cohorts AS ({_cohort_values(cohorts)}),
bridge AS (SELECT cohort, ((cohort + k - 1) % 12) + 1 AS moy FROM cohorts, (VALUES (0), (1), (2)) t(k))
SELECT b.cohort, r.user_id, r.sku_id, r.a_date, r.a_num, r.a_type FROM rows_ r JOIN bridge b ON r.moy = b.moy
"""


def order_features_sql(cohorts: CohortRange = DEFAULT_COHORTS, window_sql: str | None = None) -> str:
    win = window_sql or window_orders_sql(cohorts)
    label = _first_day_sql("cohort + 3")
    first = _first_day_sql("cohort")
    return f"""
WITH win AS ({win})
SELECT cohort, user_id,
       date_diff('day', max(o_date), {label})::INT AS distance_day,
       (((month({label}) - month(max(o_date))) % 12 + 12) % 12)::INT AS distance_month,
       count(DISTINCT year(o_date) * 12 + month(o_date))::BIGINT AS different_months_num,
       trunc(avg(date_diff('day', {first}, o_date)))::INT AS sep_ave_day,
       count(DISTINCT o_id)::BIGINT AS purchase_times,
       sum(o_sku_num)::BIGINT AS total_purchases,
       avg(price) AS o_mean_price, median(price) AS o_median_price,
       max(price) AS o_max_price, min(price) AS o_min_price, max(o_area)::INT AS o_area
FROM win GROUP BY cohort, user_id
"""


def lm_features_sql(cohorts: CohortRange = DEFAULT_COHORTS, window_sql: str | None = None) -> str:
    win = window_sql or window_orders_sql(cohorts)
    return f"""
WITH win AS ({win})
SELECT cohort, user_id, 1 AS lm_is_buy, count(DISTINCT o_id)::BIGINT AS lm_order_times,
       sum(o_sku_num)::BIGINT AS lm_sku_total_num, count(DISTINCT sku_id)::BIGINT AS lm_sku_id_num,
       avg(price) AS lm_o_mean_price, median(price) AS lm_o_median_price,
       max(price) AS lm_o_max_price, min(price) AS lm_o_min_price
FROM win WHERE is_last = 1 GROUP BY cohort, user_id
"""


def action_features_sql(cohorts: CohortRange = DEFAULT_COHORTS, window_sql: str | None = None) -> str:
    win = window_sql or window_actions_sql(cohorts)
    label = _first_day_sql("cohort + 3")
    first = _first_day_sql("cohort")
    return f"""
WITH win AS ({win})
SELECT cohort, user_id,
       CASE WHEN count(*) FILTER (WHERE a_type = 1) > 0
            THEN count(DISTINCT a_date) FILTER (WHERE a_type = 1) END::BIGINT AS look_days,
       (sum(a_num) FILTER (WHERE a_type = 1))::BIGINT AS look_total_times,
       trunc(avg(date_diff('day', {first}, a_date)) FILTER (WHERE a_type = 1))::INT AS seq_look_ave_day,
       date_diff('day', max(a_date) FILTER (WHERE a_type = 1), {label})::INT AS last_look_days,
       max(CASE WHEN a_type = 2 THEN 1 ELSE 0 END)::INT AS is_attention
FROM win GROUP BY cohort, user_id
"""


def window_users_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    return f"WITH win AS ({window_orders_sql(cohorts)}) SELECT DISTINCT cohort, user_id FROM win"


def profile_features_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    return f"""
WITH pop AS ({window_users_sql(cohorts)}),
prof AS (SELECT DISTINCT user_id, age, sex, user_lv_cd FROM user_info)
SELECT p.cohort, p.user_id, f.age, f.sex, f.user_lv_cd FROM pop p LEFT JOIN prof f ON p.user_id = f.user_id
"""


def cohort_features_sql(cohorts: CohortRange = DEFAULT_COHORTS, window_orders: str | None = None,
                        window_actions: str | None = None) -> str:
    cols = ", ".join(f"{t}.{c}" for t, cs in (("p", PROFILE_FEATURES), ("o", ORDER_FEATURES),
                                                ("a", ACTION_FEATURES), ("l", LM_FEATURES)) for c in cs)
    return f"""
WITH o AS ({order_features_sql(cohorts, window_orders)}),
a AS ({action_features_sql(cohorts, window_actions)}),
l AS ({lm_features_sql(cohorts, window_orders)}),
p AS (SELECT DISTINCT user_id, age, sex, user_lv_cd FROM user_info)
SELECT o.cohort, o.user_id, {cols}
FROM o LEFT JOIN a ON o.cohort = a.cohort AND o.user_id = a.user_id
       LEFT JOIN l ON o.cohort = l.cohort AND o.user_id = l.user_id
       LEFT JOIN p ON o.user_id = p.user_id
"""


WINDOW_ORDERS_SQL = window_orders_sql()
WINDOW_ACTIONS_SQL = window_actions_sql()
WINDOW_ORDERS_MONTH_ONLY_SQL = window_orders_month_only_sql()
ORDER_FEATURES_SQL = order_features_sql()
LM_FEATURES_SQL = lm_features_sql()
ACTION_FEATURES_SQL = action_features_sql()
WINDOW_USERS_SQL = window_users_sql()
PROFILE_FEATURES_SQL = profile_features_sql()
COHORT_FEATURES_SQL = cohort_features_sql()


def habitual_order_day(lines: DataFrame) -> DataFrame:
    """Per (cohort, user): the day of month on which the user's window orders fall most
    often (distinct order dates count once; ties go to the earlier day), how many of the
    user's order dates fall on it, and their share. A baseline for the purchase day."""
    dates = lines.select("cohort", "user_id", "o_date").distinct()
    per_day = dates.groupBy("cohort", "user_id", F.dayofmonth("o_date").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    # At most 31 rows per (cohort, user): the struct max is over a bounded set.
    best = F.max(F.struct(F.col("n"), (-F.col("d")).alias("neg_d"))).alias("b")
    agg = per_day.groupBy("cohort", "user_id").agg(best, F.sum("n").alias("dates"))
    return agg.select("cohort", "user_id", (-F.col("b.neg_d")).cast("int").alias("habitual_day"),
                      F.col("b.n").alias("habitual_dates"), F.col("dates").alias("order_dates"),
                      (F.col("b.n") / F.col("dates")).alias("habitual_share"))


def habitual_order_day_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    return f"""
WITH win AS ({window_orders_sql(cohorts)}),
dates AS (SELECT DISTINCT cohort, user_id, o_date FROM win),
per_day AS (SELECT cohort, user_id, day(o_date) AS d, count(*) AS n FROM dates GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cohort, user_id ORDER BY n DESC, d) AS k,
                  sum(n) OVER (PARTITION BY cohort, user_id) AS dates FROM per_day)
SELECT cohort, user_id, d::INT AS habitual_day, n AS habitual_dates, dates::BIGINT AS order_dates,
       n / dates AS habitual_share
FROM ranked WHERE k = 1
"""


HABITUAL_ORDER_DAY_SQL = habitual_order_day_sql()

"""The model table: features plus label, zero-filled and typed, and its temporal splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cohorts import DEFAULT_COHORTS, CohortRange
from .features import FEATURES, cohort_features, cohort_features_sql
from .shop import ShopTables

# Columns the model table stores as int. look_total_times stays a bigint: a crawler's looks can exceed an int.
INT_COLUMNS = ["sep_ave_day", "look_days", "seq_look_ave_day", "last_look_days", "is_attention",
               "lm_is_buy", "lm_order_times", "lm_sku_total_num", "lm_sku_id_num", "buy", "day"]
LABELS = ["buy", "day"]
TABLE_COLUMNS = ["cohort", "user_id", *FEATURES, *LABELS]


def fill_and_type(df: DataFrame) -> DataFrame:
    """Missing numbers become 0 (NaN too) and count columns become int."""
    filled = df.fillna(0)
    return filled.select(*[F.col(c).cast("int").alias(c) if c in INT_COLUMNS else F.col(c) for c in df.columns])


def training_set(shop: ShopTables, cohorts: CohortRange = DEFAULT_COHORTS, calendar: str = "year_month",
                 with_labels: bool = True) -> DataFrame:
    """Cohort features left-joined to first-buy labels on (cohort, user), filled and typed.

    Without labels (a cohort being scored) buy and day are null.
    """
    if with_labels:
        # Labels ride along the single explode of order lines (offset 3 = label month).
        feats = cohort_features(shop, cohorts, calendar, with_label=True)
        labelled = feats.select("*", F.when(F.col("_label_first").isNotNull(), F.lit(1)).alias("buy"),
                                F.dayofmonth("_label_first").alias("day")).drop("_label_first")
        return fill_and_type(labelled).select(*TABLE_COLUMNS)
    feats = cohort_features(shop, cohorts, calendar)
    filled = fill_and_type(feats.withColumn("buy", F.lit(0)).withColumn("day", F.lit(0)))
    return filled.withColumn("buy", F.lit(None).cast("int")).withColumn("day", F.lit(None).cast("int")) \
        .select(*TABLE_COLUMNS)


def temporal_split(table: DataFrame, parts: dict[str, CohortRange], unlabelled: tuple[str, ...] = ()) -> DataFrame:
    """Tag rows with ``part`` by cohort range; labels of ``unlabelled`` parts become null."""
    part = None
    for name, rng in parts.items():
        cond = F.col("cohort").between(rng.begin, rng.end)
        part = F.when(cond, F.lit(name)) if part is None else part.when(cond, F.lit(name))
    tagged = table.withColumn("part", part).where(F.col("part").isNotNull())
    if unlabelled:
        hide = F.col("part").isin(*unlabelled)
        for c in LABELS:
            tagged = tagged.withColumn(c, F.when(hide, F.lit(None).cast("int")).otherwise(F.col(c)))
    return tagged


ONLINE_PARTS = {"train": CohortRange.of("2016-11", "2017-04"), "valid": CohortRange.of("2017-05", "2017-05"),
                "score": CohortRange.of("2017-06", "2017-06")}
OFFLINE_PARTS = {"train": CohortRange.of("2016-11", "2017-03"), "valid": CohortRange.of("2017-04", "2017-04"),
                 "test": CohortRange.of("2017-05", "2017-05")}


def split_online(shop: ShopTables) -> DataFrame:
    """Submission-run split: train 2016-11..2017-04, valid 2017-05, score 2017-06 (labels hidden)."""
    table = training_set(shop, CohortRange.of("2016-11", "2017-06"))
    return temporal_split(table, ONLINE_PARTS, unlabelled=("score",))


def split_offline(shop: ShopTables) -> DataFrame:
    """Offline-check split: train 2016-11..2017-03, valid 2017-04, test 2017-05, labels kept."""
    table = training_set(shop, CohortRange.of("2016-11", "2017-05"))
    return temporal_split(table, OFFLINE_PARTS)


def train_plus_valid(shop: ShopTables) -> DataFrame:
    """The fitting set of the submission run: cohorts 2016-11..2017-05."""
    return training_set(shop, CohortRange.of("2016-11", "2017-05"))


def training_set_sql(cohorts: CohortRange = DEFAULT_COHORTS, features_sql: str | None = None,
                     labels_sql: str | None = None) -> str:
    from .labels import label_first_buy_sql
    feats = features_sql or cohort_features_sql(cohorts)
    labels = labels_sql or label_first_buy_sql(cohorts)
    cols = []
    for c in FEATURES + LABELS:
        src = f"l.{c}" if c in LABELS else f"f.{c}"
        if c in INT_COLUMNS:
            cols.append(f"coalesce({src}, 0)::INT AS {c}")
        else:
            cols.append(f"coalesce({src}, 0) AS {c}")
    return f"""
WITH f AS ({feats}), l AS ({labels})
SELECT f.cohort, f.user_id, {", ".join(cols)}
FROM f LEFT JOIN l ON f.cohort = l.cohort AND f.user_id = l.user_id
"""


TRAINING_SET_SQL = training_set_sql()


def split_sql(parts: dict[str, CohortRange], cohorts: CohortRange, unlabelled: tuple[str, ...] = ()) -> str:
    case = " ".join(f"WHEN cohort BETWEEN {r.begin} AND {r.end} THEN '{n}'" for n, r in parts.items())
    hidden = ", ".join(f"'{p}'" for p in unlabelled) or "NULL"
    cols = ", ".join(
        f"CASE WHEN part IN ({hidden}) THEN NULL ELSE {c} END AS {c}" if c in LABELS else c for c in TABLE_COLUMNS)
    return f"""
WITH t AS (SELECT *, CASE {case} END AS part FROM ({training_set_sql(cohorts)}))
SELECT {cols}, part FROM t WHERE part IS NOT NULL
"""


SPLIT_ONLINE_SQL = split_sql(ONLINE_PARTS, CohortRange.of("2016-11", "2017-06"), ("score",))
SPLIT_OFFLINE_SQL = split_sql(OFFLINE_PARTS, CohortRange.of("2016-11", "2017-05"))
TRAIN_PLUS_VALID_SQL = training_set_sql(CohortRange.of("2016-11", "2017-05"))


def _month_only_table_sql(cohorts: CohortRange = DEFAULT_COHORTS) -> str:
    from .features import window_actions_month_only_sql, window_orders_month_only_sql
    from .labels import label_first_buy_month_only_sql
    feats = cohort_features_sql(cohorts, window_orders_month_only_sql(cohorts), window_actions_month_only_sql(cohorts))
    return training_set_sql(cohorts, feats, label_first_buy_month_only_sql(cohorts))


TRAINING_SET_MONTH_ONLY_SQL = _month_only_table_sql()

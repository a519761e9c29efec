"""Assigning fact rows to monthly cohorts.

Cohort ``c`` (a month index) reads months c, c+1, c+2 (the feature window; c+2 is the
"last month") and predicts month c+3 (the label month). Instead of looping over
cohorts and rescanning the facts each time, every fact row is exploded once into the
(at most three) cohorts whose window holds it, after a date-range filter that reaches
the Parquet scan; one ``groupBy(cohort, user_id)`` then serves all cohorts.

``calendar="month_only"`` compares month of year only, so the same months of every
year fall into a window; rows join a tiny bridge table (cohort, month of year) whose
size is fixed by the cohort range.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import index_to_date, month_index, month_of_year, month_to_index

WINDOW_MONTHS = 3


@dataclass(frozen=True)
class CohortRange:
    """Cohorts ``begin..end`` as month indexes (inclusive)."""

    begin: int
    end: int

    @classmethod
    def of(cls, begin, end) -> "CohortRange":
        b, e = month_to_index(begin), month_to_index(end)
        if b > e:
            raise ValueError(f"cohort range is empty: {begin} > {end}")
        return cls(b, e)

    @property
    def cohorts(self) -> list[int]:
        return list(range(self.begin, self.end + 1))


DEFAULT_COHORTS = CohortRange.of("2016-11", "2017-06")


def _between_months(date_col: str, first: int, last: int):
    """Date-literal range predicate, pushed into the Parquet scan."""
    c = F.col(date_col)
    return (c >= F.lit(index_to_date(first))) & (c < F.lit(index_to_date(last + 1)))


def assign_window_cohorts(facts: DataFrame, date_col: str, cohorts: CohortRange,
                          calendar: str = "year_month") -> DataFrame:
    """Each fact row once per cohort whose window holds it, with ``cohort`` and ``is_last``."""
    if calendar == "year_month":
        m = month_index(date_col)
        inside = facts.where(_between_months(date_col, cohorts.begin, cohorts.end + WINDOW_MONTHS - 1))
        span = F.sequence(F.greatest(m - (WINDOW_MONTHS - 1), F.lit(cohorts.begin)), F.least(m, F.lit(cohorts.end)))
        out = inside.withColumn("_m", m).withColumn("cohort", F.explode(span))
        return out.withColumn("is_last", (F.col("_m") == F.col("cohort") + (WINDOW_MONTHS - 1)).cast("int")).drop("_m")
    if calendar == "month_only":
        return month_only_bridge_join(facts, date_col, cohorts, offsets=range(WINDOW_MONTHS), last=WINDOW_MONTHS - 1)
    raise ValueError(f"unknown calendar {calendar!r}")


def month_only_bridge_join(facts: DataFrame, date_col: str, cohorts: CohortRange, offsets, last: int | None) -> DataFrame:
    """Rows whose month of year equals that of c + k (k in ``offsets``), any year."""
    spark = facts.sparkSession
    pairs = [(c, k) for c in cohorts.cohorts for k in offsets]
    bridge = spark.createDataFrame(pairs, "cohort int, k int").select(
        "cohort", month_of_year(F.col("cohort") + F.col("k")).alias("_moy"),
        ((F.col("k") == F.lit(last)).cast("int") if last is not None else F.lit(0)).alias("is_last"))
    # The bridge has 3 rows per cohort, fixed by the parameters: a broadcast of bounded size.
    bridge = bridge.groupBy("cohort", "_moy").agg(F.max("is_last").alias("is_last"))
    return facts.withColumn("_moy", F.month(date_col)).join(F.broadcast(bridge), "_moy").drop("_moy")


def count_distinct_in_windows(facts: DataFrame, ids: list[str], date_col: str, cohorts: CohortRange, calendar: str = "year_month") -> DataFrame:
    """``cohort, user_id`` and, for each of ``ids``, how many different values a user's facts have in the window (``<id>_window``) and in
    its last month (``<id>_last``).

    A value's months are bits of one number, so that facts are neither copied to cohorts nor, as
    for several distinct counts in one aggregate, once per count: each fact gives one narrow row per
    id, and these are combined before anything is shuffled.
    """
    most = 60 if calendar == "year_month" else 12 * len(cohorts.cohorts)  # months that one number holds
    if len(cohorts.cohorts) > most - WINDOW_MONTHS:
        middle = cohorts.begin + most - WINDOW_MONTHS
        return reduce(DataFrame.union, (count_distinct_in_windows(facts, ids, date_col, part, calendar)
                                        for part in (CohortRange(cohorts.begin, middle - 1), CohortRange(middle, cohorts.end))))
    if calendar == "year_month":
        facts, month = facts.where(_between_months(date_col, cohorts.begin, cohorts.end + WINDOW_MONTHS - 1)), month_index(date_col) - cohorts.begin
    else:
        month = F.month(date_col) - 1

    def bits(cohort: int, offsets: range) -> Column:
        return F.lit(sum(1 << (cohort + k - cohorts.begin if calendar == "year_month" else (cohort + k - 1) % 12) for k in offsets)).cast("long")

    values = F.explode(F.array(*[F.struct(F.lit(n).alias("kind"), F.col(c).cast("long").alias("id")) for n, c in enumerate(ids)])).alias("v")
    months = (facts.select("user_id", F.call_function("shiftleft", F.lit(1).cast("long"), month).alias("bit"), values).where("v.id is not null")
              .groupBy("user_id", "v.kind", "v.id").agg(F.bit_or("bit").alias("months")))
    parts = {"window": range(WINDOW_MONTHS), "last": range(WINDOW_MONTHS - 1, WINDOW_MONTHS)}
    counts = {f"{c}_{part}": (n, offsets) for n, c in enumerate(ids) for part, offsets in parts.items()}
    per_user = months.groupBy("user_id").agg(*[
        F.count_if((F.col("kind") == n) & (F.col("months").bitwiseAND(bits(cohort, offsets)) != 0)).alias(f"{name}{cohort}")
        for cohort in cohorts.cohorts for name, (n, offsets) in counts.items()])
    rows = F.array(*[F.struct(F.lit(cohort).alias("cohort"), *[F.col(f"{name}{cohort}").alias(name) for name in counts]) for cohort in cohorts.cohorts])
    return per_user.select("user_id", F.explode(rows).alias("r")).select("r.cohort", "user_id", *[f"r.{name}" for name in counts]) \
        .where(F.greatest(*[F.lit(0), *[F.col(f"{c}_window") for c in ids]]) > 0)


def assign_label_cohort(facts: DataFrame, date_col: str, cohorts: CohortRange, calendar: str = "year_month") -> DataFrame:
    """Fact rows of a label month, keyed by the cohort that predicts it (c = month - 3)."""
    if calendar == "year_month":
        lo, hi = cohorts.begin + WINDOW_MONTHS, cohorts.end + WINDOW_MONTHS
        inside = facts.where(_between_months(date_col, lo, hi))
        return inside.withColumn("cohort", month_index(date_col) - WINDOW_MONTHS)
    if calendar == "month_only":
        return month_only_bridge_join(facts, date_col, cohorts, offsets=[WINDOW_MONTHS], last=None).drop("is_last")
    raise ValueError(f"unknown calendar {calendar!r}")


def assign_window_and_label_cohorts(facts: DataFrame, date_col: str, cohorts: CohortRange,
                                    calendar: str = "year_month") -> DataFrame:
    """Each fact row once per cohort whose window (offset 0..2) or label month (offset 3)
    holds it, with ``cohort``, ``offset`` and ``is_last``: one pass serves features and labels."""
    if calendar == "year_month":
        m = month_index(date_col)
        inside = facts.where(_between_months(date_col, cohorts.begin, cohorts.end + WINDOW_MONTHS))
        span = F.sequence(F.greatest(m - WINDOW_MONTHS, F.lit(cohorts.begin)), F.least(m, F.lit(cohorts.end)))
        out = inside.withColumn("_m", m).withColumn("cohort", F.explode(span))
        out = out.withColumn("offset", (F.col("_m") - F.col("cohort")).cast("int")).drop("_m")
    elif calendar == "month_only":
        spark = facts.sparkSession
        pairs = [(c, k) for c in cohorts.cohorts for k in range(WINDOW_MONTHS + 1)]
        # Four consecutive months have four different months of year: one offset per row.
        bridge = spark.createDataFrame(pairs, "cohort int, offset int").select(
            "cohort", "offset", month_of_year(F.col("cohort") + F.col("offset")).alias("_moy"))
        out = facts.withColumn("_moy", F.month(date_col)).join(F.broadcast(bridge), "_moy").drop("_moy")
    else:
        raise ValueError(f"unknown calendar {calendar!r}")
    return out.withColumn("is_last", (F.col("offset") == WINDOW_MONTHS - 1).cast("int"))

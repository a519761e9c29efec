"""Exact row numbers and running totals over very large groups.

A window ``partition by run order by score`` sorts a whole group in one task; a run
that scores hundreds of millions of users would not fit. Here the rows are instead
range-partitioned on (group, order keys) across many tasks, the partitioning is frozen
with a reliable checkpoint, each task numbers or sums its own slice, and a small
table of per-slice totals (at most partitions + groups - 1 rows, since range
partitions hold contiguous key ranges) turns slice-local values into group-wide ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import small_enough_to_broadcast


def _freeze_ranges(df: DataFrame, group_cols: list[str], order: list[Column], partitions: int | None,
                   with_position: bool = False) -> DataFrame:
    keys = [F.col(c) for c in group_cols] + order
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys).withColumn("_slice", F.spark_partition_id())
    if with_position:
        # Position inside the slice: (slice << 33) + row index, in sorted order.
        ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    # Range bounds come from sampling; freeze them so every later use sees the same slices.
    return ranged.checkpoint(eager=True)


def row_number_by(df: DataFrame, group_cols: list[str], order: list[Column], out: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Exact ``row_number() over (partition by group order by order)``, 1-based, without a
    single-task sort of any group. ``order`` must be a total order within each group."""
    frozen = _freeze_ranges(df, group_cols, order, partitions, with_position=True)
    firsts = frozen.groupBy("_slice", *group_cols).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select("_slice", *group_cols, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = frozen.join(_maybe_broadcast(offsets), on=["_slice", *group_cols], how="inner")
    return (keyed.withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_slice", "_mid", "_first", "_offset"))


def running_total_by(df: DataFrame, group_cols: list[str], order: list[Column], value: Column | str,
                     out: str, partitions: int | None = None) -> DataFrame:
    """Exact running sum of ``value`` in ``order`` within each group (current row included)."""
    return running_totals_by(df, group_cols, order, {out: value}, partitions)


def running_totals_by(df: DataFrame, group_cols: list[str], order: list[Column], values: dict[str, Column | str],
                      partitions: int | None = None) -> DataFrame:
    """Several exact running sums (output name -> value) in ``order`` within each group,
    from one frozen range partitioning."""
    temps = {out: f"_v{i}" for i, out in enumerate(values)}
    staged = df.select("*", *[(F.col(v) if isinstance(v, str) else v).alias(temps[out]) for out, v in values.items()])
    frozen = _freeze_ranges(staged, group_cols, order, partitions)
    totals = frozen.groupBy("_slice", *group_cols).agg(
        *[F.sum(t).alias(f"{t}_total") for t in temps.values()])
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *group_cols, *[
        F.coalesce(F.sum(f"{t}_total").over(before), F.lit(0)).alias(f"{t}_offset") for t in temps.values()])
    local = Window.partitionBy("_slice", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sliced = frozen.select("*", *[F.sum(t).over(local).alias(f"{t}_local") for t in temps.values()])
    keyed = sliced.join(_maybe_broadcast(offsets), on=["_slice", *group_cols], how="inner")
    result = keyed.select("*", *[(F.col(f"{t}_offset") + F.col(f"{t}_local")).alias(out) for out, t in temps.items()])
    helpers = [c for t in temps.values() for c in (t, f"{t}_offset", f"{t}_local")]
    return result.drop("_slice", *helpers)


def _maybe_broadcast(small: DataFrame) -> DataFrame:
    """The per-slice table has at most partitions + groups - 1 rows; measure it anyway."""
    return F.broadcast(small) if small_enough_to_broadcast(small) else small

"""Joining a large fact to a keyed dimension without a skewed task.

One product can carry a tenth (or more) of all browse rows. A plain shuffle join on
sku_id would send all of them to one reducer, so the dimension is either broadcast,
when its row count is measured to be under a bound, or joined with a salted key.
Only hot keys are salted: one map-side-combined count per key finds the keys holding
at least ``hot_rows`` fact rows (at most fact rows / ``hot_rows`` of them, measured
before they are broadcast). Fact rows of a hot key spread over ``salt_buckets``
sub-keys by a hash of the row, and only those dimension rows are copied once per
sub-key; every other key joins on sub-key 0, so the dimension barely grows. Should
even the hot keys be too many to broadcast, or the fact be a stream, every key is salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows we are willing to ship to every task (a few tens of MB of keys and prices).
MAX_BROADCAST_ROWS = 2_000_000
SALT_BUCKETS = 64
# Fact rows from which a key counts as hot and is spread over the salt buckets.
HOT_KEY_ROWS = 100_000


def small_enough_to_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Measure the dimension (one small counting job) against the broadcast bound."""
    return dim.count() <= max_rows


def hot_keys(fact: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys with at least ``min_rows`` fact rows, flagged ``_hot``; null keys never match a
    dimension row and are left out."""
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= min_rows).select(key, F.lit(True).alias("_hot"))


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   max_rows: int = MAX_BROADCAST_ROWS, salt_buckets: int = SALT_BUCKETS,
                   salt_from: list[str] | None = None, broadcast_ok: bool | None = None,
                   hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``fact`` joined to ``dim`` (unique on ``key``), skew-safe for hot keys.

    Broadcasts ``dim`` when it has at most ``max_rows`` rows; otherwise salts the hot
    keys (and null keys, which match nothing but would all hash to one reducer). The
    salt is a hash of fact columns (``salt_from``, default all), so a retried task
    sends every row to the same place again.
    """
    if how not in ("left", "inner"):
        raise ValueError("join_dimension supports left and inner joins")
    if broadcast_ok is None:
        broadcast_ok = small_enough_to_broadcast(dim, max_rows)
    if broadcast_ok:
        return fact.join(F.broadcast(dim), on=key, how=how)
    cols = salt_from or fact.columns
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salt_buckets))
    every_bucket = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
    # A stream cannot be counted ahead of the join: there every key is salted.
    hot = None if fact.isStreaming else hot_keys(fact, key, hot_rows)
    if hot is not None and small_enough_to_broadcast(hot, max_rows):
        is_hot = F.coalesce(F.col("_hot"), F.lit(False))
        salted_fact = fact.join(F.broadcast(hot), on=key, how="left") \
            .withColumn("_salt", F.when(is_hot | F.col(key).isNull(), spread).otherwise(F.lit(0))).drop("_hot")
        salted_dim = dim.join(F.broadcast(hot), on=key, how="left") \
            .withColumn("_salt", F.explode(F.when(is_hot, every_bucket).otherwise(F.array(F.lit(0))))).drop("_hot")
    else:
        salted_fact = fact.withColumn("_salt", spread)
        salted_dim = dim.withColumn("_salt", F.explode(every_bucket))
    return salted_fact.join(salted_dim, on=[key, "_salt"], how=how).drop("_salt")

"""Shared steps for jobs that link rows: cutting lineage, and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, ensure_checkpoint_dir


def freeze(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder, so that a
    lost executor costs only the tasks it ran."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, checkpoint_root(spark) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges(a, b)``; component is its smallest reachable id.

    Every vertex hooks to its smallest neighbour, hooks are followed to their roots by
    pointer jumping, and the graph is contracted to its roots until no edge is left. Only
    the minimum per vertex is gathered by key, which Spark combines before the shuffle, so a
    vertex with very many edges is no hot spot. Rounds grow with the logarithm of the
    longest chain. Loops, repeated edges and edges with a null end are ignored.
    """
    edges = freeze(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = edges.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    first = True
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        hooks = freeze(ends.groupBy("a").agg(F.min("b").alias("b"))
                       .select(F.col("a").alias("id"), F.least("a", "b").alias("root")))
        moving = True
        while moving:
            above = hooks.select(F.col("id").alias("root"), F.col("root").alias("above"))
            jumped = freeze(hooks.join(above, "root").select("id", F.col("above").alias("root"),
                                                             (F.col("above") != F.col("root")).alias("moved")))
            moving = not jumped.where("moved").isEmpty()
            hooks = jumped.drop("moved")
        if first:
            labels = hooks.withColumnRenamed("root", "component")
        else:
            up = hooks.select(F.col("id").alias("component"), "root")
            labels = freeze(labels.join(up, "component", "left")
                            .select("id", F.coalesce("root", "component").alias("component")))
        first = False
        of_a = hooks.select(F.col("id").alias("a"), F.col("root").alias("ra"))
        of_b = hooks.select(F.col("id").alias("b"), F.col("root").alias("rb"))
        edges = freeze(edges.join(of_a, "a").join(of_b, "b").where("ra <> rb")
                       .select(F.greatest("ra", "rb").alias("a"), F.least("ra", "rb").alias("b")).distinct())
    return labels


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Columns that tell rows apart even where an id is repeated with another text."""
    return [F.col(id_col).alias("_id"), F.xxhash64(F.col(text_col)).alias("_text")]


def rows_of(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose row key is (``left_semi``) or is not (``left_anti``) in ``keys``; null ids match null ids."""
    keys = keys.select(F.col("_id").alias("_kid"), F.col("_text").alias("_ktext"))
    return docs.join(keys, docs[id_col].eqNullSafe(keys._kid) & (F.xxhash64(docs[text_col]) == keys._ktext), how)

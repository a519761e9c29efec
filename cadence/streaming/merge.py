"""Replacing rows by key in a stored table, for micro-batch sinks.

A micro-batch carries the current value of some keys. Only the partitions those keys live in are
written anew: their rows without the batch's keys, plus the batch's rows. The new version of the
table says which batch it holds, so a batch that is run again after a stop changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..sources.snapshots import SnapshotTable


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_merged(table: SnapshotTable, query: str, batch_id: int) -> bool:
    """Whether the table holds batch ``batch_id`` of the streaming query with the checkpoint folder ``query``."""
    version = table.version()
    return version is not None and version.properties.get("query") == query and version.properties["batch"] >= batch_id


def merge_rows(table: SnapshotTable, rows: DataFrame, keys: list[str], query: str, batch_id: int,
               deleted_keys: DataFrame | None = None) -> None:
    """Put ``rows`` in the place of those with the same ``keys``, and take ``deleted_keys`` out of the table.

    ``deleted_keys`` has the partition columns too. Both are read several times, so they should have been checkpointed.
    """
    if is_merged(table, query, batch_id):
        return
    gone = rows.select(*keys) if deleted_keys is None else rows.select(*keys).union(deleted_keys.select(*keys))
    where = rows.select(*table.partition_cols)
    touched = table.partition_names(where if deleted_keys is None else where.union(deleted_keys.select(*table.partition_cols)))
    stored = table.read(partitions=touched, empty=rows.schema)
    same = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(gone[k]) for k in keys])
    table.publish(stored.join(gone, same, "left_anti").unionByName(rows), touched, query=query, batch=batch_id)

"""Session settings and the shared work folder.

Jobs that cut lineage or store tables write below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster; this module
only reads it, and sets it solely when a caller (a test, a local run) supplies one and
the session has none.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "cadence", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random child folder; its parent is the named folder.
        return os.path.dirname(current.rstrip("/"))
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; only when it has none, set ``fallback``."""
    sc = spark.sparkContext
    root = checkpoint_root(spark)
    if root is None:
        root = fallback
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for tables a job stores."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
    ensure_checkpoint_dir(spark, root)
    return "/".join([root.rstrip("/"), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return work_path(spark, "cadence", f"{name}-{uuid.uuid4().hex[:12]}")

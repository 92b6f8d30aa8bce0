"""Session settings and the shared folder that jobs write their intermediate tables to."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "growthlens",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for these jobs: adaptive execution, UTC, no web UI.

    Master and shuffle partitions stay as the launcher sets them unless given. On a cluster, size
    `shuffle_partitions` so each partition holds roughly 128-256 MB; adaptive execution coalesces small ones and splits
    skewed ones at run time.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def factory_key(factory: Callable) -> str:
    """A name for what `factory` builds, the same in every process and different for other factories."""
    return hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, saved model outputs and lineage cuts.

    This is `spark.checkpoint.dir` when the session names one. Only when it names none is a
    folder below the session's warehouse directory (itself shared storage on a cluster)
    taken and registered as the checkpoint folder, so `DataFrame.checkpoint` works too.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_growthlens_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/growthlens/{name}-{uuid.uuid4().hex}"

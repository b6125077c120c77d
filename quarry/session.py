"""Session construction and the shared work folder.

Jobs that cut lineage (iterative clustering, boosting, global row numbering) or keep
streaming progress write into the folder named by ``spark.checkpoint.dir``. On a cluster
that setting must point at shared storage; a local session without it gets a fresh
folder of its own, which is how tests and single-machine runs work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarry",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on (coalescing, skew-join splitting), UTC, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local-mode
    session without one gets a new private folder, created once per session.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running quarry jobs on a cluster")
    key = id(sc)
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="quarry-")
        sc.setCheckpointDir(_LOCAL_SCRATCH[key])
    return _LOCAL_SCRATCH[key]


def saved_path(spark: SparkSession, name: str) -> str:
    """The path under the checkpoint folder of an output that replaces its predecessor."""
    return f"{checkpoint_root(spark)}/{name}"


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one intermediate table."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}") if "://" not in root else f"{root}/{name}-{uuid.uuid4().hex[:12]}"

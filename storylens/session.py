"""Session settings the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job assumes.

    Event times are stored in UTC, so the session zone is UTC; JSON objects
    with a repeated key keep the last value, as JSON parsers do.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh private folder; a cluster must name a shared one.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for intermediate tables"
        )
    configured = tempfile.mkdtemp(prefix="storylens-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex}")

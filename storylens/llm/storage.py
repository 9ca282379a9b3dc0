"""Intermediate tables in the shared folder the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storylens.session import scratch_path


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage, and later steps survive the loss of executors.
    """
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

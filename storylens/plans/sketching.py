"""Unique-visitor sketch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storylens.operators import sketches
from storylens.plans.warehouse import Warehouse, materialize


def build_uv_sketch_cells(spark: SparkSession, root: str) -> DataFrame:
    """Sketch cells of enriched events of known stories."""
    return Warehouse.of(spark, root).sketch_cells()


def uv_dimension_summary(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Events and estimated visitors by each single dimension and overall, as a written table."""
    summary = sketches.uv_by_dimension(Warehouse.of(spark, root).sketch_cells())
    return materialize(spark, summary, "uv_summary", out_root=out_root)


def uv_cube(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """All 32 groupings of the five cube dimensions, as a written table."""
    cube = sketches.uv_cube(Warehouse.of(spark, root).sketch_cells())
    return materialize(spark, cube, "uv_cube", out_root=out_root)


def compare_sketch_uv(spark: SparkSession, root: str) -> DataFrame:
    """Exact against sketched visitors for several groupings."""
    wh = Warehouse.of(spark, root)
    return sketches.compare_uv(wh.sketch_rows(), wh.sketch_cells())

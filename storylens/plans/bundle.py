"""The dated engagement report: every report and audit table of a date slice.

The published events of the slice are written once and every table reads that
slice; each table is then written as its own Parquet dataset under
``<out_root>/<YYYYMM>/engagement_report_<as_of>/<table>``.
"""

from __future__ import annotations

import datetime as _dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from storylens import settings
from storylens.operators import catalog as cat_ops
from storylens.operators import quality, reports
from storylens.plans.ingest import slice_events
from storylens.plans.warehouse import Warehouse, materialize
from storylens.session import scratch_path
from storylens.sources.sinks import write_table


def report_tables(pub: DataFrame, enriched: DataFrame, catalog: DataFrame, keys: DataFrame,
                  as_of: _dt.date) -> dict[str, DataFrame]:
    """The report and audit tables of one slice, by table name."""
    return {
        "executive_summary": reports.executive_summary(pub, catalog),
        "weekly_trend": reports.weekly_trend(pub),
        "stories_by_author": reports.stories_by_author(catalog),
        "story_performance": reports.story_performance(pub, catalog, as_of),
        "key_performance": reports.key_performance(pub, keys),
        "segment_interactions": reports.segment_interactions(pub),
        "weekday_summary": reports.weekday_summary(pub),
        "hourly_summary": reports.hourly_summary(pub),
        "activity_heatmap": reports.activity_heatmap(pub),
        "conversion_funnels": reports.conversion_funnels(pub),
        "read_overview": reports.read_overview(pub),
        "read_by_followup": reports.read_by_followup(pub),
        "read_duration_histogram": reports.read_duration_histogram(pub),
        "read_followup_crosstab": reports.read_followup_crosstab(pub),
        "exclusion_summary": quality.exclusion_summary(enriched),
        "exclusion_detail": quality.exclusion_detail(enriched, catalog),
        "unclassified_labels": quality.unclassified_labels(enriched),
    }


def write_report_bundle(spark: SparkSession, root: str, out_root: str | None = None,
                        date_from: _dt.date | None = None, date_to: _dt.date | None = None,
                        as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Write every report table of the slice; returns (table, path, rows) per written table."""
    wh = Warehouse.of(spark, root)
    out_root = out_root or scratch_path(spark, "reports")
    folder = os.path.join(out_root, as_of.strftime("%Y%m"), f"engagement_report_{as_of.isoformat()}")
    enriched = materialize(spark, slice_events(wh.enriched(), date_from, date_to), "report-slice",
                           partition_by="session_date")
    pub = enriched.filter("exclusion_reason is null")
    keys = cat_ops.story_keys(wh.refreshed_catalog())
    tables = report_tables(pub, enriched, wh.catalog(), keys, as_of)

    def write(name: str) -> tuple[str, str, int]:
        path = os.path.join(folder, name)
        write_table(tables[name], path)
        return name, path, spark.read.parquet(path).count()

    # The tables are independent aggregates of the same slice; their jobs run
    # concurrently so one table's small final stages do not leave the cluster idle.
    with ThreadPoolExecutor(max_workers=settings.BUNDLE_CONCURRENT_WRITES) as pool:
        written = list(pool.map(write, tables))
    return spark.createDataFrame(written, "table string, path string, rows long")

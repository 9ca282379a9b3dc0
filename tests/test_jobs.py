"""Jobs over the small input folder: reference SQL, conservation and privacy laws."""

import math

import duckdb
import pytest

from storylens.operators import reports
from storylens.plans import audits, ingest, reporting
from storylens.plans.warehouse import Warehouse


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def canon(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6) if not math.isnan(v) else None
        return v
    return sorted([tuple(norm(v) for v in r) for r in rows], key=repr)


@pytest.fixture(scope="module")
def warehouse(spark, small_root):
    return Warehouse.of(spark, small_root)


@pytest.fixture(scope="module")
def duck(warehouse, small_root):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in ("export_rows", "export_files", "processed_files"):
        con.execute(f"create view {name} as select * from read_parquet('{small_root}/{name}.parquet')")
    pub = warehouse.published().toPandas()
    con.register("published", pub)
    return con


@pytest.mark.parametrize("job,sql", [
    (ingest.classify_click_labels, ingest.CLASSIFY_CLICK_LABELS_SQL),
    (ingest.detect_changed_files, ingest.DETECT_CHANGED_FILES_SQL),
    (ingest.normalize_identity, ingest.NORMALIZE_IDENTITY_SQL),
])
def test_input_jobs_match_reference_sql(spark, small_root, duck, job, sql):
    assert canon(rows_of(job(spark, small_root))) == canon(duck.execute(sql).fetchall())


@pytest.mark.parametrize("fn,sql", [
    (reports.daily_stats, reports.DAILY_STATS_SQL),
    (reports.hourly_summary, reports.HOURLY_SUMMARY_SQL),
    (reports.story_stats, reports.STORY_STATS_SQL),
    (reports.read_overview, reports.READ_OVERVIEW_SQL),
])
def test_reports_match_reference_sql(warehouse, duck, fn, sql):
    assert canon(rows_of(fn(warehouse.published()))) == canon(duck.execute(sql).fetchall())


def test_published_plus_excluded_is_enriched(warehouse):
    enriched = warehouse.enriched()
    total = enriched.count()
    assert total == warehouse.merged().count()
    excluded = enriched.filter("exclusion_reason is not null").count()
    assert warehouse.published().count() + excluded == total


def test_exclusion_summary_conserves_rows(spark, small_root):
    got = {r.reason: r.events for r in audits.exclusion_summary(spark, small_root).collect()}
    reasons = sum(v for k, v in got.items() if k not in ("Reported", "Total"))
    assert got["Reported"] == got["Total"] - reasons


def test_org_coverage_sums_to_all_rows(spark, small_root, warehouse):
    rows = audits.org_coverage(spark, small_root).collect()
    assert len(rows) == 3
    assert sum(r.events for r in rows) == warehouse.enriched().count()


def test_heatmap_is_dense(spark, small_root, warehouse):
    rows = reporting.activity_heatmap(spark, small_root).collect()
    assert len(rows) == 168
    interactions = warehouse.published().filter(
        "action_type in ('Read', 'Like') and timestamp is not null").count()
    assert sum(r.interactions for r in rows) == interactions


def test_no_raw_identifier_reaches_enriched_events(spark, small_root, warehouse):
    cols = {c.lower() for c in ingest.enrich_events(spark, small_root).columns}
    assert not cols & {"gpn", "email", "cp_gpn", "cp_email"}
    emails = warehouse.merged().filter("CP_Email is not null").select("CP_Email").distinct()
    leaked = warehouse.enriched().join(emails, warehouse.enriched()["label"] == emails["CP_Email"], "left_semi")
    assert leaked.count() == 0


def test_merge_is_idempotent_under_reload(spark, small_root, warehouse):
    from storylens.operators.merge import merge_export_files
    rows = warehouse.table("export_rows")
    twice = merge_export_files(rows.unionByName(rows), warehouse.table("export_files"))
    once = warehouse.merged()
    # Reloading every file doubles only the repeats a file already held.
    assert twice.count() == 2 * once.count()
    assert twice.distinct().count() == once.distinct().count()


def test_results_survive_repartitioning(warehouse):
    a = canon(rows_of(reports.daily_stats(warehouse.published())))
    b = canon(rows_of(reports.daily_stats(warehouse.published().repartition(3, "session_key"))))
    assert a == b


def test_sketch_estimates_are_exact_for_small_groups(spark, small_root):
    from storylens.plans import sketching
    rows = sketching.compare_sketch_uv(spark, small_root).collect()
    assert rows
    for r in rows:
        if r.exact_uv < 100:
            assert r.est_uv == r.exact_uv, r
        else:
            assert abs(r.est_uv - r.exact_uv) <= 0.05 * r.exact_uv

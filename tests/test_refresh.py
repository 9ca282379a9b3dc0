"""Incremental refresh: loading files in two runs equals one full load."""

import os

import pytest
from pyspark.sql import functions as F

from storylens.plans import refresh
from storylens.plans.refresh import refresh_store
from storylens.session import scratch_path
from storylens.sources.manifest import load_precedence

TABLES = ("export_rows", "export_files", "org_snapshots", "story_list", "story_titles")


def copy_root(spark, src, dst, files=None):
    """A copy of the input folder, optionally holding only some export files."""
    for name in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if files is not None and name == "export_rows":
            df = df.filter(F.col("source_file").isin(files))
        if files is not None and name == "export_files":
            df = df.filter(F.col("file_name").isin(files))
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def table(spark, store, name, drop=()):
    df = spark.read.parquet(os.path.join(store, name)).drop(*drop)
    return sorted(map(lambda r: tuple(r.asDict().items()), df.collect()), key=repr)


@pytest.mark.parametrize("split", [4])
def test_two_runs_equal_one_full_load(spark, small_root, split):
    files = [r.file_name for r in load_precedence(spark.read.parquet(
        os.path.join(small_root, "export_files.parquet"))).orderBy("load_order").collect()]
    first, full = scratch_path(spark, "root-a"), scratch_path(spark, "root-b")
    copy_root(spark, small_root, first, files[:split])
    copy_root(spark, small_root, full)
    delta_store, full_store = scratch_path(spark, "store-delta"), scratch_path(spark, "store-full")
    refresh_store(spark, first, delta_store)
    manifest = refresh_store(spark, full, delta_store)
    refresh_store(spark, full, full_store)
    assert sorted(r.filename for r in manifest.collect()) == sorted(files)
    for name in ("merged", "catalog", "enriched", "published"):
        assert table(spark, delta_store, name) == table(spark, full_store, name), name


def test_rerun_without_new_files_changes_nothing(spark, small_root):
    store = scratch_path(spark, "store-rerun")
    refresh_store(spark, small_root, store)
    before = table(spark, store, "enriched")
    refresh_store(spark, small_root, store)
    assert table(spark, store, "enriched") == before


def test_a_first_load_writes_the_events_once(spark, small_root, monkeypatch):
    written, materialize = [], refresh.materialize
    monkeypatch.setattr(refresh, "materialize", lambda session, df, label, **more: written.append(label) or materialize(session, df, label, **more))
    store = scratch_path(spark, "store-once")
    refresh_store(spark, small_root, store)
    assert "merged" in written and "enriched-part" not in written
    enriched = spark.read.parquet(os.path.join(store, "enriched"))
    assert enriched.count() == spark.read.parquet(os.path.join(store, "merged")).count() > 0


def rewritten(spark, src, changes):
    """A copy of the input folder with some tables replaced."""
    folder = scratch_path(spark, "root-changed")
    for name in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        changes.get(name, lambda table: table)(df).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def assert_same_as_rebuild(spark, root, store):
    rebuilt = scratch_path(spark, "store-rebuilt")
    refresh_store(spark, root, rebuilt, full=True)
    for name in ("merged", "catalog", "enriched", "published", "exclusions"):
        assert table(spark, store, name) == table(spark, rebuilt, name), name


def test_corrected_file_and_changed_lookups_reach_the_store(spark, small_root):
    store = scratch_path(spark, "store-corrected")
    refresh_store(spark, small_root, store)
    rows = spark.read.parquet(os.path.join(small_root, "export_rows.parquet"))
    name = rows.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first().source_file
    corrected = rewritten(spark, small_root, {
        # The corrected file keeps a tenth of its rows, so days vanish and older copies return.
        "export_rows": lambda df: df.filter((F.col("source_file") != name) | (F.pmod(F.xxhash64("timestamp_utc"), F.lit(10)) == 0)),
        "export_files": lambda df: df.withColumn("file_hash", F.when(F.col("file_name") == name, "new").otherwise(F.col("file_hash"))),
    })
    refresh_store(spark, corrected, store)
    assert_same_as_rebuild(spark, corrected, store)
    renamed = rewritten(spark, corrected, {
        "story_titles": lambda df: df.withColumn("Title", F.concat("Title", F.lit(" (new)"))),
        "org_snapshots": lambda df: df.withColumn("gcrs_division_desc", F.lit("One division")),
    })
    refresh_store(spark, renamed, store)
    assert_same_as_rebuild(spark, renamed, store)
    refresh_store(spark, renamed, store, force_files=(name,))
    assert_same_as_rebuild(spark, renamed, store)

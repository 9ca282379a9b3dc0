"""Incremental refresh of a stored event warehouse from an export folder.

``refresh_store`` takes the rows of new and changed export files into the store,
merges all stored rows, and enriches again only the days whose merged rows differ
from before. A changed catalog or organisation history reaches every day. So a
refresh ends where a full rebuild would: events that a corrected file lost
disappear, and older files' copies of them return. The manifest is written last, so
a failed run is simply run again.

Store layout (all Parquet): ``rows`` (as exported, by ``source_file``), ``files``,
``merged``, ``enriched`` and ``published`` (by local ``session_date``), ``catalog``,
``organisation``, ``exclusions`` (the audit), ``manifest`` and ``erased``.

``erase_people`` removes people from all of these. The list ``erased`` holds only hashes;
every later refresh reads it and keeps these people out. Durations and follow-up actions of
other events are then still derived from all rows of the folder.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens import settings
from storylens.functions.identity import normalize_gpn, sha256_hex
from storylens.functions.timestamps import to_local
from storylens.operators import catalog as cat_ops
from storylens.operators import enrich as ops
from storylens.operators import people
from storylens.operators import quality
from storylens.operators.merge import MERGED_COLUMNS, canonical_export_rows, merge_rows, with_load_order
from storylens.plans.warehouse import ENRICHED_COLUMNS, enrich_base, materialize, read_input
from storylens.session import prepare_session, scratch_path
from storylens.sources import manifest as mf
from storylens.sources.sinks import replace_partitions, write_table

MANIFEST_SCHEMA = "filename string, file_hash string, row_count bigint, processed_at timestamp, date_suffix date"
ERASED_SCHEMA = "hash string"
# Schemas that stand in for tables a folder may lack.
ORG_SCHEMA = "gpn string, snapshot_year int, snapshot_month int, e_mail_address string, " + ", ".join(
    f"{name} string" for name in dict.fromkeys(source for source, _ in (*settings.ORG_FIELDS, *settings.AUTHOR_FIELDS)))
STORY_LIST_SCHEMA = (
    "ID string, Story string, Story_Title string, Status_Id string, TopicKeys string, Email string, Division string,"
    " Region string, Department string, JobTitle string, Created string, Modified string, list_date date"
)
STORED_COLUMNS = (
    "timestamp", "user_id", "session_id", "label", "person_hash", "story_id", "action_type", "session_date", "session_key",
    "event_hour", "event_weekday_num", "visitor_division", "visitor_region", "read_duration_sec", "read_next_action", "story_title",
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _stored(spark: SparkSession, store: str, name: str, schema) -> DataFrame:
    path = os.path.join(store, name)
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def _input(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    present = _exists(spark, os.path.join(root, f"{name}.parquet"))
    return read_input(spark, root, name) if present else spark.createDataFrame([], schema)


def _fingerprints(df: DataFrame, day: str | None = None) -> DataFrame:
    """Row count and order-free hash of the rows, per value of ``day`` if given."""
    hashed = df.select(F.col(day).alias("day") if day else F.lit(None).alias("day"), F.xxhash64(*sorted(df.columns)).alias("h"))
    return hashed.groupBy("day").agg(F.count("*").alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("h"))


def _differ(one: DataFrame, two: DataFrame) -> bool:
    return _fingerprints(one).drop("day").collect() != _fingerprints(two).drop("day").collect()


def _on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of the ``session_date`` values in ``days``, which may be NULL."""
    return rows.join(days.select(F.col("session_date").alias("_day")), F.col("session_date").eqNullSafe(F.col("_day")), "left_semi")


def delete_clicks(merged: DataFrame) -> DataFrame:
    """Delete clicks of all merged events, for catalog reconciliation (row-local, no window)."""
    ev = ops.classify_labels(ops.add_identity(merged.withColumn("label", F.col("CP_Link_label"))))
    return ev.filter(F.col("action_type") == "Delete").select("timestamp", "story_id", "action_type",
                                                              "person_hash")


def refresh_store(spark: SparkSession, root: str, store: str, processed_at: _dt.datetime | None = None,
                  full: bool = False, force_files: tuple[str, ...] = (), files: DataFrame | None = None) -> DataFrame:
    """Bring ``store`` up to date with the folder ``root``; returns the updated manifest.

    Files already loaded with the same hash are skipped, except those named in
    ``force_files``. ``full`` rebuilds from the folder alone. ``files`` (``file_name``)
    restricts the run to some of the listed files.
    """
    prepare_session(spark)
    listing, exported = read_input(spark, root, "export_files"), read_input(spark, root, "export_rows")
    if files is not None:
        listing = listing.join(files, "file_name", "left_semi")
        exported = exported.join(files, exported["source_file"] == files["file_name"], "left_semi")
    empty_manifest = spark.createDataFrame([], MANIFEST_SCHEMA)
    old_manifest = empty_manifest if full else _stored(spark, store, "manifest", MANIFEST_SCHEMA)
    old_manifest = materialize(spark, old_manifest, "old-manifest")
    skipped = mf.detect_changed_files(listing, old_manifest).where(~F.col("to_load")).where(
        ~F.col("file_name").isin(*force_files)).select(F.col("file_name").alias("source_file"))
    org = _input(spark, root, "org_snapshots", ORG_SCHEMA)
    in_folder = canonical_export_rows(exported)
    erased = _stored(spark, store, "erased", ERASED_SCHEMA)
    some_erased = not erased.isEmpty()
    if some_erased:
        erased = materialize(spark, people.with_addresses(erased, in_folder, org), "erased")
    incoming = in_folder.join(skipped, "source_file", "left_anti").select(*MERGED_COLUMNS)
    if some_erased:
        incoming = people.without_their_exports(incoming, erased)
    loaded = listing.select(F.col("file_name").alias("source_file")).join(skipped, "source_file", "left_anti")
    rows_path = os.path.join(store, "rows")
    if full:
        write_table(incoming, rows_path, "source_file")
    else:
        replace_partitions(incoming, rows_path, "source_file", loaded)
    known = listing.select("file_name", "modified_at")
    if not full:
        known = known.unionByName(_stored(spark, store, "files", known.schema).join(known, "file_name", "left_anti"))
    known = materialize(spark, known, "files")
    write_table(known, os.path.join(store, "files"))

    all_rows = _stored(spark, store, "rows", incoming.schema)
    if some_erased:
        # Stored rows lack erased people, next to whom other events' durations were measured.
        gone = all_rows.join(in_folder.select("source_file").distinct(), "source_file", "left_anti")
        all_rows = in_folder.unionByName(gone)
    complete = merge_rows(with_load_order(all_rows, known)).select(*MERGED_COLUMNS)
    complete = materialize(spark, complete.withColumn("session_date", F.to_date(to_local(F.col("timestamp")))), "merged")
    merged = complete
    if some_erased:
        erased = materialize(spark, people.with_events(erased, complete), "erased")
        write_table(erased, os.path.join(store, "erased"))
        merged = people.without_their_exports(complete, erased).select(*complete.columns)
    before = _fingerprints(_stored(spark, store, "merged", merged.schema), "session_date").alias("before")
    now = _fingerprints(merged, "session_date").alias("now")
    same = F.struct("before.n", "before.h").eqNullSafe(F.struct("now.n", "now.h"))
    days = now.join(before, F.col("now.day").eqNullSafe(F.col("before.day")), "full").where(~same).select(
        F.coalesce("now.day", "before.day").alias("session_date"))
    days = materialize(spark, days, "changed-days")

    has_stories = _exists(spark, os.path.join(root, "story_list.parquet"))
    catalog = cat_ops.reconcile_deletions(
        cat_ops.refresh_catalog(_input(spark, root, "story_list", STORY_LIST_SCHEMA),
                                _input(spark, root, "story_titles", "ID string, Title string"), org),
        delete_clicks(complete))
    known_org = org
    if some_erased:
        catalog, known_org = people.without_author_details(catalog, erased), people.without_members(org, erased).select(*org.columns)
    catalog = materialize(spark, catalog, "catalog")
    everything = (full or _differ(catalog, _stored(spark, store, "catalog", catalog.schema))
                  or _differ(known_org, _stored(spark, store, "organisation", org.schema)))

    def in_scope(rows: DataFrame) -> DataFrame:
        return rows if everything else _on_days(rows, days)

    identified = in_scope(complete).drop("session_date").withColumn("email_hash", people.email_hash(F.col("CP_Email")))
    enriched = ops.tag_exclusions(ops.attach_stories(enrich_base(identified, org), catalog))
    if some_erased:
        enriched = people.without_their_events(enriched, erased).select(*enriched.columns)
    if not has_stories:
        enriched = enriched.withColumn("exclusion_reason", F.lit(None).cast("string"))
    columns = [*ENRICHED_COLUMNS, "email_hash"]
    if everything:
        # Nothing here reads the stored events, so they are written in place, once.
        write_table(enriched.hint("rebalance", "session_date"), os.path.join(store, "enriched"), "session_date")
        published = _stored(spark, store, "enriched", enriched.schema).where("exclusion_reason is null").select(*columns)
        write_table(published, os.path.join(store, "published"), "session_date")
        write_table(merged.hint("rebalance", "session_date"), os.path.join(store, "merged"), "session_date")
    else:
        enriched = materialize(spark, enriched, "enriched-part", partition_by="session_date")
        scope = in_scope(merged)
        changed = scope.select("session_date").distinct().unionByName(days)
        published = enriched.where("exclusion_reason is null").select(*columns)
        for name, part in (("enriched", enriched), ("published", published), ("merged", scope)):
            replace_partitions(part, os.path.join(store, name), "session_date", changed)
    write_table(quality.exclusion_summary(_stored(spark, store, "enriched", enriched.schema)), os.path.join(store, "exclusions"))
    write_table(catalog, os.path.join(store, "catalog"))
    write_table(known_org, os.path.join(store, "organisation"))

    when = F.current_timestamp() if processed_at is None else F.lit(processed_at)
    new_manifest = materialize(spark, mf.update_manifest(old_manifest, listing, exported, when), "manifest")
    write_table(new_manifest, os.path.join(store, "manifest"))
    return new_manifest


def erase_people(spark: SparkSession, root: str, store: str, requests: DataFrame) -> None:
    """Remove the people in ``requests`` (``gpn``) from every table of ``store``, for good.

    An event is theirs if it has their personnel number or an address that stands beside it
    in the folder ``root`` or the store. Other events keep every value. Only files and days
    with events of these people are written again. The list of hashes is written first, so
    an erasure that fails half-way is simply run again.
    """
    prepare_session(spark)

    def table(name: str) -> DataFrame:
        return spark.read.parquet(os.path.join(store, name))

    rows, merged, org = table("rows"), table("merged"), table("organisation")
    exported = canonical_export_rows(read_input(spark, root, "export_rows"))
    seen = exported.select("CP_GPN", "CP_Email").unionByName(rows.select("CP_GPN", "CP_Email"))
    members = org.unionByName(_input(spark, root, "org_snapshots", ORG_SCHEMA), allowMissingColumns=True)
    listed = requests.select(sha256_hex(normalize_gpn(F.col("gpn"))).alias("hash")).where("hash is not null")
    listed = listed.unionByName(_stored(spark, store, "erased", ERASED_SCHEMA))
    listed = materialize(spark, people.with_addresses(listed, seen, members), "erased")
    erased = materialize(spark, people.with_events(listed, merged), "erased")
    write_table(erased, os.path.join(store, "erased"))

    for name, part, hashes in (
        ("rows", "source_file", people.export_hashes()), ("merged", "session_date", people.export_hashes()),
        ("enriched", "session_date", people.event_hashes()), ("published", "session_date", people.event_hashes()),
    ):
        held = table(name)
        theirs = materialize(spark, people.erased_keys(held, erased, hashes, part), f"erased-{name}")
        touched = materialize(spark, theirs.select(part).distinct(), f"touched-{name}")
        affected = held.join(
            F.broadcast(touched.select(F.col(part).alias("_part"))), F.col(part).eqNullSafe(F.col("_part")), "left_semi")
        keyed = affected.withColumn("_who", people.identity_key(hashes))
        remaining = keyed.join(theirs.select("_who").distinct(), "_who", "left_anti").select(*held.columns)
        remaining = materialize(spark, remaining, f"remaining-{name}")
        replace_partitions(remaining, os.path.join(store, name), part, touched)
    for name, remaining in (
        ("catalog", people.without_author_details(table("catalog"), erased)),
        ("organisation", people.without_members(org, erased).select(*org.columns)),
        ("exclusions", quality.exclusion_summary(table("enriched"))),
    ):
        write_table(materialize(spark, remaining, f"remaining-{name}"), os.path.join(store, name))


def refresh_engagement_store(spark: SparkSession, root: str) -> DataFrame:
    """Published events of a store that held the files of the earlier manifest and was then refreshed."""
    prepare_session(spark)
    store = scratch_path(spark, "engagement-store")
    processed = read_input(spark, root, "processed_files").select(F.col("filename").alias("file_name"), "file_hash")
    held = read_input(spark, root, "export_files").join(processed, ["file_name", "file_hash"], "left_semi").select("file_name")
    refresh_store(spark, root, store, files=materialize(spark, held, "held-files"))
    refresh_store(spark, root, store)
    published = spark.read.parquet(os.path.join(store, "published"))
    return published.select(*STORED_COLUMNS)

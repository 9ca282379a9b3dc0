"""Ingest jobs: export files, merging, enrichment steps and the published event table.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the input
tables, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens import settings
from storylens.functions.identity import normalize_gpn, sha256_hex
from storylens.functions.labels import action_type_of, story_id_of
from storylens.functions.timestamps import has_fraction, parse_export_timestamp
from storylens.operators import enrich as ops
from storylens.operators import merge as merge_ops
from storylens.operators import quality
from storylens.plans.reference import over_enriched
from storylens.plans.warehouse import ENRICHED_COLUMNS, Warehouse, materialize
from storylens.session import scratch_path
from storylens.sources import manifest
from storylens.sources.sinks import write_extract

PUBLISHED_COLUMNS = (
    "timestamp", "user_id", "session_id", "label", "person_hash", "story_id", "action_type",
    "session_date", "session_key", "event_hour", "event_weekday_num", "visitor_division",
    "visitor_region", "read_duration_sec", "read_next_action", "story_title",
)


def order_input_files(spark: SparkSession, root: str) -> DataFrame:
    """Load order of the export files: dated oldest first, then undated by modification time."""
    wh = Warehouse.of(spark, root)
    return manifest.order_input_files(wh.table("export_files"))


def detect_changed_files(spark: SparkSession, root: str) -> DataFrame:
    """Whether each listed export file is new, changed since its last load, or skipped."""
    wh = Warehouse.of(spark, root)
    return manifest.detect_changed_files(wh.table("export_files"), wh.table("processed_files"))


def update_manifest(spark: SparkSession, root: str,
                    processed_at: _dt.datetime | None = None) -> DataFrame:
    """The load manifest after recording the new and changed files."""
    wh = Warehouse.of(spark, root)
    when = F.current_timestamp() if processed_at is None else F.lit(processed_at)
    return manifest.update_manifest(wh.table("processed_files"), wh.table("export_files"),
                                    wh.table("export_rows"), when)


def upsert_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows replaced and added by each export file when merged in load order."""
    wh = Warehouse.of(spark, root)
    return merge_ops.upsert_stats(wh.table("export_rows"), wh.table("export_files")).orderBy("load_order")


def merge_export_files(spark: SparkSession, root: str) -> DataFrame:
    """The merged raw event table: a later file replaces earlier copies of an event."""
    return Warehouse.of(spark, root).merged()


def parse_export_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every export row's time text parsed to a UTC timestamp, with a sub-second flag."""
    rows = Warehouse.of(spark, root).table("export_rows")
    ts = parse_export_timestamp(F.col("timestamp_utc"))
    return rows.select("source_file", F.col("timestamp_utc").alias("raw"), ts.alias("timestamp")) \
        .withColumn("has_fraction", has_fraction(F.col("timestamp")))


def normalize_identity(spark: SparkSession, root: str) -> DataFrame:
    """Each export row's normalised personnel number, email and person hash."""
    rows = Warehouse.of(spark, root).table("export_rows")
    gpn = normalize_gpn(F.col("CP_GPN"))
    return rows.select(
        F.col("user_Id").alias("user_id"), F.col("session_Id").alias("session_id"),
        F.col("CP_GPN").alias("cp_gpn"), gpn.alias("gpn"), F.col("CP_Email").alias("email"),
        sha256_hex(gpn).alias("person_hash"),
    )


def classify_click_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct click label with its events, story id and action type."""
    rows = Warehouse.of(spark, root).table("export_rows")
    labels = rows.groupBy(F.col("CP_Link_label").alias("label")).agg(F.count(F.lit(1)).alias("events"))
    return labels.select("label", "events", story_id_of(F.col("label")).alias("story_id"),
                         action_type_of(F.col("label")).alias("action_type"))


def local_time_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Berlin local time, reporting date, hour, weekday and session key of merged events."""
    return Warehouse.of(spark, root).base().select(
        "timestamp", "user_id", "session_id", "timestamp_cet", "session_date", "event_hour",
        "event_weekday", "event_weekday_num", "session_key")


def org_asof_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Organisation attributes of each merged event's visitor as of the event month."""
    wh = Warehouse.of(spark, root)
    ev = ops.add_identity(wh.merged())
    ev = ops.enrich_org_asof(ev, wh.table("org_snapshots"))
    return ev.select("timestamp", "user_id", "gpn", *settings.VISITOR_COLUMNS)


def sequence_session_events(spark: SparkSession, root: str) -> DataFrame:
    """Session order, gaps, gap buckets and read dwell of merged events."""
    return Warehouse.of(spark, root).base().select(
        "session_key", "timestamp", "label", "event_order", "prev_event", "ms_since_prev_event",
        "time_since_prev_bucket", "read_duration_sec", "read_next_action", "read_next_story_id")


def pseudonymize_events(spark: SparkSession, root: str) -> DataFrame:
    """Merged events with hashed personnel numbers and no direct identifiers."""
    return Warehouse.of(spark, root).base().select(
        "timestamp", "user_id", "session_id", "name", "CP_Link_label", "person_hash", "CP_Person_Hash")


def tag_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Each enriched event with the first reason it is not reportable, or NULL."""
    return Warehouse.of(spark, root).enriched().select(
        "timestamp", "user_id", "session_key", "label", "story_id", "action_type", "exclusion_reason")


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """The enriched event fact."""
    return Warehouse.of(spark, root).enriched().select(*ENRICHED_COLUMNS)


def publish_events(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the published (reportable) events and the audit of the excluded ones.

    ``published`` (partitioned by ``session_date``), ``exclusion_summary``,
    ``exclusion_detail`` and ``unclassified_labels`` become tables under
    ``out_root``; the published one is returned.
    """
    wh = Warehouse.of(spark, root)
    out_root = out_root or scratch_path(spark, "publication")
    audits = {
        "exclusion_summary": quality.exclusion_summary(wh.enriched()),
        "exclusion_detail": quality.exclusion_detail(wh.enriched(), wh.catalog()),
        "unclassified_labels": quality.unclassified_labels(wh.enriched()),
    }
    for name, audit in audits.items():
        materialize(spark, audit, name, out_root=out_root)
    published = materialize(spark, wh.published(), "published", "session_date", out_root)
    return published.select(*PUBLISHED_COLUMNS)


EXTRACT_COLUMNS = ("session_date", "timestamp_cet", "session_key", "event_order", "story_id",
                   "action_type", "person_hash", "visitor_division")


def slice_events(ev: DataFrame, date_from: _dt.date | None = None, date_to: _dt.date | None = None,
                 actions: tuple[str, ...] | None = None, story_id: str | None = None) -> DataFrame:
    """Optional filters applied together; date bounds are inclusive on ``session_date``."""
    if date_from is not None:
        ev = ev.filter(F.col("session_date") >= F.lit(date_from))
    if date_to is not None:
        ev = ev.filter(F.col("session_date") <= F.lit(date_to))
    if actions:
        ev = ev.filter(F.col("action_type").isin(*actions))
    if story_id is not None:
        ev = ev.filter(F.col("story_id") == story_id)
    return ev


def page_events(ev: DataFrame, limit: int, offset: int = 0) -> DataFrame:
    """One page of events, newest local date and time first, with a total order."""
    ordered = ev.orderBy(F.col("session_date").desc(), F.col("timestamp_cet").desc(),
                         F.col("session_key").asc(), F.col("event_order").asc())
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def validate_page(limit: int, offset: int, fmt: str) -> None:
    """Reject page sizes above the format's maximum and negative offsets."""
    cap = settings.EXTRACT_MAX_CSV if fmt == "csv" else settings.EXTRACT_MAX_JSON
    if not 1 <= limit <= cap:
        raise ValueError(f"limit must be between 1 and {cap} for {fmt}")
    if offset < 0:
        raise ValueError("offset must not be negative")


def export_events_extract(spark: SparkSession, root: str,
                          date_from: _dt.date | None = _dt.date(2026, 2, 1),
                          date_to: _dt.date | None = _dt.date(2026, 3, 31),
                          actions: tuple[str, ...] | None = ("Read", "Like"),
                          story_id: str | None = None, limit: int = 10_000, offset: int = 0,
                          fmt: str = "json", out_path: str | None = None) -> DataFrame:
    """A filtered page of published events, newest first, as served to extract consumers.

    With ``out_path`` the page is also written as headered CSV or JSON records.
    """
    validate_page(limit, offset, fmt)
    pub = Warehouse.of(spark, root).published()
    page = page_events(slice_events(pub, date_from, date_to, actions, story_id), limit, offset)
    page = page.select(*EXTRACT_COLUMNS)
    if out_path is not None:
        write_extract(page, out_path, fmt)
    return page


def id_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Raw personnel-number formats by length, before pseudonymisation."""
    return quality.id_format_profile(Warehouse.of(spark, root).merged())


def timestamp_precision(spark: SparkSession, root: str) -> DataFrame:
    """Export files whose timestamps have no sub-second part."""
    return quality.timestamp_precision(Warehouse.of(spark, root).table("export_rows"))


# Reference SQL (DuckDB dialect, over the input tables as views) for jobs whose
# result a single statement states; tests compare the jobs with it.
CLASSIFY_CLICK_LABELS_SQL = """
select CP_Link_label as label,
       count(*) as events,
       nullif(regexp_extract(CP_Link_label, '^([0-9]+)', 1), '') as story_id,
       case
         when contains(lower(CP_Link_label), 'share your story') then 'Open Form'
         when contains(lower(CP_Link_label), 'submit') then 'Submit'
         when contains(lower(CP_Link_label), 'send invite') then 'Send Invite'
         when contains(lower(CP_Link_label), 'invite your colleagues') then 'Open Invite'
         when contains(lower(CP_Link_label), 'cancel') then 'Cancel'
         when regexp_full_match(CP_Link_label, '[0-9]+Yes') then 'Delete'
         when contains(lower(CP_Link_label), 'read') then 'Read'
         when contains(lower(CP_Link_label), 'like') then 'Like'
         else 'Other'
       end as action_type
from export_rows
group by CP_Link_label
"""

DETECT_CHANGED_FILES_SQL = """
select f.file_name, f.file_hash,
       case when p.filename is null then 'new'
            when p.file_hash <> f.file_hash then 'changed'
            else 'skipped' end as state,
       (p.filename is null or p.file_hash <> f.file_hash) as to_load
from export_files f
left join processed_files p on p.filename = f.file_name
"""

NORMALIZE_IDENTITY_SQL = """
with g as (
  select user_Id as user_id, session_Id as session_id, CP_GPN as cp_gpn, CP_Email as email,
         nullif(regexp_replace(trim(CP_GPN), '\\.0$', ''), '') as t
  from export_rows
)
select user_id, session_id, cp_gpn,
       case when length(t) < 8 then lpad(t, 8, '0') else t end as gpn,
       email,
       sha256(case when length(t) < 8 then lpad(t, 8, '0') else t end) as person_hash
from g
"""

# Reference SQL of the enrichment jobs, read over the enriched fact's
# table expressions (see ``storylens.plans.reference``).
ENRICH_EVENTS_SQL = over_enriched(
    "select * exclude (exclusion_reason) from enriched_events"
)

TAG_EXCLUSIONS_SQL = over_enriched("""
select "timestamp", user_id, session_key, label, story_id, action_type, exclusion_reason
from enriched_events
""")

PUBLISH_EVENTS_SQL = over_enriched("""
select "timestamp", user_id, session_id, label, person_hash, story_id, action_type,
       session_date, session_key, event_hour, event_weekday_num, visitor_division,
       visitor_region, read_duration_sec, read_next_action, story_title
from published
""")

LOCAL_TIME_SESSIONS_SQL = over_enriched("""
select "timestamp", user_id, session_id, timestamp_cet, session_date, event_hour,
       event_weekday, event_weekday_num, session_key
from enriched_events
""")

SEQUENCE_SESSION_EVENTS_SQL = over_enriched("""
select session_key, "timestamp", label, event_order, prev_event, ms_since_prev_event,
       time_since_prev_bucket, read_duration_sec, read_next_action, read_next_story_id
from enriched_events
""")

PSEUDONYMIZE_EVENTS_SQL = over_enriched("""
select "timestamp", user_id, session_id, name, CP_Link_label, sha256(
         case when length(nullif(regexp_replace(trim(CP_GPN), '\\.0$', ''), '')) < 8
              then lpad(nullif(regexp_replace(trim(CP_GPN), '\\.0$', ''), ''), 8, '0')
              else nullif(regexp_replace(trim(CP_GPN), '\\.0$', ''), '') end) as person_hash,
       sha256(CP_GPN) as CP_Person_Hash
from merged
""")

MERGE_EXPORT_FILES_SQL = over_enriched("""
select source_file, "timestamp", name, client_CountryOrRegion, user_id, session_id, CP_GPN,
       CP_Email, CP_Link_label, CP_Link_Type, CP_PageURL, CP_ContentType
from merged
""")

PARSE_EXPORT_TIMESTAMPS_SQL = over_enriched("""
select source_file, timestamp_utc as raw, ts as "timestamp",
       case when ts is not null then epoch_us(ts) % 1000000 <> 0 end as has_fraction
from parsed
""")

TIMESTAMP_PRECISION_SQL = over_enriched("""
select source_file, count(*) as "rows", count(ts) as parsed,
       count(*) filter (where epoch_us(ts) % 1000000 <> 0) as with_fraction,
       count(ts) > 0 and count(*) filter (where epoch_us(ts) % 1000000 <> 0) = 0 as whole_seconds_only
from parsed group by source_file
""")

ID_FORMAT_PROFILE_SQL = over_enriched("""
select cast(length(CP_GPN) as integer) as id_length, cast(sum(events) as bigint) as events,
       count(*) as distinct_ids, list_slice(list_sort(list(CP_GPN)), 1, 5) as samples
from (select CP_GPN, count(*) as events from merged where CP_GPN is not null group by CP_GPN)
group by length(CP_GPN)
""")

ORDER_INPUT_FILES_SQL = over_enriched("""
select f.file_name, f.date_suffix, cast(o.load_order as integer) as load_order,
       o.load_order = max(o.load_order) over () as is_latest
from files f join ordered_files o on o.file_name = f.file_name
""")

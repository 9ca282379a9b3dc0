"""Audit and exploration jobs over enriched events and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storylens.operators import audience, explore, quality
from storylens import settings
from storylens.plans.reference import over_enriched
from storylens.plans.warehouse import Warehouse


def _all(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).enriched()


def exclusion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events, share, stories and people per exclusion reason."""
    return quality.exclusion_summary(_all(spark, root))


def exclusion_detail(spark: SparkSession, root: str) -> DataFrame:
    """Excluded events by reason, story and action with catalog context."""
    wh = Warehouse.of(spark, root)
    return quality.exclusion_detail(wh.enriched(), wh.catalog())


def unclassified_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels classed as Other."""
    return quality.unclassified_labels(_all(spark, root))


def org_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Events with organisation data, a person only, or no person."""
    return quality.org_coverage(_all(spark, root))


def unmatched_people(spark: SparkSession, root: str) -> DataFrame:
    """People without organisation division."""
    return quality.unmatched_people(_all(spark, root))


def field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Fill rates of organisation and story fields."""
    return quality.field_coverage(_all(spark, root))


def lookup_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Catalog and title matches of story ids seen in events."""
    wh = Warehouse.of(spark, root)
    return quality.lookup_match_audit(wh.enriched(), wh.catalog())


def snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size of the organisation history."""
    return quality.snapshot_profile(Warehouse.of(spark, root).table("org_snapshots"))


def audit_export_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an export lacks events that other exports hold."""
    wh = Warehouse.of(spark, root)
    return quality.export_gaps(wh.table("export_rows"), wh.table("export_files"))


def latest_unmatched_events(spark: SparkSession, root: str) -> DataFrame:
    """The three latest events of each person without organisation data."""
    return quality.latest_unmatched_events(_all(spark, root))


def story_display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display labels of stories, actions, divisions and regions seen in events."""
    wh = Warehouse.of(spark, root)
    return quality.story_display_labels(wh.enriched(), wh.catalog())


def segment_depth(spark: SparkSession, root: str) -> DataFrame:
    """Engagement depth per visitor division."""
    return explore.segment_depth(_all(spark, root))


def hierarchy_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and visitors down the organisation and location hierarchies."""
    return explore.hierarchy_rollup(_all(spark, root))


def story_action_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Action counts of the ten most-read stories."""
    return explore.story_action_matrix(Warehouse.of(spark, root).published())


def top_stories_by_reads(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most-read stories."""
    return explore.top_stories_by_reads(Warehouse.of(spark, root).published())


def top_divisions_by_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Divisions, regions and countries ranked by clicks."""
    return explore.top_divisions_by_clicks(_all(spark, root))


def top_story_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Reads of top stories across top divisions."""
    return explore.top_story_crosstab(_all(spark, root))


def top_n_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily series of top divisions and stories."""
    return explore.top_n_daily_series(_all(spark, root))


def top_story_per_division(spark: SparkSession, root: str) -> DataFrame:
    """The most-read story of each division."""
    return explore.top_story_per_division(_all(spark, root))


# Reference SQL of the audit jobs over the enriched fact's table expressions
# (see ``storylens.plans.reference``); tests compare the jobs with it.

def reidentification_audit(spark: SparkSession, root: str) -> DataFrame:
    """People whom the published attributes would single out, as columns are added."""
    return audience.reidentification_audit(Warehouse.of(spark, root).published())


EXCLUSION_SUMMARY_SQL = over_enriched("""
select coalesce(exclusion_reason, 'Reported') as reason, count(*) as events,
       coalesce(count(*) * 100.0 / nullif((select count(*) from enriched_events), 0), 0) as pct,
       count(distinct story_id) as stories, count(distinct person_hash) as people
from enriched_events group by exclusion_reason
union all
select 'Total', count(*), case when count(*) > 0 then 100.0 else 0.0 end,
       count(distinct story_id), count(distinct person_hash)
from enriched_events
""")

EXCLUSION_DETAIL_SQL = over_enriched("""
select e.exclusion_reason as reason, coalesce(e.story_id, '(none)') as story_id, e.action_type,
       count(*) as events, count(distinct e.person_hash) as people,
       min(e."timestamp") as first_seen, max(e."timestamp") as last_seen,
       any_value(c.story_title) as story_title, any_value(c.status) as status,
       any_value(c.created) as created, any_value(c.deleted_date) as deleted_date,
       any_value(c.approved) as approved
from enriched_events e left join catalog c on c.story_id = e.story_id
where e.exclusion_reason is not null
group by e.exclusion_reason, coalesce(e.story_id, '(none)'), e.action_type
""")

ORG_COVERAGE_SQL = over_enriched("""
select k.category, coalesce(n.events, 0) as events,
       coalesce(coalesce(n.events, 0) * 100.0 / nullif((select count(*) from enriched_events), 0), 0) as pct
from (values ('person and division'), ('person only'), ('no person')) k(category)
left join (
  select case when person_hash is not null and visitor_division is not null then 'person and division'
              when person_hash is not null then 'person only' else 'no person' end as category,
         count(*) as events
  from enriched_events group by 1
) n on n.category = k.category
""")

UNMATCHED_PEOPLE_SQL = over_enriched("""
select person_hash, count(*) as clicks, count(distinct session_key) as sessions,
       min(session_date) as first_date, max(session_date) as last_date
from enriched_events
where person_hash is not null and visitor_division is null
group by person_hash
""")

FIELD_COVERAGE_SQL = over_enriched("\nunion all\n".join(
    f"select '{field}' as field, count({field}) as filled, count(*) - count({field}) as missing, "
    f"coalesce(count({field}) * 100.0 / nullif(count(*), 0), 0) as fill_pct from enriched_events"
    for field in ("person_hash", "story_id", "story_title", *settings.VISITOR_COLUMNS)
))

TOP_STORIES_BY_READS_SQL = over_enriched("""
select cast(rank as integer) as rank, story_id, story_title, reads, readers
from (
  select row_number() over (order by count(*) desc, story_id) as rank, story_id,
         max(story_title) as story_title, count(*) as reads,
         count(distinct person_hash) as readers
  from published where action_type = 'Read' and story_id is not null
  group by story_id
)
where rank <= 20
""")

TOP_STORY_PER_DIVISION_SQL = over_enriched("""
with per as (
  select visitor_division, story_id, count(*) as reads
  from enriched_events
  where action_type = 'Read' and story_id is not null and visitor_division is not null
  group by visitor_division, story_id
  qualify row_number() over (partition by visitor_division order by count(*) desc, story_id) = 1
)
select d.visitor_division, per.story_id, per.reads
from (select distinct visitor_division from enriched_events) d
left join per on per.visitor_division = d.visitor_division
""")

UNCLASSIFIED_LABELS_SQL = over_enriched("""
select coalesce(label, '(NULL)') as label, count(*) as events, count(distinct person_hash) as people
from enriched_events where action_type = 'Other'
group by label
""")

LATEST_UNMATCHED_EVENTS_SQL = over_enriched("""
select person_hash, cast(rn as integer) as rn, "timestamp", label, action_type, session_key
from (
  select *, row_number() over (partition by person_hash
                               order by "timestamp" desc, label asc nulls first, session_key) as rn
  from enriched_events
  where person_hash is not null and "timestamp" is not null and visitor_division is null
)
where rn <= 3
""")

LOOKUP_MATCH_AUDIT_SQL = over_enriched("""
select e.story_id, count(*) as events, bool_or(c.story_id is not null) as in_catalog,
       bool_or(c.story_title is not null) as has_title,
       case when bool_or(c.story_title is not null) then 'OK' else 'MISS' end as status
from enriched_events e left join catalog c on c.story_id = e.story_id
where e.story_id is not null
group by e.story_id
""")

SNAPSHOT_PROFILE_SQL = over_enriched("""
select count(*) as "rows", count(distinct person) as people,
       count(distinct snapshot_year * 100 + snapshot_month) as snapshots,
       min(printf('%04d-%02d', snapshot_year, snapshot_month)) as first_month,
       max(printf('%04d-%02d', snapshot_year, snapshot_month)) as last_month
from snap_rows
""")

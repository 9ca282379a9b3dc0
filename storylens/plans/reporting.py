"""Report jobs over the published and enriched event tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from storylens import settings
from storylens.operators import catalog as cat_ops
from storylens.operators import audience, journeys, reports
from storylens.plans.reference import over_enriched
from storylens.plans.warehouse import Warehouse


def _pub(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).published()


def _all(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).enriched()


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per local date: events, visitors, sessions, views, likes and submits."""
    return reports.daily_stats(_pub(spark, root))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row engagement summary with headline ratios."""
    wh = Warehouse.of(spark, root)
    return reports.executive_summary(wh.published(), wh.catalog())


def weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly clicks, visitors, new and returning visitors and actions."""
    return reports.weekly_trend(_pub(spark, root))


def story_performance(spark: SparkSession, root: str,
                      as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per-story reads, readers, likes, lifespan and dwell."""
    wh = Warehouse.of(spark, root)
    return reports.story_performance(wh.published(), wh.catalog(), as_of)


def key_performance(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per story topic key."""
    wh = Warehouse.of(spark, root)
    return reports.key_performance(wh.published(), cat_ops.story_keys(wh.refreshed_catalog()))


def segment_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interactions by visitor division and region with a total row."""
    return reports.segment_interactions(_pub(spark, root))


def weekday_summary(spark: SparkSession, root: str) -> DataFrame:
    """Interactions per local weekday."""
    return reports.weekday_summary(_pub(spark, root))


def hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Interactions and visitors per local hour."""
    return reports.hourly_summary(_pub(spark, root))


def activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Weekday by hour interaction counts, zero-filled."""
    return reports.activity_heatmap(_pub(spark, root))


def conversion_funnels(spark: SparkSession, root: str) -> DataFrame:
    """Reading, submitting and inviting funnels of people."""
    return reports.conversion_funnels(_pub(spark, root))


def read_overview(spark: SparkSession, root: str) -> DataFrame:
    """Reads with and without dwell, median and mean dwell."""
    return reports.read_overview(_pub(spark, root))


def read_by_followup(spark: SparkSession, root: str) -> DataFrame:
    """Reads by the reader's next action."""
    return reports.read_by_followup(_pub(spark, root))


def read_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Reads per dwell bucket."""
    return reports.read_duration_histogram(_pub(spark, root))


def read_followup_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Next-action shares within each dwell bucket."""
    return reports.read_followup_crosstab(_pub(spark, root))


def story_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-story counts with a total row."""
    return reports.story_stats(_pub(spark, root))


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over all enriched events."""
    return reports.overview_kpis(_all(spark, root))


def session_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per click count up to the 95th percentile or 50."""
    return reports.session_length_histogram(_all(spark, root))


def session_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of clicks per session."""
    return reports.session_length_stats(_all(spark, root))


def gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Events per gap bucket."""
    return reports.gap_distribution(_all(spark, root))


def event_name_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares of events by name, action, link type and hour."""
    return reports.event_name_shares(_all(spark, root))


def calendar_activity(spark: SparkSession, root: str) -> DataFrame:
    """Dense date by hour activity with calendar attributes."""
    return reports.calendar_activity(_pub(spark, root))


# Reference SQL of the report jobs over the enriched fact's table expressions
# (see ``storylens.plans.reference``); tests compare the jobs with it.

def read_session_paths(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of actions per session, with counts."""
    return journeys.session_paths(_pub(spark, root))


def story_reach_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Share of each division's active visitors who read each story."""
    return journeys.reach_by_division(_pub(spark, root))


def monthly_division_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per month and visitor division over all enriched events."""
    return reports.monthly_division_kpis(_all(spark, root))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of first-time visitors and who of them comes back."""
    return audience.visitor_retention(_pub(spark, root))


def active_visitor_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active visitors for every date, overall and per division."""
    return audience.active_visitor_trend(_pub(spark, root))


def recommend_stories(spark: SparkSession, root: str) -> DataFrame:
    """Active stories each reader has not read, from what people with shared reads have read."""
    return audience.recommend_stories(_pub(spark, root))


DAILY_STATS_SQL = over_enriched(reports.DAILY_STATS_SQL)
HOURLY_SUMMARY_SQL = over_enriched(reports.HOURLY_SUMMARY_SQL)
STORY_STATS_SQL = over_enriched(reports.STORY_STATS_SQL)
READ_OVERVIEW_SQL = over_enriched(reports.READ_OVERVIEW_SQL)

SEGMENT_INTERACTIONS_SQL = over_enriched("""
with ev as (select * from published where action_type in ('Read', 'Like')),
per as (
  select 'division' as dimension, coalesce(visitor_division, '(Unknown)') as value,
         count(distinct person_hash) as active_visitors,
         count(*) filter (where action_type = 'Read') as reads,
         count(*) filter (where action_type = 'Like') as likes
  from ev group by 2
  union all
  select 'region', coalesce(visitor_region, '(Unknown)'), count(distinct person_hash),
         count(*) filter (where action_type = 'Read'), count(*) filter (where action_type = 'Like')
  from ev group by 2
),
rows_and_totals as (
  select * from per
  union all
  select d.dimension, 'Total', coalesce(sum(p.active_visitors), 0), coalesce(sum(p.reads), 0),
         coalesce(sum(p.likes), 0)
  from (values ('division'), ('region')) d(dimension) left join per p on p.dimension = d.dimension
  group by d.dimension
),
everyone as (select count(distinct person_hash) as n from ev)
select dimension, value, cast(active_visitors as bigint) as active_visitors,
       cast(reads as bigint) as reads, cast(likes as bigint) as likes,
       coalesce(cast(reads + likes as double) / nullif(active_visitors, 0), 0) as interactions_per_visitor,
       coalesce(cast(likes as double) / nullif(reads, 0), 0) as like_rate,
       coalesce(100.0 * active_visitors / nullif(n, 0), 0) as visitor_share_pct
from rows_and_totals, everyone
""")

WEEKDAY_SUMMARY_SQL = over_enriched("""
select event_weekday_num, any_value(event_weekday) as event_weekday, count(*) as interactions,
       count(distinct person_hash) as uv,
       count(*) filter (where action_type = 'Read') as reads,
       count(*) filter (where action_type = 'Like') as likes,
       count(distinct session_date) as active_dates,
       count(*) / count(distinct session_date) as per_active_date
from published
where action_type in ('Read', 'Like') and event_weekday_num is not null
group by event_weekday_num
""")

ACTIVITY_HEATMAP_SQL = over_enriched("""
select cast(d.n as integer) as event_weekday_num, cast(h.n as integer) as event_hour,
       coalesce(c.interactions, 0) as interactions
from range(1, 8) d(n) cross join range(0, 24) h(n)
left join (
  select event_weekday_num, event_hour, count(*) as interactions
  from published where action_type in ('Read', 'Like') group by all
) c on c.event_weekday_num = d.n and c.event_hour = h.n
""")

OVERVIEW_KPIS_SQL = over_enriched("""
with k as (
  select min(session_date) as first_date, max(session_date) as last_date,
         count(distinct session_date) as active_days, count(*) as events,
         count(distinct user_id) as users, count(distinct session_key) as sessions,
         count(distinct person_hash) as people, count(distinct story_id) as stories,
         count(*) filter (where action_type = 'Read') as reads,
         count(*) filter (where action_type = 'Like') as likes,
         count(*) filter (where action_type = 'Open Form') as open_forms,
         count(*) filter (where action_type = 'Submit') as submits,
         count(*) filter (where action_type = 'Send Invite') as send_invites,
         count(*) filter (where action_type = 'Open Invite') as open_invites,
         count(visitor_division) as with_org
  from enriched_events
)
select first_date, last_date, active_days, events, users, sessions, people, stories, reads,
       likes, open_forms, submits, send_invites, open_invites,
       coalesce(events / nullif(people, 0), 0) as clicks_per_person,
       coalesce(reads / nullif(people, 0), 0) as views_per_person,
       coalesce(with_org * 100.0 / nullif(events, 0), 0) as org_coverage_pct,
       coalesce(send_invites * 100.0 / nullif(open_invites, 0), 0) as invite_conversion_pct
from k
""")

EXECUTIVE_SUMMARY_SQL = over_enriched("""
with t as (
  select min(session_date) as first_date, max(session_date) as last_date, count(*) as clicks,
         count(distinct person_hash) as uv, count(distinct session_key) as sessions,
         count(*) filter (where action_type = 'Read') as reads,
         count(*) filter (where action_type = 'Like') as likes,
         count(*) filter (where action_type = 'Open Form') as open_forms,
         count(*) filter (where action_type = 'Submit') as submits,
         count(*) filter (where action_type = 'Send Invite') as send_invites,
         count(*) filter (where action_type = 'Open Invite') as open_invites,
         count(*) filter (where action_type = 'Delete') as deletes
  from published
),
b as (
  select count(*) filter (where isodow(g.d) <= 5) as business_days
  from t, generate_series(t.first_date, t.last_date, interval 1 day) g(d)
),
a as (select count(*) filter (where status = 'active') as active_stories from catalog)
select first_date, last_date, cast(business_days as integer) as business_days, clicks, uv,
       sessions, reads, likes, open_forms, submits, send_invites, open_invites, deletes,
       coalesce((reads + likes) / nullif(clicks, 0), 0) as engagement_share,
       coalesce((open_invites + send_invites) / nullif(clicks, 0), 0) as invite_share,
       coalesce((open_forms + submits + deletes) / nullif(clicks, 0), 0) as submission_share,
       coalesce(clicks / nullif(uv, 0), 0) as clicks_per_uv,
       coalesce(uv / nullif(business_days, 0), 0) as uv_per_business_day,
       coalesce(likes / nullif(reads, 0), 0) as likes_per_read,
       active_stories,
       coalesce(reads / nullif(active_stories, 0), 0) as reads_per_active_story,
       coalesce(likes / nullif(active_stories, 0), 0) as likes_per_active_story,
       coalesce(submits / nullif(open_forms, 0), 0) as submits_per_form
from t, b, a
""")

GAP_DISTRIBUTION_SQL = over_enriched("""
select cast(case time_since_prev_bucket
         when 'First Event' then 1 when '< 0.5s' then 2 when '0.5-1s' then 3
         when '1-2s' then 4 when '2-5s' then 5 when '5-10s' then 6 when '10-30s' then 7
         when '30-60s' then 8 when '> 60s' then 9 end as integer) as bucket_no,
       time_since_prev_bucket, count(*) as events
from enriched_events
group by time_since_prev_bucket
""")

READ_DURATION_HISTOGRAM_SQL = over_enriched("""
with r as (select read_duration_sec as d from published where action_type = 'Read'),
c as (
  select case when d is null then 7 when d < 5 then 1 when d < 15 then 2 when d < 30 then 3
              when d < 60 then 4 when d < 300 then 5 else 6 end as bucket_no,
         count(*) as reads
  from r group by 1
)
select b.bucket_no, b.bucket, coalesce(c.reads, 0) as reads,
       coalesce(round(coalesce(c.reads, 0) * 100.0 / nullif((select count(*) from r), 0), 1), 0) as pct
from (values (1, '< 5s'), (2, '5 - 15s'), (3, '15 - 30s'), (4, '30 - 60s'), (5, '1 - 5 min'),
             (6, '>= 5 min (capped)'), (7, 'Unknown (session end)')) b(bucket_no, bucket)
left join c on c.bucket_no = b.bucket_no
""")

READ_BY_FOLLOWUP_SQL = over_enriched("""
select read_next_action, count(*) as reads,
       round(count(*) * 100.0 / (select count(*) from published where action_type = 'Read'), 1) as pct,
       round(median(read_duration_sec), 1) as median_sec,
       round(avg(read_duration_sec), 1) as mean_sec
from published where action_type = 'Read'
group by read_next_action
""")

SESSION_LENGTH_STATS_SQL = over_enriched("""
with n as (select session_key, count(*) as c from enriched_events group by session_key)
select count(*) as sessions, avg(c) as mean_clicks, stddev_samp(c) as std_clicks,
       min(c) as min_clicks, max(c) as max_clicks, quantile_cont(c, 0.25) as q1,
       quantile_cont(c, 0.5) as median, quantile_cont(c, 0.75) as q3
from n
""")

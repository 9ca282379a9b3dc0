"""Engagement report tables over published (or all enriched) events.

Every table is an aggregation whose result is small (days, weeks, stories,
keys, segments); events are reduced map-side before any shuffle, and the few
joins here combine already-aggregated rows or fixed dimension grids.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storylens import settings
from storylens.functions.measures import (
    action_counts,
    count_action,
    distinct_people,
    exact_median,
    is_interaction,
    pct,
    ratio,
)
from storylens.functions.timestamps import business_days, iso_week, weekday_name, weekday_num


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def daily_stats(pub: DataFrame) -> DataFrame:
    """Per local date: events, visitors, sessions, views, likes and submits, newest first."""
    return (
        pub.groupBy("session_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            distinct_people().alias("uv"),
            F.count_distinct("session_key").alias("sessions"),
            count_action("Read").alias("views"),
            count_action("Like").alias("likes"),
            count_action("Submit").alias("submits"),
        )
        .orderBy(F.col("session_date").desc())
    )


def executive_summary(pub: DataFrame, catalog: DataFrame) -> DataFrame:
    """One-row summary: period, volumes, action counts and headline ratios."""
    totals = pub.agg(
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
        F.count(F.lit(1)).alias("clicks"),
        distinct_people().alias("uv"),
        F.count_distinct("session_key").alias("sessions"),
        *action_counts(),
    )
    # One-row catalog count, evaluated once as a scalar subquery.
    active = catalog.agg(F.count_if(F.col("status") == "active")).scalar()
    c = F.col
    return totals.withColumn("active_stories", active).select(
        "first_date",
        "last_date",
        F.coalesce(business_days(c("first_date"), c("last_date")), F.lit(0)).alias("business_days"),
        "clicks", "uv", "sessions", "reads", "likes", "open_forms", "submits",
        "send_invites", "open_invites", "deletes",
        ratio(c("reads") + c("likes"), c("clicks")).alias("engagement_share"),
        ratio(c("open_invites") + c("send_invites"), c("clicks")).alias("invite_share"),
        ratio(c("open_forms") + c("submits") + c("deletes"), c("clicks")).alias("submission_share"),
        ratio(c("clicks"), c("uv")).alias("clicks_per_uv"),
        ratio(c("uv"), business_days(c("first_date"), c("last_date"))).alias("uv_per_business_day"),
        ratio(c("likes"), c("reads")).alias("likes_per_read"),
        "active_stories",
        ratio(c("reads"), c("active_stories")).alias("reads_per_active_story"),
        ratio(c("likes"), c("active_stories")).alias("likes_per_active_story"),
        ratio(c("submits"), c("open_forms")).alias("submits_per_form"),
    )


def catalog_summary(catalog: DataFrame, newest_listing: DataFrame) -> DataFrame:
    """Stories by status, deletions split into flagged and vanished, mean lifespan.

    ``newest_listing`` holds the story ids (``story_id``) of the latest list export.
    """
    listed = newest_listing.select("story_id").distinct().withColumn("_listed", F.lit(True))
    cat = catalog.join(listed, "story_id", "left")
    deleted = F.col("status") == "deleted"
    vanished = deleted & F.col("_listed").isNull()
    out = cat.agg(
        F.count_if(F.col("status") == "active").alias("active"),
        F.count_if(deleted).alias("deleted"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count(F.lit(1)).alias("dashboard_total"),
        F.count_if(vanished).alias("deleted_vanished"),
        F.avg(F.when(deleted, F.datediff("deleted_date", "created"))).alias("mean_lifespan_days"),
    )
    return out.select(
        "active", "deleted", "pending",
        (F.col("active") + F.col("deleted")).alias("report_total"),
        "dashboard_total",
        (F.col("deleted") - F.col("deleted_vanished")).alias("deleted_flagged"),
        "deleted_vanished",
        F.col("mean_lifespan_days").cast("double"),
    )


def weekly_trend(pub: DataFrame) -> DataFrame:
    """Per ISO week: clicks, visitors, new and returning visitors, action counts, like rate."""
    ev = pub.withColumn("week", iso_week(F.col("session_date")))
    first_week = (
        ev.filter(F.col("person_hash").isNotNull() & F.col("week").isNotNull())
        .groupBy("person_hash").agg(F.min("week").alias("week"))
        .groupBy("week").agg(F.count(F.lit(1)).alias("new_visitors"))
    )
    weekly = ev.filter(F.col("week").isNotNull()).groupBy("week").agg(
        F.min("session_date").alias("first_date"),
        F.count(F.lit(1)).alias("clicks"),
        distinct_people().alias("uv"),
        *action_counts(),
    )
    out = weekly.join(first_week, "week", "left").withColumn(
        "new_visitors", F.coalesce("new_visitors", F.lit(0)).cast("bigint")
    )
    return out.select(
        "week", "first_date", "clicks", "uv", "new_visitors",
        (F.col("uv") - F.col("new_visitors")).alias("returning_visitors"),
        "reads", "likes", "open_forms", "submits", "send_invites", "open_invites", "deletes",
        ratio(F.col("likes"), F.col("reads")).alias("like_rate"),
    ).orderBy("week")


def stories_by_author(catalog: DataFrame) -> DataFrame:
    """Non-pending stories by author division and region, with shares and a total row."""
    stories = catalog.filter(F.col("status") != "pending")
    parts = []
    for dim, col in (("division", "author_division"), ("region", "author_region")):
        value = F.when(F.col(col).isNull() | (F.col(col) == ""), F.lit("(Unknown)")).otherwise(F.col(col))
        counts = stories.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("stories"))
        total = F.sum("stories").over(Window.partitionBy())
        rows = counts.select(F.lit(dim).alias("dimension"), "value", "stories",
                             pct(F.col("stories"), total).alias("share_pct"))
        tot = stories.agg(F.count(F.lit(1)).alias("stories")).select(
            F.lit(dim).alias("dimension"), F.lit("Total").alias("value"), "stories",
            F.lit(100.0).alias("share_pct"))
        parts += [rows, tot]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def story_performance(pub: DataFrame, catalog: DataFrame,
                      as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per story with published events: reads, readers, likes, lifespan and median dwell."""
    is_read = F.col("action_type") == "Read"
    per_story = pub.filter(F.col("story_id").isNotNull()).groupBy("story_id").agg(
        F.count_if(is_read).alias("reads"),
        distinct_people(is_read).alias("unique_readers"),
        count_action("Like").alias("likes"),
        exact_median(F.when(is_read, F.col("read_duration_sec"))).alias("median_dwell_sec"),
    )
    cat = catalog.select("story_id", "story_title", "status", "created", "deleted_date")
    out = per_story.join(cat, "story_id", "left")
    end = F.coalesce(F.col("deleted_date"), F.lit(as_of))
    lifespan = business_days(F.col("created"), end)
    return out.select(
        "story_id", "story_title", "status", "created", "deleted_date",
        "reads", "unique_readers", "likes",
        ratio(F.col("likes"), F.col("unique_readers")).alias("like_rate"),
        lifespan.alias("lifespan_days"),
        F.when(lifespan != 0, F.col("reads") / lifespan.cast("double")).alias("reads_per_day"),
        F.col("median_dwell_sec").cast("double"),
    )


def key_performance(pub: DataFrame, keys: DataFrame) -> DataFrame:
    """Per topic key: stories, interactions, active visitors, reads, likes and rates.

    Events are first reduced to (story, person) counts, so the join to the
    key list carries one row per reader of a story, not one per event.
    """
    per_reader = (
        pub.filter(is_interaction() & F.col("story_id").isNotNull())
        .groupBy("story_id", "person_hash")
        .agg(count_action("Read").alias("reads"), count_action("Like").alias("likes"))
    )
    pairs = keys.select("story_id", "key").distinct()
    stories = pairs.groupBy("key").agg(F.count_distinct("story_id").alias("stories"))
    engaged = pairs.join(per_reader, "story_id", "inner").groupBy("key").agg(
        F.sum("reads").alias("reads"),
        F.sum("likes").alias("likes"),
        F.count_distinct("person_hash").alias("active_visitors"),
    )
    out = stories.join(engaged, "key", "left")
    reads = F.coalesce(F.col("reads"), F.lit(0)).cast("bigint")
    likes = F.coalesce(F.col("likes"), F.lit(0)).cast("bigint")
    return out.select(
        "key", "stories",
        (reads + likes).alias("interactions"),
        F.coalesce(F.col("active_visitors"), F.lit(0)).cast("bigint").alias("active_visitors"),
        reads.alias("reads"), likes.alias("likes"),
        ratio(likes, reads).alias("like_rate"),
        ratio(reads, F.col("stories")).alias("reads_per_story"),
        ratio(likes, F.col("stories")).alias("likes_per_story"),
    )


SEGMENTS = (("division", "visitor_division"), ("region", "visitor_region"))


def segment_interactions(pub: DataFrame) -> DataFrame:
    """Reads and likes by visitor division and region, with shares and a total row.

    Both segmentations come from one pass over the events. A total row is
    present even without events.
    """
    ev = pub.filter(is_interaction()).select(
        "person_hash", "action_type",
        *[F.coalesce(F.col(col), F.lit("(Unknown)")).alias(dim) for dim, col in SEGMENTS],
    )
    all_people = ev.agg(distinct_people()).scalar()
    dims = [dim for dim, _ in SEGMENTS]
    per_value = ev.groupingSets([[dim] for dim in dims], *dims).agg(
        distinct_people().alias("active_visitors"),
        count_action("Read").alias("reads"),
        count_action("Like").alias("likes"),
    ).withColumn("dimension", F.when(F.col(dims[0]).isNotNull(), dims[0]).otherwise(dims[1]))
    listed = _spark(pub).range(1).select(F.explode(F.array(*map(F.lit, dims))).alias("dimension")).join(
        per_value.withColumn("value", F.coalesce(*dims)), "dimension", "left")
    figures = ("active_visitors", "reads", "likes")
    rows = listed.groupingSets([["dimension", "value"], ["dimension"]], "dimension", "value").agg(
        F.grouping("value").alias("_total"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in figures],
    ).filter("_total = 1 or value is not null").withColumn("_all", all_people)
    return rows.select(
        "dimension", F.when(F.col("_total") == 1, "Total").otherwise(F.col("value")).alias("value"), *figures,
        ratio(F.col("reads") + F.col("likes"), F.col("active_visitors")).alias("interactions_per_visitor"),
        ratio(F.col("likes"), F.col("reads")).alias("like_rate"),
        pct(F.col("active_visitors"), F.col("_all")).alias("visitor_share_pct"),
    )


def weekday_summary(pub: DataFrame) -> DataFrame:
    """Interactions, visitors, reads and likes per local weekday, Monday first."""
    ev = pub.filter(is_interaction() & F.col("event_weekday_num").isNotNull())
    out = ev.groupBy("event_weekday_num").agg(
        F.first("event_weekday", ignorenulls=True).alias("event_weekday"),
        F.count(F.lit(1)).alias("interactions"),
        distinct_people().alias("uv"),
        count_action("Read").alias("reads"),
        count_action("Like").alias("likes"),
        F.count_distinct("session_date").alias("active_dates"),
    )
    return out.select(
        "event_weekday_num", "event_weekday", "interactions", "uv", "reads", "likes",
        "active_dates", ratio(F.col("interactions"), F.col("active_dates")).alias("per_active_date"),
    ).orderBy("event_weekday_num")


def hourly_summary(pub: DataFrame) -> DataFrame:
    """Interactions and unique visitors per local hour."""
    return (
        pub.filter(is_interaction() & F.col("event_hour").isNotNull())
        .groupBy("event_hour")
        .agg(F.count(F.lit(1)).alias("interactions"), distinct_people().alias("uv"))
        .orderBy("event_hour")
    )


def weekday_hour_grid(spark: SparkSession) -> DataFrame:
    """The fixed 7 x 24 grid of local weekdays and hours."""
    return spark.range(1, 8).select(
        F.col("id").cast("int").alias("event_weekday_num"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("event_hour"),
    )


def activity_heatmap(pub: DataFrame) -> DataFrame:
    """Interactions per weekday and hour, every one of the 168 cells present."""
    counts = (
        pub.filter(is_interaction())
        .groupBy("event_weekday_num", "event_hour")
        .agg(F.count(F.lit(1)).alias("interactions"))
    )
    grid = weekday_hour_grid(_spark(pub))
    return (
        grid.join(counts, ["event_weekday_num", "event_hour"], "left")
        .select("event_weekday_num", "event_hour",
                F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"))
        .orderBy("event_weekday_num", "event_hour")
    )


FUNNELS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("engagement", ("Read", "Like")),
    ("submission", ("Open Form", "Submit")),
    ("invite", ("Open Invite", "Send Invite")),
)


def conversion_funnels(pub: DataFrame, funnels=FUNNELS) -> DataFrame:
    """People at each funnel step; steps are independent counts, not ordered in time."""
    actions = sorted({a for _, steps in funnels for a in steps})
    flags = pub.filter(F.col("person_hash").isNotNull()).groupBy("person_hash").agg(
        *[F.max(F.col("action_type") == a).alias(f"_{i}") for i, a in enumerate(actions)]
    )
    totals = flags.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col(f"_{i}")).alias(f"_{i}") for i in range(len(actions))],
    )
    rows = []
    for fname, steps in funnels:
        rows.append(F.struct(F.lit(fname).alias("funnel"), F.lit(1).alias("step_no"),
                             F.lit("All visitors").alias("step"), F.col("_all").alias("people")))
        for n, a in enumerate(steps, start=2):
            rows.append(F.struct(F.lit(fname).alias("funnel"), F.lit(n).alias("step_no"),
                                 F.lit(a).alias("step"),
                                 F.col(f"_{actions.index(a)}").alias("people")))
    long = totals.select(F.inline(F.array(*rows)))
    w = Window.partitionBy("funnel").orderBy("step_no")
    prev = F.lag("people").over(w)
    first = F.first("people").over(w)
    return long.select(
        "funnel", F.col("step_no").cast("int"), "step", F.col("people").cast("bigint"),
        F.when(F.col("step_no") > 1, pct(F.col("people"), prev)).alias("pct_of_previous"),
        pct(F.col("people"), first).alias("pct_of_first"),
    ).orderBy("funnel", "step_no")


def _reads(pub: DataFrame) -> DataFrame:
    return pub.filter(F.col("action_type") == "Read")


def read_overview(pub: DataFrame) -> DataFrame:
    """Reads with and without a dwell time, and the median and mean dwell."""
    d = F.col("read_duration_sec")
    return _reads(pub).agg(
        F.count(F.lit(1)).alias("reads"),
        F.count(d).alias("with_duration"),
        F.count_if(d.isNull()).alias("without_duration"),
        F.round(exact_median(d), 1).cast("double").alias("median_sec"),
        F.round(F.avg(d), 1).alias("mean_sec"),
    )


def read_by_followup(pub: DataFrame) -> DataFrame:
    """Reads by the next action in the session, with share and dwell statistics."""
    d = F.col("read_duration_sec")
    out = _reads(pub).groupBy("read_next_action").agg(
        F.count(F.lit(1)).alias("reads"),
        F.round(exact_median(d), 1).cast("double").alias("median_sec"),
        F.round(F.avg(d), 1).alias("mean_sec"),
    )
    total = F.sum("reads").over(Window.partitionBy())
    return out.select(
        "read_next_action", "reads", pct(F.col("reads"), total, 1).alias("pct"),
        "median_sec", "mean_sec",
    ).orderBy(F.col("reads").desc(), "read_next_action")


def dwell_bucket_no(d=None):
    """Dwell bucket number 1-7 of a read duration (7 = no duration)."""
    d = F.col("read_duration_sec") if d is None else d
    expr = F.when(d.isNull(), F.lit(len(settings.DWELL_BUCKETS) + 1))
    for i, (_, lo, hi) in enumerate(settings.DWELL_BUCKETS, start=1):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (d >= lo)
        if hi is not None:
            cond = cond & (d < hi)
        expr = expr.when(cond, F.lit(i))
    return expr


def dwell_buckets(spark: SparkSession) -> DataFrame:
    names = [b for b, _, _ in settings.DWELL_BUCKETS] + [settings.DWELL_UNKNOWN_BUCKET]
    return spark.createDataFrame(
        [(i, n) for i, n in enumerate(names, start=1)], "bucket_no int, bucket string"
    )


def read_duration_histogram(pub: DataFrame) -> DataFrame:
    """Reads per dwell bucket, all seven buckets listed."""
    counts = _reads(pub).groupBy(dwell_bucket_no().alias("bucket_no")).agg(
        F.count(F.lit(1)).alias("reads"))
    out = dwell_buckets(_spark(pub)).join(counts, "bucket_no", "left").withColumn(
        "reads", F.coalesce("reads", F.lit(0)).cast("bigint"))
    total = F.sum("reads").over(Window.partitionBy())
    return out.select("bucket_no", "bucket", "reads",
                      pct(F.col("reads"), total, 1).alias("pct")).orderBy("bucket_no")


def read_followup_crosstab(pub: DataFrame) -> DataFrame:
    """Share of each next action within each dwell bucket, zero-filled."""
    reads = _reads(pub).withColumn("bucket_no", dwell_bucket_no())
    counts = reads.groupBy("bucket_no", "read_next_action").agg(F.count(F.lit(1)).alias("reads"))
    buckets = counts.groupBy("bucket_no").agg(F.sum("reads").cast("bigint").alias("bucket_total"))
    # The next-action values are a handful of labels; gather them once and
    # expand each bucket over them.
    actions = counts.agg(F.sort_array(F.collect_set("read_next_action"))).scalar()
    grid = buckets.select("bucket_no", "bucket_total",
                          F.explode(actions).alias("read_next_action"))
    out = (
        grid.join(counts, ["bucket_no", "read_next_action"], "left")
        .join(dwell_buckets(_spark(pub)), "bucket_no", "left")
        .withColumn("reads", F.coalesce("reads", F.lit(0)).cast("bigint"))
    )
    return out.select(
        "bucket_no", "bucket", "read_next_action", "reads", "bucket_total",
        pct(F.col("reads"), F.col("bucket_total"), 1).alias("share_pct"),
    ).orderBy("bucket_no", "read_next_action")


def story_stats(pub: DataFrame) -> DataFrame:
    """Per story event counts and visitors, plus a total row over all stories."""
    out = pub.rollup("story_id").agg(
        F.grouping("story_id").alias("_g"),
        F.count(F.lit(1)).alias("events"),
        count_action("Read").alias("views"),
        distinct_people().alias("uv"),
        count_action("Like").alias("likes"),
        count_action("Open Form").alias("forms"),
        count_action("Submit").alias("submits"),
    )
    return out.select(
        "story_id", (F.col("_g") == 1).alias("is_total"),
        "events", "views", "uv", "likes", "forms", "submits",
    )


def overview_kpis(ev: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Headline figures over all enriched events, or per value of the columns ``by``."""
    out = ev.groupBy(*by).agg(
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
        F.count_distinct("session_date").alias("active_days"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_key").alias("sessions"),
        distinct_people().alias("people"),
        F.count_distinct("story_id").alias("stories"),
        *[count_action(a).alias(n) for a, n in settings.ACTION_COLUMNS if a != "Delete"],
        F.count_if(F.col("visitor_division").isNotNull()).alias("_with_org"),
    )
    c = F.col
    return out.select(
        *by, "first_date", "last_date", "active_days", "events", "users", "sessions", "people",
        "stories", "reads", "likes", "open_forms", "submits", "send_invites", "open_invites",
        ratio(c("events"), c("people")).alias("clicks_per_person"),
        ratio(c("reads"), c("people")).alias("views_per_person"),
        pct(c("_with_org"), c("events")).alias("org_coverage_pct"),
        pct(c("send_invites"), c("open_invites")).alias("invite_conversion_pct"),
    )


def monthly_division_kpis(ev: DataFrame) -> DataFrame:
    """Headline figures per month and visitor division, with the division's share of the month.

    Someone who clicked in two divisions in a month counts in both.
    """
    dated = ev.withColumn("month", F.date_format("session_date", "yyyy-MM"))
    months = dated.groupBy(F.col("month").alias("_month")).agg(
        F.count("*").alias("_events"), distinct_people().alias("_people")
    )
    kpis = overview_kpis(dated, ("month", "visitor_division"))
    return kpis.join(months, kpis["month"].eqNullSafe(months["_month"])).select(
        "month", "visitor_division", "events", "people", "sessions", "stories", "reads", "likes", "open_forms", "submits",
        "send_invites", "open_invites", "clicks_per_person", "views_per_person", "invite_conversion_pct",
        pct(F.col("events"), F.col("_events")).alias("event_share_pct"),
        pct(F.col("people"), F.col("_people")).alias("people_share_pct"),
    ).orderBy("month", "visitor_division")


def _session_lengths(ev: DataFrame) -> DataFrame:
    return ev.groupBy("session_key").agg(F.count(F.lit(1)).alias("n"))


def session_length_histogram(ev: DataFrame, max_clicks: int = 50) -> DataFrame:
    """Sessions per click count, from 1 up to min(p95, ``max_clicks``)."""
    lengths = _session_lengths(ev)
    cap = lengths.agg(F.least(F.percentile("n", F.lit(0.95)), F.lit(float(max_clicks))).alias("cap"))
    clicks = cap.select(
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.floor("cap").cast("bigint"))).alias("clicks")
    )
    hist = lengths.groupBy(F.col("n").alias("clicks")).agg(F.count(F.lit(1)).alias("sessions"))
    return (
        clicks.join(hist, "clicks", "left")
        .select(F.col("clicks").cast("bigint"),
                F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))
        .orderBy("clicks")
    )


def session_length_stats(ev: DataFrame) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of clicks per session."""
    n = F.col("n")
    return _session_lengths(ev).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(n).alias("mean_clicks"),
        F.stddev_samp(n).alias("std_clicks"),
        F.min(n).alias("min_clicks"),
        F.max(n).alias("max_clicks"),
        F.percentile(n, F.lit(0.25)).alias("q1"),
        F.percentile(n, F.lit(0.5)).alias("median"),
        F.percentile(n, F.lit(0.75)).alias("q3"),
    )


def gap_distribution(ev: DataFrame) -> DataFrame:
    """Events per time-since-previous bucket, in bucket order."""
    order = [settings.FIRST_EVENT_BUCKET] + [b for b, _ in settings.GAP_BUCKETS]
    out = ev.filter(F.col("time_since_prev_bucket").isNotNull()).groupBy("time_since_prev_bucket").agg(
        F.count(F.lit(1)).alias("events"))
    bucket_no = F.array_position(F.array(*[F.lit(b) for b in order]), F.col("time_since_prev_bucket"))
    return out.select(bucket_no.cast("int").alias("bucket_no"), "time_since_prev_bucket",
                      "events").orderBy("bucket_no")


def event_name_shares(ev: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Counts and share of all events by name, action, link type and local hour.

    With columns ``within``, shares are of the events of each of their values.
    """
    dims = (
        ("name", F.col("name")),
        ("action_type", F.col("action_type")),
        ("link_type", F.col("CP_Link_Type")),
        ("event_hour", F.col("event_hour").cast("string")),
    )
    # One pass: each event contributes one (dimension, value) row per dimension.
    pairs = ev.select(*within, F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in dims
    ])))
    counts = pairs.groupBy(*within, "dimension", "value").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy(*within, "dimension"))
    return counts.select(
        *within, "dimension", "value", "events", pct(F.col("events"), total, 1).alias("pct"),
    ).orderBy(*within, "dimension", F.col("events").desc(), F.col("value").asc_nulls_first())


def calendar_activity(pub: DataFrame) -> DataFrame:
    """Dense date x hour table over the published period with calendar attributes."""
    span = pub.agg(F.min("session_date").alias("lo"), F.max("session_date").alias("hi"))
    dates = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    grid = dates.select("date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    counts = pub.groupBy(F.col("session_date").alias("date"), F.col("event_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), distinct_people().alias("uv"))
    out = grid.join(counts, ["date", "hour"], "left")
    d = F.col("date")
    return out.select(
        "date", "hour",
        F.year(d).alias("year"),
        F.month(d).alias("month_no"),
        F.date_format(d, "MMMM").alias("month_name"),
        weekday_name(d).alias("weekday_name"),
        weekday_num(d).cast("int").alias("weekday_no"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("uv", F.lit(0)).cast("bigint").alias("uv"),
    ).orderBy("date", "hour")


# Reference SQL (DuckDB dialect) over a view ``published`` of the published
# events; tests compare the report functions with it.
DAILY_STATS_SQL = """
select session_date, count(*) as events, count(distinct person_hash) as uv,
       count(distinct session_key) as sessions,
       count(*) filter (where action_type = 'Read') as views,
       count(*) filter (where action_type = 'Like') as likes,
       count(*) filter (where action_type = 'Submit') as submits
from published group by session_date
"""

HOURLY_SUMMARY_SQL = """
select event_hour, count(*) as interactions, count(distinct person_hash) as uv
from published where action_type in ('Read', 'Like') and event_hour is not null
group by event_hour
"""

STORY_STATS_SQL = """
select story_id, false as is_total, count(*) as events,
       count(*) filter (where action_type = 'Read') as views,
       count(distinct person_hash) as uv,
       count(*) filter (where action_type = 'Like') as likes,
       count(*) filter (where action_type = 'Open Form') as forms,
       count(*) filter (where action_type = 'Submit') as submits
from published group by story_id
union all
select null, true, count(*), count(*) filter (where action_type = 'Read'),
       count(distinct person_hash), count(*) filter (where action_type = 'Like'),
       count(*) filter (where action_type = 'Open Form'),
       count(*) filter (where action_type = 'Submit')
from published
"""

READ_OVERVIEW_SQL = """
select count(*) as reads, count(read_duration_sec) as with_duration,
       count(*) - count(read_duration_sec) as without_duration,
       round(median(read_duration_sec), 1) as median_sec,
       round(avg(read_duration_sec), 1) as mean_sec
from published where action_type = 'Read'
"""

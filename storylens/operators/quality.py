"""Data-quality and audit tables: exclusions, coverage, formats and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens import settings
from storylens.functions.identity import normalize_gpn
from storylens.functions.measures import distinct_people, pct
from storylens.functions.timestamps import has_fraction, parse_export_timestamp
from storylens.operators.merge import canonical_export_rows
from storylens.operators.ranking import top_n_per_group
from storylens.sources.manifest import date_suffix


def exclusion_summary(ev: DataFrame) -> DataFrame:
    """Events, share, stories and people per exclusion reason, with Reported and Total rows.

    One grouping-sets aggregation computes the per-reason rows, the reported
    remainder and the total in a single pass.
    """
    reason = F.coalesce(F.col("exclusion_reason"), F.lit("Reported"))
    tagged = ev.withColumn("_reason", reason)
    grouped = tagged.groupingSets([["_reason"], []], "_reason").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("story_id").alias("stories"),
        distinct_people().alias("people"),
        F.grouping("_reason").alias("_g"),
    )
    total = F.max(F.when(F.col("_g") == 1, F.col("events"))).over(Window.partitionBy())
    return grouped.select(
        F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("_reason")).alias("reason"),
        "events", pct(F.col("events"), total).alias("pct"), "stories", "people",
    )


def exclusion_detail(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Excluded events by reason, story and action with the catalog's view of the story."""
    ex = ev.filter(F.col("exclusion_reason").isNotNull())
    per = ex.groupBy(
        F.col("exclusion_reason").alias("reason"),
        F.coalesce(F.col("story_id"), F.lit("(none)")).alias("story_id"),
        "action_type",
    ).agg(
        F.count(F.lit(1)).alias("events"),
        distinct_people().alias("people"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    cat = catalog.select("story_id", "story_title", "status", "created", "deleted_date", "approved")
    return per.join(cat, "story_id", "left").select(
        "reason", "story_id", "action_type", "events", "people", "first_seen", "last_seen",
        "story_title", "status", "created", "deleted_date", "approved",
    )


def unclassified_labels(ev: DataFrame) -> DataFrame:
    """Labels classed as Other, with their events and people."""
    return (
        ev.filter(F.col("action_type") == settings.OTHER_ACTION)
        .groupBy(F.coalesce(F.col("label"), F.lit("(NULL)")).alias("label"))
        .agg(F.count(F.lit(1)).alias("events"), distinct_people().alias("people"))
        .orderBy(F.col("events").desc(), "label")
    )


def org_coverage(ev: DataFrame) -> DataFrame:
    """Events with a person and division, a person only, or no person."""
    person = F.col("person_hash").isNotNull()
    division = F.col("visitor_division").isNotNull()
    totals = ev.agg(
        F.count_if(person & division).alias("a"),
        F.count_if(person & ~division).alias("b"),
        F.count_if(~person).alias("c"),
        F.count(F.lit(1)).alias("n"),
    )
    rows = F.array(
        F.struct(F.lit("person and division").alias("category"), F.col("a").alias("events")),
        F.struct(F.lit("person only").alias("category"), F.col("b").alias("events")),
        F.struct(F.lit("no person").alias("category"), F.col("c").alias("events")),
    )
    return totals.select(F.inline(rows), "n").select(
        "category", "events", pct(F.col("events"), F.col("n")).alias("pct"))


def unmatched_people(ev: DataFrame) -> DataFrame:
    """People with events but no organisation division."""
    return (
        ev.filter(F.col("person_hash").isNotNull() & F.col("visitor_division").isNull())
        .groupBy("person_hash")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count_distinct("session_key").alias("sessions"),
            F.min("session_date").alias("first_date"),
            F.max("session_date").alias("last_date"),
        )
        .orderBy(F.col("clicks").desc(), "person_hash")
    )


COVERAGE_FIELDS = ("person_hash", "story_id", "story_title", *settings.VISITOR_COLUMNS)


def field_coverage(ev: DataFrame, fields=COVERAGE_FIELDS) -> DataFrame:
    """Filled and missing counts and fill rate per field, from one aggregation."""
    counts = ev.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(f)).alias(f) for f in fields])
    long = counts.select(
        "_n",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in fields])),
    )
    return long.select(
        "field", "filled", (F.col("_n") - F.col("filled")).alias("missing"),
        pct(F.col("filled"), F.col("_n")).alias("fill_pct"),
    )


def id_format_profile(merged: DataFrame, samples: int = 5) -> DataFrame:
    """Raw personnel numbers by text length: events, distinct ids, smallest samples."""
    ids = merged.filter(F.col("CP_GPN").isNotNull()).groupBy("CP_GPN").agg(
        F.count(F.lit(1)).alias("events"))
    ids = ids.withColumn("id_length", F.length("CP_GPN").cast("int"))
    per_len = ids.groupBy("id_length").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("distinct_ids"),
    )
    # Samples come from a per-length top-k over distinct ids, never from a full list.
    first = top_n_per_group(ids.select("id_length", "CP_GPN"), ["id_length"],
                            [F.col("CP_GPN").asc()], samples)
    sample = first.groupBy("id_length").agg(
        F.sort_array(F.collect_list("CP_GPN")).alias("samples"))
    return per_len.join(sample, "id_length", "left").select(
        "id_length", "events", "distinct_ids", "samples").orderBy("id_length")


def timestamp_precision(rows: DataFrame) -> DataFrame:
    """Per export file: rows, parsed times and times with a sub-second part."""
    ts = parse_export_timestamp(F.col("timestamp_utc"))
    per = rows.select("source_file", ts.alias("ts")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ts").alias("parsed"),
        F.count_if(has_fraction(F.col("ts"))).alias("with_fraction"),
    )
    return per.withColumn(
        "whole_seconds_only", (F.col("parsed") > 0) & (F.col("with_fraction") == 0))


def lookup_match_audit(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per story id seen in events: whether the catalog knows it and has a title."""
    per = ev.filter(F.col("story_id").isNotNull()).groupBy("story_id").agg(
        F.count(F.lit(1)).alias("events"))
    cat = catalog.select("story_id", F.lit(True).alias("_known"),
                         F.col("story_title").isNotNull().alias("_titled"))
    out = per.join(cat, "story_id", "left")
    has_title = F.coalesce(F.col("_titled"), F.lit(False))
    return out.select(
        "story_id", "events", F.coalesce(F.col("_known"), F.lit(False)).alias("in_catalog"),
        has_title.alias("has_title"),
        F.when(has_title, F.lit("OK")).otherwise(F.lit("MISS")).alias("status"),
    )


def catalog_match_audit(catalog: DataFrame) -> DataFrame:
    """Stories of the catalog with and without a title and with and without author attributes."""
    author = F.coalesce(*[F.col(name) for _, name in settings.AUTHOR_FIELDS]).isNotNull()
    counts = catalog.agg(
        F.count(F.lit(1)).alias("stories"),
        F.count_if(F.col("story_title").isNotNull()).alias("titled"),
        F.count_if(author).alias("authored"),
    )
    found = F.inline(F.array(
        F.struct(F.lit("title").alias("lookup"), "stories", F.col("titled").alias("matched")),
        F.struct(F.lit("author").alias("lookup"), "stories", F.col("authored").alias("matched")),
    ))
    return counts.select(found).withColumn("missing", F.col("stories") - F.col("matched"))


def snapshot_profile(org: DataFrame) -> DataFrame:
    """Rows, distinct normalised people and distinct monthly snapshots of the history."""
    ym = F.col("snapshot_year") * 100 + F.col("snapshot_month")
    out = org.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(normalize_gpn(F.col("gpn"))).alias("people"),
        F.count_distinct(F.col("snapshot_year"), F.col("snapshot_month")).alias("snapshots"),
        F.min(ym).alias("_lo"),
        F.max(ym).alias("_hi"),
    )

    def fmt(c):
        return F.format_string("%04d-%02d", (c / 100).cast("int"), c % 100)

    return out.select("rows", "people", "snapshots",
                      fmt(F.col("_lo")).alias("first_month"), fmt(F.col("_hi")).alias("last_month"))


def export_gaps(rows: DataFrame, files: DataFrame, days: int = 21) -> DataFrame:
    """Per dated export and day it should cover: its events and those that only other exports hold.

    An export covers the ``days`` UTC days before the date in its name. Some exports hold no
    seconds, so an event is told by its minute, user, session and name.
    """
    event = ["minute", "user_id", "session_id", "name"]
    held = canonical_export_rows(rows).withColumn("minute", F.date_trunc("minute", "timestamp")).select(
        "source_file", *event).dropna(subset=event).distinct()
    day = F.to_date("minute").alias("day")
    own = held.groupBy("source_file", day).agg(F.count("*").alias("events"))
    known = held.select(*event).distinct().groupBy(day).agg(F.count("*").alias("known_events"))
    dated = files.select(F.col("file_name").alias("source_file"), date_suffix(F.col("file_name")).alias("until")).where("until is not null")
    covered = dated.select("source_file", F.explode(F.sequence(F.date_sub("until", days), F.date_sub("until", 1))).alias("day"))
    found = covered.join(own, ["source_file", "day"], "left").join(known, "day", "left").fillna(0, ["events", "known_events"])
    missing = F.col("known_events") - F.col("events")
    return found.select(
        "source_file", "day", "events", "known_events", missing.alias("missing_events"),
        pct(missing, F.col("known_events")).alias("missing_pct"),
    )


def latest_unmatched_events(ev: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` latest events of each person without organisation data."""
    rows = ev.filter(F.col("person_hash").isNotNull() & F.col("timestamp").isNotNull()
                     & F.col("visitor_division").isNull())
    rows = rows.select("person_hash", "timestamp", "label", "action_type", "session_key")
    order = [F.col("timestamp").desc(), F.col("label").asc_nulls_first(), F.col("session_key").asc()]
    return top_n_per_group(rows, ["person_hash"], order, n).select(
        "person_hash", "rn", "timestamp", "label", "action_type", "session_key")


def story_display_labels(ev: DataFrame, catalog: DataFrame) -> DataFrame:
    """Display labels for each (story, action, division, region) seen in events."""
    keys = ["story_id", "action_type", "visitor_division", "visitor_region"]
    combos = ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    cat = catalog.select("story_id", F.col("story_title").alias("_title"), F.col("status").alias("_status"))
    out = combos.join(cat, "story_id", "left")
    base = F.coalesce(F.col("_title"), F.concat(F.lit("Story "), F.col("story_id")))
    label = F.when(F.col("story_id").isNull(), F.lit(None).cast("string")).otherwise(
        F.when(F.col("_status") == "deleted", F.concat(base, F.lit(" [deleted]"))).otherwise(base))
    return out.select(
        *keys,
        label.alias("story_label"),
        F.coalesce(F.col("action_type"), F.lit("(null)")).alias("action_label"),
        F.coalesce(F.col("visitor_division"), F.lit("(unknown)")).alias("division_label"),
        F.coalesce(F.col("visitor_region"), F.lit("(unknown)")).alias("region_label"),
        "events",
    )

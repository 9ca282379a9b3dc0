"""How readers reach the story site and move between stories, and which divisions a story reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens import settings
from storylens.functions import props
from storylens.functions.labels import action_type_of
from storylens.functions.measures import pct
from storylens.operators.enrich import mark_large_sessions


def session_paths(published: DataFrame, slice_sec: int = settings.SESSION_SLICE_SEC,
                  large_session: int = settings.LARGE_SESSION_EVENTS) -> DataFrame:
    """Sessions, people and share of sessions per sequence of steps.

    A step is an action with the story's number in its session; repeats of the step
    before are dropped before a session's steps are gathered. In sessions with more than
    ``large_session`` events they are found within slices of ``slice_sec`` seconds, the first
    row of a slice being compared with the last one of the slice before, so a very large
    session is spread over many tasks.
    """
    events = mark_large_sessions(published.select(
        F.coalesce("session_key", F.lit("")).alias("session_key"), "timestamp", "label", "action_type", "story_id", "person_hash",
    ), large_session)
    order = [F.col("timestamp").asc_nulls_first(), F.col("label").asc_nulls_first(), "action_type", "story_id"]
    along = Window.partitionBy("session_key", "slice").orderBy(*order)
    step = F.struct("action_type", "story_id")
    seconds = F.coalesce(F.floor(F.unix_seconds("timestamp") / F.lit(slice_sec)), F.lit(-1))
    events = events.withColumn("slice", F.when(F.col("_large"), seconds).otherwise(0))
    placed = events.withColumns({"before": F.lag(step).over(along), "place": F.row_number().over(along)})
    last = F.max_by(step, F.struct("timestamp", "label", "action_type", "story_id"))
    edges = events.where("_large").groupBy("session_key", "slice").agg(last.alias("last")).select(
        "session_key", "slice", F.lag("last").over(Window.partitionBy("session_key").orderBy("slice")).alias("edge"))
    fresh = ~step.eqNullSafe(F.coalesce("before", "edge"))
    sessions = placed.join(edges, ["session_key", "slice"], "left").groupBy("session_key").agg(
        F.array_sort(F.collect_list(F.when(fresh, F.struct("slice", "place", "action_type", "story_id")))).alias("steps"),
        F.collect_set("person_hash").alias("people"),
    )
    stories = F.array_distinct(F.filter(F.transform("steps", lambda s: s["story_id"]), lambda story: story.isNotNull()))
    numbered = sessions.withColumn("met", stories).select(
        F.size("steps").alias("steps"), F.size("met").alias("stories"),
        F.array_join(F.transform("steps", lambda s: F.concat(
            s["action_type"],
            F.when(s["story_id"].isNotNull(), F.concat(F.lit(" #"), F.array_position("met", s["story_id"]))).otherwise(""),
        )), " > ").alias("path"),
        F.posexplode_outer("people").alias("nth", "person"),
    )
    # A session counts once, with its first person or with none.
    path = ["path", "steps", "stories"]
    by_person = numbered.groupBy(*path, "person").agg(F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("sessions"))
    counted = by_person.groupBy(*path).agg(F.sum("sessions").alias("sessions"), F.count("person").alias("people"))
    total = F.sum("sessions").over(Window.partitionBy())
    return counted.select(*path, "sessions", "people", (100.0 * F.col("sessions") / total).alias("session_pct"))


def reach_by_division(published: DataFrame) -> DataFrame:
    """Share of each division's active visitors who read a story, for every story and division."""
    clicks = published.where(F.col("action_type").isin("Read", "Like")).withColumn(
        "visitor_division", F.coalesce("visitor_division", F.lit("(Unknown)"))
    )
    reads = clicks.where("action_type = 'Read' and story_id is not null")
    active = clicks.groupBy("visitor_division").agg(F.count_distinct("person_hash").alias("active_visitors")).where("active_visitors > 0")
    readers = reads.groupBy("story_id", "visitor_division").agg(F.count_distinct("person_hash").alias("found"))
    stories = reads.groupBy("story_id").agg(F.max("story_title").alias("story_title"))
    # The grid is the result itself: one row per story and division.
    grid = stories.withColumn("division", F.explode(active.agg(
        F.collect_list(F.struct("visitor_division", "active_visitors"))).scalar()))
    return grid.select("story_id", "division.*", "story_title").join(readers, ["story_id", "visitor_division"], "left").select(
        "story_id", "visitor_division", "story_title", F.coalesce("found", F.lit(0)).cast("long").alias("readers"),
        "active_visitors", (100.0 * F.coalesce("found", F.lit(0)) / F.col("active_visitors")).alias("reach_pct"),
    )


def site_entries(raw: DataFrame, site: str = "/sites/s-02/", slice_sec: int = settings.SESSION_SLICE_SEC) -> DataFrame:
    """What people did just before each visit to a site, with visits, visitors and visits with a read.

    A visit is a run of events on the site's pages with no other event of the session between
    them, so it is known by the last event elsewhere: its source. Resent events count once.
    A session may be very large, so events are ordered within slices of ``slice_sec``
    seconds, and a slice takes over the last source of the slices before it.
    """
    events = raw.where("session_Id is not null and name <> 'ClientError'").distinct().withColumn(
        "_props", props.custom_props(F.col("customDimensions")))

    def text(name: str):
        return props.text_or_empty(props.member(F.col("_props"), name))

    events = events.select(
        "session_Id", "user_Id", "timestamp", "name", "customDimensions", "client_CountryOrRegion",
        text("PageURL").contains(site).alias("on_site"), text("SiteName").alias("site"), text("PageName").alias("page"),
        (action_type_of(props.member(F.col("_props"), "Link_label")) == "Read").alias("is_read"),
        F.coalesce(F.floor(F.unix_seconds("timestamp") / F.lit(slice_sec)), F.lit(-1)).alias("slice"),
    )
    along = Window.partitionBy("session_Id", "slice").orderBy("timestamp", "name", "customDimensions", "user_Id", "client_CountryOrRegion")
    placed = events.withColumn("place", F.row_number().over(along))
    elsewhere = F.when(~F.col("on_site"), F.struct("slice", "place", "name", "site", "page"))
    placed = placed.withColumn("source", F.last(elsewhere, ignorenulls=True).over(along))
    earlier = Window.partitionBy("session_Id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("session_Id", "slice").agg(F.max("source").alias("source")).select(
        "session_Id", "slice", F.last("source", ignorenulls=True).over(earlier).alias("before"))
    opening = F.struct(
        F.lit(None).cast("long").alias("slice"), F.lit(0).alias("place"), F.lit("(session start)").alias("name"),
        F.lit("").alias("site"), F.lit("").alias("page"),
    )
    on_site = placed.where("on_site").join(before, ["session_Id", "slice"]).select(
        "session_Id", "user_Id", "is_read", F.coalesce("source", "before", opening).alias("source"))
    visit = F.struct("session_Id", "source.slice", "source.place")
    return on_site.groupBy(
        F.col("source.name").alias("source_event"), F.col("source.site").alias("source_site"), F.col("source.page").alias("source_page")
    ).agg(
        F.count_distinct(visit).alias("visits"), F.count_distinct("user_Id").alias("visitors"),
        F.count_distinct(F.when(F.col("is_read"), visit)).alias("read_visits"),
    ).withColumn("read_pct", pct(F.col("read_visits"), F.col("visits")))

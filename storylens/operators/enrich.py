"""Row enrichment of merged events: identity, action, local time, organisation, sessions.

Each function adds columns to an event DataFrame and keeps its rows; only the
organisation join and the session window shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens import settings
from storylens.functions.identity import is_identifier_column, normalize_gpn, sha256_hex
from storylens.functions.labels import action_type_of, story_id_of
from storylens.functions.timestamps import (
    month_index,
    to_local,
    weekday_name,
    weekday_num,
)


def add_identity(ev: DataFrame, gpn_col: str = "CP_GPN", salt: str | None = None) -> DataFrame:
    """Adds ``gpn`` (normalised), ``person_hash`` and ``CP_Person_Hash`` (hash of the raw text)."""
    gpn = normalize_gpn(F.col(gpn_col))
    return ev.withColumns({
        "gpn": gpn,
        "person_hash": sha256_hex(gpn, salt),
        "CP_Person_Hash": sha256_hex(F.col(gpn_col), salt),
    })


def classify_labels(ev: DataFrame, label_col: str = "label",
                    rules=settings.LABEL_RULES) -> DataFrame:
    """Adds ``story_id`` and ``action_type`` from the click label."""
    return ev.withColumns({
        "story_id": story_id_of(F.col(label_col)),
        "action_type": action_type_of(F.col(label_col), rules),
    })


def add_local_time(ev: DataFrame, tz: str = settings.REPORT_TZ) -> DataFrame:
    """Adds local wall-clock time, reporting date, hour, weekday and the session key.

    Sessions split at local midnight: the key joins the local date, user and
    session ids with '_', a NULL part being ''.
    """
    local = to_local(F.col("timestamp"), tz)
    ev = ev.withColumn("timestamp_cet", local)
    day = F.to_date(F.col("timestamp_cet"))
    return ev.withColumns({
        "session_date": day,
        "event_hour": F.hour("timestamp_cet").cast("int"),
        "event_weekday": weekday_name(day),
        "event_weekday_num": weekday_num(day).cast("int"),
        "session_key": F.concat_ws(
            "_",
            F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("")),
            F.coalesce(F.col("user_id"), F.lit("")),
            F.coalesce(F.col("session_id"), F.lit("")),
        ),
    })


def org_validity(org: DataFrame, fields=settings.ORG_FIELDS) -> DataFrame:
    """Organisation history as month ranges per person.

    Snapshots become one row per normalised person and month. A range runs from
    a snapshot's month to the next snapshot's month; each attribute is the
    snapshot's value or, when NULL, the next snapshot's. Before the first
    snapshot, that snapshot's own values apply. Output: ``gpn``, ``lo`` and
    ``hi`` month indexes (``hi`` exclusive, NULL open) and the visitor columns.
    """
    src = [s for s, _ in fields]
    snaps = (
        org.select(
            normalize_gpn(F.col("gpn")).alias("gpn"),
            (F.col("snapshot_year") * 12 + F.col("snapshot_month") - 1).alias("m"),
            *[F.col(s) for s in src],
        )
        .filter(F.col("gpn").isNotNull() & F.col("m").isNotNull())
    )
    # One snapshot per person and month: exact repeats collapse; conflicting rows
    # resolve per attribute to the largest value so the choice is deterministic.
    snaps = snaps.groupBy("gpn", "m").agg(*[F.max(s).alias(s) for s in src])
    by_month = Window.partitionBy("gpn").orderBy("m")
    visitor = [v for _, v in fields]
    ranged = snaps.select(
        "gpn", "m",
        F.lead("m").over(by_month).alias("next_m"),
        F.row_number().over(by_month).alias("_rank"),
        *[F.col(s).alias(f"_own_{v}") for s, v in fields],
        *[F.lead(s).over(by_month).alias(f"_next_{v}") for s, v in fields],
    )
    # One window pass emits each snapshot's range and, for a person's first
    # snapshot, also the open range before it with that snapshot's own values.
    regular = F.struct(
        F.col("m").alias("lo"), F.col("next_m").alias("hi"),
        *[F.coalesce(F.col(f"_own_{v}"), F.col(f"_next_{v}")).alias(v) for v in visitor],
    )
    before_first = F.struct(
        F.lit(None).cast("int").alias("lo"), F.col("m").alias("hi"),
        *[F.col(f"_own_{v}").alias(v) for v in visitor],
    )
    rows = F.when(F.col("_rank") == 1, F.array(before_first, regular)).otherwise(F.array(regular))
    return ranged.select("gpn", F.inline(rows)).select("gpn", "lo", "hi", *visitor)


def enrich_org_asof(ev: DataFrame, org: DataFrame, fields=settings.ORG_FIELDS) -> DataFrame:
    """Adds the visitor's organisation attributes as of the event's UTC month.

    Each event matches at most one month range of its person, so this is a left
    equi-join on the person with a range condition: Spark hashes the ranges by
    person and compares an event only with that person's few ranges. Adaptive
    execution splits a person whose events crowd one partition.
    """
    visitor = [v for _, v in fields]
    ranges = org_validity(org, fields).select(
        F.col("gpn").alias("_gpn"),
        F.coalesce(F.col("lo"), F.lit(-1)).alias("_lo"),
        F.coalesce(F.col("hi"), F.lit(2**31 - 1)).alias("_hi"),
        *visitor,
    )
    month = month_index(F.col("timestamp"))
    # Events without a person match no range. Their join key is spread over
    # hash-derived values no range carries, so they do not all shuffle into the
    # partition of the NULL key.
    spread = F.concat(F.lit("\u0000"), F.pmod(F.xxhash64(*ev.columns), F.lit(4096)).cast("string"))
    ev = ev.withColumns({"_month": month, "_person": F.coalesce(F.col("gpn"), spread)})
    # A person has few ranges, so hashing these spares sorting all events by person.
    ranges = ranges.hint("shuffle_hash")
    cond = (
        (F.col("_person") == F.col("_gpn"))
        & (F.col("_month") >= F.col("_lo"))
        & (F.col("_month") < F.col("_hi"))
    )
    return ev.join(ranges, cond, "left").drop("_person", "_gpn", "_lo", "_hi", "_month")


def _order_struct(order_cols: list[str]) -> Column:
    # Struct comparison puts NULL fields first, as the ascending NULLS FIRST order does.
    return F.struct(*[F.col(c) for c in order_cols])


def mark_large_sessions(ev: DataFrame, large_session: int) -> DataFrame:
    """Adds ``_large``: whether the event's ``session_key`` has more than ``large_session`` events.

    Sessions are counted by a hash of their key, which is short to shuffle. Should two share a
    hash, both may count as large. Few sessions can be large, so the list is broadcast.
    """
    session = F.xxhash64("session_key")
    large = ev.groupBy(session.alias("_session")).count().where(F.col("count") > large_session).select("_session")
    marked = ev.join(F.broadcast(large), session == F.col("_session"), "left")
    return marked.withColumn("_large", F.col("_session").isNotNull()).drop("_session")


def sequence_events(ev: DataFrame, cap_sec: float = settings.READ_DWELL_CAP_SEC,
                    tie_break: tuple[str, ...] = (),
                    slice_sec: int = settings.SESSION_SLICE_SEC, slice_chars: int = 12,
                    large_session: int = settings.LARGE_SESSION_EVENTS) -> DataFrame:
    """Adds order, previous event, gaps, gap bucket and read dwell within each session.

    Rows order by timestamp then label (NULLs first) and then ``tie_break``
    columns. Dwell is the capped time to the next event of the session, only on
    reads; a read that ends the session has no dwell.

    A session may be very large (a shared kiosk account), and a window never
    splits its partition. So the window of a session with more than ``large_session``
    events runs per time slice of ``slice_sec`` seconds, and the slices are stitched
    together: a per-slice summary (row count, first and last row) gives each slice its
    row offset and the neighbouring rows across its edges. A session spans one local
    day, so it splits into at most 86,400 / ``slice_sec`` parts. Rows without a
    timestamp are sliced by the first ``slice_chars`` characters of their label.
    Other sessions are one slice and need no summary.
    """
    order_cols = ["timestamp", "label", *tie_break]
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ev = mark_large_sessions(ev, large_session)
    seconds = F.coalesce(F.floor(F.unix_seconds(F.col("timestamp")) / F.lit(slice_sec)), F.lit(-1))
    # Without a time, rows order by label, so labels with the same start form a slice.
    start = F.when(F.col("timestamp").isNull(), F.substring("label", 1, slice_chars))
    ev = ev.withColumns({
        "_slice": F.when(F.col("_large"), seconds).otherwise(0).cast("bigint"),
        "_label_slice": F.coalesce(F.when(F.col("_large"), start), F.lit("")),
    })
    part = ["session_key", "_slice", "_label_slice"]
    w = Window.partitionBy(*part).orderBy(*order)
    local = ev.withColumns({
        "_pos": F.row_number().over(w),
        "_prev_ts": F.lag("timestamp").over(w),
        "_prev_name": F.lag("name").over(w),
        "_next_ts": F.lead("timestamp").over(w),
        "_next_action": F.lead("action_type").over(w),
        "_next_story": F.lead("story_id").over(w),
        "_has_next": F.lead(F.lit(1)).over(w).isNotNull(),
    })

    # The values needed follow the order columns, so that one row is kept for each end, not two.
    row = _order_struct(list(dict.fromkeys([*order_cols, "name", "action_type", "story_id"])))
    slices = ev.where("_large").groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"), F.max(row).alias("_last"), F.min(row).alias("_first"),
    ).withColumns({
        "_last": F.struct("_last.timestamp", "_last.name"),
        "_first": F.struct("_first.timestamp", "_first.action_type", "_first.story_id"),
    })
    ws = Window.partitionBy("session_key").orderBy("_slice", "_label_slice")
    edges = slices.select(
        *part,
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.lag("_last").over(ws).alias("_before"),
        F.lead("_first").over(ws).alias("_after"),
    )
    seq = local.join(edges, part, "left")

    at_start = F.col("_pos") == 1
    prev_ts = F.when(at_start, F.col("_before.timestamp")).otherwise(F.col("_prev_ts"))
    prev_name = F.when(at_start, F.col("_before.name")).otherwise(F.col("_prev_name"))
    has_next = F.col("_has_next") | F.col("_after").isNotNull()
    next_ts = F.when(F.col("_has_next"), F.col("_next_ts")).otherwise(F.col("_after.timestamp"))
    next_action = F.when(F.col("_has_next"), F.col("_next_action")).otherwise(F.col("_after.action_type"))
    next_story = F.when(F.col("_has_next"), F.col("_next_story")).otherwise(F.col("_after.story_id"))

    ms = F.unix_millis(F.col("timestamp"))
    gap = ms - F.unix_millis(prev_ts)
    bucket = F.when(prev_ts.isNull(), F.lit(settings.FIRST_EVENT_BUCKET))
    for label, upper in settings.GAP_BUCKETS:
        bucket = bucket.when(gap < upper, F.lit(label)) if upper is not None else bucket.otherwise(F.lit(label))
    is_read = F.col("action_type") == "Read"
    to_next = F.unix_millis(next_ts) - ms
    dwell = F.least(to_next / F.lit(1000.0), F.lit(float(cap_sec)))
    out = seq.withColumns({
        "event_order": (F.coalesce("_offset", F.lit(0)) + F.col("_pos")).cast("bigint"),
        "prev_event": prev_name,
        "prev_timestamp": prev_ts,
        "ms_since_prev_event": gap.cast("bigint"),
        "sec_since_prev_event": (gap / F.lit(1000.0)).cast("double"),
        "time_since_prev_bucket": bucket,
        "read_duration_sec": F.when(is_read & to_next.isNotNull(), dwell).cast("double"),
        "read_next_action": F.when(
            is_read,
            F.when(~has_next, F.lit(settings.SESSION_END))
            .when(next_action.isNull(), F.lit(settings.UNKNOWN_NEXT))
            .otherwise(next_action),
        ),
        "read_next_story_id": F.when(is_read, next_story),
    })
    return out.drop("_large", "_slice", "_label_slice", "_pos", "_prev_ts", "_prev_name", "_next_ts", "_next_action",
                    "_next_story", "_has_next", "_offset", "_before", "_after")


def drop_identifiers(ev: DataFrame) -> DataFrame:
    """Removes every raw personnel-number and email column, in any letter case."""
    return ev.drop(*[c for c in ev.columns if is_identifier_column(c)])


def attach_stories(ev: DataFrame, catalog: DataFrame,
                   statuses: tuple[str, ...] = ("active", "deleted")) -> DataFrame:
    """Adds story title, status and deletion date for catalog stories of ``statuses``.

    The catalog is one row per story, so the join keeps the event count; its
    size decides between a broadcast and a shuffled join.
    """
    stories = catalog.filter(F.col("status").isin(*statuses)).select(
        "story_id",
        F.col("story_title"),
        F.col("status").alias("story_status"),
        F.col("deleted_date").alias("story_deleted_date"),
    )
    return ev.join(stories, "story_id", "left")


def tag_exclusions(ev: DataFrame, funnel=settings.FUNNEL_ACTIONS) -> DataFrame:
    """Adds ``exclusion_reason``: the first reason an event is not reportable, or NULL."""
    action = F.col("action_type")
    is_funnel = action.isin(*funnel)
    reason = (
        F.when(action.isNull() | (action == settings.OTHER_ACTION), F.lit("Other"))
        .when(action == "Cancel", F.lit("Cancel"))
        .when(F.col("story_title").isNull() & ~is_funnel, F.lit("No story title"))
        .when(
            F.col("story_deleted_date").isNotNull()
            & (F.to_date(F.col("timestamp")) > F.col("story_deleted_date")),
            F.lit("Post-delete"),
        )
        .when(F.col("story_id").isNull() & ~is_funnel, F.lit("No story ID"))
    )
    return ev.withColumn("exclusion_reason", reason)

"""Raw telemetry: property extraction, flat exports, redaction and privacy-aware rollups.

Property bags are decoded per row with JSON functions (no shuffle). Rollups
group by many text keys with HyperLogLog sketches of users and sessions, which
Spark combines map-side, and suppress groups with too few estimated users.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens import settings
from storylens.functions import props as P
from storylens.functions.identity import sha256_hex
from storylens.functions.measures import exact_median, pct
from storylens.operators.sketches import suppress_small_groups

FIELDS = (*settings.PAGE_FIELDS, *settings.VIDEO_FIELDS, *settings.SEARCH_FIELDS)


def lookback_start(as_of: _dt.date = settings.DEFAULT_AS_OF,
                   days: int = settings.TELEMETRY_LOOKBACK_DAYS) -> Column:
    """Start of a look-back window as a UTC timestamp literal."""
    start = _dt.datetime.combine(as_of - _dt.timedelta(days=days), _dt.time())
    return F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def extract_dimensions(raw: DataFrame) -> DataFrame:
    """Adds the 30 page, video and search fields as text ('' when missing)."""
    cp = P.custom_props(F.col("customDimensions"))
    ev = raw.withColumn("_cp", cp)
    cpc = F.col("_cp")
    ev = ev.withColumns({
        "_sq": P.sub_bag(cpc, "searchQuery"),
        "_sp": P.sub_bag(cpc, "searchPerformance"),
        "_si": P.sub_bag(cpc, "searchResultsInteraction"),
        "_ud": P.sub_bag(cpc, "userDetails"),
    })
    ev = ev.withColumn("_cr", P.sub_bag(F.col("_si"), "clickedResult"))
    t = P.text_or_empty
    nested_query = P.member(F.col("_sq"), "queryText")
    values = {f: t(P.member(cpc, f)) for f in (*settings.PAGE_FIELDS, *settings.VIDEO_FIELDS)}
    values.update({
        "deviceType": t(P.member(cpc, "deviceType")),
        "queryText": F.when(F.coalesce(nested_query, F.lit("")) != "", nested_query)
        .otherwise(t(P.member(cpc, "queryText"))),
        "queryLanguage": t(P.member(F.col("_sq"), "queryLanguage")),
        "queryLengthChars": t(P.member(F.col("_sq"), "queryLengthChars")),
        "queryLengthWords": t(P.member(F.col("_sq"), "queryLengthWords")),
        "searchLatency": t(P.member(F.col("_sp"), "searchLatency")),
        "searchAccuracy": t(P.member(F.col("_sp"), "searchAccuracy")),
        "clickedTAB": t(P.member(F.col("_si"), "clickedTAB")),
        "appliedFilter": t(P.member(F.col("_si"), "appliedFilter")),
        "clickedPosition": t(P.member(F.col("_si"), "clickedPosition")),
        "totalResultCount": t(P.member(F.col("_si"), "totalResultCount")),
        "resultTitle": t(P.member(F.col("_cr"), "resultTitle")),
        "resultUrl": t(P.member(F.col("_cr"), "resultUrl")),
        "department": t(P.member(F.col("_ud"), "department")),
    })
    return ev.withColumns(values).drop("_sq", "_sp", "_si", "_ud", "_cr")


def dimension_columns(raw: DataFrame) -> DataFrame:
    """The envelope columns and the 30 extracted fields."""
    return extract_dimensions(raw).select(
        "timestamp", "name", "user_Id", "session_Id", *FIELDS)


def click_export(raw: DataFrame, site: str, as_of: _dt.date = settings.DEFAULT_AS_OF,
                 lookback_days: int = settings.TELEMETRY_LOOKBACK_DAYS) -> DataFrame:
    """Recent click events of one site with every property as a 'CP_' map entry, newest first."""
    cp = P.custom_props(F.col("customDimensions"))
    rows = raw.filter((F.col("name") == "click_event")
                      & (F.col("timestamp") >= lookback_start(as_of, lookback_days)))
    rows = rows.withColumn("_cp", cp).filter(
        F.coalesce(P.member(F.col("_cp"), "PageURL").contains(site), F.lit(False)))
    text = F.concat(F.date_format("timestamp", "dd/MM/yyyy HH:mm:ss.SSSSSS"), F.lit("0"))
    return rows.select(
        text.alias("timestamp_utc"), "name", "client_CountryOrRegion", "user_Id", "session_Id",
        F.transform_keys(F.col("_cp"), lambda k, v: F.concat(F.lit("CP_"), k)).alias("props"),
        F.col("timestamp").alias("_ts"),
    ).orderBy(F.col("_ts").desc()).drop("_ts")


def widen_props(df: DataFrame, keys: list[str], props_col: str = "props") -> DataFrame:
    """One text column per property key, after the envelope columns."""
    env = [c for c in df.columns if c != props_col]
    return df.select(*env, *[F.try_element_at(F.col(props_col), F.lit(k)).alias(k) for k in keys])


def prop_keys(df: DataFrame, props_col: str = "props") -> DataFrame:
    """Distinct property keys of a map column (bounded by the property schema)."""
    return df.select(F.explode(F.map_keys(F.col(props_col))).alias("key")).distinct().orderBy("key")


def redacted_export(raw: DataFrame, as_of: _dt.date = settings.DEFAULT_AS_OF,
                    lookback_days: int = settings.TELEMETRY_LOOKBACK_DAYS, depth: int = 3,
                    salt: str | None = None) -> DataFrame:
    """Telemetry with properties flattened to ``depth`` levels, emails dropped and GPNs hashed."""
    rows = raw.filter(F.col("timestamp") >= lookback_start(as_of, lookback_days))

    def hash_fn(c):
        return sha256_hex(c, salt)

    env = P.envelope(F.col("customDimensions"))
    others = F.map_filter(env, lambda k, v: k != "CustomProps")
    cp_entries = P.redact_flatten(P.custom_props(F.col("customDimensions")), "CP_", depth, hash_fn)
    env_entries = P.redact_flatten(others, "", 1, hash_fn)
    entries = F.concat(cp_entries, env_entries)
    return rows.select(
        "timestamp", "name", "user_Id", "session_Id", "client_CountryOrRegion",
        P.entries_to_map(entries).alias("props"),
    )


def discover_prop_keys(raw: DataFrame, hidden=("email", "gpn")) -> DataFrame:
    """Every top-level property key with its frequency and one sample value."""
    kv = raw.select(F.explode(P.custom_props(F.col("customDimensions"))).alias("key", "value"))
    out = kv.groupBy("key").agg(F.count(F.lit(1)).alias("events"), F.min("value").alias("sample"))
    return out.select(
        "key", "events",
        F.when(F.lower(F.col("key")).isin(*hidden), F.lit(None).cast("string"))
        .otherwise(F.col("sample")).alias("sample"),
    ).orderBy(F.col("events").desc(), "key")


def _rollup(raw: DataFrame, keys: list[str], count_name: str, where: Column | None,
            k: int | None, as_of: _dt.date, lookback_days: int,
            lg_k: int = settings.SKETCH_LG_K) -> DataFrame:
    rows = extract_dimensions(raw.filter(F.col("timestamp") >= lookback_start(as_of, lookback_days)))
    rows = rows.withColumn("day", F.to_date("timestamp"))
    if where is not None:
        rows = rows.filter(where)
    out = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_Id", lg_k)).alias("est_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("session_Id", lg_k)).alias("est_sessions"),
    )
    return out if k is None else suppress_small_groups(out, "est_users", k)


def is_search() -> Column:
    return F.col("name").startswith("SEARCH")


SEARCH_DAILY_KEYS = ["day", "name", "client_CountryOrRegion", "deviceType", "queryText",
                     "queryLanguage", "searchLatency", "clickedTAB", "appliedFilter"]
DAILY_ROLLUP_KEYS = ["day", "client_CountryOrRegion", "name", *settings.PAGE_FIELDS,
                     *settings.VIDEO_FIELDS, "deviceType", "queryText", "queryLanguage",
                     "queryLengthChars", "queryLengthWords", "searchLatency", "searchAccuracy",
                     "clickedTAB", "appliedFilter", "clickedPosition", "resultTitle", "resultUrl",
                     "department"]
SEARCH_TERMS_KEYS = ["day", "client_CountryOrRegion", "name", "deviceType", "queryText",
                     "queryLanguage", "queryLengthChars", "queryLengthWords", "searchLatency",
                     "searchAccuracy", "clickedTAB", "appliedFilter", "department"]
SEARCH_CLICKS_KEYS = ["day", "client_CountryOrRegion", "name", "deviceType", "queryText",
                      "queryLanguage", "queryLengthChars", "queryLengthWords", "searchLatency",
                      "searchAccuracy", "clickedTAB", "appliedFilter", "clickedPosition",
                      "totalResultCount", "resultTitle", "resultUrl", "department"]


def search_daily_summary(raw: DataFrame, as_of=settings.DEFAULT_AS_OF,
                         lookback_days=settings.TELEMETRY_LOOKBACK_DAYS) -> DataFrame:
    """Daily search activity with exact counts and estimated users and sessions; no suppression."""
    return _rollup(raw, SEARCH_DAILY_KEYS, "event_count", is_search(), None, as_of, lookback_days)


def daily_event_rollup(raw: DataFrame, k: int = settings.MIN_GROUP_USERS, as_of=settings.DEFAULT_AS_OF,
                       lookback_days=settings.TELEMETRY_LOOKBACK_DAYS) -> DataFrame:
    """Daily rollup of all events by country, name and 29 fields, small groups suppressed."""
    return _rollup(raw, DAILY_ROLLUP_KEYS, "event_count", None, k, as_of, lookback_days)


def search_terms_rollup(raw: DataFrame, k: int = settings.MIN_GROUP_USERS, as_of=settings.DEFAULT_AS_OF,
                        lookback_days=settings.TELEMETRY_LOOKBACK_DAYS) -> DataFrame:
    """Daily search terms with query shape, latency, accuracy and department, suppressed."""
    return _rollup(raw, SEARCH_TERMS_KEYS, "event_count", is_search(), k, as_of, lookback_days)


def search_clicks_rollup(raw: DataFrame, k: int = settings.MIN_GROUP_USERS, as_of=settings.DEFAULT_AS_OF,
                         lookback_days=settings.TELEMETRY_LOOKBACK_DAYS) -> DataFrame:
    """Daily clicked search results by position, count, title and URL, suppressed."""
    clicked = (F.col("resultTitle") != "") | (F.col("resultUrl") != "")
    return _rollup(raw, SEARCH_CLICKS_KEYS, "click_count", is_search() & clicked, k, as_of,
                   lookback_days)


SESSION_SET_FIELDS = (
    ("name", "any"), ("deviceType", "any"), ("SiteName", "any"), ("PageName", "any"),
    ("PageURL", "any"), ("ComponentName", "any"), ("ContentType", "any"), ("ContentOwner", "any"),
    ("Link_Type", "any"), ("FileType_Label", "any"), ("NewsCategory", "any"),
    ("Video_Title", "video"), ("Video_Id", "video"), ("Video_Action", "video"),
    ("Video_Type", "video"), ("Video_Label", "video"), ("department", "search"),
    ("queryLanguage", "search"), ("clickedTAB", "search"), ("appliedFilter", "search"),
    ("resultTitle", "search"), ("resultUrl", "search"), ("queryText", "search"),
)


def session_profiles(raw: DataFrame, min_events: int = settings.MIN_SESSION_EVENTS,
                     as_of=settings.DEFAULT_AS_OF,
                     lookback_days=settings.TELEMETRY_LOOKBACK_DAYS) -> DataFrame:
    """Per telemetry session: counts, duration and sorted sets of values seen, no session id.

    The sets hold distinct values only and are combined before the shuffle, so a
    session's state is bounded by the field cardinalities, not by its number of events.
    Distinct counts are the sizes of these sets.
    """
    rows = extract_dimensions(raw.filter(F.col("timestamp") >= lookback_start(as_of, lookback_days)))
    search = is_search()
    video = F.col("customDimensions").contains("Video_Action")
    scope = {"any": F.lit(True), "video": video, "search": search}

    def nonempty(c):
        return F.when(F.col(c) != "", F.col(c))

    def value_set(field, where):
        return F.sort_array(F.collect_set(F.when(where, nonempty(field))))

    agg = rows.groupBy("session_Id").agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.min("client_CountryOrRegion").alias("country"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(search).alias("search_count"),
        F.count_if(video).alias("video_count"),
        F.count_if(~search & ~video).alias("click_count"),
        F.count_if(search & ((F.col("resultTitle") != "") | (F.col("resultUrl") != ""))).alias("result_clicks"),
        *[value_set(f, scope[s]).alias(f"set_{f}") for f, s in SESSION_SET_FIELDS],
    )
    minutes = F.floor((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(60_000_000))
    return agg.filter(F.col("total_events") >= min_events).select(
        F.to_date("_first").alias("day"), "country", "total_events", "search_count", "video_count",
        "click_count", F.size("set_queryText").cast("bigint").alias("unique_search_terms"),
        F.size("set_PageName").cast("bigint").alias("unique_pages"), "result_clicks", minutes.cast("bigint").alias("minutes"),
        *[f"set_{f}" for f, _ in SESSION_SET_FIELDS],
    )


def search_outcomes(raw: DataFrame, min_users: int = settings.MIN_GROUP_USERS,
                    slice_sec: int = settings.SESSION_SLICE_SEC) -> DataFrame:
    """Per search term: searches, users and how the searches ended.

    A search is ``clicked`` if the next search event of its session is a click on a result,
    ``retried`` if it is another search and ``abandoned`` if there is none. Equal rows count
    once. A session may be very large, so events are ordered within slices of
    ``slice_sec`` seconds, and the last event of a slice takes its successor from the
    first event of the session's next slice.
    """
    found = raw.where(F.col("name").isin("SEARCH_QUERY", "SEARCH_RESULT_CLICK") & F.col("session_Id").isNotNull())
    term = F.btrim(F.regexp_replace(F.lower("queryText"), r"[ \t\r\n]+", " "))
    events = extract_dimensions(found.distinct()).select(
        "session_Id", "user_Id", "timestamp", (F.col("name") == "SEARCH_RESULT_CLICK").alias("is_click"), term.alias("term"),
        F.floor(F.unix_seconds("timestamp") / F.lit(slice_sec)).alias("_slice"),
    )
    order = Window.partitionBy("session_Id", "_slice").orderBy("timestamp", "is_click", "term")
    event = F.struct("timestamp", "is_click")
    starts = events.groupBy("session_Id", "_slice").agg(F.min(event).alias("_start")).select(
        "session_Id", "_slice", F.lead("_start").over(Window.partitionBy("session_Id").orderBy("_slice")).alias("_after")
    )
    searches = (
        events.withColumn("_next", F.lead(event).over(order)).where("not is_click")
        .join(starts, ["session_Id", "_slice"])
        .withColumn("_next", F.coalesce("_next", "_after")).where("term <> ''")
    )
    wait = (F.unix_micros("_next.timestamp") - F.unix_micros("timestamp")) / F.lit(1e6)
    return searches.groupBy("term").agg(
        F.count("*").alias("searches"), F.count_distinct("user_Id").alias("users"),
        F.count_if(F.col("_next.is_click")).alias("clicked"), F.count_if(~F.col("_next.is_click")).alias("retried"),
        F.count_if(F.col("_next").isNull()).alias("abandoned"),
        exact_median(F.when(F.col("_next.is_click"), wait)).alias("median_sec_to_click"),
    ).where(F.col("users") >= min_users).select(
        "term", "searches", "users", "clicked", "retried", "abandoned",
        pct(F.col("clicked"), F.col("searches")).alias("success_pct"), "median_sec_to_click",
    )


def identity_comparison(raw: DataFrame, as_of=settings.DEFAULT_AS_OF,
                        lookback_days: int = settings.IDENTITY_LOOKBACK_DAYS) -> DataFrame:
    """Distinct personnel numbers against distinct user ids over recent clicks (exact)."""
    rows = raw.filter((F.col("name") == "click_event")
                      & (F.col("timestamp") >= lookback_start(as_of, lookback_days)))
    gpn = F.coalesce(P.member(P.custom_props(F.col("customDimensions")), "GPN"), F.lit(""))
    rows = rows.withColumn("_gpn", gpn)
    has = F.col("_gpn") != ""
    return rows.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct(F.when(has, sha256_hex(F.col("_gpn")))).alias("distinct_hashed_gpns"),
        F.count_distinct("user_Id").alias("distinct_user_ids"),
        F.count_if(has).alias("events_with_gpn"),
        F.count_if(~has).alias("events_without_gpn"),
    )

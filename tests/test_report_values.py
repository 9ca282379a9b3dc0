"""Report, ranking and sketch operators on eight hand-written events, checked by hand."""

import datetime as dt

import pytest

from storylens.operators import quality, reports, sketches
from storylens.plans.ingest import page_events, slice_events

D = dt.date
EVENTS = [
    # person, session, day, story, action, division, region, dwell, next action, hour
    ("a", "s1", D(2026, 2, 2), "S1", "Read", "Ops", "EMEA", 20.0, "Like", 9),
    ("a", "s1", D(2026, 2, 2), "S1", "Like", "Ops", "EMEA", None, None, 9),
    ("b", "s2", D(2026, 2, 3), "S1", "Read", "Ops", "APAC", 40.0, "Read", 10),
    ("b", "s2", D(2026, 2, 3), "S2", "Read", "Ops", "APAC", None, None, 10),
    ("a", "s3", D(2026, 2, 9), "S2", "Read", "Ops", "EMEA", 200.0, "Open Form", 11),
    ("c", "s4", D(2026, 2, 9), None, "Open Form", "IT", "EMEA", None, None, 12),
    ("c", "s4", D(2026, 2, 9), None, "Submit", "IT", "EMEA", None, None, 12),
    (None, "s5", D(2026, 2, 10), "S1", "Read", None, None, 5.0, "Like", 13),
]
EVENT_SCHEMA = (
    "person_hash string, session_key string, session_date date, story_id string, action_type string, "
    "visitor_division string, visitor_region string, read_duration_sec double, read_next_action string, event_hour int"
)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, EVENT_SCHEMA).selectExpr(
        "*", "visitor_region as visitor_country", "'click' as name", "'link' as CP_Link_Type",
        "cast(null as string) as visitor_unit", "cast(null as string) as visitor_area",
        "cast(null as string) as visitor_sector",
    ).cache()


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [("S1", "First", "active", "Ops", "EMEA", D(2026, 2, 2), None, None),
         ("S2", None, "deleted", "Ops", "", D(2026, 2, 2), D(2026, 2, 13), None),
         ("S3", "Third", "deleted", None, "EMEA", D(2026, 2, 2), D(2026, 2, 23), "a"),
         ("S4", None, "pending", "Ops", "EMEA", None, None, None)],
        "story_id string, story_title string, status string, author_division string, author_region string, "
        "created date, deleted_date date, deleted_by string",
    ).cache()


def rows(frame, *columns):
    return [tuple(row) for row in (frame.select(*columns) if columns else frame).collect()]


def test_weekly_trend_tells_new_from_returning(events):
    found = rows(reports.weekly_trend(events), "week", "first_date", "clicks", "uv", "new_visitors",
                 "returning_visitors", "reads", "likes", "submits")
    assert found == [(202606, D(2026, 2, 2), 4, 2, 2, 0, 3, 1, 0), (202607, D(2026, 2, 9), 4, 2, 1, 1, 2, 0, 1)]


def test_catalog_summary(spark, catalog):
    newest = spark.createDataFrame([("S1",), ("S2",), ("S4",)], "story_id string")
    assert rows(reports.catalog_summary(catalog, newest)) == [(1, 2, 1, 3, 4, 1, 1, 16.0)]


def test_stories_by_author(catalog):
    found = rows(reports.stories_by_author(catalog), "dimension", "value", "stories")
    assert sorted(found) == [
        ("division", "(Unknown)", 1), ("division", "Ops", 2), ("division", "Total", 3),
        ("region", "(Unknown)", 1), ("region", "EMEA", 2), ("region", "Total", 3),
    ]


def test_story_performance(events, catalog):
    found = rows(reports.story_performance(events, catalog, D(2026, 2, 6)), "story_id", "reads", "unique_readers",
                 "likes", "like_rate", "lifespan_days", "reads_per_day", "median_dwell_sec")
    assert sorted(found) == [("S1", 3, 2, 1, 0.5, 5, 0.6, 20.0), ("S2", 2, 2, 0, 0.0, 10, 0.2, 200.0)]


def test_key_performance(spark, events):
    keys = spark.createDataFrame([("S1", "News"), ("S2", "News"), ("S2", "Tech"), ("S3", "Idle")],
                                 "story_id string, key string")
    found = rows(reports.key_performance(events, keys), "key", "stories", "interactions", "active_visitors",
                 "reads", "likes", "reads_per_story")
    assert sorted(found) == [("Idle", 1, 0, 0, 0, 0, 0.0), ("News", 2, 6, 2, 5, 1, 2.5), ("Tech", 1, 2, 2, 2, 0, 2.0)]


def test_segment_interactions(events):
    found = rows(reports.segment_interactions(events), "dimension", "value", "active_visitors", "reads", "likes",
                 "visitor_share_pct")
    assert sorted(found) == [
        ("division", "(Unknown)", 0, 1, 0, 0.0), ("division", "Ops", 2, 4, 1, 100.0), ("division", "Total", 2, 5, 1, 100.0),
        ("region", "(Unknown)", 0, 1, 0, 0.0), ("region", "APAC", 1, 2, 0, 50.0), ("region", "EMEA", 1, 2, 1, 50.0),
        ("region", "Total", 2, 5, 1, 100.0),
    ]
    empty = rows(reports.segment_interactions(events.limit(0)), "dimension", "value", "active_visitors", "reads")
    assert sorted(empty) == [("division", "Total", 0, 0), ("region", "Total", 0, 0)]


def test_conversion_funnels(events):
    found = rows(reports.conversion_funnels(events), "funnel", "step", "people", "pct_of_previous")
    assert [row[:3] for row in found] == [
        ("engagement", "All visitors", 3), ("engagement", "Read", 2), ("engagement", "Like", 1),
        ("invite", "All visitors", 3), ("invite", "Open Invite", 0), ("invite", "Send Invite", 0),
        ("submission", "All visitors", 3), ("submission", "Open Form", 1), ("submission", "Submit", 1),
    ]
    assert found[0][3] is None and found[2][3] == 50.0 and found[8][3] == 100.0


def test_read_followup_crosstab(events):
    found = rows(reports.read_followup_crosstab(events), "bucket", "read_next_action", "reads", "bucket_total", "share_pct")
    assert len(found) == 15
    assert [row for row in found if row[2]] == [
        ("5 - 15s", "Like", 1, 1, 100.0), ("15 - 30s", "Like", 1, 1, 100.0), ("30 - 60s", "Read", 1, 1, 100.0),
        ("1 - 5 min", "Open Form", 1, 1, 100.0),
    ]


def test_shares_within_a_group(events):
    found = rows(reports.event_name_shares(events, within=("visitor_division",)).where("dimension = 'action_type'"),
                 "visitor_division", "value", "events", "pct")
    assert found == [(None, "Read", 1, 100.0), ("IT", "Open Form", 1, 50.0), ("IT", "Submit", 1, 50.0),
                     ("Ops", "Read", 4, 80.0), ("Ops", "Like", 1, 20.0)]


def test_calendar_has_every_hour(events):
    found = reports.calendar_activity(events)
    assert found.count() == 9 * 24
    assert rows(found.where("events > 0"), "date", "hour", "weekday_name", "events", "uv")[:2] == [
        (D(2026, 2, 2), 9, "Monday", 2, 1), (D(2026, 2, 3), 10, "Tuesday", 2, 1)]


def test_display_labels(events, catalog):
    found = rows(quality.story_display_labels(events, catalog).where("visitor_region is null or story_id is null"),
                 "story_label", "action_label", "division_label", "region_label", "events")
    assert sorted(found, key=str) == [("First", "Read", "(unknown)", "(unknown)", 1), (None, "Open Form", "IT", "EMEA", 1),
                                      (None, "Submit", "IT", "EMEA", 1)]


def test_slices_and_pages(events):
    part = slice_events(events, D(2026, 2, 3), D(2026, 2, 9), ("Read",), "S2")
    assert sorted(rows(part, "person_hash", "session_date")) == [("a", D(2026, 2, 9)), ("b", D(2026, 2, 3))]
    ordered = events.selectExpr("*", "cast(session_date as timestamp) as timestamp_cet", "event_hour as event_order")
    assert rows(page_events(ordered, 2, 1), "session_key") == [("s3",), ("s4",)]


def test_sketch_input_keeps_funnel_actions_and_known_stories(events, catalog):
    kept = sketches.sketch_input(events, catalog.where("story_id = 'S2'"))
    assert sorted(rows(kept, "story_id", "action_type"), key=str) == [
        ("S2", "Read"), ("S2", "Read"), (None, "Open Form"), (None, "Submit")]


def test_visitor_sketches_by_dimension_and_cube(events):
    cells = sketches.build_sketch_cells(events)
    summary = rows(sketches.uv_by_dimension(cells))
    assert {("overall", "total", 8, 3), ("division", "Ops", 5, 2), ("division", None, 1, 0),
            ("month", "2026-02", 8, 3), ("story", "S1", 4, 2)} <= set(summary)
    cube = sketches.uv_cube(cells)
    assert cube.select("grouping").distinct().count() == 32
    found = set(rows(cube, "grouping", "story_id", "visitor_division", "event_count", "hll_uv"))
    assert {("(overall)", None, None, 8, 3), ("story_id,visitor_division", "S1", "Ops", 3, 2),
            ("story_id,visitor_division", "S1", None, 1, 0)} <= found


def test_exact_and_estimated_visitors(events):
    found = rows(sketches.compare_uv(events, sketches.build_sketch_cells(events), top_n=1))
    assert sorted(found, key=str) == sorted([
        ("overall", None, 3, 3, 0, 0.0), ("month", "2026-02", 3, 3, 0, 0.0), ("story", "S1", 2, 2, 0, 0.0),
        ("action", "Read", 2, 2, 0, 0.0), ("action", "Like", 1, 1, 0, 0.0), ("action", "Open Form", 1, 1, 0, 0.0),
        ("action", "Submit", 1, 1, 0, 0.0), ("division", "Ops", 2, 2, 0, 0.0), ("division", "IT", 1, 1, 0, 0.0),
        ("division", None, 0, 0, 0, None), ("division_action", "Ops | Read", 2, 2, 0, 0.0),
        ("division_action", "Ops | Like", 1, 1, 0, 0.0), ("division_action", "IT | Open Form", 1, 1, 0, 0.0),
        ("division_action", "IT | Submit", 1, 1, 0, 0.0), ("division_action", "NULL | Read", 0, 0, 0, None),
    ], key=str)

"""Telemetry operators on small made-up events, checked by hand."""

import datetime as dt
import json

import pytest

from storylens.operators import telemetry

DAY = dt.datetime(2026, 4, 20, 8, 0)


def event(minute, name, user, session, country="CH", **props):
    dimensions = json.dumps({"CustomProps": json.dumps(props)})
    return DAY + dt.timedelta(minutes=minute), name, user, session, country, dimensions


def search(minute, user, session, text, **props):
    return event(minute, "SEARCH_QUERY", user, session, searchQuery={"queryText": text}, **props)


# All users, addresses and numbers are made up for the test.
EVENTS = [
    search(0, "u1", "s1", "holiday", userDetails={"department": "HR"}),
    search(1, "u2", "s2", "holiday", userDetails={"department": "HR"}),
    search(2, "u1", "s1", "salary", searchResultsInteraction={"clickedResult": {"resultTitle": "Pay"}}),
    event(5, "click_event", "u1", "s1", PageName="Home", PageURL="https://intranet.test/home", GPN="00000001"),
    event(9, "click_event", "u1", "s1", "AT", PageName="News", PageURL="https://other.test/", Email="a@b.test"),
    event(9, "page_view", "u3", None, Video_Action="play", Video_Title="Intro"),
    (DAY - dt.timedelta(days=200), "click_event", "u9", "s9", "CH", "not json"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(
        EVENTS, "timestamp timestamp, name string, user_Id string, session_Id string, "
        "client_CountryOrRegion string, customDimensions string").cache()


def rows(frame, *columns):
    return [tuple(row) for row in frame.select(*columns).collect()]


def test_fields_come_from_nested_members(raw):
    found = rows(telemetry.dimension_columns(raw).where("session_Id = 's1' and name like 'SEARCH%'").orderBy("timestamp"),
                 "queryText", "department", "resultTitle", "PageName")
    assert found == [("holiday", "HR", "", ""), ("salary", "", "Pay", "")]
    unreadable = telemetry.dimension_columns(raw).where("user_Id = 'u9'")
    assert rows(unreadable, "PageName", "queryText") == [("", "")]


def test_click_export_widens_to_requested_properties(raw):
    found = telemetry.click_export(raw, "intranet.test")
    assert rows(telemetry.widen_props(found, ["CP_PageName", "CP_Absent"]), "timestamp_utc", "CP_PageName", "CP_Absent") == [
        ("20/04/2026 08:05:00.0000000", "Home", None)]
    assert [key for key, in rows(telemetry.prop_keys(found), "key")] == ["CP_GPN", "CP_PageName", "CP_PageURL"]


def test_property_keys_hide_personal_samples(raw):
    found = {key: (events, sample) for key, events, sample in rows(telemetry.discover_prop_keys(raw), "key", "events", "sample")}
    assert found["PageName"] == (2, "Home")
    assert found["GPN"] == (1, None) and found["Email"] == (1, None)


def test_search_summary_counts_every_group(raw):
    found = rows(telemetry.search_daily_summary(raw), "queryText", "event_count", "est_users", "est_sessions")
    assert sorted(found) == [("holiday", 2, 2, 2), ("salary", 1, 1, 1)]


def test_rollups_drop_groups_with_too_few_users(raw):
    assert rows(telemetry.search_terms_rollup(raw, k=2), "queryText", "department", "event_count", "est_users") == [
        ("holiday", "HR", 2, 2)]
    assert telemetry.search_clicks_rollup(raw, k=2).count() == 0
    assert rows(telemetry.search_clicks_rollup(raw, k=1), "queryText", "resultTitle", "click_count") == [
        ("salary", "Pay", 1)]
    assert rows(telemetry.daily_event_rollup(raw, k=2), "name", "queryText", "event_count") == [
        ("SEARCH_QUERY", "holiday", 2)]


def test_session_profiles_describe_long_sessions(raw):
    found = telemetry.session_profiles(raw, min_events=2)
    assert rows(found, "country", "total_events", "search_count", "video_count", "click_count", "unique_search_terms",
                "unique_pages", "result_clicks", "minutes", "set_PageName", "set_queryText", "set_Video_Title") == [
        ("AT", 4, 2, 0, 2, 2, 2, 1, 9, ["Home", "News"], ["holiday", "salary"], [])]
    alone = telemetry.session_profiles(raw, min_events=1).where("video_count = 1")
    assert rows(alone, "total_events", "set_Video_Title") == [(1, ["Intro"])]


def test_identity_comparison(raw):
    found = rows(telemetry.identity_comparison(raw), "total_events", "distinct_hashed_gpns", "distinct_user_ids",
                 "events_with_gpn", "events_without_gpn")
    assert found == [(2, 1, 1, 1, 1)]

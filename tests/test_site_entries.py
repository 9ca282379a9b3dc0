"""Where visits to the story site come from, against a walk through every session."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from storylens.operators.journeys import site_entries

SCHEMA = "timestamp timestamp, name string, user_Id string, session_Id string, client_CountryOrRegion string, customDimensions string"


def walk(events):
    """Visits, visitors and visits with a read per source, event by event."""
    sessions, found = defaultdict(list), defaultdict(lambda: [0, set(), 0])
    for event in set(events):
        if event[3] is not None and event[1] != "ClientError":
            sessions[event[3]].append(event)
    for session in sessions.values():
        source, visit = ("(session start)", "", ""), None
        for event in sorted(session, key=lambda e: (e[0], e[1], e[5])):
            text = json.loads(event[5]).get("CustomProps", "")
            page = json.loads(text) if text.startswith("{") else {}
            if "/sites/s-02/" not in page.get("PageURL", ""):
                source, visit = (event[1], page.get("SiteName", ""), page.get("PageName", "")), None
                continue
            if visit is None:
                visit = {"read": False}
                found[source][0] += 1
            if event[2]:
                found[source][1].add(event[2])
            if page.get("Link_label") == "15Read full story" and not visit["read"]:
                visit["read"] = True
                found[source][2] += 1
    return {source: (n, len(users), reads, pytest.approx(100 * reads / n)) for source, (n, users, reads) in found.items()}


@pytest.mark.parametrize("slice_sec", [7, 60, 100000])
def test_entries_equal_a_walk_through_each_session(spark, slice_sec):
    draw, start, events = random.Random(3), dt.datetime(2026, 3, 1, 23, 50), []
    for session in range(12):
        for second in draw.sample(range(900), 60):
            page = {
                "PageURL": draw.choice(["https://x/sites/s-02/a", "https://x/sites/s-02/b", "https://x/sites/S-02/", "https://x/"]),
                "SiteName": draw.choice(["News", "Home"]), "PageName": draw.choice(["One", "Two"]),
                "Link_label": draw.choice(["15Read full story", "15Like", "close", "close", "close"]),
            }
            bag = draw.choice([json.dumps(page)] * 9 + ["n/a"])
            events.append((
                start + dt.timedelta(seconds=second), draw.choice(["click_event", "page_view", "SEARCH_QUERY", "ClientError"]),
                draw.choice(["u1", "u2", f"v{session}", None]), f"s{session}" if session else None, "CH", json.dumps({"CustomProps": bag}),
            ))
    events += events[100:160]
    got = site_entries(spark.createDataFrame(events, SCHEMA), slice_sec=slice_sec).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in got} == walk(events)


def test_no_events_give_no_entries(spark):
    assert site_entries(spark.createDataFrame([], SCHEMA)).collect() == []

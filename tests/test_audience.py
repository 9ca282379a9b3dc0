"""Retention, recommendations, exposure and search outcomes against brute force on made-up rows."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import median

import pytest

from storylens import settings
from storylens.operators import reports, telemetry

START = dt.date(2025, 12, 15)


@pytest.fixture(scope="module")
def visits():
    draw = random.Random(4)
    rows = [(f"p{draw.randrange(40)}", START + dt.timedelta(draw.randrange(20))) for _ in range(60)]
    rows += [(f"p{draw.randrange(60)}", START + dt.timedelta(42 + draw.randrange(5))) for _ in range(30)]
    return [*rows, *rows[:5], (None, START - dt.timedelta(30)), ("p1", None)]


def props(term, nested):
    inner = {"searchQuery": {"queryText": term}} if nested else {"queryText": term}
    return json.dumps({"CustomProps": json.dumps(inner)})


def test_every_search_is_clicked_retried_or_abandoned(spark):
    draw, start, events = random.Random(2), dt.datetime(2026, 3, 1, 23, 58), set()
    terms = ["holiday", " Holiday", "HOLI\tDAY", "holi  day", "pension plan", "pension\r\n plan ", "", "rare"]
    for number in range(900):
        click = draw.random() < 0.4
        events.add((
            start + dt.timedelta(seconds=draw.randrange(400)), "SEARCH_RESULT_CLICK" if click else "SEARCH_QUERY",
            f"u{draw.randrange(8)}", f"s{draw.randrange(12)}", props(draw.choice(terms[:7]), draw.random() < 0.5),
        ))
    events |= {(start, "SEARCH_QUERY", f"u{n % 4}", f"r{n}", props("rare", True)) for n in range(9)}

    def term_of(event):
        inner = json.loads(json.loads(event[4])["CustomProps"])
        return " ".join((inner.get("queryText") or inner.get("searchQuery", {}).get("queryText", "")).lower().split())

    sessions, found = defaultdict(list), defaultdict(list)
    for event in events:
        sessions[event[3]].append((event[0], event[1] == "SEARCH_RESULT_CLICK", term_of(event), event[2]))
    for own in sessions.values():
        for event, after in pairwise([*sorted(own), None]):
            if not event[1]:
                outcome = "abandoned" if after is None else "clicked" if after[1] else "retried"
                found[event[2]].append((outcome, event[3], after and (after[0] - event[0]).total_seconds()))
    expected = {}
    for term, searches in found.items():
        counts, waits = Counter(outcome for outcome, _, _ in searches), [w for o, _, w in searches if o == "clicked"]
        users = len({user for _, user, _ in searches})
        if term and users >= 5:
            expected[term] = (len(searches), users, counts["clicked"], counts["retried"], counts["abandoned"],
                              100 * counts["clicked"] / len(searches), median(waits) if waits else None)
    rows = [*events, *list(events)[:50], (start, "SEARCH_QUERY", "u1", None, props("holiday", True)),
            (start, "click_event", "u1", "s1", props("holiday", True))]
    schema = "timestamp timestamp, name string, user_Id string, session_Id string, customDimensions string"
    got = telemetry.search_outcomes(spark.createDataFrame(rows, schema)).collect()
    # Searches at one time for one term may be told apart only by their user, so users are compared in total.
    assert {row[0]: tuple(row[1:]) for row in got} == expected
    assert all(row["clicked"] + row["retried"] + row["abandoned"] == row["searches"] for row in got)
    assert "rare" not in expected and "pension plan" in expected


def test_monthly_shares_add_up(spark):
    columns = ["session_date", "visitor_division", "person_hash", "user_id", "session_key", "story_id", "action_type"]
    day, later = dt.date(2026, 1, 31), dt.date(2026, 2, 1)
    rows = [
        (day, "Ops", "a", "u", "s", "1", "Read"), (day, "IT", "a", "u", "s", "1", "Like"), (day, None, None, "u", "t", None, "Submit"),
        (day, "Ops", "b", "u", "v", "2", "Read"), (later, "Ops", "b", "u", "w", "2", "Open Invite"), (None, None, "c", "u", None, "2", "Read"),
    ]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} {'date' if c == 'session_date' else 'string'}" for c in columns))
    got = {(row["month"], row["visitor_division"]): row for row in reports.monthly_division_kpis(frame).collect()}
    assert {key: (row["events"], row["people"], row["event_share_pct"], row["people_share_pct"]) for key, row in got.items()} == {
        ("2026-01", "Ops"): (2, 2, 50.0, 100.0), ("2026-01", "IT"): (1, 1, 25.0, 50.0), ("2026-01", None): (1, 0, 25.0, 0.0),
        ("2026-02", "Ops"): (1, 1, 100.0, 100.0), (None, None): (1, 1, 100.0, 100.0),
    }
    assert got["2026-01", "Ops"]["views_per_person"] == 1.0 and settings.VISITOR_COLUMNS[0] == "visitor_division"

"""Session paths and story reach on hand-written events."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storylens.operators.journeys import reach_by_division, session_paths


def events(spark):
    def at(minute):
        return dt.datetime(2026, 2, 1, 10, minute)

    # Made-up clicks: session, time, action, story, person, division.
    rows = [
        ("s1", at(0), "Read", "15", "p1", "A"), ("s1", at(1), "Read", "15", "p1", "A"),
        ("s1", at(2), "Like", "15", "p1", "A"), ("s1", at(3), "Read", "16", "p1", "A"),
        ("s2", at(0), "Read", "7", "p2", "B"), ("s2", at(1), "Like", "7", "p2", "B"), ("s2", at(2), "Read", "9", "p2", "B"),
        ("s3", at(0), "Submit", None, None, None), ("s4", at(0), "Like", "15", "p3", None),
    ]
    return spark.createDataFrame(
        rows, "session_key string, timestamp timestamp, action_type string, story_id string, person_hash string,"
        " visitor_division string",
    ).withColumns({"label": F.col("action_type"), "story_title": F.concat(F.lit("Story "), "story_id")})


@pytest.mark.parametrize("slice_sec", [60, 120, 100000])
def test_session_paths(spark, slice_sec):
    got = {row.path: tuple(row)[1:] for row in session_paths(events(spark), slice_sec, large_session=0).collect()}
    assert got == {
        "Read #1 > Like #1 > Read #2": (3, 2, 2, 2, 50.0), "Submit": (1, 0, 1, 0, 25.0), "Like #1": (1, 1, 1, 1, 25.0),
    }


def test_reach_by_division(spark):
    got = {(row.story_id, row.visitor_division): (row.readers, row.active_visitors, row.reach_pct)
           for row in reach_by_division(events(spark)).collect()}
    assert len(got) == 4 * 3
    assert got["15", "A"] == (1, 1, 100.0)
    assert got["15", "(Unknown)"] == (0, 1, 0.0)
    assert got["7", "B"] == (1, 1, 100.0)


@pytest.mark.parametrize("large_session", [0, 2])
def test_large_sessions_are_cut_into_slices(spark, large_session):
    got = [sorted(map(tuple, session_paths(events(spark), 60, size).collect())) for size in (large_session, 100)]
    assert got[0] == got[1]

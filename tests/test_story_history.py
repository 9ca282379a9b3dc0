"""Periods of story states over successive list exports."""

import datetime as dt
import random

from storylens.operators.catalog import story_history

SCHEMA = "ID string, list_date date, Status_Id string, TopicKeys string, Division string, Region string, Modified string"
DAYS = [dt.date(2026, month, 1) for month in range(1, 7)]


def test_periods_equal_the_states_of_every_export(spark):
    draw, rows = random.Random(1), []
    for story in range(40):
        for day in DAYS:
            if draw.random() < 0.7:
                rows.append((f" {story}", day, draw.choice("112"), draw.choice(["A", "A", None]), "Ops", None, None))
    rows += [("only", day, "1", "A", "Ops", "EMEA", None) for day in DAYS] + [(" ", DAYS[0], "1", "A", "Ops", "EMEA", None)]
    listed = {(row[0].strip(), row[1]): ({"1": "active", "2": "deleted"}[row[2]], row[3] or "", row[4], row[5] or "") for row in rows}
    expected = []
    for story in {row[0].strip() for row in rows} - {""}:
        periods, state = [], None
        for day in DAYS:
            now = listed.get((story, day), state and ("deleted", *state[1:]))
            if now != state:
                periods.append((day, now))
            state = now
        ends = [day for day, _ in periods[1:]] + [None]
        expected += [(story, day, end, end is None, *now) for (day, now), end in zip(periods, ends)]
    got = [tuple(row) for row in story_history(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_row_modified_last_counts_whole(spark):
    rows = [
        ("1", DAYS[0], "1", "Old", "Ops", "EMEA", "02/01/2026 09:00"), ("1 ", DAYS[0], "2", "New", None, None, "2026-01-03T09:00:00Z"),
        ("1", DAYS[0], "1", "Undated", "IT", "APAC", None),
    ]
    got = story_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(row) for row in got] == [("1", DAYS[0], None, True, "deleted", "New", "", "")]
    assert story_history(spark.createDataFrame([], SCHEMA)).collect() == []

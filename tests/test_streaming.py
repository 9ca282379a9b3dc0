"""Streams end where a batch run over the same rows does, for any batches and after restarts."""

import datetime as dt
import json
import random
from collections import Counter

import pytest

from storylens.operators.merge import merge_export_files
from storylens.session import scratch_path
from storylens.streaming.clicks import CLICK_COLUMNS, click_table, story_clicks, stream_clicks

EXPORT = "source_file string, timestamp_utc string, name string, client_CountryOrRegion string, user_Id string, session_Id string, CP_GPN string"
FILES = "file_name string, file_hash string, size_bytes long, modified_at timestamp, row_count long"


def counted(frame):
    return Counter(map(tuple, frame.collect()))


def event(day, user="u", country="DE"):
    return (f"2026-01-{day:02d}T10:00:00Z", "click_event", country, user, "s", "12")


def telemetry(number, again=0):
    draw = random.Random(number)
    inner = {"PageURL": draw.choice(["/sites/s-02/a", "/Sites/S-02/a", "/x"]), "Link_label": draw.choice(["15Read full story", "56Yes", "é"]),
             "GPN": draw.choice(["123456", "00123456", ""]), "Email": "someone@x.test"}
    if number % 7 == 0:
        inner.pop("Link_label")
    day = dt.datetime(2026, 1, 1 + number % 9, 12, 0, 0, number)
    return (day, draw.choice(["click_event", "click_event", "page_view"]), f"u{number % 5}" if number % 4 else None, None, "CH",
            json.dumps({"CustomProps": json.dumps(inner)}) if number % 11 else "n/a")


@pytest.mark.parametrize("per_trigger", [1, None])
def test_clicks_sent_again_count_once(spark, per_trigger):
    schema = "timestamp timestamp, name string, user_Id string, session_Id string, client_CountryOrRegion string, customDimensions string"
    landing, store, checkpoint = (scratch_path(spark, name) for name in ("telemetry", "clicks", "checkpoint"))
    rows = [telemetry(number) for number in range(120)]
    deliveries = [rows[:50] + rows[:9], rows[30:90], rows[60:] + rows[:3]]
    for delivery in deliveries:
        spark.createDataFrame(delivery, schema).repartition(2).write.mode("append").parquet(landing)
        stream_clicks(spark, landing, spark.createDataFrame([], schema).schema, store, checkpoint, "/sites/s-02/", per_trigger).awaitTermination()
    once = story_clicks(spark.createDataFrame(rows, schema), "/sites/s-02/").select(*CLICK_COLUMNS)
    got = counted(click_table(spark, store))
    assert got == counted(once) and 0 < sum(got.values()) < 80
    assert not any("@" in str(value) or "123456" == value for row in got for value in row)
    assert {len(row[6] or " " * 64) for row in got} == {64}

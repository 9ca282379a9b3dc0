"""Days that exports cover only in part, checked by hand."""

import datetime as dt

from storylens.operators.quality import export_gaps

ROWS = "source_file string, timestamp_utc string, name string, user_Id string, session_Id string"


def test_events_only_other_exports_hold_are_missing(spark):
    one, two, extra = "c_2026_02_01.csv", "c_2026_02_15.csv", "c_fix.csv"
    rows = [
        (one, "31/01/2026 10:00:05.1234567", "click", "u", "s"), (one, "31/01/2026 10:00:05.1234567", "click", "u", "s"),
        (two, "31.01.2026 10:00", "click", "u", "s"), (two, "31.01.2026 10:01", "click", "u", "s"),
        (extra, "2026-01-31T23:59:59Z", "click", "v", "t"), (extra, "2026-01-31T12:00:00Z", "click", None, "t"),
        (one, "not a time", "click", "u", "s"), (one, "01/02/2026 00:00:00", "click", "u", "s"),
    ]
    files = [(one,), (two,), (extra,), ("c_2026_02_30.csv",), ("c_2025_01_01.csv",)]
    got = {(row[0], row[1]): tuple(row[2:]) for row in export_gaps(
        spark.createDataFrame(rows, ROWS), spark.createDataFrame(files, "file_name string")).collect()}
    last = dt.date(2026, 1, 31)
    assert len(got) == 3 * 21
    assert got.pop((one, last)) == (1, 3, 2, 200 / 3) and got.pop((two, last)) == (2, 3, 1, 100 / 3)
    # The first export does not cover its own date; the second lacks that day's event.
    assert got.pop((two, dt.date(2026, 2, 1))) == (0, 1, 1, 100.0) and (one, dt.date(2026, 2, 1)) not in got
    assert set(got.values()) == {(0, 0, 0, 0.0)}

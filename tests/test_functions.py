import datetime as dt

import pytest
from pyspark.sql import functions as F

from storylens.functions.identity import normalize_gpn
from storylens.functions.labels import action_type_of, story_id_of
from storylens.functions.lookups import decode_lookup, key_list, key_part
from storylens.functions.timestamps import (
    business_days,
    has_fraction,
    iso_week,
    parse_export_timestamp,
    to_local,
)


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_export_timestamp_shapes(spark):
    cases = {
        "25/02/2026 10:00:00.1234567": dt.datetime(2026, 2, 25, 10, 0, 0, 123456),
        "25.02.2026 10:05": dt.datetime(2026, 2, 25, 10, 5),
        "25.02.2026 10:05:07": dt.datetime(2026, 2, 25, 10, 5, 7),
        "25/02/2026": dt.datetime(2026, 2, 25),
        "25/02/2026 10:00": dt.datetime(2026, 2, 25, 10, 0),
        "2026-02-25T10:00:00.5Z": dt.datetime(2026, 2, 25, 10, 0, 0, 500000),
        "2026-02-25 10:00:00": dt.datetime(2026, 2, 25, 10, 0),
        " 2026-02-25T10:00:00Z ": dt.datetime(2026, 2, 25, 10, 0),
        "31/02/2026": None,
        "": None,
        "yesterday": None,
        None: None,
    }
    df = one_col(spark, list(cases)).select("v", parse_export_timestamp(F.col("v")).alias("t"))
    got = {r.v: r.t for r in df.collect()}
    for raw, want in cases.items():
        assert got[raw] == want, raw


def test_has_fraction(spark):
    df = one_col(spark, ["25/02/2026 10:00:00.0000000", "25/02/2026 10:00:00.0000010", "x"])
    got = [r.f for r in df.select(has_fraction(parse_export_timestamp(F.col("v"))).alias("f")).collect()]
    assert got == [False, True, None]


def test_normalize_gpn(spark):
    cases = {"1234567.0": "01234567", "42": "00000042", "": None, "123456789": "123456789",
             " 00123456 ": "00123456", "123456.0": "00123456", None: None}
    df = one_col(spark, list(cases)).select("v", normalize_gpn(F.col("v")).alias("g"))
    assert {r.v: r.g for r in df.collect()} == cases


LABELS = {
    "15Read full story": ("15", "Read"),
    "15Like": ("15", "Like"),
    "15Unlike": ("15", "Like"),
    "Share your story": (None, "Open Form"),
    "Submit or cancel": (None, "Submit"),
    "Send Invite": (None, "Send Invite"),
    "Invite your colleagues": (None, "Open Invite"),
    "CANCEL": (None, "Cancel"),
    "56Yes": ("56", "Delete"),
    "56yes": ("56", "Other"),
    "56Delete": ("56", "Other"),
    "56No": ("56", "Other"),
    "56": ("56", "Other"),
    " 56Yes": (None, "Other"),
    "close": (None, "Other"),
    None: (None, "Other"),
}


def test_label_rules(spark):
    df = one_col(spark, list(LABELS)).select(
        "v", story_id_of(F.col("v")).alias("s"), action_type_of(F.col("v")).alias("a"))
    assert {r.v: (r.s, r.a) for r in df.collect()} == LABELS


def test_business_days_and_iso_week(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 2, 2), dt.date(2026, 2, 6), 5), (dt.date(2026, 2, 6), dt.date(2026, 2, 9), 2),
         (dt.date(2026, 2, 7), dt.date(2026, 2, 8), 0), (dt.date(2026, 2, 2), dt.date(2026, 2, 2), 1)],
        "a date, b date, want int")
    for r in df.select(business_days(F.col("a"), F.col("b")).alias("got"), "want").collect():
        assert r.got == r.want
    weeks = one_col(spark, [dt.date(2027, 1, 1), dt.date(2024, 12, 30)], "v date")
    assert [r.w for r in weeks.select(iso_week(F.col("v")).alias("w")).collect()] == [202653, 202501]


def test_local_time_across_dst(spark):
    df = one_col(spark, [dt.datetime(2026, 3, 29, 1, 0), dt.datetime(2026, 10, 25, 0, 30),
                         dt.datetime(2026, 10, 25, 1, 30)], "v timestamp")
    got = [r.t for r in df.select(to_local(F.col("v")).alias("t")).collect()]
    assert got == [dt.datetime(2026, 3, 29, 3, 0), dt.datetime(2026, 10, 25, 2, 30),
                   dt.datetime(2026, 10, 25, 2, 30)]


def test_decode_lookup(spark):
    cases = {'[{"Value":"a"},{"Value":"b"}]': "a, b", '{"Value":"a"}': "a", "plain": "plain",
             None: "", "[]": "", '[{"Id":1,"Value":"x"},{"Id":2,"Value":"x"}]': "x, x"}
    df = one_col(spark, list(cases)).select("v", decode_lookup(F.col("v")).alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases


def test_key_parts(spark):
    df = one_col(spark, ["a, b, c, d", "a", None]).select(
        "v", key_part(F.col("v"), 1).alias("k1"), key_part(F.col("v"), 2).alias("k2"),
        key_part(F.col("v"), 3).alias("k3"), key_list(F.col("v")).alias("keys"))
    got = {r.v: (r.k1, r.k2, r.k3, r.keys) for r in df.collect()}
    assert got["a, b, c, d"] == ("a", "b", "c, d", ["a", "b", "c", "d"])
    assert got["a"] == ("a", None, None, ["a"])
    assert got[None][:3] == (None, None, None)


@pytest.mark.parametrize("raw,want", [("42", "00000042"), ("42.0", "00000042"), ("00000042", "00000042")])
def test_hash_depends_only_on_gpn(spark, raw, want):
    from storylens.functions.identity import person_hash
    import hashlib
    got = one_col(spark, [raw]).select(person_hash(F.col("v")).alias("h")).first().h
    assert got == hashlib.sha256(want.encode()).hexdigest()


def test_headings_resolve_to_columns():
    from storylens.sources.exports import STORY_LIST_COLUMNS, STORY_LIST_HEADINGS, columns_by_meaning
    found = columns_by_meaning([" Story ID ", "Topic Keys", "Status#Id", "e-mail", "Other"],
                               STORY_LIST_COLUMNS, STORY_LIST_HEADINGS)
    assert found == {"ID": [" Story ID "], "TopicKeys": ["Topic Keys"], "Status_Id": ["Status#Id"], "Email": ["e-mail"]}


def test_separator_comes_from_the_whole_header_line():
    from storylens.sources.exports import separator_of
    for separator in ",;\t|":
        assert separator_of(separator.join(["ID", "Story", "Region"])) == separator
    long = ";".join(["ID", *(f"Extra {n}, with a comma" for n in range(2000)), "Story"])
    assert separator_of(long) == ";"
    with pytest.raises(ValueError):
        separator_of("justonecolumn")

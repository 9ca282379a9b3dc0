"""Title files and headings of story lists; the files are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from storylens.operators.catalog import list_day
from storylens.sources.exports import read_story_list, read_titles


def write(folder, name, text, modified):
    path = folder / name
    path.write_text(text, encoding="utf-8")
    os.utime(path, (modified, modified))


def test_newest_title_file_counts(spark, tmp_path):
    write(tmp_path, "old.csv", "ID,Title\n1,old\n9,gone\n", 1_700_000_000)
    text = '﻿name;DISPLAYNAME; Titel ;Id\nn;d;"a; ""b""\nc é"; 007 \nn;d;;8\nn;d;second;007\nn;d; kept ;8\nn;d;x; \n'
    write(tmp_path, "new.txt", text, 1_700_000_100)
    got = {row["story_id"]: row["story_title"] for row in read_titles(spark, str(tmp_path)).collect()}
    assert got == {"007": 'a; "b"\nc é', "8": " kept "}


@pytest.mark.parametrize("text", ["ID,Text\n1,a\n", "Title\na\n", ""])
def test_unusable_title_file_warns(spark, tmp_path, text):
    write(tmp_path, "titles.csv", text, 1_700_000_000)
    with pytest.warns(UserWarning, match="keep their own titles"):
        assert read_titles(spark, str(tmp_path)).collect() == []


def test_any_heading_ending_in_keys_holds_the_topic_keys(spark, tmp_path):
    write(tmp_path, "list.csv", "ID|Story|Campaign Keys\n1|text|a,b\n", 1_700_000_000)
    row = read_story_list(spark, str(tmp_path / "list.csv"), "2026-01-01").first()
    assert (row["ID"], row["TopicKeys"], row["Status_Id"]) == ("1", "a,b", "1")


def test_story_list_dates(spark):
    texts = ["2026-02-03T10:00:00Z", "03/02/2026 10:00", "03.02.2026 10:00", None, "soon"]
    frame = spark.createDataFrame([(text,) for text in texts], "t string").select(list_day(F.col("t")))
    assert [str(row[0]) for row in frame.collect()] == ["2026-02-03", "2026-02-03", "None", "None", "None"]

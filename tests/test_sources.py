import os
import tempfile

import pytest

from storylens.sources.exports import read_csv_exports, read_delimited, read_story_list

# Made-up export rows and story lists for the test.
EXPORT_A = (
    "﻿timestamp [UTC],name,user_Id,session_Id,CP_GPN,CP_Link_label\n"
    "01/02/2026 10:00:00.1234567,click_event,u1,s1,00001234,15Read\n"
    '01/02/2026 10:00:05,click_event,u1,s1,,"label with, comma"\n'
)
EXPORT_B = (
    "timestamp_utc,name,user_Id,session_Id,GPN,CP_gpn,Link_label,CP_ContentType\n"
    '2026-02-01T10:00:00Z,click_event,u2,s2,777,,"two\nlines",News\n'
    "2026-02-01T10:00:09Z,click_event,u2,s2,888,999,16Like,\n"
)
LIST = (
    "﻿Story ID;Story;Story Title;Topic Keys;E-Mail\n"
    '7;"A story; with a semicolon";Title 7;"[{""Value"": ""Teamwork""}]";a@example.com\n'
    "8;Plain;;;\n"
)


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_csv_exports_with_differing_headers(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    write(folder, "export_2026_02_01.csv", EXPORT_A)
    write(folder, "nested/export_2026_02_02.csv", EXPORT_B)
    write(folder, "notes.txt", "not an export\n")
    got = read_csv_exports(spark, folder)
    rows = {(r.source_file, r.timestamp_utc): r for r in got.collect()}
    assert len(rows) == 4
    a1 = rows[("export_2026_02_01.csv", "01/02/2026 10:00:00.1234567")]
    assert (a1.user_Id, a1.CP_GPN, a1.CP_Link_label, a1.CP_ContentType) == ("u1", "00001234", "15Read", None)
    a2 = rows[("export_2026_02_01.csv", "01/02/2026 10:00:05")]
    assert (a2.CP_GPN, a2.CP_Link_label) == (None, "label with, comma")
    b1 = rows[("export_2026_02_02.csv", "2026-02-01T10:00:00Z")]
    # The personnel number is the first non-NULL of CP_GPN, CP_gpn, GPN and gpn.
    assert (b1.CP_GPN, b1.CP_Link_label, b1.CP_ContentType) == ("777", "two\nlines", "News")
    b2 = rows[("export_2026_02_02.csv", "2026-02-01T10:00:09Z")]
    assert (b2.CP_GPN, b2.CP_Link_label, b2.CP_ContentType) == ("999", "16Like", None)


def test_csv_exports_without_timestamp_column_fail(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    write(folder, "bad.csv", "name,user_Id\nclick_event,u1\n")
    with pytest.raises(ValueError):
        read_csv_exports(spark, folder).collect()


def test_delimited_list_and_story_list(spark):
    folder = tempfile.mkdtemp(prefix="lists-")
    path = write(folder, "list.csv", LIST)
    raw = read_delimited(spark, path)
    assert raw.columns == ["Story ID", "Story", "Story Title", "Topic Keys", "E-Mail"]
    stories = read_story_list(spark, path, "2026-03-02")
    got = {r.ID: r for r in stories.collect()}
    assert got["7"].Story == "A story; with a semicolon"
    assert got["7"].TopicKeys == '[{"Value": "Teamwork"}]'
    assert (got["7"].Email, got["7"].Division) == ("a@example.com", None)
    # No status column: the list holds approved stories.
    assert {r.Status_Id for r in got.values()} == {"1"}
    assert got["8"].Story_Title is None
    assert str(got["8"].list_date) == "2026-03-02"


def test_story_list_needs_an_id_column(spark):
    folder = tempfile.mkdtemp(prefix="lists-")
    path = write(folder, "list.csv", "Name,Story\nx,y\n")
    with pytest.raises(ValueError):
        read_story_list(spark, path, "2026-03-02")

"""Tables and extracts that jobs write, read back."""

import datetime as dt
import io
import os
import shutil
import zipfile

import pytest
from pyspark.sql import functions as F

from storylens.plans import ingest
from storylens.plans.warehouse import Warehouse
from storylens.sources.manifest import update_manifest
from storylens.sources.sinks import write_extract
from storylens.sources.workbooks import sheet_rows


def test_publication_writes_events_and_audit(spark, small_root, tmp_path):
    published = ingest.publish_events(spark, small_root, str(tmp_path / "out"))
    enriched = Warehouse.of(spark, small_root).enriched()
    written = {name: spark.read.parquet(str(tmp_path / "out" / name)) for name in os.listdir(tmp_path / "out")}
    assert set(written) == {"published", "exclusion_summary", "exclusion_detail", "unclassified_labels"}
    assert written["published"].count() == published.count() == enriched.where("exclusion_reason is null").count()
    assert any(name.startswith("session_date=") for name in os.listdir(tmp_path / "out" / "published"))


def test_absent_lookup_tables_read_as_empty(spark, small_root, tmp_path):
    for name in ("export_rows", "export_files", "story_list"):
        source = os.path.join(small_root, f"{name}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copyfile)(source, tmp_path / f"{name}.parquet")
    base = Warehouse.of(spark, str(tmp_path)).base()
    assert base.count() == Warehouse.of(spark, small_root).base().count()
    assert base.where("visitor_division is not null").count() == 0


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_extract_round_trip(spark, tmp_path, fmt):
    rows = spark.createDataFrame([(dt.datetime(2026, 2, 1, 9, 30, 0, 5000), 'say "hi", all')], "at timestamp, label string")
    write_extract(rows, str(tmp_path / fmt), fmt)
    back = spark.read.json(str(tmp_path / fmt)) if fmt == "json" else spark.read.option("escape", "\\").csv(
        str(tmp_path / fmt), header=True)
    assert [tuple(row) for row in back.select("at", "label").collect()] == [("2026-02-01T09:30:00.005000", 'say "hi", all')]


def test_manifest_replaces_only_loaded_files(spark):
    schema = "filename string, file_hash string, row_count long, processed_at timestamp, date_suffix string"
    old = dt.datetime(2026, 1, 1)
    manifest = spark.createDataFrame([("a.csv", "1", 5, old, None), ("b.csv", "1", 6, old, None)], schema)
    files = spark.createDataFrame([("a.csv", "1"), ("b.csv", "2"), ("c.csv", "1")], "file_name string, file_hash string")
    rows = spark.createDataFrame([("b.csv",), ("b.csv",), ("a.csv",)], "source_file string")
    found = update_manifest(manifest, files, rows, F.lit("2026-02-01"))
    assert sorted(tuple(row) for row in found.select("filename", "file_hash", "row_count").collect()) == [
        ("a.csv", "1", 5), ("b.csv", "2", 2), ("c.csv", "1", 0)]


def test_date_cells_become_timestamp_text():
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="x" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{main}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
        '<numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="22"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData><row><c r="A1" s="1"><v>46054.5</v></c>'
        '<c r="B1" s="2"><v>46054.000005787</v></c><c r="C1" s="3"><v>46054.5</v></c><c r="D1"><v>7</v></c></row></sheetData></worksheet>',
    }
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    assert list(sheet_rows(book.getvalue())) == [["2026-02-01 12:00:00", "2026-02-01 00:00:00.500", "46054.5", "7"]]

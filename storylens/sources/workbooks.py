"""Spreadsheet exports: the first sheet of each ``.xlsx`` file as text rows.

Files are read with Spark's ``binaryFile`` source and parsed on executors in
``mapInPandas`` (an ``.xlsx`` file is a zip of XML parts), so no file passes
through the driver. Every cell is kept as text, which preserves timestamp text
and leading zeros of personnel numbers; cells formatted as dates, which a sheet
stores as day numbers, become timestamp text. Rows come out as a header-to-value
map that ``widen_rows`` turns into columns.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
#: Rows that a task holds at once, however large a workbook is.
ROWS_AT_ONCE = 2000
ROW_SCHEMA = "source_file string, row_number long, cells map<string,string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    # Built-in date and time formats are 14 to 22 and 45 to 47. A custom format is one if
    # a date letter is left without quoted text, escaped characters and bracketed colours.
    dates = {str(n) for n in (*range(14, 23), *range(45, 48))}
    for fmt in styles.iterfind("m:numFmts/m:numFmt", _NS):
        if re.search(r"[dmyhs]", re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", fmt.get("formatCode")).lower()):
            dates.add(fmt.get("numFmtId"))
    cells = styles.iterfind("m:cellXfs/m:xf", _NS)
    return {str(n) for n, style in enumerate(cells) if style.get("numFmtId") in dates}


def _first_day(zf: zipfile.ZipFile) -> _dt.datetime:
    """Day number 0 of the workbook, which counts from 1900 or from 1904."""
    properties = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    return _dt.datetime(1904, 1, 1) if from_1904 else _dt.datetime(1899, 12, 30)


def _timestamp_text(number: str, first_day: _dt.datetime) -> str:
    """ISO text of a day number, to the millisecond that its precision carries."""
    moment = first_day + _dt.timedelta(milliseconds=round(float(number) * 86_400_000))
    return moment.isoformat(" ", "milliseconds" if moment.microsecond else "seconds")


def _row_elements(zf: zipfile.ZipFile) -> Iterator[ET.Element]:
    """The first sheet's rows one by one; each is forgotten when the next is read."""
    with zf.open(_first_sheet_path(zf)) as sheet:
        above: list[ET.Element] = []
        for event, element in ET.iterparse(sheet, events=("start", "end")):
            if event == "start":
                above.append(element)
                continue
            above.pop()
            if element.tag == f"{{{_NS['m']}}}row":
                yield element
                above[-1].remove(element)


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Cell text of each row of the first sheet, in column order."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings, date_styles, first_day = _shared_strings(zf), _date_styles(zf), _first_day(zf)
        for row in _row_elements(zf):
            values: dict[int, str | None] = {}
            for cell in row.findall("m:c", _NS):
                kind = cell.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = cell.find("m:v", _NS)
                    text = None if v is None else v.text
                    if kind == "s" and text is not None:
                        text = strings[int(text)]
                    elif kind in (None, "n") and text and cell.get("s") in date_styles:
                        text = _timestamp_text(text, first_day)
                values[_column_index(cell.get("r"))] = text
            width = max(values) + 1 if values else 0
            yield [values.get(i) for i in range(width)]


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            rows = sheet_rows(bytes(content))
            header = next(rows, None)
            if header is None:
                continue
            keys = [str(h).strip() if h is not None else f"column_{i + 1}" for i, h in enumerate(header)]
            numbered = enumerate(rows, start=1)
            while some := list(islice(numbered, ROWS_AT_ONCE)):
                yield pd.DataFrame([
                    (name, n, {k: (values[i] if i < len(values) else None) for i, k in enumerate(keys)}) for n, values in some
                ], columns=["source_file", "row_number", "cells"])


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under ``path`` as header-to-text maps."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return files.select("path", "content").mapInPandas(_parse_batches, ROW_SCHEMA)


def widen_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One text column per requested header (NULL where a workbook lacks it)."""
    return rows.select("source_file", "row_number",
                       *[F.try_element_at("cells", F.lit(c)).alias(c) for c in columns])


# Ship this module's parsing functions by value, so Python workers need not
# have the package installed to read workbooks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

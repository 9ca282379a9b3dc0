"""Readers of raw export files: headered CSV exports and delimited story lists.

Monitoring exports come as CSV files whose headers differ between export
versions (renamed or missing columns). A CSV read takes one header for all its
files, so the files are grouped by their first line, each group is read with its
own header, every group is resolved to the logical column names and the groups
are unioned. The first line of every file is found by one distributed text scan
that keeps, per file, the earliest line of the file's first split; the driver
only sees one short row per file, as a file listing does.

Story lists are single delimited files whose separator (comma, semicolon, tab or
pipe) is the one that makes their header line name the expected columns.
"""

from __future__ import annotations

import csv
import warnings
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"

SEPARATORS = (",", ";", "\t", "|")

EXPORT_COLUMNS = ["timestamp_utc", "name", "client_CountryOrRegion", "user_Id", "session_Id",
                  "CP_GPN", "CP_Email", "CP_Link_label", "CP_Link_Type", "CP_PageURL",
                  "CP_ContentType"]
STORY_LIST_COLUMNS = ["ID", "Story", "Story_Title", "Status_Id", "TopicKeys", "Email", "Division",
                      "Region", "Department", "JobTitle", "Created", "Modified"]
STORY_LIST_REQUIRED = ("ID", "Story")
# Headings, as simplified by ``heading``, that differ from the simplified column name.
EXPORT_HEADINGS = {"timestamp": "timestamp_utc", "gpn": "CP_GPN", "linklabel": "CP_Link_label"}
# An entry with a star stands for every heading that ends in it.
STORY_LIST_HEADINGS = {"storyid": "ID", "storytext": "Story", "titel": "Story_Title", "*keys": "TopicKeys"}
# Headings of a title file's title column; the first that a file has counts.
TITLE_HEADINGS = ("title", "titel", "name", "displayname", "display name")
# A list without a status column holds approved stories only.
DEFAULT_STATUS_CODE = "1"


def heading(name: str) -> str:
    """A column heading without case, blanks and punctuation."""
    return "".join(char for char in name.lower() if char.isalnum())


def columns_by_meaning(headings: list[str], columns: list[str], other: dict[str, str]) -> dict[str, list[str]]:
    """Headings of a file for each known column; the column's own name comes first, then alphabetically."""
    known = {heading(column): column for column in columns}
    endings = {key[1:]: column for key, column in other.items() if key.startswith("*")}
    found: dict[str, list[str]] = defaultdict(list)
    for name in sorted(headings, key=lambda h: (heading(h) not in known, h)):
        column = known.get(heading(name)) or other.get(heading(name)) or next(
            (column for ending, column in endings.items() if heading(name).endswith(ending)), None)
        if column:
            found[column].append(name)
    return found


def aligned(df: DataFrame, columns: list[str], other: dict[str, str], required: tuple[str, ...] = ()) -> list[Column]:
    """A text column per known column: its first non-NULL heading, or NULL if the file has none."""
    found = columns_by_meaning(df.columns, columns, other)
    missing = [column for column in required if column not in found]
    if missing:
        raise ValueError(f"no column for {missing} among {df.columns}")
    return [
        F.coalesce(*(F.col(f"`{name}`").cast("string") for name in found[column]), F.lit(None).cast("string")).alias(column)
        for column in columns
    ]


def _strip_bom(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lstrip(BOM) for c in df.columns])


def first_lines(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """``(file_path, first_line)`` for every file under ``path`` matching ``pattern``.

    Only the first split of a file holds its first line; within a task lines keep
    file order, so the smallest generated id per file marks its first line.
    """
    lines = (
        spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_block_start").alias("_start"),
                F.monotonically_increasing_id().alias("_pos"))
    )
    return (
        lines.filter(F.col("_start") == 0)
        .groupBy("file_path")
        .agg(F.min_by("value", "_pos").alias("first_line"))
        .select("file_path", F.ltrim(F.col("first_line"), F.lit(BOM)).alias("first_line"))
    )


def canonical_export(df: DataFrame) -> DataFrame:
    """One header group's rows with the export columns, in order, as text."""
    return df.select("source_file", *aligned(df, EXPORT_COLUMNS, EXPORT_HEADINGS, required=("timestamp_utc",)))


def read_csv_exports(spark: SparkSession, path: str, pattern: str = "*.csv",
                     multi_line: bool = True) -> DataFrame:
    """Rows of every headered CSV export under ``path``, aligned to the export columns.

    ``source_file`` is the file's name, or the value of a ``source_file=<name>``
    folder the file sits in. All values stay text; timestamps are parsed when
    exports merge. ``multi_line`` allows quoted line breaks, which makes each file
    one task; exports known to hold none read faster with it off, as splits.
    """
    heads = first_lines(spark, path, pattern).collect()
    groups: dict[str, list[str]] = defaultdict(list)
    for row in heads:
        groups[row.first_line].append(row.file_path)
    parts = []
    for files in groups.values():
        df = (
            spark.read.option("header", True).option("multiLine", multi_line)
            .option("escape", '"').option("basePath", path)
            .csv(sorted(files))
        )
        df = _strip_bom(df)
        if "source_file" not in df.columns:
            df = df.withColumn("source_file", F.col("_metadata.file_name"))
        parts.append(canonical_export(df))
    if not parts:
        schema = ", ".join(f"`{c}` string" for c in ["source_file", *EXPORT_COLUMNS])
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def separator_of(header: str) -> str:
    """The separator that splits a story list's header line into the most known columns.

    Raises ``ValueError`` if none yields the required ones.
    """
    def known(separator: str) -> set[str]:
        names = next(csv.reader([header], delimiter=separator), [])
        return set(columns_by_meaning(names, STORY_LIST_COLUMNS, STORY_LIST_HEADINGS))

    best = max(SEPARATORS, key=lambda separator: len(known(separator)))
    if not known(best).issuperset(STORY_LIST_REQUIRED):
        raise ValueError(f"no separator yields the columns {STORY_LIST_REQUIRED} from {header!r}")
    return best


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """A headered list export separated by comma, semicolon, tab or pipe, as text columns."""
    lines = first_lines(spark, path, "*").first()
    df = (
        spark.read.option("header", True).option("sep", separator_of(lines.first_line if lines else ""))
        .option("multiLine", True).option("escape", '"').csv(path)
    )
    return _strip_bom(df)


def read_story_list(spark: SparkSession, path: str, list_date) -> DataFrame:
    """A delimited story-list export as one story-list table slice dated ``list_date``.

    Headers resolve to the story-list columns; a list without a status column
    holds approved stories only.
    """
    raw = read_delimited(spark, path)
    out = raw.select(*aligned(raw, STORY_LIST_COLUMNS, STORY_LIST_HEADINGS, required=STORY_LIST_REQUIRED))
    if "Status_Id" not in columns_by_meaning(raw.columns, STORY_LIST_COLUMNS, STORY_LIST_HEADINGS):
        out = out.withColumn("Status_Id", F.lit(DEFAULT_STATUS_CODE))
    return out.withColumn("list_date", F.lit(list_date).cast("date"))


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """``story_id`` and ``story_title`` from the most recently modified title file under ``path``.

    The file has a header line with an ``ID`` and a title column (see ``TITLE_HEADINGS``) in
    any case and order, separated by comma, semicolon, tab or pipe. Ids are trimmed, titles
    stay as they are; an id with several titles keeps its first. Without a usable file there
    is a warning and no title.
    """
    none = spark.createDataFrame([], "story_id string, story_title string")
    newest = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        .select("path", "modificationTime").orderBy(F.desc("modificationTime"), F.desc("path")).first()
    )
    lines = first_lines(spark, newest.path, "*").first() if newest else None
    if lines is None:
        warnings.warn(f"no title file in {path}; stories keep their own titles", stacklevel=2)
        return none
    for separator in SEPARATORS:
        names = [name.strip().lower() for name in next(csv.reader([lines.first_line], delimiter=separator), [])]
        titled = [names.index(title) for title in TITLE_HEADINGS if title in names]
        if "id" in names and titled:
            break
    else:
        warnings.warn(f"no id and title column in {newest.path}; stories keep their own titles", stacklevel=2)
        return none
    places = [f"_{place}" for place in range(len(names))]
    rows = (
        spark.read.schema(", ".join(f"{place} string" for place in places)).option("header", True).option("sep", separator)
        .option("enforceSchema", True).option("multiLine", True).option("escape", '"').csv(newest.path)
    )
    titles = rows.select(
        F.trim(places[names.index("id")]).alias("story_id"), F.col(places[titled[0]]).alias("story_title"),
        F.monotonically_increasing_id().alias("_line"),
    ).where("story_id <> '' and story_title <> ''")
    return titles.groupBy("story_id").agg(F.min_by("story_title", "_line").alias("story_title"))

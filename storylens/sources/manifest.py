"""Export-folder bookkeeping: load order, change detection and the load manifest.

File listings are one row per file, so these plans stay small however many
event rows the files hold; they never collect the listing to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DATE_SUFFIX = r"_(\d{4})_(\d{2})_(\d{2})(?:\.[^./_]*)?\z"


def date_suffix(file_name: Column) -> Column:
    """Date in the last ``_YYYY_MM_DD`` before the extension, NULL if absent or impossible."""
    y = F.regexp_extract(file_name, _DATE_SUFFIX, 1)
    m = F.regexp_extract(file_name, _DATE_SUFFIX, 2)
    d = F.regexp_extract(file_name, _DATE_SUFFIX, 3)
    text = F.when(y != "", F.concat_ws("-", y, m, d))
    return F.try_to_date(text, "yyyy-MM-dd")


def load_precedence(files: DataFrame, name_col: str = "file_name",
                    modified_col: str = "modified_at") -> DataFrame:
    """Adds ``date_suffix``, ``load_order`` (from 1) and ``is_latest``.

    Dated files load first, oldest first; undated or invalid names follow by
    modification time, so corrections delivered later win merges.
    """
    ds = date_suffix(F.col(name_col))
    ranked = files.withColumn("date_suffix", ds)
    order = Window.orderBy(
        F.col("date_suffix").isNull().asc(),
        F.col("date_suffix").asc(),
        F.when(F.col("date_suffix").isNull(), F.col(modified_col)).asc(),
        F.col(name_col).asc(),
    )
    ranked = ranked.withColumn("load_order", F.row_number().over(order).cast("int"))
    latest = F.max("load_order").over(Window.partitionBy())
    return ranked.withColumn("is_latest", F.col("load_order") == latest)


def order_input_files(files: DataFrame) -> DataFrame:
    """One row per listed file with its date suffix, load order and latest flag."""
    return load_precedence(files).select("file_name", "date_suffix", "load_order", "is_latest")


def detect_changed_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify each listed file as new, changed (content hash differs) or skipped."""
    known = manifest.select(F.col("filename").alias("file_name"),
                            F.col("file_hash").alias("known_hash"))
    joined = files.select("file_name", "file_hash").join(known, "file_name", "left")
    state = (
        F.when(F.col("known_hash").isNull(), F.lit("new"))
        .when(F.col("known_hash") != F.col("file_hash"), F.lit("changed"))
        .otherwise(F.lit("skipped"))
    )
    # A manifest with repeated names would repeat files; keep one verdict per file.
    per_file = joined.withColumn("state", state).groupBy("file_name", "file_hash").agg(
        F.min(F.when(F.col("state") == "skipped", 0).when(F.col("state") == "changed", 1)
              .otherwise(2)).alias("rank")
    )
    state_of = (F.when(F.col("rank") == 0, "skipped").when(F.col("rank") == 1, "changed")
                .otherwise("new"))
    return per_file.select(
        "file_name", "file_hash", state_of.alias("state"), (state_of != "skipped").alias("to_load")
    )


def update_manifest(manifest: DataFrame, files: DataFrame, rows: DataFrame,
                    processed_at: Column) -> DataFrame:
    """Manifest after loading the new and changed files.

    Each loaded file gets its hash, row count, date suffix and ``processed_at``;
    every other entry, including files no longer listed, is kept unchanged.
    """
    loaded = detect_changed_files(files, manifest).filter("to_load").select("file_name", "file_hash")
    counts = rows.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("row_count"))
    fresh = (
        loaded.join(counts, "file_name", "left")
        .select(
            F.col("file_name").alias("filename"),
            "file_hash",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            processed_at.cast("timestamp").alias("processed_at"),
            date_suffix(F.col("file_name")).alias("date_suffix"),
        )
    )
    kept = manifest.join(fresh.select("filename"), "filename", "left_anti").select(
        "filename", "file_hash", F.col("row_count").cast("bigint"), "processed_at", "date_suffix"
    )
    return kept.unionByName(fresh)

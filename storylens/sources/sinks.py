"""Table and extract writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                touched_only: bool = False) -> None:
    """Write Snappy Parquet, replacing the table or, with ``touched_only``, only the
    partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(partition_by)
        if touched_only:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def with_text_timestamps(df: DataFrame) -> DataFrame:
    """Timestamps rendered as ISO-8601 text, as record consumers expect."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_extract(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Write an extract as headered CSV or as JSON records with text timestamps.

    Part files follow the row order of ``df``; a page cut by a limit is a single
    partition already, so small extracts come out as one file without funnelling
    large ones through one task.
    """
    out = with_text_timestamps(df)
    if fmt == "csv":
        out.write.mode("overwrite").option("header", True).csv(path)
    elif fmt == "json":
        out.write.mode("overwrite").json(path)
    else:
        raise ValueError(f"unknown extract format {fmt!r}")


def replace_partitions(df: DataFrame, path: str, column: str, touched: DataFrame) -> None:
    """Rewrite the partitions named in ``touched`` with the rows of ``df``.

    ``touched`` has the one column ``column`` and few values (days or files). A
    partition for which ``df`` has no rows any more is overwritten with an empty one.
    """
    write_table(df, path, column, touched_only=True)
    spark = df.sparkSession
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    left = df.select(F.col(column).alias("_left")).distinct()
    for row in touched.join(left, F.col(column).eqNullSafe(F.col("_left")), "left_anti").distinct().collect():
        value = None if row[0] is None else str(row[0])
        part = hadoop(path, names.getPartitionPathString(column, value))
        if part.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(part):
            df.drop(column).limit(0).write.mode("overwrite").parquet(part.toString())

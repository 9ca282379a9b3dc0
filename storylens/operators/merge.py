"""Merging overlapping export files into one raw event table.

Exports cover overlapping windows, so most events arrive in several files. A
later file replaces every earlier copy of an event, keyed by
(timestamp, user_id, session_id, name); repeats inside the winning file and rows
with a NULL key part are kept as delivered.

The winning file per key is found with a grouped ``max``, which Spark combines
map-side before the shuffle, and joined back; a key repeated many times therefore
never has to sit in one task as a window partition would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens.functions.timestamps import parse_export_timestamp
from storylens.sources.manifest import load_precedence

MERGE_KEY = ("timestamp", "user_id", "session_id", "name")

MERGED_COLUMNS = (
    "source_file", "timestamp", "name", "client_CountryOrRegion", "user_id", "session_id",
    "CP_GPN", "CP_Email", "CP_Link_label", "CP_Link_Type", "CP_PageURL", "CP_ContentType",
)


def canonical_export_rows(rows: DataFrame, *kept: str) -> DataFrame:
    """Export rows with a parsed ``timestamp`` and lower-case id column names.

    Columns missing from an export are added as NULL text so files with
    different headers align by name. Columns named in ``kept`` stay as they are.
    """
    present = {c.lower(): c for c in rows.columns}
    out = []
    for name in MERGED_COLUMNS:
        if name == "timestamp":
            out.append(parse_export_timestamp(F.col(present["timestamp_utc"])).alias("timestamp"))
        elif name.lower() in present:
            out.append(F.col(present[name.lower()]).cast("string").alias(name))
        else:
            out.append(F.lit(None).cast("string").alias(name))
    return rows.select(*out, *kept)


def key_complete(cols=MERGE_KEY):
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def with_load_order(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's file load order (NULL for files missing from the listing)."""
    order = load_precedence(files).select(
        F.col("file_name").alias("source_file"), "load_order"
    )
    return rows.join(order, "source_file", "left")


def merge_rows(rows: DataFrame, key=MERGE_KEY, order_col: str = "load_order") -> DataFrame:
    """Keep, per complete key, only the rows of the highest ``order_col``; pass NULL keys through."""
    winners = rows.filter(key_complete(key)).groupBy(*key).agg(F.max(order_col).alias("_winner"))
    # NULL key parts never match in the equi-join, so those rows keep a NULL winner.
    # Winners are fewer and narrower than rows; hashing them spares sorting the rows.
    joined = rows.join(winners.hint("shuffle_hash"), list(key), "left")
    keep = ~key_complete(key) | F.col(order_col).eqNullSafe(F.col("_winner"))
    return joined.filter(keep).drop("_winner")


def merge_by_day(rows: DataFrame, order_col: str = "load_order") -> DataFrame:
    """Like ``merge_rows``, for rows with a ``day`` that are about to be written by day.

    One shuffle in time order brings the copies of an event together and leaves each day
    in few tasks, so that neither the winners nor the result are shuffled again. Only
    rows with the same key have to share a task.
    """
    key = ["day", *MERGE_KEY]
    winner = F.max(order_col).over(Window.partitionBy(*key))
    keep = ~key_complete() | F.col(order_col).eqNullSafe(F.col("_winner"))
    return rows.repartitionByRange(*key).withColumn("_winner", winner).filter(keep).drop("_winner")


def merge_export_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The merged raw event table from export rows and the folder listing."""
    canonical = with_load_order(canonical_export_rows(rows), files)
    return merge_rows(canonical).select(*MERGED_COLUMNS)


def upsert_stats(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows replaced and added per file when files merge one at a time in load order.

    Before file *i*, a complete key's rows are those of the latest earlier file
    holding it, so *i* replaces that file's count of the key. Counting per
    (key, file) first keeps every window partition as small as the number of
    files sharing a key.
    """
    canonical = with_load_order(canonical_export_rows(rows), files)
    per_key_file = (
        canonical.filter(key_complete())
        .groupBy(*MERGE_KEY, "load_order")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    earlier = Window.partitionBy(*MERGE_KEY).orderBy("load_order")
    replaced = (
        per_key_file.withColumn("prev_copies", F.lag("copies").over(earlier))
        .groupBy("load_order")
        .agg(F.sum(F.coalesce("prev_copies", F.lit(0))).alias("replaced"))
    )
    incoming = canonical.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("incoming")
    )
    listing = load_precedence(files).select("file_name", "load_order")
    return (
        listing.join(incoming, "file_name", "left")
        .join(replaced, "load_order", "left")
        .select(
            "file_name",
            "load_order",
            F.coalesce("incoming", F.lit(0)).cast("bigint").alias("incoming"),
            F.coalesce("replaced", F.lit(0)).cast("bigint").alias("replaced"),
        )
        .withColumn("added", F.col("incoming") - F.col("replaced"))
    )

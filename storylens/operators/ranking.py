"""Exact top-n per group that stays spread when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens import settings


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "rn", buckets: int = settings.TOP_N_BUCKETS) -> DataFrame:
    """The first ``n`` rows of each ``keys`` group by ``order``, numbered 1..n in ``rank_col``.

    Gives the rows a single ``row_number`` window over each group would keep, but a
    window never splits its partition, so a hot group (a shared account, one
    story) would be ranked by one task. Here identical rows first collapse into one
    row with a copy count, combined map-side. The distinct rows are then ranked
    within ``buckets`` hash sub-groups of each group, keeping ``n`` per sub-group.
    A group's first ``n`` rows are among those survivors, so the final window
    ranks at most ``buckets * n`` rows per group. A running sum of copy counts
    gives repeated rows their consecutive ranks.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    sub = distinct.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    cut = sub.withColumn("_r", F.row_number().over(in_bucket)).filter(F.col("_r") <= n)
    in_group = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    upto = cut.withColumn("_upto", F.sum("_copies").over(in_group))
    first = F.col("_upto") - F.col("_copies") + 1
    kept = upto.filter(first <= n)
    return kept.select(
        *cols,
        F.explode(F.sequence(first.cast("int"), F.least(F.col("_upto"), F.lit(n)).cast("int")))
        .alias(rank_col),
    )

"""Mergeable unique-visitor sketches: cells, single-dimension summaries, the cube, accuracy.

Cells hold an exact event count and a HyperLogLog sketch of person hashes at the
finest reporting grain. Any coarser grouping unions cell sketches instead of
re-reading events, and sketches are built map-side (partial aggregation), so a
hot group never ships its identifiers through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens import settings

CELL_GRAIN = ("session_date", "story_id", "action_type", "visitor_division", "visitor_unit",
              "visitor_area", "visitor_sector", "visitor_region")
CUBE_DIMENSIONS = ("month", "story_id", "action_type", "visitor_division", "visitor_region")


def sketch_input(ev: DataFrame, catalog: DataFrame, funnel=settings.FUNNEL_ACTIONS) -> DataFrame:
    """Events that enter the sketches: no Other or Cancel; a funnel action or a catalog story."""
    known = catalog.select("story_id").distinct().withColumn("_known", F.lit(True))
    kept = ev.filter(~F.col("action_type").isin(settings.OTHER_ACTION, "Cancel")
                     & F.col("action_type").isNotNull())
    kept = kept.join(known, "story_id", "left")
    return kept.filter(F.col("action_type").isin(*funnel) | F.col("_known").isNotNull()).drop("_known")


def build_sketch_cells(ev: DataFrame, grain=CELL_GRAIN, lg_k: int = settings.SKETCH_LG_K) -> DataFrame:
    """One row per grain cell with an exact count and a sketch of non-NULL people."""
    return ev.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.hll_sketch_agg(F.col("person_hash"), lg_k).alias("uv_sketch"),
    )


def merged_estimate(sketch_col: str = "uv_sketch"):
    """Estimated distinct people of the union of the group's cell sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(F.col(sketch_col), True))


def with_month(cells: DataFrame) -> DataFrame:
    return cells.withColumn("month", F.date_format("session_date", "yyyy-MM"))


SUMMARY_DIMENSIONS = (("division", "visitor_division"), ("unit", "visitor_unit"),
                      ("region", "visitor_region"), ("story", "story_id"),
                      ("action", "action_type"), ("month", "month"))


def uv_by_dimension(cells: DataFrame, dims=SUMMARY_DIMENSIONS) -> DataFrame:
    """Events and estimated visitors per value of each single dimension, plus overall."""
    cols = [c for _, c in dims]
    sets = [[c] for c in cols] + [[]]
    agg = with_month(cells).groupingSets(sets, *cols).agg(
        F.sum("event_count").cast("bigint").alias("event_count"),
        merged_estimate().cast("bigint").alias("hll_uv"),
        *[F.grouping(c).alias(f"_g_{c}") for c in cols],
    )
    name = F.lit("overall")
    value = F.lit("total")
    for d, c in reversed(dims):
        active = F.col(f"_g_{c}") == 0
        name = F.when(active, F.lit(d)).otherwise(name)
        value = F.when(active, F.col(c).cast("string")).otherwise(value)
    return agg.select(name.alias("dimension"), value.alias("value"), "event_count", "hll_uv")


def uv_cube(cells: DataFrame, dims=CUBE_DIMENSIONS) -> DataFrame:
    """All groupings of the cube dimensions with events and estimated visitors.

    Cells are first merged to the cube dimensions. Each further step leaves out one
    dimension of all groupings so far, so coarse groupings come from finer ones and no sketch
    is copied to every grouping. Stories, the most numerous values, are left out first.
    """
    merged = F.sum("event_count").alias("event_count"), F.hll_union_agg("uv_sketch", True).alias("uv_sketch")
    groups, keys = with_month(cells).groupBy(*dims).agg(*merged), list(dims)
    for left_out in sorted(dims, key=lambda c: c != "story_id"):
        others = [c for c in keys if c != left_out]
        groups = groups.groupingSets([keys, others], *keys).agg(*merged, F.grouping(left_out).alias(f"_g_{left_out}"))
        keys.append(f"_g_{left_out}")
    active = F.concat_ws(",", *[F.when(F.col(f"_g_{c}") == 0, F.lit(c)) for c in dims])
    grouping = F.when(active == "", F.lit("(overall)")).otherwise(active)
    return groups.select(*dims, "event_count", F.hll_sketch_estimate("uv_sketch").alias("hll_uv"), grouping.alias("grouping"))


#: Groupings whose exact and estimated visitors are compared, with their columns.
COMPARED = (
    ("overall", ()), ("action", ("action_type",)), ("division", ("visitor_division",)), ("month", ("month",)),
    ("story", ("top_story",)), ("division_action", ("visitor_division", "action_type")),
)


def _by_compared_grouping(rows: DataFrame, top: DataFrame, visitors: Column) -> DataFrame:
    """``visitors`` for every value of the compared groupings, in one pass over ``rows``."""
    rows = with_month(rows).join(F.broadcast(top), F.col("story_id") == F.col("top_story"), "left")
    cols = ("action_type", "visitor_division", "month", "top_story")
    out = rows.groupingSets([list(keys) for _, keys in COMPARED], *cols).agg(
        visitors.cast("bigint").alias("visitors"), *[F.grouping(c).alias(f"_g_{c}") for c in cols],
    )
    grouping, value = F.lit(None), F.lit(None)
    for name, keys in COMPARED:
        active = F.lit(True)
        for c in cols:
            active = active & (F.col(f"_g_{c}") == int(c not in keys))
        shown = [F.col(c) if len(keys) == 1 else F.coalesce(F.col(c), F.lit("NULL")) for c in keys]
        text = F.concat_ws(" | ", *shown) if len(keys) > 1 else shown[0] if keys else F.lit(None)
        grouping, value = F.when(active, name).otherwise(grouping), F.when(active, text).otherwise(value)
    # Events of all other stories fall into the NULL value of the story grouping.
    return out.select(grouping.alias("grouping"), value.cast("string").alias("value"), "visitors").filter(
        "grouping <> 'story' or value is not null")


def compare_uv(ev: DataFrame, cells: DataFrame, top_n: int = 10) -> DataFrame:
    """Exact against sketch-estimated visitors for several groupings, with errors."""
    top = (
        cells.filter(F.col("story_id").isNotNull()).groupBy("story_id").agg(F.sum("event_count").alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("story_id").asc()).limit(top_n)
        .select(F.col("story_id").alias("top_story"))
    )
    exact = _by_compared_grouping(ev, top, F.count_distinct("person_hash")).alias("exact")
    est = _by_compared_grouping(cells, top, merged_estimate()).alias("est")
    same = (F.col("exact.grouping") == F.col("est.grouping")) & F.col("exact.value").eqNullSafe(F.col("est.value"))
    out = exact.join(est, same, "full_outer").select(
        F.coalesce("exact.grouping", "est.grouping").alias("grouping"),
        F.coalesce("exact.value", "est.value").alias("value"),
        F.coalesce("exact.visitors", F.lit(0)).cast("bigint").alias("exact_uv"),
        F.coalesce("est.visitors", F.lit(0)).cast("bigint").alias("est_uv"),
    )
    abs_err = F.abs(F.col("est_uv") - F.col("exact_uv"))
    return out.select(
        "grouping", "value", "exact_uv", "est_uv", abs_err.cast("bigint").alias("abs_error"),
        F.when(F.col("exact_uv") != 0, abs_err * 100.0 / F.col("exact_uv")).alias("pct_error"),
    )


def suppress_small_groups(df: DataFrame, measure: str = "est_users",
                          k: int = settings.MIN_GROUP_USERS) -> DataFrame:
    """Keep aggregate rows with at least ``k`` (estimated) users."""
    return df.filter(F.col(measure) >= k)



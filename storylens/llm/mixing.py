"""Mixing of sources to target amounts of words.

A document may belong to several sources. Documents are summed up by the set of
sources they belong to, and a minimum-cost flow sends the words of each set to the
sources' targets. Repeating a document costs more each time, so the flow prefers
fresh words. Documents are then taken in a seeded order until their set's share is
reached.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storylens.llm.storage import stored

#: Relative weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix per word of the input, and the most copies of a document.
TOTAL_SHARE, MOST_COPIES = 1.5, 2
#: Sets of sources that the flow may have; they are the only data the driver holds.
MOST_PATTERNS = 200_000
SEED = 17
_BUCKETS = 4096


def word_count(text: str = "text") -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_amounts(sizes: dict, weights: dict, total: float, most_copies: int = MOST_COPIES) -> dict:
    """Split ``total`` by weight; what exceeds ``most_copies`` times a source's size is shared anew."""
    targets, open_sources = {}, set(sizes)
    while open_sources:
        weight = sum(weights[source] for source in open_sources)
        rest = total - sum(targets.values())
        full = {s for s in open_sources if rest * weights[s] / weight > most_copies * sizes[s]}
        for source in full or open_sources:
            targets[source] = float(most_copies * sizes[source]) if full else rest * weights[source] / weight
        open_sources -= full or set(open_sources)
    return targets


def route_words(sizes: dict[tuple, int], targets: dict, most_copies: int = MOST_COPIES) -> dict[tuple, float]:
    """Words to take from each set of sources, at the least total cost of repetition.

    The n-th copy of a word costs n - 1. The flow is augmented along shortest
    paths, copy by copy, from sets with words left to sources below their target; a path may move
    words that another set already sends.
    """
    taken = dict.fromkeys(sizes, 0.0)
    sent: dict = defaultdict(float)
    missing = dict(targets)
    members = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            members[source].append(pattern)
    for copy in range(most_copies):
        for pattern in sorted(sizes, key=lambda p: (len(p), repr(p))):
            room = float(sizes[pattern])
            while room > 1e-6:
                came = dict.fromkeys(pattern)
                queue, goals = deque(pattern), []
                while queue and not goals:
                    source = queue.popleft()
                    if missing[source] > 1e-6:
                        goals.append(source)
                        break
                    for other in members[source]:
                        if sent[other, source] > 1e-6:
                            fresh = [onward for onward in other if onward not in came]
                            came.update(dict.fromkeys(fresh, (other, source)))
                            queue.extend(fresh)
                if not goals:
                    break
                goal = goals[0]
                path, at = [], goal
                while came[at]:
                    path.append((came[at][0], came[at][1], at))
                    at = came[at][1]
                amount = min(room, missing[goal], *(sent[other, source] for other, source, _ in path))
                for other, source, onward in path:
                    sent[other, source] -= amount
                    sent[other, onward] += amount
                sent[pattern, at] += amount
                missing[goal] -= amount
                taken[pattern] += amount
                room -= amount
    return taken


def _order(source) -> tuple:
    return source is None, source or ""


def mix_sources(docs: DataFrame, sources: str = "source") -> DataFrame:
    """How many copies of each document a mix takes.

    ``docs`` needs ``doc_id``, ``text`` and the column ``sources``, one source or an
    array of them; NULL is a source of its own, as is an empty array. Returns per row
    ``doc_id``, ``size`` (words), ``sources`` (array), ``copies`` and, for its first
    source in order, ``source_size`` and ``target``.
    """
    spark = docs.sparkSession
    is_array = dict(docs.dtypes)[sources].startswith("array")
    listed = F.array_sort(F.array_distinct(sources)) if is_array else F.array(F.col(sources))
    if is_array:
        listed = F.when(F.col(sources).isNull() | (F.size(sources) == 0), F.array(F.lit(None).cast("string"))).otherwise(listed)
    sized = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), listed.cast("array<string>").alias("pattern"),
            word_count().alias("size"), F.xxhash64(F.lit(SEED), "doc_id").alias("draw"),
        ).withColumn("bucket", F.pmod("draw", F.lit(_BUCKETS))),
        "sizes",
    )
    sums = sized.groupBy("pattern").agg(F.sum("size").alias("size")).limit(MOST_PATTERNS + 1).collect()
    if len(sums) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} sets of sources")
    patterns = {tuple(sorted(row["pattern"], key=_order)): row["size"] for row in sums}
    sizes: dict = defaultdict(int)
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] += size
    weights = {s: WEIGHTS[rank % len(WEIGHTS)] for rank, s in enumerate(sorted(sizes, key=_order))}
    targets = target_amounts(sizes, weights, TOTAL_SHARE * sum(patterns.values()))
    taken = route_words(patterns, targets)
    shares = spark.createDataFrame(
        [
            (row["pattern"], sizes[first], targets[first], int(taken[key] // max(row["size"], 1)),
             taken[key] % max(row["size"], 1))
            for row in sums for key in [tuple(sorted(row["pattern"], key=_order))] for first in key[:1]
        ],
        "pattern array<string>, source_size long, target double, whole int, part double",
    ).withColumn("pattern_key", F.to_json(F.struct("pattern"), {"ignoreNullFields": "false"})).drop("pattern")
    keyed = sized.withColumn("pattern_key", F.to_json(F.struct("pattern"), {"ignoreNullFields": "false"}))
    per_bucket = keyed.groupBy("pattern_key", "bucket").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("pattern_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        per_bucket.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
        .join(F.broadcast(shares), "pattern_key")
        .where("before < part and before + words >= part")
        .select("pattern_key", F.col("bucket").alias("edge"), F.col("before").alias("before_edge"))
    )
    placed = keyed.join(F.broadcast(shares), "pattern_key").join(F.broadcast(edges), "pattern_key", "left")
    inside = Window.partitionBy("pattern_key").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_edge = (
        placed.where("bucket = edge").withColumn("reached", F.col("before_edge") + F.sum("size").over(inside))
        .withColumn("extra", (F.col("reached") - F.col("size") / 2 <= F.col("part")).cast("int"))
    )
    away = placed.where("edge is null or bucket <> edge").withColumn(
        "extra", F.coalesce(F.col("bucket") < F.col("edge"), F.lit(False)).cast("int")
    )
    columns = ["doc_id", "size", F.col("pattern").alias("sources"), "source_size", "target",
               (F.col("whole") + F.col("extra")).alias("copies")]
    return at_edge.select(columns).union(away.select(columns))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a mix takes, with their number of ``copies``.

    Documents are matched by id, and rows that repeat an id share the highest number.
    """
    taken = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_taken")).agg(
        F.max("copies").alias("_copies")
    )
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken"))).select(
        *(docs[name] for name in docs.columns if name != "copies"), F.col("_copies").alias("copies")
    )


def plan_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the folder's sources takes from each document."""
    mix = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

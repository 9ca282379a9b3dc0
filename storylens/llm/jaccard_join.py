"""Similarity join of documents on the Jaccard index of their word shingles.

Candidates come from partition-and-enumerate signatures. Sets of similar size
share a band. A band splits the shingle domain into partitions, about as many
as two linked sets of that size can differ in elements, so some partitions of
two linked sets hold exactly the same elements. Each partition's content gives
a signature, and linked sets share some of them. Enumerating every partition
would shuffle several times the text; instead ``SIGNATURES`` of them are taken,
over repeated partitionings where a set has fewer. Two sets exactly at the
threshold then miss each other with a chance below one in 10^8; more similar
ones with a far smaller chance. All candidates are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storylens.llm.components import connected_components
from storylens.llm.hashing import mix, shingle_set
from storylens.llm.storage import stored

SHINGLE_WORDS = 5
#: Similarity in percent from which two documents link.
LINK_PERCENT = 80
#: Signatures per set and size band.
SIGNATURES = 64
#: A group of one signature with more unlinked members is split by second signatures.
SPLIT_MEMBERS = 200
#: Second signatures are tried within one of so many lanes; linked sets share about 17
#: signatures or more, so two of them always fall into one lane if at least nine are shared.
SPLIT_LANES = 8
#: Times that a group's members are compared with a newly drawn head before its remaining
#: components are compared in pairs; linked members have mostly met by then.
STAR_DRAWS = 1
_SMALLEST_BAND = 4
#: 64-bit words of the parity sketch of a set.
_SKETCH_WORDS = 16
_SKETCH = [f"sketch{word}" for word in range(_SKETCH_WORDS)]


def _band_edges() -> np.ndarray:
    edges = [_SMALLEST_BAND]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 3 // 2)
    return np.array(edges)


BAND_EDGES = _band_edges()


def partition_count(band: int, percent: int = LINK_PERCENT) -> int:
    """Partitions of the domain in a size band.

    Two linked sets of sizes a and b differ in at most (a + b)(1 - t)/(1 + t)
    elements. Few differences get one partition more, which leaves one equal for
    certain; many get three quarters as many, which leaves a quarter equal.
    """
    largest = int(BAND_EDGES[band + 1]) - 1
    differences = 2 * largest * (100 - percent) // (100 + percent)
    return differences + 1 if differences <= 10 else max(11, differences * 3 // 4)


def set_signatures(elements: np.ndarray, percent: int = LINK_PERCENT) -> np.ndarray:
    """Signatures of a set of hashed shingles; none for sets too small to differ and link."""
    size = len(elements)
    if size < _SMALLEST_BAND:
        return np.zeros(0, np.uint64)
    own = int(np.searchsorted(BAND_EDGES, size, "right")) - 1
    bands = [own] + [own + 1] * (100 * size >= percent * int(BAND_EDGES[own + 1]))
    found = []
    for band in bands:
        parts = partition_count(band, percent)
        for turn in range(-(-SIGNATURES // parts)):
            seed = mix(np.array([band * 1000 + turn + 1], np.uint64))
            codes = mix(elements + seed)
            where = (codes % np.uint64(parts)).astype(np.int64)
            wanted = min(parts, SIGNATURES - turn * parts)
            if wanted < parts:
                codes, where = codes[where < wanted], where[where < wanted]
            content = np.zeros(wanted, np.uint64)
            np.add.at(content, where, mix(codes))
            filled = np.flatnonzero(content)
            found.append(mix(content[filled] + mix(filled.astype(np.uint64) + seed)))
    return np.concatenate(found)


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """Bits telling whether an odd number of elements fell on them.

    Each element in only one of two sets flips one bit, so two sketches never
    differ in more bits than their sets do in elements.
    """
    bits = 64 * _SKETCH_WORDS
    fallen = np.bincount((mix(elements) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((fallen & 1).astype(np.uint8)).view(np.int64)


def _may_link(one: str, two: str) -> Column:
    """Whether sizes and sketches of two aliased rows leave a link possible."""
    differing = sum(
        (F.bit_count(F.col(f"{one}.{word}").bitwiseXOR(F.col(f"{two}.{word}"))) for word in _SKETCH), F.lit(0)
    )
    sizes = F.col(f"{one}.n_shingles"), F.col(f"{two}.n_shingles")
    return (
        (differing * (100 + LINK_PERCENT) <= (sizes[0] + sizes[1]) * (100 - LINK_PERCENT))
        & (100 * F.least(*sizes) >= LINK_PERCENT * F.greatest(*sizes))
    )


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(values) for values in arrays], out=offsets[1:])
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _set_key(elements: np.ndarray) -> int:
    return int(mix(np.sum(mix(elements), dtype=np.uint64) + np.array([len(elements)], np.uint64)).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            sets = [shingle_set(text.as_py(), SHINGLE_WORDS) for text in part.column(2)]
            sketches = np.array([parity_sketch(s) for s in sets]).reshape(-1, _SKETCH_WORDS)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) for s in sets], pa.int64()), *map(pa.array, sketches.T.copy()),
                 _lists([set_signatures(s) for s in sets])],
                ["doc_id", "text_key", "n_shingles", "set_key", *_SKETCH, "signatures"],
            )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            sets = [shingle_set(text.as_py(), SHINGLE_WORDS) for text in batch.column(0).slice(start, 1000)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(s) for s in sets], pa.int64()), _lists(sets)], ["set_key", "shingles"]
            )


def _verified(pairs: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs of set keys (a, b) whose whole shingle sets are similar enough."""
    one, two = classes.alias("one"), classes.alias("two")
    pairs = stored(
        pairs.join(one, F.col("a") == F.col("one.set_key"))
        .join(two, (F.col("b") == F.col("two.set_key")) & _may_link("one", "two")).select("a", "b"),
        "pairs",
    )
    wanted = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    keys = classes.join(wanted, "set_key", "left_semi").select("text_key")
    sets = stored(
        texts.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"]).select("text")
        .mapInArrow(_shingles, "set_key long, shingles array<long>"),
        "shingles",
    )
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return stored(
        pairs.join(left, "a").join(right, "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= LINK_PERCENT * (F.size("sa") + F.size("sb") - F.col("shared")))
        .select("a", "b"),
        "similar",
    )


def _placed(members: DataFrame, labels: DataFrame) -> DataFrame:
    return members.join(labels, F.col("set_key") == F.col("node"), "left").select(
        "signature", "set_key", F.coalesce("component", "set_key").alias("component")
    )


def _redrawn_stars(members: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """Pairs of a newly drawn head of each signature with members of other components."""
    drawn = F.min_by(F.struct("set_key", "component"), F.xxhash64("signature", "set_key", F.lit(turn)))
    placed = stored(_placed(members, labels), "members")
    heads = placed.groupBy("signature").agg(
        drawn.alias("head"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("signature", "head")
    return placed.join(heads, "signature").where("component <> head.component").select(
        F.least("set_key", "head.set_key").alias("a"), F.greatest("set_key", "head.set_key").alias("b")
    ).distinct()


def _cross_pairs(members: DataFrame, labels: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs that share a signature but are not yet in one component.

    Large groups are split by the members' other shared signatures first, so a
    passage that many unlike documents repeat does not pair them all.
    """
    placed = _placed(members, labels)
    mixed = placed.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")
    ).where("low < high").select("signature", "members")
    open_groups = stored(placed.join(mixed, "signature"), "open-groups")
    large = open_groups.where(F.col("members") > SPLIT_MEMBERS)
    lane = F.pmod("signature", F.lit(SPLIT_LANES)).alias("lane")
    other = open_groups.select(F.col("signature").alias("second"), "set_key", lane)
    split = large.select("*", lane).join(other, ["set_key", "lane"]).where("signature < second").select(
        F.xxhash64("signature", "second").alias("signature"), "set_key", "component"
    )
    groups = (
        open_groups.where(F.col("members") <= SPLIT_MEMBERS).select("signature", "set_key", "component").union(split)
        .join(classes.drop("first_id", "text_key"), "set_key")
    )
    one, two = groups.alias("one"), groups.alias("two")
    return one.join(two, "signature").where(
        F.expr("one.set_key < two.set_key and one.component <> two.component") & _may_link("one", "two")
    ).select(F.col("one.set_key").alias("a"), F.col("two.set_key").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group of every document under links of similar texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links. A text without words (or NULL) has no shingles
    and is linked with nothing. Rows with a NULL id take part; their group's id is
    the smallest other id, or NULL.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    described = stored(
        texts.mapInArrow(
            _describe, "doc_id long, text_key long, n_shingles long, set_key long, "
            + "".join(f"{word} long, " for word in _SKETCH) + "signatures array<long>",
        ),
        "shingle-sets",
    )
    filled = described.where("n_shingles > 0")
    classes = filled.groupBy("set_key", "n_shingles", *_SKETCH).agg(
        F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key")
    )
    classes = stored(classes, "classes")
    signed = filled.groupBy("set_key").agg(F.first("signatures").alias("signatures"))
    order = Window.partitionBy("signature").orderBy("set_key")
    followers = stored(
        signed.select("set_key", F.explode("signatures").alias("signature"))
        .withColumn("head", F.first("set_key").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("set_key <> head"),
        "followers",
    )
    stars = followers.select(F.col("head").alias("a"), F.col("set_key").alias("b")).distinct()
    links = _verified(stars, texts, classes)
    members = followers.select("signature", "set_key").union(followers.select("signature", "head")).distinct()
    labels = connected_components(links)
    for turn in range(STAR_DRAWS):
        found = _verified(_redrawn_stars(members, labels, turn), texts, classes)
        if found.isEmpty():
            break
        links = links.union(found)
        labels = connected_components(links)
    crossing = _cross_pairs(members, labels, classes).join(stars, ["a", "b"], "left_anti")
    labels = connected_components(links.union(_verified(crossing, texts, classes)))
    placed = classes.join(labels, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "first_id", F.coalesce("component", "set_key").alias("component")
    )
    placed = stored(placed, "placed")
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    homes = placed.join(lowest, "component").select("set_key", "component_id")
    return described.select("doc_id", "n_shingles", "set_key").join(homes, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document of the folder."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` but for all near duplicates of a group except the one with the smallest id.

    Repeated rows count as duplicates too. Rows with a NULL id are kept, since no
    other row can stand for them for certain. Rows that share an id and differ in text
    go only if each of them is a near duplicate of a document with a smaller id.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text")).where("doc_id is not null")
    extra = groups.groupBy(F.col("doc_id").alias("_id")).agg(
        F.min(F.col("doc_id") != F.col("component_id")).alias("_goes")
    ).where("_goes").select("_id")
    kept = docs.join(extra, docs["doc_id"] == extra["_id"], "left_anti")
    repeats = docs.groupBy("doc_id").agg(F.count("*").alias("_rows")).where("_rows > 1 and doc_id is not null").limit(1)
    if repeats.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(kept.where("doc_id is null"))

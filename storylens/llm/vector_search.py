"""Exact search for the vectors with the largest inner product.

The vectors lie in a metric tree: routing vectors, pages below them and leaves in
each page. Every node has a centre, a covering radius and its distance to the node
above. Since 2 q.x = |q|^2 + |x|^2 - d(q, x)^2, a lower bound of the distance limits the
score, and nodes are visited best bound first until none can reach the k-th score.
Most distances need no computing: the triangle inequality bounds them from stored ones.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storylens.llm.storage import stored

NEIGHBOURS = 10
#: Routing vectors at the top of the tree; every task knows them.
ROUTES = 64
#: Vectors of a page and queries searched in it by one task.
PAGE_VECTORS, BLOCK_QUERIES = 4_096, 20_000
_LEAF_VECTORS = 64
_HITS = "query_row long, query_id long, vec_id long, score long"


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=-1))


def score_bound(query_norm, centre_distance, radius, norm):
    """Highest inner product of a query with vectors of at most ``norm`` within ``radius`` of a centre.

    Bounds are computed in floating point and leave room for its rounding; scores are integers.
    """
    nearest = np.maximum(0, centre_distance - radius - 1e-6)
    squares = query_norm**2 + norm**2
    return np.minimum(query_norm * norm, (squares - nearest**2) / 2) + 1e-3 + 1e-11 * squares


class Page:
    """A page of the tree: leaves around centres chosen from its own vectors."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, whole: np.ndarray):
        vectors = whole.astype(float)
        self.centre = vectors.mean(axis=0)
        chosen = vectors[:: _LEAF_VECTORS]
        squares = (vectors**2).sum(axis=1)
        home = np.argmin((chosen**2).sum(axis=1) - 2 * vectors @ chosen.T, axis=1)
        self.leaves = []
        for leaf in np.unique(home):
            at = np.flatnonzero(home == leaf)
            to_centre = _distances(vectors[at], chosen[leaf])
            self.leaves.append((
                chosen[leaf], to_centre.max(), np.sqrt(squares[at].max()), _distances(chosen[leaf], self.centre),
                rows[at], ids[at], whole[at], to_centre, np.sqrt(squares[at]),
            ))
        self.radii, self.norms, self.above = (np.array([leaf[n] for leaf in self.leaves]) for n in (1, 2, 3))

    def search(self, row: int, whole: np.ndarray, least: float, count: int) -> list[tuple[int, int]]:
        """(score, id) of the best ``count`` vectors other than ``row`` that score at least ``least``."""
        query = whole.astype(float)
        norm = float(np.sqrt(query @ query))
        apart = np.abs(_distances(query, self.centre) - self.above)
        queue = [(-bound, n, False) for n, bound in enumerate(score_bound(norm, apart, self.radii, self.norms))]
        heapq.heapify(queue)
        best: list[tuple[int, int]] = []
        while queue and -queue[0][0] >= least:
            _, number, measured = heapq.heappop(queue)
            centre, radius, top_norm, _, rows, ids, vectors, to_centre, norms = self.leaves[number]
            distance = float(_distances(query, centre))
            if not measured:
                heapq.heappush(queue, (-float(score_bound(norm, distance, radius, top_norm)), number, True))
                continue
            near = score_bound(norm, np.abs(distance - to_centre), 0, norms) >= least
            near &= rows != row
            scores = vectors[near] @ whole
            for score, vec_id in zip(scores, ids[near], strict=True):
                entry = (int(score), -int(vec_id))
                if len(best) < count:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            if len(best) == count:
                least = max(least, best[0][0])
        return [(score, -negated) for score, negated in best if score >= least]


def _search_page(count: int):
    def search(page: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(page) and len(queries):
            vectors = np.stack(page["vector"]).astype(np.int64)
            tree = Page(page["row"].to_numpy(), page["vec_id"].to_numpy(), vectors)
            for row, query_id, vector, least in zip(
                queries["row"], queries["vec_id"], queries["vector"], queries["least"], strict=True
            ):
                hits = tree.search(row, np.asarray(vector, np.int64), least, count)
                found += [(row, query_id, vec_id, score) for score, vec_id in hits]
        return pd.DataFrame(found, columns=["query_row", "query_id", "vec_id", "score"]).astype("int64")

    return search


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``row``, ``vec_id`` and ``vector`` of integer components floor(scale * x).

    Rows with a NULL id, a NULL vector or a NULL or non-finite component are left out;
    shorter vectors are filled with zeros.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), doubles.alias("parts")).where(
        F.col("vec_id").isNotNull() & F.col("parts").isNotNull()
        & F.forall("parts", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    width = usable.agg(F.max(F.size("parts"))).first()[0] or 1
    filled = F.concat(
        F.transform("parts", lambda x: F.floor(x * scale)), F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("parts"))
    )
    return stored(usable.select(F.monotonically_increasing_id().alias("row"), "vec_id", filled.alias("vector")), "vectors")


def top_inner_products(vectors: DataFrame, is_query, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` best partners of each query among all other rows.

    ``vectors`` comes from ``whole_vectors``; ``is_query`` is a condition on it. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    routes = vectors.orderBy(F.xxhash64("row"), "row").limit(ROUTES).select("vector").distinct().toPandas()["vector"]
    if not len(routes):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = np.stack(routes.sort_values(key=lambda v: v.map(tuple))).astype(float)

    @F.pandas_udf("struct<route: int, distance: double, norm: double>")
    def nearest(batch: pd.Series) -> pd.DataFrame:
        points = np.stack(batch).astype(float)
        route = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        return pd.DataFrame({
            "route": route.astype("int32"), "distance": _distances(points, centres[route]),
            "norm": np.sqrt((points**2).sum(axis=1)),
        })

    placed = stored(vectors.withColumn("home", nearest("vector")).select("*", "home.*").drop("home"), "tree-leaves")
    nodes = placed.groupBy("route").agg(
        F.max("distance").alias("radius"), F.max("norm").alias("norm"), F.count("*").alias("vectors")
    ).toPandas()
    pages = {int(r): -(-int(n) // PAGE_VECTORS) for r, n in zip(nodes["route"], nodes["vectors"], strict=True)}
    page_counts = F.create_map(*(F.lit(value) for pair in pages.items() for value in pair))
    own_page = F.pmod(F.xxhash64("row"), page_counts[F.col("route")]).cast("int")
    queries = stored(placed.where(is_query), "queries")
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.hash("row"), F.lit(blocks))
    members = placed.select(
        "row", "vec_id", "vector", "route", own_page.alias("page"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )

    def search(visits: DataFrame) -> DataFrame:
        keys = ["route", "page", "block"]
        return members.groupBy(keys).cogroup(visits.groupBy(keys)).applyInPandas(_search_page(count), _HITS)

    asked = queries.select("row", "vec_id", "vector", "norm", "route", own_page.alias("page"), block.alias("block"))
    first = stored(search(asked.withColumn("least", F.lit(float("-inf")))), "first-hits")
    reached = first.groupBy(F.col("query_row").alias("row")).agg(
        F.when(F.count("*") >= count, F.min("score") - F.abs(F.min("score")) * 1e-15)
        .otherwise(F.lit(float("-inf"))).cast("double").alias("least")
    )
    near_centres = centres[nodes["route"]]

    @F.pandas_udf("array<int>")
    def open_routes(batch: pd.Series, norms: pd.Series, least: pd.Series) -> pd.Series:
        bounds = [
            score_bound(norm, _distances(near_centres, np.asarray(query, float)), nodes["radius"].to_numpy(), nodes["norm"].to_numpy())
            for query, norm in zip(batch, norms, strict=True)
        ]
        return pd.Series([nodes["route"].to_numpy()[bound >= low] for bound, low in zip(bounds, least, strict=True)])

    visits = (
        asked.drop("route", "page").join(reached, "row", "left")
        .withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        .withColumn("route", F.explode(open_routes("vector", "norm", "least")))
        .withColumn("page", F.explode(F.sequence(F.lit(0), (page_counts[F.col("route")] - 1).cast("int"))))
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return search(visits).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Best ten partners of every embedding whose id is divisible by 100."""
    vectors = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)

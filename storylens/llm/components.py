"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storylens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two LONG columns ``a`` and ``b``; the result has ``node`` and
    ``component``. Each round takes the smallest label among a node's
    neighbours and then the label of that label, so chains shorten by half or
    more per round. Labels only ever fall, so an unchanged sum means an end.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a"))
        .union(links.select("a", "a")).union(links.select("b", "b")).distinct(),
        "links",
    )
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    before = None
    while True:
        labels = stored(labels, "labels")
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total is None or total == before:
            return labels
        before = total
        nearest = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        labels = nearest.join(labels, F.col("near") == F.col("node")).select(
            F.col("a").alias("node"), F.least("near", "component").alias("component")
        )

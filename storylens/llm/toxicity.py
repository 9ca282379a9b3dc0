"""Toxicity scores from a sparse logistic regression.

The model sees hashed single words, word pairs and pairs that skip one word. It
is fitted by the follow-the-regularised-leader method with a learning rate per
coordinate; its L1 penalty leaves few weights, which every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.llm.hashing import ALPHANUMERIC, mix, word_hashes

FEATURE_BITS = 20
#: The last place holds the intercept.
_PLACES = (1 << FEATURE_BITS) + 1
#: Most labelled documents the fit reads.
FIT_DOCUMENTS = 20_000
PASSES = 3
RATE, RATE_DELAY, L1, L2 = 1.0, 1.0, 5.0, 0.1
REJECT_SCORE = 0.5


def text_features(text: str | None) -> np.ndarray:
    """Places of the distinct features of a text, and the intercept's."""
    words = word_hashes(text, ALPHANUMERIC)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    places = np.concatenate([words, pairs, skips]) >> np.uint64(64 - FEATURE_BITS)
    return np.append(np.unique(places.astype(np.int64)), _PLACES - 1)


def fit_weights(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after ``PASSES`` passes over (features, label) in their order."""
    z, n = np.zeros(_PLACES), np.zeros(_PLACES)
    penalty = np.full(_PLACES, L1)
    penalty[-1] = 0

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((RATE_DELAY + np.sqrt(n[at])) / RATE + L2)

    for _ in range(PASSES):
        for at, label in examples:
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -35, 35))) - label
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * now
            n[at] = grown
    return weights(slice(None))


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    examples = [
        (text_features(text), int(label))
        for batch in batches for text, label in zip(batch["text"], batch["toxic"], strict=True)
    ]
    if len({label for _, label in examples}) < 2:
        return
    weights = fit_weights(examples)
    places = np.flatnonzero(weights)
    yield pd.DataFrame({"place": places, "weight": weights[places]})


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from every fit, for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scorer(docs: DataFrame, labels: DataFrame):
    """Fit on labelled documents; returns a function from a text column to scores.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; a repeated id counts as toxic
    if any of its rows says so, NULL labels are left out). At most
    ``FIT_DOCUMENTS`` labelled documents are used, taken by a hash of their id,
    so refits agree. Without labelled documents of both kinds nothing can be told apart,
    and every score is 0.
    """
    spark = docs.sparkSession
    sample = (
        labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
        .select("text", "toxic").mapInPandas(_fit, "place long, weight double").toPandas()
    )
    if rows.empty:
        return lambda text: F.lit(0.0)
    model = spark.sparkContext.broadcast((rows["place"].to_numpy(), rows["weight"].to_numpy()))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights = np.zeros(_PLACES)
        weights[model.value[0]] = model.value[1]
        sums = np.array([weights[text_features(text)].sum() for text in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document of the folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    score = toxicity_scorer(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).select(
        "*", (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text the fitted model does not reject."""
    return docs.where(toxicity_scorer(docs, labels)("text") < REJECT_SCORE)

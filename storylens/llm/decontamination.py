"""Search for passages of evaluation sets in training documents.

A text that holds an item with at most e edits shares at least m + 1 - q(e + 1)
of the item's m - q + 1 q-grams of UTF-8 bytes with it, on diagonals that span at most
e. Shared q-grams are counted in overlapping bands of diagonals, and bands that
reach the bound are verified by an alignment limited to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a q-gram; at most 16.
GRAM = 12
#: Edits allowed per byte of an item.
EDIT_SHARE = 0.05
#: Characters of items indexed at once; larger sets are searched in several such blocks.
BLOCK_CHARS = 4_000_000
_HITS = "array<struct<item_id: long, start: int, end: int, edits: int>>"
_STEP, _OTHER_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_FILTER_BITS = 22
_SPACES = bytes(32 if 9 <= code <= 13 else code for code in range(256))


def _bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case and any ASCII white space as a space."""
    return np.frombuffer((text or "").encode("utf-8", "replace").lower().translate(_SPACES), np.uint8)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of each run of ``GRAM`` bytes, from its first and its last eight."""
    size = max(0, len(data) - GRAM + 1)
    first, last = (np.ndarray((size,), "<u8", data.data, at, (1,)) for at in (0, GRAM - 8)) if size else ([], [])
    return np.multiply(first, _STEP, dtype=np.uint64) + np.multiply(last, _OTHER_STEP, dtype=np.uint64)


def align(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``region``, and that part's end."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for code in item:
        nearer = row + 1
        nearer[1:] = np.minimum(nearer[1:], row[:-1] + (region != code))
        row = np.minimum.accumulate(nearer - steps) + steps
    return int(row.min()), int(row.argmin())


class ItemIndex:
    """The q-grams of a block of items, for one search over many texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in items]
        self.items = [_bytes(text) for _, text in items]
        grams = [_grams(item) for item in self.items]
        all_grams = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(all_grams, kind="stable")
        self.grams = all_grams[order]
        self.owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, int)]).astype(int)[order]
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        lengths = np.array([len(item) for item in self.items], int)
        self.edits = np.maximum(0, np.minimum((lengths * EDIT_SHARE).astype(int), (lengths + 1) // GRAM - 2))
        self.least = np.maximum(1, lengths + 1 - GRAM * (self.edits + 1))

    def search(self, text: str | None) -> list[dict]:
        """Items that occur in ``text`` within their edit budget, with code point spans."""
        data = _bytes(text)
        if len(data) < GRAM or not len(self.grams):
            return []
        grams = _grams(data)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.grams, grams[at], "left")
        same = self.grams[np.minimum(first, len(self.grams) - 1)] == grams[at]
        at, first = at[same], first[same]
        count = np.searchsorted(self.grams, grams[at], "right") - first
        total = int(count.sum())
        if not total:
            return []
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(total)
        owner, diagonal = self.owner[entry], np.repeat(at, count) - self.place[entry]
        half = self.edits[owner] + 1
        band = diagonal // half
        keys = np.concatenate([np.stack([owner, band]), np.stack([owner, band - 1])], axis=1)
        bands, shared = np.unique(keys, axis=1, return_counts=True)
        found = {}
        for item, low in bands[:, shared >= self.least[bands[0]]].T:
            budget, pattern = int(self.edits[item]), self.items[item]
            start = max(0, int(low) * (budget + 1) - budget)
            region = data[start : int(low + 2) * (budget + 1) + len(pattern) + budget]
            whole = region.tobytes().find(pattern.tobytes())
            edits, end = align(pattern, region) if whole < 0 else (0, whole + len(pattern))
            if edits <= budget:
                back = align(pattern[::-1], region[:end][::-1])[1] if edits else len(pattern)
                before, upto = (len(data[:at].tobytes().decode(errors="ignore")) for at in (start + end - back, start + end))
                found[self.ids[item], upto] = {"item_id": self.ids[item], "start": before, "end": upto, "edits": edits}
        return list(found.values())


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def _search(context, block: list[tuple[int, str]]):
    shared = context.broadcast(block)

    @F.pandas_udf(_HITS)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(shared.value)
        for batch in texts:
            yield pd.Series([index.search(text) for text in batch], dtype=object)

    return search


def benchmark_hits(benchmark: DataFrame, text: str = "text") -> Column:
    """Array of the items of ``benchmark`` (``item_id``, ``text``) that a text column holds.

    Letter case of A-Z and kinds of white space do not matter. Items that are NULL
    or shorter than ``GRAM`` characters match nothing; a NULL text holds nothing.
    """
    items = benchmark.where(F.length("text") >= GRAM).select("item_id", "text")
    context = benchmark.sparkSession.sparkContext
    return F.concat(*(_search(context, block)(F.col(text)) for block in _blocks(items)))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row per benchmark passage found in a document of the folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    hits = benchmark_hits(spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.select("doc_id", hits.alias("hits")).select("doc_id", F.inline("hits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    return docs.where(F.size(benchmark_hits(benchmark)) == 0)

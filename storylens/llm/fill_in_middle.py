"""Fill-in-middle examples: a document cut at two places and its parts put in another order.

A model trained on them learns to write the middle from what stands before and after.
All places where a text may be cut form a set of code point offsets. The set is kept in
containers of 65,536 offsets each, in whichever of three shapes is smallest, with running
totals of their sizes. The k-th place is found by a search in the totals and a lookup
within one container.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
#: Percent of documents that are rearranged, and of those the percent with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42
CONTAINER = 1 << 16


class CutSet:
    """A sorted set of offsets that answers which is the k-th."""

    def __init__(self, offsets: np.ndarray):
        """Take distinct ascending offsets; each container gets its smallest shape.

        A bitmap costs a bit per possible offset, an array two bytes per offset and a
        list of runs four bytes per run.
        """
        self.containers = []
        edges = np.searchsorted(offsets, np.arange(0, offsets[-1] + CONTAINER + 1, CONTAINER))
        for number, (first, last) in enumerate(pairwise(edges)):
            low = (offsets[first:last] - number * CONTAINER).astype(np.uint16)
            run_starts = np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)
            sizes = {"array": 2 * len(low), "bitmap": CONTAINER // 8, "runs": 4 * len(run_starts)}
            shape = min(sizes, key=sizes.get)
            if shape == "bitmap":
                bits = np.zeros(CONTAINER, bool)
                bits[low] = True
                self.containers.append((shape, np.packbits(bits)))
            elif shape == "runs":
                self.containers.append((shape, (low[run_starts], run_starts)))
            else:
                self.containers.append((shape, low))
        self.totals = edges[1:]

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones in the set."""
        number = int(np.searchsorted(self.totals, rank, side="right"))
        shape, held = self.containers[number]
        within = rank - (int(self.totals[number - 1]) if number else 0)
        if shape == "bitmap":
            low = np.flatnonzero(np.unpackbits(held))[within]
        elif shape == "runs":
            starts, ranks = held
            run = int(np.searchsorted(ranks, within, side="right")) - 1
            low = int(starts[run]) + within - int(ranks[run])
        else:
            low = held[within]
        return number * CONTAINER + int(low)


def cut_places(text: str) -> CutSet:
    """Offset 0 and the end of every word; white space belongs to the word after it, or stands alone at the end."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    word = ~((codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D)))
    ends = np.flatnonzero(word & ~np.append(word[1:], False)) + 1
    trailing = [len(codes)] if len(codes) and not word[-1] else []
    return CutSet(np.concatenate([[0], ends, trailing]).astype(np.int64))


def _cuts(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
    rows = []
    for text, *draws in zip(texts, one, two, strict=True):
        places = cut_places(text)
        ranks = sorted(draw % len(places) for draw in draws)
        rows.append((len(places) - 1, *map(places.select, ranks)))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def rearrange(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Each row's ``doc_id`` and ``text`` with its fill-in-middle form.

    Adds ``n`` (words), ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and
    ``middle_chars`` (NULL if plain) and ``output``. The cuts and the form are drawn from a
    digest of seed and id, so reruns agree and rows that repeat an id are cut alike. A
    NULL text counts as empty. Empty texts, and texts that hold a mark already, stay plain.
    Other columns of ``docs`` are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * part, 8), 16, 10).cast("long") for part in range(4)]
    text = F.coalesce(F.col("text"), F.lit(""))
    cuts = F.pandas_udf(_cuts, "n long, first long, second long")
    cut = docs.select("doc_id", text.alias("text"), cuts(text, draws[0], draws[1]).alias("cuts"))
    plain = (F.col("text") == "") | F.col("text").rlike(_MARKS) | (draws[2] % 100 >= REARRANGED)
    first, second = F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    shaped = cut.select(
        "doc_id", "text", "cuts.n",
        F.when(plain, "plain").when(draws[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm").alias("form"),
        F.substring("text", F.lit(1), first).alias("prefix"),
        F.substring("text", first + 1, second - first).alias("middle"),
        F.substring("text", second + 1, F.length("text")).alias("suffix"),
        "cuts.first", (F.col("cuts.second") - F.col("cuts.first")).alias("between"),
    )
    moved = F.col("form") != "plain"
    return shaped.select(
        "doc_id", "text", "n", "form",
        F.when(moved, F.col("first")).alias("prefix_chars"), F.when(moved, F.col("between")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
        .otherwise(F.col("text")).alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, _MARKS, -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of the rearranged and the restored text for every document of the folder."""
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    made = rearrange(spark.read.parquet(f"{root}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
        digest(restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )

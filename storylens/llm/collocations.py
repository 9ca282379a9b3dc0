"""Fixed expressions of two and three words, the best of each language.

Phrases grow word by word, the most promising first. A first reading of the texts counts
words and pairs. A pair's count limits how well any phrase that starts with it can score,
so a second reading counts only the triples that can still matter: those that may score
as high as the best pairs, and those that may contain such a pair. When too few phrases
of a language survive, more pairs are opened and its texts are read again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storylens.llm.hashing import byte_set, hashed_words, lowered_bytes
from storylens.llm.storage import stored

MOST_PHRASES, LEAST_COUNT = 2000, 10
#: A phrase goes if a longer one holds at least this percentage of its occurrences.
CONTAINED = 50
#: Pairs opened first, and then each time, as a multiple of the phrases wanted.
FIRST_OPENED, MORE_OPENED = 2, 4
#: Bytes of text that are counted together before Spark adds up the counts.
_BLOCK = 1 << 20
#: Bits of the filter that marks opened pairs. A wrong mark costs time, not correctness.
_FILTER_BITS = 1 << 25
_COUNTS = "lang string, w1 long, w2 long, w3 long, word string, n long"
_COUNTS_ARROW = pa.schema(
    [("lang", pa.string()), *((name, pa.int64()) for name in ("w1", "w2", "w3")), ("word", pa.string()), ("n", pa.int64())]
)
_BREAKS = byte_set(lambda code: chr(code) in ".,;:!?\n\v\f\r")
_WORDS = byte_set(lambda code: chr(code) not in ".,;:!?\n\v\f\r \t")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Language and lower-case bytes of many texts at once, one text a line."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            text = text.as_py()
            held[lang].append(text)
            size += len(text)
            if size >= _BLOCK:
                yield from ((lang, lowered_bytes("\n".join(texts))) for lang, texts in held.items())
                held, size = defaultdict(list), 0
    yield from ((lang, lowered_bytes("\n".join(texts))) for lang, texts in held.items())


def _tally(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct row of the columns, and how often it occurs."""
    order = np.lexsort(columns)
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for column in columns:
        ordered = column[order]
        fresh[1:] |= ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(fresh)
    return order[starts], np.diff(starts, append=len(order))


def _batch(lang: str, keys: list[np.ndarray], counts: np.ndarray, words: list[str] | None = None) -> pa.RecordBatch:
    rows = len(counts)
    columns = [pa.array(key.view(np.int64)) for key in keys] + [pa.nulls(rows, pa.int64())] * (3 - len(keys))
    return pa.record_batch(
        [pa.array([lang] * rows, pa.string()), *columns, pa.array(words or [None] * rows, pa.string()),
         pa.array(counts.astype(np.int64))], schema=_COUNTS_ARROW,
    )


def _split(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, and whether the next word follows without a break."""
    starts, ends, hashes = hashed_words(data, _WORDS)
    piece = np.cumsum(_BREAKS[data])[starts]
    return starts, ends, hashes, piece[1:] == piece[:-1]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all words (without keys), each word and each pair."""
    for lang, data in _blocks(batches):
        starts, ends, words, follows = _split(data)
        yield _batch(lang, [], np.array([len(words)]))
        at, counts = _tally(words)
        spelled = [data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace") for i in at]
        yield _batch(lang, [words[at]], counts, spelled)
        one, two = words[:-1][follows], words[1:][follows]
        at, counts = _tally(one, two)
        yield _batch(lang, [one[at], two[at]], counts)


def _place(one, two):
    """Bit of a pair in the filter, for hashes in numpy."""
    return (one ^ (two >> np.uint64(7))) & np.uint64(_FILTER_BITS - 1)


def _open_pairs(pairs: DataFrame) -> np.ndarray:
    """The filter's bits in 64-bit words: at most ``_FILTER_BITS / 64`` rows reach the driver."""
    place = F.col("w1").bitwiseXOR(F.shiftrightunsigned("w2", 7)).bitwiseAND(F.lit(_FILTER_BITS - 1))
    rows = pairs.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
    ).toPandas()
    bits = np.zeros(_FILTER_BITS // 64, np.int64)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def _summed(counts: DataFrame, least: int) -> DataFrame:
    """Counts over all blocks; the number of all words stays whatever its size."""
    keys = ["lang", "w1", "w2", "w3", "word"]
    return counts.groupBy(keys).agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("w1").isNull())


def association(both: str, left: str, right: str) -> Column:
    """``1000000 * both^2 / (left * right)``, rounded down; exact for counts below 10^14."""
    both, left, right = (f"cast({name} as decimal(14, 0))" for name in (both, left, right))
    return F.expr(f"cast(1000000 as decimal(7, 0)) * {both} * {both} div ({left} * {right})")


def _score_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Both cuts of each triple; the lower score counts, the first cut if they are equal."""
    head = pairs.select("lang", "w1", "w2", F.col("a").alias("f12"), F.col("l").alias("f1"))
    tail = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23"), F.col("r").alias("f3"))
    cuts = triples.select("lang", "w1", "w2", "w3", F.col("n").alias("a")).join(head, ["lang", "w1", "w2"]).join(
        tail, ["lang", "w2", "w3"]
    ).withColumns({"early": association("a", "f1", "f23"), "late": association("a", "f12", "f3")})
    late = F.col("late") < F.col("early")
    return cuts.select(
        "lang", "w1", "w2", "w3", "a", F.when(late, F.col("f12")).otherwise(F.col("f1")).alias("l"),
        F.when(late, F.col("f3")).otherwise(F.col("f23")).alias("r"), F.least("early", "late").alias("score"),
    )


def _floors(pairs: DataFrame, opened: int) -> DataFrame:
    """Per language the score of its pair number ``opened``; 0 if it has fewer."""
    down = Window.partitionBy("lang").orderBy(F.desc("score"))
    reached = pairs.groupBy("lang", "score").agg(F.count("*").alias("n")).withColumn("n", F.sum("n").over(down))
    return reached.groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("n") >= opened, F.col("score"))), F.lit(0)).alias("floor")
    )


def find_collocations(docs: DataFrame, most: int = MOST_PHRASES, least_count: int = LEAST_COUNT) -> DataFrame:
    """The ``most`` best phrases of every ``lang`` of ``docs``, with their counts.

    A phrase is two or three words (A-Z in lower case) with only spaces or tabs between
    them, and occurs at least ``least_count`` times. Cut in two parts, it scores its count
    squared over the product of the parts' counts, in millionths; its lowest cut counts.
    It is left out if a longer phrase holds half of its occurrences. Returns ``lang``,
    ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (the parts' counts), ``n`` (all
    words of the language) and ``score``. Ties go to the higher count, then to the phrase
    that sorts first. NULL texts are empty; a NULL language is ``und``. Repeated rows count
    again. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(_summed(texts.mapInArrow(_count_pairs, _COUNTS), least_count), "phrase-counts")
    words = counts.where("w1 is not null and w2 is null").select("lang", "w1", "word", "n")
    pairs = stored(
        counts.where("w2 is not null").select("lang", "w1", "w2", F.col("n").alias("a"))
        .join(words.select("lang", "w1", F.col("n").alias("l")), ["lang", "w1"])
        .join(words.select("lang", F.col("w1").alias("w2"), F.col("n").alias("r")), ["lang", "w2"])
        .withColumns({"score": association("a", "l", "r"), "reach": association("a", "a", "l")}),
        "phrase-pairs",
    )
    settled, waiting, opened = [], pairs, FIRST_OPENED * most
    while not waiting.isEmpty():
        floors = stored(_floors(waiting, opened), "phrase-floors")
        candidates = waiting.join(floors, "lang")
        bits = spark.sparkContext.broadcast(
            _open_pairs(candidates.where("score >= floor or reach >= floor"))
        )

        def count_triples(batches, bits=bits):
            for lang, data in _blocks(batches):
                _, _, hashes, follows = _split(data)
                places = _place(hashes[:-1], hashes[1:])
                marked = (bits.value[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)
                kept = follows[:-1] & follows[1:] & (marked[:-1] | marked[1:])
                triple = [hashes[:-2][kept], hashes[1:-1][kept], hashes[2:][kept]]
                at, found = _tally(*triple)
                yield _batch(lang, [part[at] for part in triple], found)

        read = texts.join(floors.select("lang"), "lang", "left_semi").select("lang", "text") if settled else texts
        triples = stored(_score_triples(
            _summed(read.mapInArrow(count_triples, _COUNTS), least_count), waiting, words
        ), "phrase-triples")
        inside = triples.select("lang", "w1", "w2", "a").union(triples.select("lang", "w2", "w3", "a"))
        longest = inside.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
        columns = ["lang", "w1", "w2", "w3", "a", "l", "r", "score"]
        alive = candidates.where("score >= floor").join(longest, ["lang", "w1", "w2"], "left").where(
            f"longer is null or 100 * longer < {CONTAINED} * a"
        ).withColumn("w3", F.lit(None).cast("long")).select(*columns, "floor")
        best = stored(
            alive.union(triples.join(floors, "lang").where("score >= floor").select(*columns, "floor")), "phrase-best"
        )
        enough = stored(
            floors.join(best.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
            .where((F.col("floor") == 0) | (F.col("found") >= most)).select("lang"), "phrase-settled",
        )
        settled.append(best.join(enough, "lang", "left_semi").select(columns))
        waiting = waiting.join(enough, "lang", "left_anti")
        opened *= MORE_OPENED
    if not settled:
        settled.append(pairs.select("lang", "w1", "w2", F.col("w1").alias("w3"), "a", "l", "r", "score"))
    return _spelled(reduce(DataFrame.union, settled), words, counts.where("w1 is null"), most)


def _spelled(phrases: DataFrame, words: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language, with their words."""
    for place in ("w1", "w2", "w3"):
        spelling = words.select("lang", F.col("w1").alias(place), F.col("word").alias(f"word_{place}"))
        phrases = phrases.join(spelling, ["lang", place], "left")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("phrase", F.concat_ws(" ", "word_w1", "word_w2", "word_w3")).withColumn(
        "rank", F.row_number().over(order)
    ).where(F.col("rank") <= most)
    return ranked.join(totals.select("lang", F.col("n").alias("all_words")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score"
    )


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of every language in the folder's documents."""
    return find_collocations(spark.read.parquet(f"{root}/documents.parquet"))

"""Quality rules for texts and for the hosts they come from, with built-in column functions only.

Every text is measured once. Failures are summed up per host, and each host's failure
rates are drawn towards those of all hosts: a beta distribution fitted to the hosts'
rates acts as documents seen before, so a host with few documents is not judged by
them alone. A host of which most documents probably fail a rule is rejected with all its
documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Rules that reject a document by itself.
OWN_RULES = {
    "short": f"n_words < {LEAST_WORDS}",
    "repetitive": f"100 * n_repeat_words > {MOST_REPEATED} * n_words",
    "symbols": "10 * n_symbols > n_words",
}
#: Signs that a good document may show too; they count only for its host.
HOST_RULES = {
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_words": "word_chars < 3 * n_words or word_chars > 10 * n_words",
}
#: A host is rejected when its expected failure rate of any rule is above this.
MOST_FAILING = 0.5
#: Least and most documents that the prior counts for.
PRIOR_SIZE = (2.0, 1000.0)
#: Hosts with at least one in so many documents; there can't be more such hosts.
LARGE_HOSTS = 1000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside runs of three words that occur at least twice in ``words``.

    Runs are compared by 64-bit hashes. Sorting them brings equal ones together, so
    the work grows little faster than the text.
    """
    def runs(held: Column) -> Column:
        hashed = F.transform(held, lambda word, at: F.struct(
            F.xxhash64(word, F.get(held, at + 1), F.get(held, at + 2)).alias("run"), at.alias("at")
        ))
        return F.sort_array(F.slice(hashed, F.lit(1), F.size(held) - 2))

    def twice(ordered: Column) -> Column:
        again = F.filter(ordered, lambda run, at: (
            (run["run"] == F.get(ordered, at - 1)["run"]) | (run["run"] == F.get(ordered, at + 1)["run"])
        ))
        return F.sort_array(F.transform(again, lambda run: run["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, at: F.least(F.lit(3), F.get(starts, at + 1) - start))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(_let(_let(words, runs), twice), covered)).cast("long")


def measure_texts(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id``, ``host`` and the measures of each row's text; a NULL text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return docs.select(
        "doc_id", F.col(host).cast("string").alias("host"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_words(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("n_repeat_words"),
        _let(lines, lambda held: F.struct(
            F.size(held).cast("long").alias("n"), F.size(F.array_distinct(held)).cast("long").alias("n_distinct")
        )).alias("lines"),
    ).select(
        "*", F.col("lines.n").alias("n_lines"), (F.col("lines.n") - F.col("lines.n_distinct")).alias("n_dup_lines")
    ).drop("lines")


def host_verdicts(judged: DataFrame) -> DataFrame:
    """``host``, ``n_docs``, the expected failure rate of its worst rule and whether it is ``rejected``.

    ``judged`` has a ``host`` and one boolean column per rule. The prior of a rule has the
    mean of all documents; its size follows from how much more the hosts' rates differ, each
    weighted by its documents, than chance alone explains.
    """
    rules = [*OWN_RULES, *HOST_RULES]
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n_docs"), *(F.sum(F.col(rule).cast("long")).alias(rule) for rule in rules)
    )
    sums = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n_docs").alias("n_docs"),
        F.sum(F.col("n_docs").cast("double") * F.col("n_docs")).alias("squares"),
        *(F.sum(rule).alias(rule) for rule in rules),
        *(F.sum(F.col(rule).cast("double") * F.col(rule) / F.col("n_docs")).alias(f"{rule}_squares") for rule in rules),
    ).first()
    rates = []
    for rule in rules:
        total, failed = sums["n_docs"] or 1, sums[rule] or 0
        mean, degrees = failed / total, sums["hosts"] - 1
        chance = mean * (1 - mean)
        excess = (sums[f"{rule}_squares"] or 0.0) - failed * mean - chance * degrees
        room = chance * (total - (sums["squares"] or 0.0) / total - degrees)
        size = room / excess - 1 if excess > 0 and room > 0 else PRIOR_SIZE[1]
        size = min(max(size, PRIOR_SIZE[0]), PRIOR_SIZE[1])
        rates.append((F.col(rule) + mean * size) / (F.col("n_docs") + size))
    return hosts.select("host", "n_docs", F.greatest(*rates).alias("failure_rate")).withColumn(
        "rejected", F.col("failure_rate") > MOST_FAILING
    )


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures, failed rules and verdict for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and the column ``host``. A document is ``kept`` if it
    fails none of ``OWN_RULES`` and its host is not rejected. Documents without a host
    are judged by themselves. Other columns are left out; repeated rows stay.
    """
    measured = measure_texts(docs, host)
    judged = stored(measured.select("*", *(
        F.expr(rule).alias(name) for name, rule in (OWN_RULES | HOST_RULES).items()
    )), "quality")
    verdicts = stored(host_verdicts(judged), "hosts")
    total = verdicts.agg(F.sum("n_docs")).first()[0] or 0
    is_large = F.col("n_docs") * LARGE_HOSTS >= total
    large = verdicts.where(is_large).select("host", "failure_rate", "rejected")
    small = verdicts.where(~is_large).select("host", "failure_rate", "rejected")
    met = judged.join(F.broadcast(large), "host", "left")
    settled = F.col("rejected").isNotNull() | F.col("host").isNull()
    rest = met.where(~settled).drop("failure_rate", "rejected").join(small, "host", "left")
    own = F.greatest(*(F.col(rule) for rule in OWN_RULES))
    return met.where(settled).unionByName(rest).withColumn(
        "kept", ~own & ~F.coalesce(F.col("rejected"), F.lit(False))
    )


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document of the folder, its source taken as the host."""
    judged = judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("short") | F.col("repetitive")).alias("base_failed"), "kept", "failure_rate",
    )

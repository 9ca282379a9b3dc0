"""Search for credentials in texts, with built-in column functions only.

Patterns find assignments to secret-like names, access key ids and long
hexadecimal strings. Further candidates are long strings of one character class
whose characters are nearly random: a window slides over them, keeping a count per
character, and its Shannon entropy must reach the class's threshold somewhere. The
parts of a string between '=', '-' and '_' are looked at as well, since a prefix or
a name in front of a secret hides its class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Kind, pattern and the group-1 length it needs (0: no group), in the order of the report.
PATTERNS = (
    ("assign", ASSIGN, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0),
    ("hex", r"[0-9a-f]{24,}", 0),
)
WINDOW = 20
#: Long strings worth a look at their entropy.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Character class of a whole candidate, or a part of it, and the bits per character that its windows must reach.
ENTROPY_CLASSES = (
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 2.9),
    (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", 3.5),
    (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", 3.5),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+$", 3.7),
)
#: Candidates that only look like secrets: sample keys, alphabets, counting, identifiers.
ALLOWED = r"(?i)example|sample|dummy|abcdef|0123456|1234567|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
_WORD = r"(?:[A-Z]?[a-z]++(?:[A-Z][a-z]++)*+|[A-Z]++)?+[0-9]{0,8}+"
#: Web paths: two slashes together or three in all, and only words and short numbers between them.
#: Random strings have slashes too, but no words. Possessive loops need no stack on long rulers.
PATH = rf"^(?=.*//|.*/.*/.*/)(?:{_WORD}[/=_+-])*+{_WORD}$"
#: Places of windows that are looked at together; the search ends at the first random ones.
_BLOCK = 200


def _spans(text: Column, kind: str, rank: int, pattern: str, least: int) -> Column:
    """Spans of all matches; the pieces between matches tell where each one starts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1 if least else 0))
    parts = F.arrays_zip(found.alias("found"), values.alias("value"), F.split(text, pattern, -1).alias("gap"))
    span = "struct<start: int, rank: int, end: int, kind: string, value: string>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        one = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind"), part["found"].alias("value"),
        )
        keep = part["found"].isNotNull() & (F.length(part["value"]) >= least)
        return F.struct(
            end.alias("at"),
            F.when(keep, F.concat(state["spans"], F.array(one))).otherwise(state["spans"]).alias("spans"),
        )

    return F.when(text.rlike(pattern), F.aggregate(parts, empty, step, lambda state: state["spans"])).otherwise(
        F.array().cast(f"array<{span}>")
    )


def peak_entropy(candidate: Column) -> Column:
    """Highest Shannon entropy, in bits, of any window of ``WINDOW`` characters.

    Moving the window changes two counts, so only their terms n log n of the sum
    are replaced. The candidate must be ASCII and at least a window long.
    """
    def term(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))

    def code(place: Column) -> Column:
        return F.ascii(F.substring(candidate, place, F.lit(1)))

    def step(state: Column, place: Column) -> Column:
        entering = code(place)
        leaving = F.when(place > WINDOW, code(place - WINDOW)).otherwise(F.lit(-1))
        counts = state["counts"]
        more = F.element_at(counts, entering + 1)
        fewer = F.when(leaving >= 0, F.element_at(counts, F.greatest(leaving, F.lit(0)) + 1)).otherwise(F.lit(0.0))
        total = F.when(entering == leaving, state["total"]).otherwise(
            state["total"] + term(more + 1) - term(more)
            + F.when(leaving >= 0, term(fewer - 1) - term(fewer)).otherwise(F.lit(0.0))
        )
        moved = F.transform(counts, lambda count, at: (
            count + (at == entering).cast("double") - (at == leaving).cast("double")
        ))
        return F.struct(
            moved.alias("counts"), total.alias("total"),
            F.when(place >= WINDOW, F.least(state["lowest"], total)).otherwise(state["lowest"]).alias("lowest"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0.0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(1e9).alias("lowest")
    )
    places = F.sequence(F.lit(1), F.length(candidate))
    return F.aggregate(places, start, step, lambda state: F.log2(F.lit(float(WINDOW))) - state["lowest"] / WINDOW)


def _is_random(value: Column) -> Column:
    """Whether some window of ``value`` reaches the threshold of its character class."""
    threshold = F.lit(None).cast("double")
    for pattern, bits in reversed(ENTROPY_CLASSES):
        threshold = F.when(value.rlike(pattern), F.lit(bits)).otherwise(threshold)
    starts = F.sequence(F.lit(1), F.length(value) - (WINDOW - 1), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda start: F.substring(value, start, F.lit(_BLOCK + WINDOW - 1)))
    reached = F.exists(blocks, lambda block: peak_entropy(block) >= threshold)
    return F.when(threshold.isNull(), F.lit(False)).otherwise(reached)


def _random_looking(text: Column, span: Column) -> Column:
    """Whether a candidate, or a part of it that is long enough, looks random.

    What follows the scheme of a web address is a path; only its parts count.
    """
    value = span["value"]
    # The character before the candidate has the 1-based place ``start``.
    address = value.startswith("//") & (F.substring(text, span["start"], F.lit(1)) == ":")
    parts = F.when(address, F.split(value, "[/=_-]+")).otherwise(
        F.array_distinct(F.concat(F.array(value), F.split(value, "[=_-]+")))
    )
    long_parts = F.filter(parts, lambda part: F.length(part) >= WINDOW)
    return F.when(value.rlike(ALLOWED) | value.rlike(PATH), F.lit(False)).otherwise(F.exists(long_parts, _is_random))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with one more column ``secret_spans``, sorted by start and kind.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``
    (``assign``, ``access``, ``hex`` or ``entropy``) and ``value``, the text found.
    A NULL or empty text has none. An existing column of that name is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = [_spans(text, kind, rank, pattern, least) for rank, (kind, pattern, least) in enumerate(PATTERNS)]
    random = F.filter(_spans(text, "entropy", len(PATTERNS), CANDIDATE, 0), lambda span: _random_looking(text, span))
    return docs.withColumn("secret_spans", F.array_sort(F.concat(*base, random)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document of the folder: counts, spans and a digest of the pattern spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    spans = F.col("secret_spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [
        F.size(F.filter(kinds, lambda found: found == kind)).cast("long").alias(f"n_{kind}") for kind, _, _ in PATTERNS
    ]
    base = _listed(F.filter(spans, lambda s: s["rank"] < len(PATTERNS)))
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )


def _merged(spans: Column) -> Column:
    """Disjoint stretches of text that the spans cover, in order."""
    def step(merged: Column, span: Column) -> Column:
        last = F.get(merged, F.size(merged) - 1)
        own = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["start"] < last["end"], F.concat(
            F.slice(merged, F.lit(1), F.size(merged) - 1), F.array(wider)
        )).otherwise(F.concat(merged, F.array(own)))

    return F.aggregate(spans, F.array().cast("array<struct<start: int, end: int>>"), step)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars`` counted anew.

    Finds that overlap are replaced as one, so no part of a secret stays.
    """
    text, names = F.col("text"), {name.lower() for name in docs.columns}
    held = "secret_spans"
    kept = held + "_kept"
    while kept in names:
        kept += "_"
    found = find_secrets(docs.withColumn(kept, F.col(held)) if held in names else docs).withColumn(held, _merged(F.col(held)))
    pieces = F.transform(F.col(held), lambda span, at: F.concat(
        _between(text, F.coalesce(F.get(F.col(held), at - 1)["end"], F.lit(0)), span["start"]), F.lit(mark)
    ))
    rest = _between(text, F.get(F.col(held), F.size(held) - 1)["end"], F.length(text))
    cleaned = F.concat(F.array_join(pieces, ""), rest)
    found = found.withColumn("text", F.when(F.size(held) > 0, cleaned).otherwise(text))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(
            F.size(held) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.select(*(F.col(kept).alias(name) if name.lower() == held else name for name in docs.columns))


def _between(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, start + 1, end - start)

"""Replacement of personal data by consistent surrogates.

Each entity gets a value of the same type, derived from a key. Numbers pass through
a keyed permutation of all numbers of their length, so different numbers never
meet. E-mail addresses and names are drawn from large sets; a check over all
entities of the corpus finds the rare draws that meet, and draws again. The same
entity therefore has the same surrogate everywhere, whatever way it is written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storylens.llm.storage import stored

KEY_SETTING = "spark.storylens.surrogateKey"
#: Entities that may need a new draw; the driver holds only these.
MOST_REDRAWS = 1_000_000
#: Forms of address, by the gender they tell.
TITLES = {
    "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|Signora|г-жа|Κα",
    "m": "Mr|Herr|Monsieur|Señor|Sr|Signor|г-н|Κος",
}
#: Consonants, vowels and the ending of female and male given names, per script.
SCRIPTS = {
    "latin": ("bdfgklmnprstvz", "aeiou", {"f": "a", "m": "o"}),
    "cyrillic": ("бвгдзклмнпрстф", "аеиоу", {"f": "а", "m": "ий"}),
    "greek": ("βγδζκλμνπρστφχ", "αεηιο", {"f": "α", "m": "ος"}),
}
#: A name in one word; a possessive ending is not part of it.
_NAME = r"[^\W\d_]+(?:[-'’](?![sS](?!\w))[^\W\d_]+)*"
EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")
NUMBER = re.compile(
    r"(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\d]|\.\d)"
    r"|(?<!\d)(?P<card>\d{4}([ -]?)\d{4}\3\d{4}\3\d{4})(?!\d)"
    r"|(?<!\d)(?P<ssn>\d{3}-\d{2}-\d{4})(?!\d)"
    r"|(?<![\d+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
    r"|\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"
)
PERSON = re.compile(
    rf"(?<!\w)(?:(?P<f>{TITLES['f']})|(?:{TITLES['m']}))(?!\w)\.?[  ](?P<first>{_NAME})"
    rf"(?:[  ](?!(?:{TITLES['f']}|{TITLES['m']})(?!\w))(?P<last>{_NAME}))?"
)
NAME = re.compile(_NAME)
LETTERS = re.compile(r"[^\W\d_]+")

#: Where a number or a form of address may start. These are searched for much faster
#: than the whole patterns, which are then tried only there.
NUMBER_START = re.compile(r"[\d+(]\d*")
TITLE_START = re.compile(rf"(?:{TITLES['f']}|{TITLES['m']})(?!\w)")
#: Digits of other scripts than 0 to 9.
OTHER_DIGIT = re.compile(r"[^\D0-9]")


def _digest(key: bytes, *parts: object) -> int:
    text = "\0".join(map(str, parts)).encode("utf-8", "replace")
    return int.from_bytes(blake2b(text, key=key, digest_size=16).digest())


@lru_cache(maxsize=100_000)
def permuted(number: int, size: int, key: bytes, kind: str) -> int:
    """Image of ``number`` under a keyed permutation of 0 .. size - 1."""
    half = -(-(size - 1).bit_length() // 2)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for turn in range(6):
            left, right = right, left ^ (_digest(key, kind, size, turn, right) & mask)
        number = left << half | right
        if number < size:
            return number


def _digit_like(char: str, digit: str) -> str:
    """``digit`` in the script of the digit ``char``."""
    return chr(ord(char) - int(char) + int(digit))


def _with_digits(form: str, digits: str, start: int = 0) -> str:
    """``form`` with its digits from the ``start``-th on replaced in order."""
    fresh, seen, out = iter(digits), 0, []
    for char in form:
        digit = char.isdecimal()
        out.append(_digit_like(char, next(fresh)) if digit and seen >= start else char)
        seen += digit
    return "".join(out)


def _luhn_digit(digits: str) -> int:
    doubled = (int(d) * (2 if place % 2 == 0 else 1) for place, d in enumerate(reversed(digits)))
    return -sum(value - 9 * (value > 9) for value in doubled) % 10


def number_surrogate(kind: str, form: str, key: bytes) -> str:
    """Surrogate of a number, written like ``form``."""
    digits = "".join(str(int(char)) for char in form if char.isdecimal())
    if kind == "ip":
        octets = [int(part) for part in form.split(".")]
        fresh = ".".join(map(str, permuted(int.from_bytes(octets), 1 << 32, key, kind).to_bytes(4)))
        return "".join(_digit_like(form[0], char) if char != "." else char for char in fresh)
    if kind == "card" and _luhn_digit(digits[:-1]) == int(digits[-1]):
        body = f"{permuted(int(digits[:-1]), 10 ** (len(digits) - 1), key, 'checked card'):0{len(digits) - 1}d}"
        return _with_digits(form, body + str(_luhn_digit(body)))
    kept = max(0, len(digits) - 10) if kind == "phone" else 0
    rest = digits[kept:]
    return _with_digits(form, f"{permuted(int(rest), 10 ** len(rest), key, kind):0{len(rest)}d}", kept)


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def drawn_surrogate(kind: str, entity: str, draw: int, key: bytes) -> str:
    """Surrogate of an e-mail address or a part of a name, in lower case."""
    number = _digest(key, kind, entity, draw)
    consonants, vowels, endings = SCRIPTS["latin" if kind == "email" else _script(entity)]
    syllables = []
    for _ in range(6 if kind == "email" else 5):
        number, place = divmod(number, len(consonants) * len(vowels))
        syllables.append(consonants[place // len(vowels)] + vowels[place % len(vowels)])
    if kind == "email":
        return f"{''.join(syllables)}.{number % 100:02d}@{_digest(key, 'domain', entity.rpartition('@')[2]) % 10**6}.example.org"
    if kind == "name":
        return "".join(syllables)
    return "".join(syllables[:-1]) + syllables[-1][0] + endings[kind]


def _cased(word: str, like: str) -> str:
    return word.upper() if like.isupper() and len(like) > 1 else word.capitalize() if like[0].isupper() else word


def _emails(text: str) -> Iterator[re.Match]:
    end, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start and (text[start - 1].isalnum() or text[start - 1] in "_.%+-"):
            start -= 1
        match = EMAIL.match(text, start) if start >= end else None
        if match:
            yield match
            end = match.end()
        sign = text.find("@", max(end, sign + 1))


def _numbers(text: str) -> Iterator[re.Match]:
    start = NUMBER_START.search(text)
    while start:
        match = NUMBER.match(text, start.start())
        if match:
            yield match
        # No number starts within a run of digits.
        end = match.end() if match else start.start() + 1 if start[0][0] in "+(" else start.end()
        start = NUMBER_START.search(text, end)


def _persons(text: str) -> Iterator[re.Match]:
    end = 0
    for title in TITLE_START.finditer(text):
        match = PERSON.match(text, title.start()) if title.start() >= end else None
        if match:
            yield match
            end = match.end()


def _names(text: str) -> list[tuple[int, int, str, str]]:
    """Names after a form of address, and every further mention of their parts in the text.

    A single name is a surname, unless the text has it as a given name only.
    """
    found, single, given, surnames = {}, [], {}, set()
    for match in _persons(text):
        first, last = (match[part] if match[part] and match[part][0].isupper() else "" for part in ("first", "last"))
        if first and last:
            kind = "f" if match["f"] else "m"
            found[match.span("first")] = kind
            given.setdefault(first.lower(), kind)
        elif first:
            single.append(first.lower())
        if last:
            found[match.span("last")] = "name"
            surnames.add(last.lower())
    kinds = dict.fromkeys(single, "name") | given | dict.fromkeys(surnames, "name")
    if kinds:
        for word in NAME.finditer(text):
            parts = [word] if word[0].lower() in kinds else LETTERS.finditer(text, *word.span())
            for part in parts:
                if part[0][0].isupper() and part[0].lower() in kinds:
                    found.setdefault(part.span(), kinds[part[0].lower()])
    return [(start, end, kind, text[start:end]) for (start, end), kind in found.items()]


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, as written) of all entities, in order and without overlap."""
    found = [(m.start(), m.end(), "email", m[0]) for m in _emails(text)]
    # Digits of all scripts are read by their value; that keeps every place.
    plain = text if text.isascii() else OTHER_DIGIT.sub(lambda digit: str(int(digit[0])), text)
    found += [(m.start(), m.end(), m.lastgroup, text[m.start() : m.end()]) for m in _numbers(plain)]
    found += _names(text)
    kept, end = [], 0
    # Of entities with the same start the longest counts: a name may begin an address.
    for entity in sorted(found, key=lambda one: (one[0], -one[1])):
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


_DRAWN = ("email", "name", "f", "m")


def replace_entities(text: str, key: bytes, draws: dict[tuple[str, str], int]) -> tuple[str, int]:
    """``text`` with surrogates for its entities, and their number."""
    pieces, at, found = [], 0, entities(text)
    for start, end, kind, form in found:
        if kind in _DRAWN:
            entity = form.lower()
            fresh = drawn_surrogate(kind, entity, draws.get((kind, entity), 0), key)
            fresh = fresh if kind == "email" else _cased(fresh, form)
        else:
            fresh = number_surrogate(kind, form, key)
        pieces += [text[at:start], fresh]
        at = end
    return "".join([*pieces, text[at:]]), len(found)


def _list_drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = {(kind, form.lower()) for text in batch["text"] for _, _, kind, form in entities(text) if kind in _DRAWN}
        yield pd.DataFrame(sorted(found), columns=["kind", "entity"])


def _drawer(draws: dict[tuple[str, str], int], key: bytes):
    @F.pandas_udf("string")
    def surrogate(kinds: pd.Series, names: pd.Series) -> pd.Series:
        return pd.Series([
            drawn_surrogate(kind, name, draws.get((kind, name), 0), key) for kind, name in zip(kinds, names, strict=True)
        ], dtype=object)

    return surrogate


def settle_draws(docs: DataFrame, key: bytes) -> dict[tuple[str, str], int]:
    """Number of the draw for each entity whose first surrogate another one has too."""
    listed = stored(
        docs.where("text is not null").select("text").mapInPandas(_list_drawn, "kind string, entity string").distinct(),
        "entities",
    )
    draws: dict[tuple[str, str], int] = {}
    while True:
        drawn = stored(listed.withColumn("surrogate", _drawer(dict(draws), key)("kind", "entity")), "surrogates")
        shared = drawn.groupBy("surrogate").count().where("count > 1").select("surrogate")
        order = Window.partitionBy("surrogate").orderBy("kind", "entity")
        again = (
            drawn.join(shared, "surrogate").withColumn("place", F.row_number().over(order)).where("place > 1")
            .select("kind", "entity").limit(MOST_REDRAWS + 1).collect()
        )
        if not again:
            return draws
        if len(again) > MOST_REDRAWS:
            raise ValueError("too many entities share a surrogate; names need more syllables")
        for kind, entity in again:
            draws[kind, entity] = draws.get((kind, entity), 0) + 1


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_entities``.

    A NULL text stays NULL and has none. An existing ``n_entities`` is replaced.
    """
    draws = docs.sparkSession.sparkContext.broadcast(settle_draws(docs, key))

    @F.pandas_udf("struct<text: string, found: long>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if text is None else replace_entities(text, key, draws.value) for text in texts]
        return pd.DataFrame(rows, columns=["text", "found"])

    fresh = docs.withColumn("text", replaced("text"))
    return fresh.withColumn("n_entities", F.col("text.found")).withColumn("text", F.col("text.text"))


def pseudonymize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the folder with surrogates for its personal data."""
    key = spark.conf.get(KEY_SETTING, "storylens").encode()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key)

"""Decoding of list-service lookup values and key lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUES = "array<struct<Value:string>>"
_OBJECT = "struct<Value:string>"


def decode_lookup(raw: Column) -> Column:
    """Plain text of a lookup value.

    A JSON array of objects gives their ``Value`` members joined by ', ' in
    array order; one JSON object gives its ``Value``; NULL gives ''; any other
    text passes through unchanged.
    """
    t = F.trim(raw)
    as_array = F.from_json(F.when(t.startswith("["), raw), _VALUES)
    as_object = F.from_json(F.when(t.startswith("{"), raw), _OBJECT)
    joined = F.array_join(F.transform(as_array, lambda o: F.coalesce(o["Value"], F.lit(""))), ", ")
    return (
        F.when(raw.isNull(), F.lit(""))
        .when(as_array.isNotNull(), joined)
        .when(as_object.isNotNull(), F.coalesce(as_object["Value"], F.lit("")))
        .otherwise(raw)
    )


def key_part(keys: Column, index: int) -> Column:
    """Trimmed part ``index`` (1-based) of a comma list split at its first two commas.

    The third part keeps the rest of the list, commas included; missing parts are NULL.
    """
    parts = F.split(keys, ",", 3)
    return F.trim(F.get(parts, index - 1))


def key_list(keys: Column) -> Column:
    """Distinct trimmed non-blank elements of a comma list."""
    items = F.transform(F.split(keys, ","), lambda k: F.trim(k))
    return F.array_distinct(F.filter(items, lambda k: k != ""))

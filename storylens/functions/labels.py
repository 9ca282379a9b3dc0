"""Click-label classification: story id and action type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storylens import settings


def story_id_of(label: Column) -> Column:
    """Leading decimal digits of the label as text, else NULL."""
    return F.nullif(F.regexp_extract(label, r"^([0-9]+)", 1), F.lit(""))


def action_type_of(label: Column, rules=settings.LABEL_RULES,
                   other: str = settings.OTHER_ACTION) -> Column:
    """First rule that matches the label names the action; otherwise ``other``.

    A NULL label matches no rule and is ``other``.
    """
    lowered = F.lower(label)
    expr = None
    for kind, pattern, action in rules:
        if kind == "contains":
            cond = lowered.contains(pattern.lower())
        elif kind == "regex":
            cond = label.rlike(pattern.replace("$", r"\z"))
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(action)) if expr is None else expr.when(cond, F.lit(action))
    return expr.otherwise(F.lit(other))

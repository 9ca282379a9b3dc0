"""Aggregate and ratio expressions shared by the report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storylens import settings


def ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` as a double; ``default`` when the denominator is 0 or NULL."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def pct(num: Column, den: Column, digits: int | None = None, default: float | None = 0.0) -> Column:
    """100 * num / den, optionally rounded half away from zero."""
    p = ratio(num * F.lit(100.0), den, default)
    return p if digits is None else F.round(p, digits)


def count_action(action: str, col: str = "action_type") -> Column:
    """Number of events of one action type."""
    return F.count_if(F.col(col) == action)


def action_counts(actions=settings.ACTION_COLUMNS) -> list[Column]:
    """One count column per action, named as in the report tables."""
    return [count_action(a).alias(name) for a, name in actions]


def distinct_people(cond: Column | None = None, col: str = "person_hash") -> Column:
    """Distinct non-NULL people, optionally among rows meeting ``cond``."""
    who = F.col(col) if cond is None else F.when(cond, F.col(col))
    return F.count_distinct(who)


def exact_median(col: Column) -> Column:
    """Exact median (mean of the middle two for an even count) of non-NULL values."""
    return F.percentile(col, F.lit(0.5))


def is_interaction() -> Column:
    return F.col("action_type").isin(*settings.INTERACTION_ACTIONS)

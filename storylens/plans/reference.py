"""Reference SQL (DuckDB dialect) that states what the jobs return.

``enriched_events.sql`` derives the enriched event fact from the input tables
registered as views under their names. ``over_enriched`` places a job's own
statement after its common table expressions, so the statement can read
``enriched_events``, ``published`` (its reportable rows), ``catalog`` (the
reconciled story catalog) and ``merged`` (the merged export rows). Tests compare
each job with its statement on small folders.
"""

from __future__ import annotations

from pathlib import Path

ENRICHED_EVENTS_SQL = Path(__file__).with_name("enriched_events.sql").read_text()

_FINAL = "select * from enriched_events"


def over_enriched(sql: str) -> str:
    """``sql`` preceded by the enriched fact's table expressions and ``published``."""
    prefix = ENRICHED_EVENTS_SQL[: ENRICHED_EVENTS_SQL.rindex(_FINAL)].rstrip()
    published = "published as (select * from enriched_events where exclusion_reason is null)"
    return f"{prefix},\n{published}\nselect * from (\n{sql.strip()}\n)\n"

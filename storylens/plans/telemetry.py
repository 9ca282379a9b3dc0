"""Telemetry jobs over raw monitoring events."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from storylens import settings
from storylens.operators import journeys
from storylens.operators import telemetry as tel
from storylens.plans.warehouse import read_input
from storylens.session import prepare_session


def _raw(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_input(spark, root, "telemetry_events")


def extract_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The 30 page, video and search fields of every telemetry event."""
    return tel.dimension_columns(_raw(spark, root))


def telemetry_click_export(spark: SparkSession, root: str, site: str = "/sites/s-02/",
                           as_of: _dt.date = settings.DEFAULT_AS_OF,
                           out_path: str | None = None) -> DataFrame:
    """Flat click export of one site over the look-back, newest first.

    With ``out_path`` the export is also written as headered CSV, envelope
    columns first and one ``CP_`` column per property key seen (the key list is
    bounded by the property schema, not by the number of events).
    """
    export = tel.click_export(_raw(spark, root), site, as_of)
    if out_path is not None:
        keys = [r.key for r in tel.prop_keys(export).collect()]
        tel.widen_props(export, keys).write.mode("overwrite").option("header", True).csv(out_path)
    return export


def telemetry_redacted_export(spark: SparkSession, root: str,
                              as_of: _dt.date = settings.DEFAULT_AS_OF) -> DataFrame:
    """Flattened, redacted telemetry for sharing."""
    return tel.redacted_export(_raw(spark, root), as_of)


def trace_site_entries(spark: SparkSession, root: str, site: str = "/sites/s-02/") -> DataFrame:
    """Pages, searches and videos from which people came to the story site."""
    return journeys.site_entries(_raw(spark, root), site)


def search_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily search activity with estimated users and sessions."""
    return tel.search_daily_summary(_raw(spark, root))


def daily_event_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Suppressed daily rollup of all telemetry events."""
    return tel.daily_event_rollup(_raw(spark, root))


def search_terms_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Suppressed daily search terms."""
    return tel.search_terms_rollup(_raw(spark, root))


def search_clicks_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Suppressed daily clicked search results."""
    return tel.search_clicks_rollup(_raw(spark, root))


def session_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of telemetry sessions with at least five events."""
    return tel.session_profiles(_raw(spark, root))


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How searches for each term end: a clicked result, another search or nothing."""
    return tel.search_outcomes(_raw(spark, root))


def identity_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Distinct personnel numbers against distinct user ids over recent clicks."""
    return tel.identity_comparison(_raw(spark, root))


def discover_prop_keys(spark: SparkSession, root: str) -> DataFrame:
    """Property keys with frequency and a sample value."""
    return tel.discover_prop_keys(_raw(spark, root))

"""Column expressions for export time text, local time and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storylens import settings

# Accepted export time shapes, each as a whole-text pattern. Their parts stand at fixed places.
_DAY_FIRST_SLASH = r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?\z"
_DAY_FIRST_DOT = r"^(\d{2})\.(\d{2})\.(\d{4})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?\z"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?Z?\z"

_CANONICAL = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _at(text: Column, place: int, length: int) -> Column:
    return F.substring(text, place, length)


def _canonical(year: Column, month: Column, day: Column, hour: Column, minute: Column,
               second: Column, fraction: Column) -> Column:
    def part(c: Column, default: str) -> Column:
        return F.when(c == "", F.lit(default)).otherwise(c)

    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0")
    return F.concat(
        year, F.lit("-"), month, F.lit("-"), day, F.lit(" "),
        part(hour, "00"), F.lit(":"), part(minute, "00"), F.lit(":"), part(second, "00"),
        F.lit("."), micros,
    )


def parse_export_timestamp(text: Column) -> Column:
    """Parse export time text as a UTC timestamp, or NULL.

    Day-first slash and dot shapes and ISO text are accepted; fractions are cut,
    not rounded, to microseconds; impossible calendar dates give NULL.
    Requires a UTC session zone.
    """
    t = F.trim(text)
    time = [_at(t, place, 2) for place in (12, 15, 18)]
    # What follows the seconds and their separator, without the zone letter.
    fraction = F.replace(F.substring(t, 21, 2**31 - 1), F.lit("Z"), F.lit(""))
    day_first = [_at(t, 7, 4), _at(t, 4, 2), _at(t, 1, 2)]
    slash = _canonical(*day_first, *time, fraction)
    dot = _canonical(*day_first, *time, F.lit(""))
    iso = _canonical(_at(t, 1, 4), _at(t, 6, 2), _at(t, 9, 2), *time, fraction)
    canonical = (
        F.when(t.rlike(_DAY_FIRST_SLASH), slash)
        .when(t.rlike(_DAY_FIRST_DOT), dot)
        .when(t.rlike(_ISO), iso)
    )
    return F.try_to_timestamp(canonical, F.lit(_CANONICAL))


def has_fraction(ts: Column) -> Column:
    """True when the timestamp has a non-zero sub-second part; NULL for NULL."""
    return F.pmod(F.unix_micros(ts), F.lit(1_000_000)) != 0


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC (the session zone)."""
    return F.to_date(ts)


def to_local(ts: Column, tz: str = settings.REPORT_TZ) -> Column:
    """Wall-clock time in ``tz`` of a UTC timestamp, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts.cast("timestamp_ntz"))


def weekday_num(day: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(day) + 1


def weekday_name(day: Column) -> Column:
    """English full weekday name."""
    return F.date_format(day, "EEEE")


def month_index(ts: Column) -> Column:
    """Months since year 0 of the UTC timestamp, for month arithmetic."""
    return F.year(ts) * 12 + F.month(ts) - 1


def _weekdays_before(day: Column) -> Column:
    # Monday-to-Friday days from Monday 1970-01-05 (inclusive) up to ``day`` (exclusive).
    n = F.datediff(day, F.lit("1970-01-05").cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days(start: Column, end: Column) -> Column:
    """Monday-to-Friday days from ``start`` to ``end``, both included; NULL if either is NULL."""
    return (_weekdays_before(F.date_add(end, 1)) - _weekdays_before(start)).cast("int")


def iso_week(day: Column) -> Column:
    """ISO week-year * 100 + ISO week number."""
    return (F.extract(F.lit("YEAROFWEEK"), day) * 100 + F.weekofyear(day)).cast("int")

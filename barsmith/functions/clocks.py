"""Clock and calendar expressions on wall-clock (time-zone-less) timestamps.

Bar times are ``timestamp_ntz`` values: a UTC instant and wall clocks of New
York and of the bar's own market. Conversions go through ``convert_timezone``,
which applies daylight saving, so fixed offsets never appear here. All
expressions are built-in Spark functions and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# IANA time zone of each market's wall clock. Frankfurt follows Berlin time.
ZONE_TZ = {
    "NYC": "America/New_York",
    "Chicago": "America/Chicago",
    "London": "Europe/London",
    "Frankfurt": "Europe/Berlin",
    "Tokyo": "Asia/Tokyo",
}
NEW_YORK = ZONE_TZ["NYC"]

# Local hours in which an open market day is nevertheless closed (17:00-20:55).
CLOSED_HOURS = (17, 18, 19, 20)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def utc_to_clock(utc, tz) -> Column:
    """Wall clock of time zone ``tz`` (a name or a column) at the UTC instant."""
    return F.convert_timezone(F.lit("UTC"), _lit(tz), _col(utc))


def clock_to_utc(clock, tz) -> Column:
    """UTC instant of a wall-clock time of ``tz``; gap times move forward."""
    return F.convert_timezone(_lit(tz), F.lit("UTC"), _col(clock))


def exists_on_clock(clock, tz) -> Column:
    """True when the wall-clock time occurs on ``tz`` (not skipped in spring)."""
    return utc_to_clock(clock_to_utc(clock, tz), tz) == _col(clock)


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock value, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def weekday(ts) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(ts))


def quarter_label(ts) -> Column:
    """Quarter as text, such as ``2022Q3``."""
    c = _col(ts)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def truncate_ntz(ts, unit: str) -> Column:
    """Truncate a wall-clock value to ``minute``, ``hour`` or ``day``, staying NTZ."""
    c = _col(ts)
    minute = F.minute(c) if unit == "minute" else F.lit(0)
    hour = F.lit(0) if unit == "day" else F.hour(c)
    if unit not in ("minute", "hour", "day"):
        raise ValueError(f"unit must be minute, hour or day, not {unit!r}")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), hour, minute, F.lit(0))


def calendar_fields(ts) -> dict[str, Column]:
    """Date, year, quarter label, month, day of month, hour and weekday of a clock."""
    c = _col(ts)
    return {
        "date": F.to_date(c),
        "year": F.year(c),
        "quarter": quarter_label(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
        "weekday": weekday(c),
    }


def format_minute(ts) -> Column:
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm")


def parse_minute(text) -> Column:
    return F.to_timestamp_ntz(_col(text), F.lit("yyyy-MM-dd HH:mm"))


def shift_minutes(ts, minutes: int) -> Column:
    return _col(ts) + F.make_dt_interval(mins=F.lit(minutes))


def shift_years(ts, years: int) -> Column:
    """Calendar shift by whole years; 29 February lands on 28 February."""
    return _col(ts) + F.make_ym_interval(years=F.lit(years))


def session_status(market_day, hour, closed_hours=CLOSED_HOURS) -> Column:
    """``open`` on an open market day outside the closed hours, else ``closed``."""
    return F.when(
        (_col(market_day) == "open") & ~_col(hour).isin(*closed_hours), F.lit("open")
    ).otherwise(F.lit("closed"))

"""Trading calendar: series, five-minute UTC slots, wall clocks, day and
session status.

The calendar of a series has one row per five-minute UTC slot of the span.
Clocks come from ``convert_timezone``; each series then keeps the earliest UTC
slot of a repeated New York time and of a repeated local time, which removes
the autumn daylight-saving hour. Day status comes from a list of trading days
(``market_days``); a weekday without trading is a holiday and a weekend is
closed. A slot is in session when its day is open and its local hour is not
one of the closed hours 17-20.

Slots are generated per series and day (``explode`` of a day sequence, then of
that day's slots), never as a cross join, so the work spreads over series ×
days tasks. Series of one zone share their calendar: clocks, repeated hours and
status are worked out once per zone, and the slots of the series never move.
"""

from __future__ import annotations

import datetime as dt
import numbers

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clocks import CLOSED_HOURS, NEW_YORK, ZONE_TZ, session_status, utc_to_clock, weekday
from .axis import SERIES_DAYS_PER_TASK, repeat
from .dims import bounded_broadcast
from .ingest import repeated_clock_flag

DAY_STATUS = ("open", "holiday", "closed")


def _zone_key(c):
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def zone_counts(instruments: DataFrame, zones: DataFrame) -> DataFrame:
    """Series count per zone of ``zones``: instruments whose zone matches it
    after trimming spaces and ignoring case, 1 when none does.

    An instrument zone that matches no zone raises an error when evaluated.
    """
    z = zones.select("zone", _zone_key("zone").alias("_k"))
    counts = instruments.groupBy(_zone_key("zone").alias("_k")).agg(
        F.count(F.lit(1)).alias("n"), F.first("zone").alias("_typed")
    )
    joined = z.join(counts, "_k", "full_outer")
    checked = joined.withColumn(
        "n",
        F.when(
            F.col("zone").isNull(),
            F.raise_error(F.concat(F.lit("unknown zone in instruments: "), F.coalesce(F.col("_typed"), F.lit("NULL")))),
        ).otherwise(F.coalesce(F.col("n"), F.lit(1))),
    )
    return checked.select("zone", F.col("n").cast("int").alias("n"))


def counts_frame(spark: SparkSession, counts: dict, zones=None) -> DataFrame:
    """``{zone: n}`` as a DataFrame, with its arguments checked.

    An unknown zone raises ``ValueError``; a count that is not a whole number
    raises ``TypeError``.
    """
    known = set(zones or ZONE_TZ)
    rows = []
    for zone, n in counts.items():
        if zone not in known:
            raise ValueError(f"unknown zone {zone!r}; known zones are {sorted(known)}")
        if isinstance(n, bool) or not isinstance(n, numbers.Integral):
            raise TypeError(f"count of zone {zone!r} must be a whole number, not {n!r}")
        rows.append((zone, int(n)))
    return spark.createDataFrame(rows, "zone string, n int")


def instrument_universe(counts: DataFrame) -> DataFrame:
    """Series ``<zone>1`` to ``<zone>n`` for each zone and count ``n``."""
    numbered = counts.where(F.col("n") > 0).select("zone", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_i"))
    return numbered.select("zone", F.concat(F.col("zone"), F.col("_i").cast("string")).alias("contract_name"))


def span_from_years(end: dt.datetime, years) -> tuple[dt.datetime, dt.datetime]:
    """First and last slot of the ``years`` (at least 2) whole calendar years up to that of ``end``."""
    if isinstance(years, bool) or not isinstance(years, numbers.Integral):
        raise TypeError(f"years must be a whole number, not {years!r}")
    if years < 2:
        raise ValueError(f"years must be at least 2, not {years}")
    return dt.datetime(end.year - int(years) + 1, 1, 1), end


def time_spine(universe: DataFrame, start: dt.datetime, last: dt.datetime, step_minutes: int = 5) -> DataFrame:
    """Every series × every UTC slot from ``start`` to ``last``, both included.

    Days are exploded first and dealt out, then each day's slots, so one series'
    slots are spread over many tasks. The number of partitions grows with series
    times days: the small rows of days say little about the slots they become.
    """
    if last < start:
        raise ValueError("the span ends before it starts")
    per_day = 24 * 60 // step_minutes
    first_day, last_day = start.date(), last.date()
    days = universe.select(
        "contract_name", "zone", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("_day")
    )
    series_days = universe.count() * ((last_day - first_day).days + 1)
    days = days.repartition(series_days // SERIES_DAYS_PER_TASK + 1, "contract_name", "_day")
    slot = F.col("_day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("_i") * step_minutes)
    slots = days.select("contract_name", "zone", F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("_i"), "_day")
    return slots.select("contract_name", "zone", slot.alias("utc_time")).where(
        F.col("utc_time").between(F.lit(start), F.lit(last))
    )


def zone_table(spark: SparkSession, mapping: dict | None = None) -> DataFrame:
    """The built-in zone → IANA time zone table."""
    return spark.createDataFrame(list((mapping or ZONE_TZ).items()), "zone string, tz string")


def localize_clocks(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``nyc_time`` and ``local_time`` wall clocks to ``utc_time``.

    ``zones`` maps zone → tz and is joined as a checked broadcast; a zone
    missing from it gives a NULL ``local_time``.
    """
    z = bounded_broadcast(zones.select("zone", "tz").dropDuplicates(["zone"]))
    return (
        df.join(z, "zone", "left")
        .withColumns({"nyc_time": utc_to_clock("utc_time", NEW_YORK), "local_time": utc_to_clock("utc_time", F.col("tz"))})
        .drop("tz")
    )


def dedupe_first(df: DataFrame) -> DataFrame:
    """Per series keep the earliest UTC row of a repeated New York time, then
    of a repeated local time."""
    return repeated_clock_flag(df).where(~F.col("hidden")).drop("hidden")


def session_mask(df: DataFrame, closed_hours=CLOSED_HOURS) -> DataFrame:
    """``market_hour``: open on an open day outside ``closed_hours``."""
    return df.withColumn("market_hour", session_status("market_day", "hour", closed_hours))


def distinct_trading_days(market_days: DataFrame) -> DataFrame:
    return market_days.select("zone", "date", "market_day").distinct()


def market_day_status(df: DataFrame, days: DataFrame, date_col: str = "date") -> DataFrame:
    """``market_day`` by zone and date: open or holiday as listed, else closed."""
    listed = bounded_broadcast(
        distinct_trading_days(days).where(F.col("market_day").isin("open", "holiday"))
        .groupBy("zone", "date").agg(F.min("market_day").alias("_status"))
        .withColumnRenamed("date", date_col)
    )
    return (
        df.join(listed, ["zone", date_col], "left")
        .withColumn("market_day", F.coalesce(F.col("_status"), F.lit("closed")))
        .drop("_status")
    )


def pick_trading_days(days: DataFrame, n: int = 250, seed: int = 1234) -> DataFrame:
    """Per zone and year exactly ``n`` open weekdays, the rest holidays.

    The choice orders weekdays by an MD5 hash of seed, zone and date, so the
    same seed gives the same days on any cluster. A year with at most ``n``
    weekdays is all open; weekends are closed.
    """
    d = days.select("zone", "date").distinct()
    is_weekday = weekday("date") < 5
    pick = Window.partitionBy("zone", F.year("date")).orderBy(
        F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("zone"), F.col("date").cast("string"))), "date"
    )
    wd = d.where(is_weekday).withColumn(
        "market_day", F.when(F.row_number().over(pick) <= n, F.lit("open")).otherwise(F.lit("holiday"))
    )
    we = d.where(~is_weekday).withColumn("market_day", F.lit("closed"))
    return wd.unionByName(we)


def non_trading_days(days: DataFrame) -> DataFrame:
    """Weekdays of each zone that are not open: a set difference."""
    d = days.select("zone", "date").distinct()
    open_days = days.where(F.col("market_day") == "open").select("zone", "date")
    return d.where(weekday("date") < 5).join(open_days, ["zone", "date"], "left_anti")


def distinct_days(bars: DataFrame) -> DataFrame:
    """Distinct zone, local date and day status of bars."""
    return bars.select("zone", F.to_date("local_time").alias("date"), "market_day").distinct()


def calendar_series(instruments: DataFrame, zones: DataFrame) -> DataFrame:
    """Instruments with their zone matched to ``zones`` (trimmed, case ignored)."""
    z = zones.select(F.col("zone").alias("_zone"), _zone_key("zone").alias("_k"))
    return (
        instruments.select("contract_name", _zone_key("zone").alias("_k"))
        .join(bounded_broadcast(z), "_k", "inner")
        .select("contract_name", F.col("_zone").alias("zone"))
    )


def raw_calendar(series: DataFrame, zones: DataFrame, start, last) -> DataFrame:
    """Series × UTC slots with clocks, before the repeated hours are removed."""
    return localize_clocks(time_spine(series, start, last), zones)


def with_calendar_name(series: DataFrame) -> DataFrame:
    """Add ``calendar``: the same for series of the same zones, whose slots are then the same."""
    zones = F.collect_set("zone").over(Window.partitionBy("contract_name"))
    return series.withColumn("calendar", F.array_join(F.sort_array(zones), "|"))


def shared_calendars(named: DataFrame) -> DataFrame:
    """One series, named like the calendar, for every calendar of :func:`with_calendar_name`."""
    return named.select(F.col("calendar").alias("contract_name"), "zone").distinct()


def for_every_series(shared: DataFrame, named: DataFrame, start, last) -> DataFrame:
    """The rows of each series' calendar, given those of the :func:`shared_calendars`."""
    days = named.select("*", F.explode(F.sequence(F.lit(start.date()), F.lit(last.date()))).alias("_day"))
    slots = shared.withColumnRenamed("contract_name", "calendar")
    return repeat(days, slots, ["calendar", "zone"], "utc_time").select(*shared.columns)


def clock_calendar(series: DataFrame, zones: DataFrame, start, last) -> DataFrame:
    """Series × UTC slots with clocks, without the repeated hours."""
    named = with_calendar_name(series)
    return for_every_series(dedupe_first(raw_calendar(shared_calendars(named), zones, start, last)), named, start, last)


def trading_calendar(series: DataFrame, zones: DataFrame, days: DataFrame, start, last, closed_hours=CLOSED_HOURS) -> DataFrame:
    """The five-minute trading calendar of every series.

    Columns: contract_name, zone, utc_time, nyc_time, local_time, weekday,
    date, hour, market_day, market_hour.
    """
    named = with_calendar_name(series)
    return for_every_series(market_calendar(shared_calendars(named), zones, days, start, last, closed_hours), named, start, last)


def market_calendar(series: DataFrame, zones: DataFrame, days: DataFrame, start, last, closed_hours=CLOSED_HOURS) -> DataFrame:
    """:func:`trading_calendar` worked out slot by slot, for a few series such as the :func:`shared_calendars`."""
    cal = dedupe_first(raw_calendar(series, zones, start, last))
    cal = cal.withColumns(
        {"weekday": weekday("local_time"), "date": F.to_date("local_time"), "hour": F.hour("local_time")}
    )
    cal = market_day_status(cal, days)
    cal = session_mask(cal, closed_hours)
    return cal.select(
        "contract_name", "zone", "utc_time", "nyc_time", "local_time", "weekday", "date", "hour", "market_day", "market_hour"
    )


def calendar_status_codes() -> dict[str, int]:
    """Heat-map codes of the day status."""
    return {"closed": -100, "holiday": 0, "open": 100}


__all__ = [
    "DAY_STATUS",
    "calendar_series",
    "calendar_status_codes",
    "clock_calendar",
    "counts_frame",
    "dedupe_first",
    "distinct_days",
    "for_every_series",
    "instrument_universe",
    "localize_clocks",
    "market_calendar",
    "market_day_status",
    "non_trading_days",
    "pick_trading_days",
    "raw_calendar",
    "session_mask",
    "shared_calendars",
    "span_from_years",
    "time_spine",
    "trading_calendar",
    "with_calendar_name",
    "zone_counts",
    "zone_table",
]

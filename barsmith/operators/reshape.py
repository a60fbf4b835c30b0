"""Filters, extracts, profiles and reshaping of bar tables.

Table-wide cut-offs (latest year, earliest month, first date) are scalar
subqueries: Spark computes the one value in its own job and the filter stays
a plain predicate on the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import StagedTable
from .axis import spread
from .calendar import calendar_status_codes

BAR_PRICES = {"open": "open_price", "high": "high_price", "low": "low_price", "close": "close_price"}


def select_bars(bars: DataFrame, series=None, zones=None, exclude_zones=(), open_only: bool = True, columns=("contract_name", "local_time", "close_price")) -> DataFrame:
    """Equality, IN and NOT IN filters on exact values, then a projection."""
    out = bars
    if series is not None:
        out = out.where(F.col("contract_name").isin(*series))
    if zones is not None:
        out = out.where(F.col("zone").isin(*zones))
    if exclude_zones:
        out = out.where(~F.col("zone").isin(*exclude_zones))
    if open_only:
        out = out.where(F.col("market_hour") == "open")
    return out.select(*columns)


def clip_years(df: DataFrame, clock: str = "local_time", start: int = 2022, end: int | None = 2024) -> DataFrame:
    """Rows with ``start <= year(clock) < end``; no upper bound when ``end`` is None.

    The test compares the timestamp itself with year boundaries, so Parquet
    statistics can skip row groups.
    """
    cond = F.col(clock) >= F.lit(dt.datetime(start, 1, 1))
    if end is not None:
        cond = cond & (F.col(clock) < F.lit(dt.datetime(end, 1, 1)))
    return df.where(cond)


def latest_year(df: DataFrame, clock: str = "local_time") -> DataFrame:
    """Rows in the greatest calendar year of ``clock``."""
    top = df.select(F.max(F.year(clock))).scalar()
    return df.where(F.year(clock) == top)


def first_month(df: DataFrame, clock: str = "local_time") -> DataFrame:
    """Rows in the least month of ``df`` (apply to :func:`latest_year`)."""
    low = df.select(F.min(F.month(clock))).scalar()
    return df.where(F.month(clock) == low)


def trailing_years(df: DataFrame, clock: str = "local_time", back: int = 2) -> DataFrame:
    """Rows whose year is at least the greatest year minus ``back``."""
    top = df.select(F.max(F.year(clock))).scalar()
    return df.where(F.year(clock) >= top - back)


def table_profile(bars: DataFrame) -> DataFrame:
    """Distinct series with the table's first and last local date."""
    first = bars.select(F.min(F.to_date("local_time"))).scalar()
    last = bars.select(F.max(F.to_date("local_time"))).scalar()
    return bars.select("contract_name").distinct().select("contract_name", first.alias("first_date"), last.alias("last_date"))


def series_coverage(bars: DataFrame) -> DataFrame:
    """First and last local time and bar count per series."""
    return bars.groupBy("contract_name").agg(
        F.min("local_time").alias("first_time"), F.max("local_time").alias("last_time"), F.count(F.lit(1)).alias("bars")
    )


def calendar_status_grid(bars: DataFrame) -> DataFrame:
    """One coded row per series, local date and status in the latest year."""
    codes = calendar_status_codes()
    code = F.when(F.col("market_day") == "closed", F.lit(codes["closed"]))
    code = code.when(F.col("market_day") == "holiday", F.lit(codes["holiday"]))
    code = code.when(F.col("market_day") == "open", F.lit(codes["open"]))
    days = latest_year(bars).select("contract_name", F.to_date("local_time").alias("date"), "market_day").distinct()
    return days.withColumn("code", code.cast("int"))


def candles(bars: DataFrame, series: str = "NYC1", day: dt.date = dt.date(2023, 3, 14)) -> DataFrame:
    """Candlestick parts of one series' bars on one New York date."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    picked = bars.where(
        (F.col("contract_name") == series)
        & (F.col("nyc_time") >= F.lit(dt.datetime.combine(day, dt.time())))
        & (F.col("nyc_time") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())))
        & o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
        & (c != o)
    )
    return picked.select(
        "contract_name",
        "local_time",
        F.when(c > o, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        (c - o).alias("body"),
        (h - F.greatest(o, c)).alias("upper_wick"),
        (lo - F.least(o, c)).alias("lower_wick"),
    )


def sample_day(days: DataFrame, weekday_: int = 1, seed: int = 123) -> DataFrame:
    """One date among those with the given weekday (Monday 0) on which some
    market is open, picked by a seeded hash: the same seed, the same day."""
    cands = days.where((F.weekday("date") == weekday_) & (F.col("market_day") == "open")).select("date").distinct()
    key = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("date").cast("string")))
    return cands.orderBy(key, "date").limit(1)


def union_tables(*tables: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing from a table becomes NULL."""
    if not tables:
        raise ValueError("nothing to union")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def to_long(bars: DataFrame, ids=("contract_name", "local_time"), fields: dict = BAR_PRICES, name: str = "field", value: str = "value") -> DataFrame:
    """One row per id and field; NULL values kept."""
    return bars.unpivot(list(ids), list(fields.values()), name, value).select(
        *ids, F.regexp_replace(F.col(name), "_price$", "").alias(name), value
    )


def to_wide(df: DataFrame, ids, column: str, value: str, values) -> DataFrame:
    """Pivot ``column`` into columns; a cell with two rows fails the query."""
    g = df.groupBy(*ids).pivot(column, list(values)).agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
    checks = []
    for v in values:
        checks.append(
            F.when(F.col(f"{v}__n") > 1, F.raise_error(F.lit(f"two rows for one cell of {v}"))).otherwise(F.col(f"{v}__v")).alias(v)
        )
    return g.select(*ids, *checks)


def aligned_panel(bars: DataFrame, clock: str = "nyc_time", value: str = "close_price") -> DataFrame:
    """Every series' value on one shared time axis, filled backward then forward.

    The axis is the distinct ``clock`` values of all bars. Only the values move:
    each is spread over the axis times for which it holds, day by day.
    """
    b = StagedTable(bars.select("contract_name", F.col(clock).alias("_t"), F.col(value).alias("_v")), "panel-values").rows
    axis = b.select("_t").where(F.col("_t").isNotNull()).distinct()
    lo = axis.select(F.to_date(F.min("_t"))).scalar()
    hi = axis.select(F.to_date(F.max("_t"))).scalar()
    series_days = b.select("contract_name").distinct().select("contract_name", F.explode(F.sequence(lo, hi)).alias("_day"))
    filled = spread(series_days, axis, b.where(F.col("_v").isNotNull()), [], "_t", ["_v"], backward=True)
    return filled.select(F.col("_t").alias(clock), "contract_name", F.col("_v").alias(value))

"""Daily measures: volume, daily OHLC bars, ranges and their averages.

Per-day results are plain aggregations keyed by series and date, so Spark
combines partial sums map-side and shuffles one small row per series, day
and task. Both price bases are aggregated side by side in one pass and only
turned into rows at the end, which keeps the plan at one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.prices import relative_range
from .adjust import adjusted_prices_wide, basis_prices, by_basis, is_open

BASES = ("adj", "unadj")


def daily_volume(bars: DataFrame) -> DataFrame:
    """Buy and sell volume per series and local date over open bars."""
    return (
        bars.where(is_open())
        .groupBy("contract_name", F.to_date("local_time").alias("date"))
        .agg(F.sum("buy_vol").alias("buy_vol"), F.sum("sell_vol").alias("sell_vol"))
    )


def avg_daily_volume(daily: DataFrame) -> DataFrame:
    """Mean daily buy and sell volume per series, partial days included."""
    return daily.groupBy("contract_name").agg(F.avg("buy_vol").alias("buy_vol"), F.avg("sell_vol").alias("sell_vol"))


def drop_first_date(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Drop rows on the least date of the whole table (often a partial day)."""
    first = daily.select(F.min(date_col)).scalar()
    return daily.where(F.col(date_col) != first)


def _first_last(value, t):
    """Values of the earliest and latest rows where ``value`` is not NULL."""
    seen = F.when(value.isNotNull(), t)
    return F.min_by(value, seen), F.max_by(value, seen)


def daily_bars_from_wide(wide: DataFrame) -> DataFrame:
    """Daily OHLC per series, basis and local date from adjusted open bars."""
    t = F.col("local_time")
    aggs = []
    for basis in BASES:
        p = basis_prices(wide, basis)
        first_open, _ = _first_last(p["open"], t)
        _, last_close = _first_last(p["close"], t)
        aggs += [
            first_open.alias(f"{basis}_open"),
            F.max(p["high"]).alias(f"{basis}_high"),
            F.min(p["low"]).alias(f"{basis}_low"),
            last_close.alias(f"{basis}_close"),
        ]
    daily = wide.groupBy("contract_name", F.to_date("local_time").alias("local_date")).agg(*aggs)
    entries = [
        F.struct(
            F.lit(b).alias("roll"),
            F.col(f"{b}_open").alias("open_price"),
            F.col(f"{b}_high").alias("high_price"),
            F.col(f"{b}_low").alias("low_price"),
            F.col(f"{b}_close").alias("close_price"),
        )
        for b in BASES
    ]
    return daily.select("contract_name", "local_date", F.inline(F.array(*entries))).select(
        "contract_name", "roll", "local_date", "open_price", "high_price", "low_price", "close_price"
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    return daily_bars_from_wide(adjusted_prices_wide(bars))


def bar_range_from_wide(wide: DataFrame) -> DataFrame:
    """``(high - low) / close`` per open bar and basis."""
    return by_basis(
        wide, ["contract_name", "local_time"], lambda p: {"price_range": relative_range(p["high"], p["low"], p["close"])}
    )


def bar_range(bars: DataFrame) -> DataFrame:
    return bar_range_from_wide(adjusted_prices_wide(bars))


def daily_range(daily: DataFrame) -> DataFrame:
    """The same ratio on daily bars. Not Wilder's true range."""
    return daily.select(
        "contract_name", "roll", "local_date", relative_range("high_price", "low_price", "close_price").alias("price_range")
    )


def mean_by_basis(ranges: DataFrame, value: str = "price_range") -> DataFrame:
    """Mean of ``value`` per series, one column per basis."""
    return ranges.groupBy("contract_name").pivot("roll", list(BASES)).agg(F.avg(value)).select("contract_name", *BASES)


def daily_first(bars: DataFrame, clock: str = "nyc_time", columns=("open_price", "high_price", "low_price", "close_price")) -> DataFrame:
    """First non-null value of each column per series and day of ``clock``;
    every day between a series' first and last day has a row, empty days
    holding NULLs.

    The day list is the series' date ``sequence`` (bounded by its span);
    values come from one aggregation and a join on series and day.
    """
    t = F.col(clock)
    day = F.to_date(t)
    firsts = bars.groupBy("contract_name", day.alias("day")).agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), t)).alias(c) for c in columns]
    )
    spans = firsts.groupBy("contract_name").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    all_days = spans.select("contract_name", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return all_days.join(firsts, ["contract_name", "day"], "left").select("contract_name", "day", *columns)

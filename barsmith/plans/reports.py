"""Whole-analysis reports: every table of an analysis in one run.

Each report writes its tables as Parquet under one folder and returns a
long summary (section, contract_name, basis, value) of the headline numbers
read back from what was written. Tables are written once and later sections
read them back, so the expensive roll adjustment is computed once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import adjust, daily, windows
from ..sources import sinks

SUMMARY_COLUMNS = ["section", "contract_name", "basis", "value"]


def _summary(df: DataFrame, section: str, basis, value) -> DataFrame:
    b = F.lit(basis) if isinstance(basis, str) or basis is None else basis
    v = F.col(value) if isinstance(value, str) else value
    return df.select(F.lit(section).alias("section"), "contract_name", b.cast("string").alias("basis"), v.cast("double").alias("value"))


def roll_adjustment_summary(bars: DataFrame, days: DataFrame, folder: str) -> DataFrame:
    """Adjusted close and OHLC, daily bars, ranges, volume and window returns."""
    spark = bars.sparkSession
    wide_path = f"{folder}/adjusted_bars"
    wide = adjust.roll_adjustment(bars, carry=["utc_time", "open_price", "high_price", "low_price", "close_price"]).withColumn(
        "spread", F.col("adj") - F.col("unadj")
    )
    sinks.write_parquet(wide, wide_path)
    wide = spark.read.parquet(wide_path)

    tables = {
        "daily_bars": daily.daily_bars_from_wide(wide),
        "bar_range": daily.bar_range_from_wide(wide),
        "daily_volume": daily.daily_volume(bars),
        "window_return": windows.window_return(wide, days),
        "total_window_return": windows.total_window_return(wide, days),
    }
    for name, df in tables.items():
        sinks.write_parquet(df, f"{folder}/{name}")
    t = {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
    daily_range = daily.daily_range(t["daily_bars"])

    last = wide.groupBy("contract_name").agg(F.max_by(F.struct("adj", "unadj"), "local_time").alias("_p"))
    parts = [
        _summary(last, "last_close", "adj", "_p.adj"),
        _summary(last, "last_close", "unadj", "_p.unadj"),
        _summary(daily.avg_daily_volume(t["daily_volume"]), "avg_daily_volume", "buy", "buy_vol"),
        _summary(daily.avg_daily_volume(t["daily_volume"]), "avg_daily_volume", "sell", "sell_vol"),
        _summary(t["bar_range"].groupBy("contract_name", "roll").agg(F.avg("price_range").alias("v")), "avg_bar_range", F.col("roll"), "v"),
        _summary(daily_range.groupBy("contract_name", "roll").agg(F.avg("price_range").alias("v")), "avg_daily_range", F.col("roll"), "v"),
        _summary(windows.avg_window_return(t["window_return"]), "avg_window_return_pct", "adj", "value"),
        _summary(windows.avg_total_window_return(t["total_window_return"]), "avg_total_window_return_pct", F.col("roll"), "rtn"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_market_summary(bars: DataFrame, folder: str) -> DataFrame:
    """Cumulative window returns, window volumes and rolling ranges for the
    New York and London clocks."""
    spark = bars.sparkSession
    wide_path = f"{folder}/adjusted_bars"
    wide = adjust.roll_adjustment(bars, carry=["utc_time", "open_price", "high_price", "low_price", "close_price"]).withColumn(
        "spread", F.col("adj") - F.col("unadj")
    )
    sinks.write_parquet(wide, wide_path)
    wide = spark.read.parquet(wide_path)
    kept = windows.cumulative_kept(wide)
    tables = {
        "cumulative_window_return": windows.cumulative_window_return(kept),
        "lookback_cumulative_return": windows.lookback_cumulative_return(kept),
        "window_volume": windows.window_volume(bars),
        "rolling_range": windows.rolling_range(windows.window_range(wide)),
    }
    for name, df in tables.items():
        sinks.write_parquet(df, f"{folder}/{name}")
    t = {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
    cum = t["cumulative_window_return"].groupBy("window", "contract_name", "roll").agg(F.max_by("value", "time").alias("v"))
    vol = t["window_volume"].groupBy("window", "contract_name").agg(F.avg("buy_vol").alias("b"), F.avg("sell_vol").alias("s"))
    rng = t["rolling_range"].groupBy("window", "contract_name", "roll").agg(F.max_by("rolling_ma", "date").alias("v"))
    parts = [
        _summary(cum, "final_cumulative_return", F.concat_ws(":", "window", "roll"), "v"),
        _summary(vol, "avg_window_buy_volume", F.col("window"), "b"),
        _summary(vol, "avg_window_sell_volume", F.col("window"), "s"),
        _summary(rng, "last_rolling_range", F.concat_ws(":", "window", "roll"), "v"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

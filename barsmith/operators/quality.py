"""Data-quality checks. Each returns the offending rows or counts as a
DataFrame; :func:`enforce` turns findings into a warning or an error."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S

log = logging.getLogger(__name__)

DUPLICATE_COLUMNS = [
    "zone",
    "contract",
    "utc_time",
    "nyc_time",
    "weekday",
    "market_day",
    "hour",
    "market_hour",
    "quarter",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "buy_vol",
    "sell_vol",
]


def check_trading_days(bars: DataFrame, expected: int = 250) -> DataFrame:
    """Series-years whose number of open local dates is not ``expected``."""
    open_days = bars.where(F.col("market_day") == "open").select(
        "contract_name", F.to_date("local_time").alias("_d")
    )
    return (
        open_days.groupBy("contract_name", F.year("_d").alias("year"))
        .agg(F.count_distinct("_d").alias("days"))
        .where(F.col("days") != expected)
    )


def check_session_hours(bars: DataFrame, expected: int = 20) -> DataFrame:
    """Series-days whose number of open local hours is not ``expected``; the
    least local date of the whole input is exempt."""
    first = bars.select(F.min(F.to_date("local_time"))).scalar()
    open_bars = bars.where(F.col("market_hour") == "open")
    return (
        open_bars.groupBy("contract_name", F.to_date("local_time").alias("date"))
        .agg(F.count_distinct(F.hour("local_time")).alias("hours"))
        .where((F.col("hours") != expected) & (F.col("date") != first))
    )


def check_ohlc(bars: DataFrame) -> DataFrame:
    """Five counts of bars breaking the OHLC order; NULL or NaN never counts."""
    o, h, lo, c = (S.nan_to_null(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    return bars.agg(
        F.count_if(o < lo).alias("open_below_low"),
        F.count_if(o > h).alias("open_above_high"),
        F.count_if(c < lo).alias("close_below_low"),
        F.count_if(c > h).alias("close_above_high"),
        F.count_if(lo > h).alias("low_above_high"),
    )


def _present(c: str, dtype) -> F.Column:
    col = F.col(c)
    if dtype == S.DBL:
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def check_duplicates(feed: DataFrame, keys=("contract_name", "local_time"), columns=DUPLICATE_COLUMNS) -> DataFrame:
    """Key and column pairs whose number of present (non-null, non-NaN)
    values is not exactly one: a repeated bar shows 2, a null cell 0."""
    types = {f.name: f.dataType for f in feed.schema.fields}
    counts = feed.groupBy(*keys).agg(*[F.count_if(_present(c, types[c])).alias(c) for c in columns])
    return counts.unpivot(list(keys), list(columns), "column", "n").where(F.col("n") != 1)


QUARANTINE_REASONS = ["null price", "null volume", "low above high", "open outside range", "close outside range"]


def quarantine_flags(bars: DataFrame) -> DataFrame:
    """Every bar with ``bad`` and the first failing test as ``reason``."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    tests = [
        o.isNull() | h.isNull() | lo.isNull() | c.isNull(),
        F.col("buy_vol").isNull() | F.col("sell_vol").isNull(),
        lo > h,
        (o < lo) | (o > h),
        (c < lo) | (c > h),
    ]
    reason = F.lit(None).cast("string")
    for test, name in reversed(list(zip(tests, QUARANTINE_REASONS))):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    return bars.withColumn("reason", reason).withColumn("bad", F.col("reason").isNotNull())


def enforce(findings: DataFrame, what: str, mode: str = "warn") -> int:
    """Count ``findings``; ``warn`` logs them, ``fail`` raises, ``off`` skips."""
    if mode == "off":
        return 0
    n = findings.count()
    if n:
        msg = f"{what}: {n} finding(s)"
        if mode == "fail":
            raise ValueError(msg)
        log.warning(msg)
    return n


def ohlc_findings(bars: DataFrame) -> DataFrame:
    """The five counts of :func:`check_ohlc`, one row each: ``check_name``, ``findings``."""
    counts = check_ohlc(bars)
    return counts.unpivot([], counts.columns, "check_name", "findings")


def audit(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per quality check: ``check_name``, ``findings`` and ``passed``, also where nothing is found."""
    listed = {"trading_days": check_trading_days(bars), "session_hours": check_session_hours(bars), "duplicates": check_duplicates(feed)}
    rows = ohlc_findings(bars)
    for name, found in listed.items():
        rows = rows.unionByName(found.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(name).alias("check_name"), "findings"))
    return rows.withColumn("passed", F.col("findings") == 0)


def report(findings: DataFrame, mode: str = "warn") -> None:
    """Log each check's ``findings``; in mode ``fail``, end with an error when there are any."""
    if mode not in ("warn", "fail"):
        raise ValueError(f"mode must be warn or fail, not {mode!r}")
    counts = {r["check_name"]: r["findings"] for r in findings.select("check_name", "findings").collect()}
    for name, n in counts.items():
        log.log(logging.WARNING if n else logging.INFO, "%s: %d finding(s)", name, n)
    if mode == "fail" and any(counts.values()):
        raise ValueError("checks with findings: " + ", ".join(f"{name} ({n})" for name, n in counts.items() if n))

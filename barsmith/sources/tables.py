"""Reading bar, calendar and supply tables.

Readers check the columns an operator needs before any row is read and turn
NaN prices into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..session import path_exists

TABLE_FIELDS = {
    "bar_feed": S.FEED_FIELDS[:-1],  # ``note`` is free text and optional
    "zones": S.ZONE_FIELDS,
    "market_days": S.MARKET_DAY_FIELDS,
    "instruments": S.INSTRUMENT_FIELDS,
    "observations": S.OBSERVATION_FIELDS,
    "return_events": S.RETURN_EVENT_FIELDS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and check the columns its jobs use."""
    df = read_parquet_checked(spark, table_path(folder, name), TABLE_FIELDS.get(name, []), name)
    if name == "bar_feed":
        df = S.with_nan_as_null(df)
    return df


def read_parquet_checked(spark: SparkSession, path: str, fields, what: str) -> DataFrame:
    return S.require(spark.read.parquet(path), fields, what)


def read_bars(spark: SparkSession, path: str, fields=None) -> DataFrame:
    """Load a bar table (current bars or deliveries), NaN prices read as NULL."""
    df = read_parquet_checked(spark, path, fields if fields is not None else S.BAR_FIELDS, path)
    return S.with_nan_as_null(df)


def read_with_fallback(spark: SparkSession, path: str, fallback: str, fields=None) -> DataFrame:
    """Read ``path``; only when it does not exist read ``fallback``.

    Any other read error of the main path is raised as it is. When neither
    path exists the error names both.
    """
    if path_exists(spark, path):
        return read_bars(spark, path, fields)
    if path_exists(spark, fallback):
        return read_bars(spark, fallback, fields)
    raise FileNotFoundError(f"neither the bar table {path!r} nor the fallback {fallback!r} exists")


def load_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


__all__ = [
    "load_tables",
    "read_bars",
    "read_parquet_checked",
    "read_table",
    "read_with_fallback",
    "table_path",
]

"""Bars of equal traded volume.

A volume bar takes in whole bars until their volume reaches ``size``; the next
one starts with the following bar. Where a bar starts depends on all earlier
ones of the series, yet no task needs the whole series: a month of bars is
reduced to a short list that says, for any volume brought in from before, how
many bars end in it and what volume is left over. These lists are followed
month by month, and each month then numbers its own rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..session import StagedTable
from .chunked import KEY, chunk_of, group_of

PRICES = ["open_price", "high_price", "low_price", "close_price"]


def traded_volume() -> Column:
    """Buy and sell volume of a bar together; a null or negative part counts as 0."""
    buy, sell = (F.greatest(F.coalesce(F.col(side), F.lit(0)), F.lit(0)).cast("long") for side in S.VOLUME_COLUMNS)
    return buy + sell


def _ends(total: np.ndarray, size: int) -> np.ndarray:
    """For a bar that starts with row i, the row after the one that fills it (past the end: it stays open)."""
    before = np.concatenate(([0], total))
    return np.searchsorted(total, before + size) + 1


def _month_outcomes(rows: pd.DataFrame, size: int) -> tuple[list[int], list[int], list[int]]:
    """What a month makes of a volume brought into it.

    Entry i holds when ``size`` minus the volume brought in is at most ``upto[i]``
    and above the entry before: ``bars[i]`` bars end, ``left[i]`` remains.
    """
    total = rows.sort_values("local_time")["volume"].to_numpy(np.int64).cumsum()
    n, after = len(total), _ends(total, size)
    bars, left = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for i in range(n - 1, -1, -1):
        if after[i] <= n:
            bars[i], left[i] = bars[after[i]] + 1, left[after[i]]
        else:
            left[i] = total[-1] - (total[i - 1] if i else 0)
    # Rows that can fill the bar brought in: those up to the first that fills an empty one.
    filling = [j for j in range(min(int(after[0]), n)) if total[j] > (total[j - 1] if j else 0)]
    return [int(total[j]) for j in filling], [int(bars[j + 1]) + 1 for j in filling], [int(left[j + 1]) for j in filling]


def _follow(months: pd.DataFrame, size: int) -> pd.DataFrame:
    """Volume brought into each month of one series, and the number of bars that ended before it."""
    months = months.sort_values("_chunk")
    volume = done = 0
    brought = []
    for upto, bars, left, traded in zip(months["upto"], months["bars"], months["left"], months["traded"]):
        brought.append((volume, done))
        i = int(np.searchsorted(upto, size - volume))
        if i < len(upto):
            volume, done = int(left[i]), done + int(bars[i])
        else:
            volume += int(traded)
    return months[["contract_name", "_chunk"]].assign(brought=[b[0] for b in brought], done=[b[1] for b in brought])


def _numbered(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """The rows of one month with the number of their volume bar."""
    rows = rows.sort_values("local_time")
    total = rows["volume"].to_numpy(np.int64).cumsum()
    after, ends = _ends(total, size), np.zeros(len(rows) + 1, np.int64)
    start = int(np.searchsorted(total, size - int(rows["brought"].iloc[0]))) + 1
    while start <= len(rows):
        ends[start] = 1
        start = int(after[start])
    return rows.drop(columns=["brought", "done"]).assign(bar=int(rows["done"].iloc[0]) + 1 + ends[:-1].cumsum())


def volume_bars(wide: DataFrame, size: int = 100_000) -> DataFrame:
    """Bars of at least ``size`` traded contracts per series, numbered from 1; the last may fall short.

    ``wide`` has roll-adjusted open bars: raw prices, ``spread``, ``buy_vol`` and
    ``sell_vol``. Null and negative volumes count as 0; prices are adjusted ones,
    null where a volume bar has none.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, not {size}")
    S.require(wide, ["contract_name", "local_time", "spread", *PRICES, *S.VOLUME_COLUMNS], "adjusted bars")
    prices = [(F.col(p) + F.col("spread")).alias(p) for p in PRICES]
    volume = traded_volume().alias("volume")
    staged = StagedTable(wide.select("contract_name", chunk_of().alias("_chunk"), "local_time", volume, *prices), "volumes").rows

    def outcomes(rows: pd.DataFrame) -> pd.DataFrame:
        upto, bars, left = _month_outcomes(rows, size)
        first = rows.iloc[0]
        found = {"contract_name": first["contract_name"], "_chunk": first["_chunk"], "upto": upto, "bars": bars, "left": left, "traded": rows["volume"].sum()}
        return pd.DataFrame([found])

    key = "contract_name string, _chunk int"
    narrow = staged.select("contract_name", "_chunk", "local_time", "volume")
    months = narrow.groupBy("contract_name", "_chunk").applyInPandas(outcomes, f"{key}, upto array<long>, bars array<long>, left array<long>, traded long")
    brought = months.groupBy("contract_name").applyInPandas(lambda m: _follow(m, size), f"{key}, brought long, done long")
    joined = staged.withColumn("_group", group_of("contract_name")).join(
        brought.select(group_of("contract_name").alias("_group"), "_chunk", "brought", "done").hint("shuffle_hash"), KEY
    )
    rows = joined.drop("_group").groupBy("contract_name", "_chunk").applyInPandas(lambda r: _numbered(r, size), staged.schema.add("bar", "long"))

    def known(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), F.col("local_time"))

    return rows.groupBy("contract_name", "bar").agg(
        F.min("local_time").alias("start_time"),
        F.max("local_time").alias("end_time"),
        F.min_by("open_price", known("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", known("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"),
    )

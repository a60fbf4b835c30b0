"""Closes that lie far off their neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..session import StagedTable
from . import chunked

#: Rows of a block; its edges are copied to the blocks beside it.
BLOCK_ROWS = 5_000


def _median(values: Column) -> Column:
    """Median of an array without nulls; the mean of the middle two of an even number."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2.0


def price_outliers(bars: DataFrame, k: int = 12, limit: float = 10.0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compare each open bar's close with the median of it and its ``k`` neighbours on both sides.

    Neighbours belong to the same contract; a null contract is that of the
    series' last earlier bar with one. ``outlier`` says whether the close lies
    more than ``limit`` times the neighbours' median distance from the median.

    A contract is cut into blocks of rows that overlap by ``k`` on each side,
    so every neighbourhood lies within one block and no task holds a contract.
    """
    S.require(bars, chunked.ROLL_INPUT, "bars")
    rows = StagedTable(bars.select(*chunked.ROLL_INPUT), "bars").rows
    labelled = chunked.forward_fill(rows, ["contract"])
    used = labelled.where((F.col("market_hour") == "open") & F.col("close_price").isNotNull())
    placed = chunked.row_places(StagedTable(used.drop("market_hour"), "open-closes").rows, ["contract_name", "contract"])
    home, size = F.floor(F.col("place") / block_rows), F.lit(block_rows)
    first, last = F.floor((F.col("place") - k) / size), F.floor((F.col("place") + k) / size)
    shared = placed.withColumn("home", home).withColumn("block", F.explode(F.sequence(first, last)))
    near = Window.partitionBy("_group", "block").orderBy("place").rowsBetween(-k, k)
    shared = shared.withColumn("near", F.collect_list("close_price").over(near)).where("block = home")
    found = shared.withColumn("median_close", _median(F.col("near")))
    found = found.withColumn("spread", _median(F.transform("near", lambda x: F.abs(x - F.col("median_close")))))
    off = F.abs(F.col("close_price") - F.col("median_close")) > limit * F.col("spread")
    return found.select("contract_name", "local_time", "close_price", "median_close", "spread", off.alias("outlier"))

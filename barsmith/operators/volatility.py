"""Exponentially weighted volatility of every bar.

The weighted sum of squared returns obeys a linear recurrence, so a series can
be cut into blocks of rows: each block is reduced to its own weighted sum, a
block takes in the sums of the blocks before it, and a running sum inside the
block does the rest. No task holds a whole series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import StagedTable
from .chunked import row_places

#: Most rows of a block.
BLOCK_ROWS = 10_000
#: Halvings after which a weight is zero in double precision.
VANISHED = 1_100


def current_volatility(returns: DataFrame, halflife: float = 240, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Root of the weighted mean of ``rtn`` squared over each row and all earlier ones of its series.

    The row ``k`` places back weighs ``0.5 ** (k / halflife)``. Null returns
    count as 0. One row per row of ``returns``.
    """
    # Within a block weights grow instead of shrinking; so many halvings stay in range.
    size = max(1, min(block_rows, int(500 * halflife)))
    rows = row_places(StagedTable(returns.select("contract_name", "local_time", "rtn"), "returns").rows)
    rows = StagedTable(rows.withColumns({"block": F.floor(F.col("place") / size), "step": F.col("place") % size}), "placed-returns").rows
    square = F.coalesce(F.col("rtn") * F.col("rtn"), F.lit(0.0))
    grown = square * F.pow(F.lit(2.0), F.col("step") / halflife)
    # A block's sum as seen from the first row of the next one.
    blocks = rows.groupBy("_group", "block").agg((F.sum(grown) * 2.0 ** (-size / halflife)).alias("part"))
    reach = math.ceil(VANISHED * halflife / size) + 1
    before = Window.partitionBy("_group").orderBy("block").rowsBetween(-reach, -1)
    decay = 2.0 ** (-size / halflife)
    carried = F.aggregate(F.collect_list("part").over(before), F.lit(0.0), lambda total, part: total * decay + part)
    joined = rows.join(blocks.select("_group", "block", carried.alias("carried")).hint("shuffle_hash"), ["_group", "block"])
    inside = Window.partitionBy("_group", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = (F.sum(grown).over(inside) + F.col("carried")) * F.pow(F.lit(2.0), -F.col("step") / halflife)
    rate = -math.log(2.0) / halflife
    weights = F.expm1((F.col("place") + 1) * rate) / math.expm1(rate)
    return joined.select("contract_name", "local_time", F.sqrt(total / weights).alias("volatility"))

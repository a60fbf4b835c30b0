"""Quantiles of bar ranges from small stored summaries.

Each series, price basis and local month is summarised once by a KLL sketch.
Sketches of any months can be merged in any order, so the quantiles of a
quarter, a year or the whole history come from the stored table alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Accuracy parameter of the sketches: a rank is off by less than 0.1 % of the values.
ACCURACY = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_range_summaries(ranges: DataFrame) -> DataFrame:
    """One sketch per series, basis and local month (its first date) that has a range."""
    month = F.trunc("local_time", "month").alias("month")
    known = ranges.where(F.col("price_range").isNotNull())
    return known.groupBy("contract_name", "roll", month).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("price_range", F.lit(ACCURACY)).alias("sketch")
    )


def range_quantiles(summaries: DataFrame, *period) -> DataFrame:
    """Number of ranges and their quantiles per series, basis and ``period``.

    ``period`` is any grouping of the summaries' months, such as their year;
    without it the answer covers all stored months.
    """
    merged = summaries.groupBy("contract_name", "roll", *period).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(ACCURACY)).alias("sketch")
    )
    found = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for name, q in QUANTILES.items()}
    return merged.withColumns(found).drop("sketch")

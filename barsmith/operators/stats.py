"""Equal-width histograms per group.

Per group, bins run from the least to the greatest non-null value in
``bins`` equal steps; bin i covers ``[lo + (i-1)w, lo + iw)`` and the last
also holds the greatest value. A constant group has a single bin 1. Each
output row carries the group's mean.

Group bounds are one small aggregate joined back on the group keys; Spark's
adaptive execution turns that join into a broadcast when the bounds are
small and splits a skewed group's partition otherwise. Counting is a second
aggregation with map-side combining, so no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, value: str, by, bins: int = 30) -> DataFrame:
    """Bin counts of ``value`` per group ``by``: bin, bin_lo, bin_hi, count, mean."""
    keys = [by] if isinstance(by, str) else list(by)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    bounds = vals.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.avg("_v").alias("mean"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    guess = F.floor((F.col("_v") - F.col("_lo")) / width).cast("int") + 1
    # Rounding may put a value next to its bin: the edges that are reported decide.
    settled = guess + F.when(F.col("_v") >= F.col("_lo") + guess * width, 1).when(F.col("_v") < F.col("_lo") + (guess - 1) * width, -1).otherwise(0)
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.greatest(F.least(settled, F.lit(bins)), F.lit(1)))
    binned = vals.join(bounds, keys).withColumn("bin", b)
    counts = binned.groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("count"),
        F.first("_lo").alias("_lo"),
        F.first("_hi").alias("_hi"),
        F.first("mean").alias("mean"),
    )
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return counts.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        F.when(F.col("_hi") == F.col("_lo"), F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w).alias("bin_hi"),
        F.col("count").cast("long"),
        "mean",
    )

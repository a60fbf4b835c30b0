"""When and at which prices a series is traded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import StagedTable
from . import chunked
from .adjust import is_open
from .volumebars import traded_volume


def unusual_volume(bars: DataFrame, days: int = 20, times: float = 5.0) -> DataFrame:
    """Each open bar's volume beside what is usual at that time of day.

    ``usual_volume`` is the mean volume of the series' ``days`` earlier open bars
    at the same local clock time; bars with fewer are left out. ``unusual`` says
    whether the volume is at least ``times`` as large and not zero. The windows
    hold one clock time of one series.
    """
    volumes = bars.where(is_open() & F.col("local_time").isNotNull()).select("contract_name", "local_time", traded_volume().alias("volume"))
    clock = F.hour("local_time") * 60 + F.minute("local_time")
    earlier = Window.partitionBy("contract_name", clock).orderBy("local_time").rowsBetween(-days, -1)
    rows = volumes.withColumns({"usual_volume": F.avg("volume").over(earlier), "seen": F.count("volume").over(earlier)})
    unusual = (F.col("volume") > 0) & (F.col("volume") >= times * F.col("usual_volume"))
    return rows.where(F.col("seen") == days).drop("seen").withColumn("unusual", unusual)


def volume_at_price(bars: DataFrame, levels: int = 50) -> DataFrame:
    """Traded volume of each contract over open bars, at up to ``levels`` equally wide price levels.

    A null contract is that of the series' last earlier bar with one. The levels
    span the contract's closes and count from 0; a bar's volume belongs to the
    level of its close. ``price`` is the middle of the level. Levels without
    volume are left out. The windows hold the bars of one contract.
    """
    key = ["contract_name", "contract"]
    staged = StagedTable(bars.select(*key, "local_time", "market_hour", "close_price", traded_volume().alias("volume")), "traded-bars").rows
    rows = chunked.forward_fill(staged, ["contract"]).where(is_open() & F.col("close_price").isNotNull())
    contract = Window.partitionBy(*key)
    rows = rows.withColumns({"low": F.min("close_price").over(contract), "high": F.max("close_price").over(contract)})
    place = F.floor(F.try_divide(F.col("close_price") - F.col("low"), F.col("high") - F.col("low")) * levels)
    level = F.least(F.coalesce(place, F.lit(0)), F.lit(levels - 1)).cast("int").alias("level")
    found = rows.groupBy(*key, "low", "high", level).agg(F.sum("volume").alias("volume")).where("volume > 0")
    price = F.col("low") + (F.col("level") + 0.5) * (F.col("high") - F.col("low")) / levels
    return found.select(*key, "level", price.alias("price"), "volume")


def value_areas(profile: DataFrame, share: float = 0.7) -> DataFrame:
    """Where most of a contract's volume was traded, from :func:`volume_at_price`.

    ``busiest_price`` is the level with the most volume, the lowest of equals.
    ``value_low`` to ``value_high`` is the narrowest range of levels that holds at
    least ``share`` of the volume, the lowest of equally narrow ones. Windows and
    lists hold the levels of one contract.
    """
    key = ["contract_name", "contract"]
    contract = Window.partitionBy(*key).orderBy("level")
    whole = contract.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = contract.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = profile.withColumns({"total": F.sum("volume").over(whole), "upto": F.sum("volume").over(contract)})
    rows = rows.withColumn("ends", F.collect_list(F.struct("level", "price", "upto")).over(ahead))
    enough = F.filter("ends", lambda e: e["upto"] - F.col("upto") + F.col("volume") >= share * F.col("total"))
    rows = rows.withColumn("end", F.get(enough, F.lit(0)))
    width = F.when(F.col("end").isNotNull(), F.struct((F.col("end.level") - F.col("level")).alias("width"), "level"))
    return rows.groupBy(*key).agg(
        F.sum("volume").alias("volume"),
        F.min_by("price", F.struct(-F.col("volume"), "level")).alias("busiest_price"),
        F.min_by("price", width).alias("value_low"),
        F.min_by("end.price", width).alias("value_high"),
    )

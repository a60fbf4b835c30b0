"""What holding a continuous series brought, and how series move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Trading days that a year's volatility is scaled to.
DAYS_PER_YEAR = 250


def yearly_performance(adjusted: DataFrame) -> DataFrame:
    """Return, volatility and greatest drawdown of the roll-adjusted price per series and local year.

    A day's price is that of its last bar, and its return compares it with the
    series' previous day, also across gaps and year ends. Returns that are not
    defined are left out; a measure without any is null. The windows hold one
    row per series and day.
    """
    day = F.to_date("local_time")
    days = adjusted.groupBy("contract_name", day.alias("day")).agg(F.max_by("adj", "local_time").alias("price"))
    earlier = F.lag("price").over(Window.partitionBy("contract_name").orderBy("day"))
    year = Window.partitionBy("contract_name", "year").orderBy("day")
    rows = days.withColumns({"year": F.year("day"), "r": F.try_divide("price", earlier) - 1.0})
    rows = rows.withColumn("fall", 1.0 - F.try_divide("price", F.max("price").over(year)))
    return rows.groupBy("contract_name", "year").agg(
        F.count("price").alias("days"),
        (F.product(1.0 + F.col("r")) - 1.0).alias("total_return"),
        (F.stddev_samp("r") * DAYS_PER_YEAR**0.5).alias("volatility"),
        F.max("fall").alias("max_drawdown"),
    )


def cross_market_correlation(returns: DataFrame) -> DataFrame:
    """Correlation of ``value`` for every two series over the dates that both have.

    Series meet date by date and each pair is reduced to its sums right away,
    so what moves is one row per pair and task.
    """
    rows = returns.where(F.col("value").isNotNull() & ~F.isnan("value")).select("contract_name", "date", "value")
    a = rows.select(F.col("contract_name").alias("contract_a"), "date", F.col("value").alias("x"))
    b = rows.select(F.col("contract_name").alias("contract_b"), "date", F.col("value").alias("y"))
    pairs = a.join(b, "date").where(F.col("contract_a") < F.col("contract_b")).groupBy("contract_a", "contract_b")
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    limited = F.greatest(F.least(F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")), F.lit(1.0)), F.lit(-1.0))
    return pairs.agg(F.count(F.lit(1)).alias("days"), F.when(varied, limited).alias("correlation"))

#: Relative difference under which two prices count as equal.
ROUNDING = 1e-9


def daily_prices(adjusted: DataFrame) -> DataFrame:
    """The roll-adjusted price of each series' last bar per local date; dates without a price are left out."""
    day = F.to_date("local_time")
    days = adjusted.groupBy("contract_name", day.alias("date")).agg(F.max_by("adj", "local_time").alias("price"))
    return days.where(F.col("price").isNotNull())


def drawdown_episodes(adjusted: DataFrame) -> DataFrame:
    """Every fall of a series' daily price below its earlier high, until it is back.

    A fall is a longest run of days whose price is below the highest earlier
    one. ``recovery_date`` is null while the series has not recovered, and
    ``depth`` where the high is not positive. The windows hold one row per
    series and day.
    """
    days = Window.partitionBy("contract_name").orderBy("date")
    rows = daily_prices(adjusted).withColumns(
        {
            "high": F.max("price").over(days.rowsBetween(Window.unboundedPreceding, -1)),
            "previous": F.lag("date").over(days),
            "following": F.lead("date").over(days),
        }
    )
    below = F.col("high") - F.col("price") > ROUNDING * F.abs("high")
    rows = rows.withColumn("under", F.coalesce(below, F.lit(False)))
    # Days at or above the high split the runs: a run's days share their count.
    rows = rows.withColumn("run", F.sum(F.when(F.col("under"), 0).otherwise(1)).over(days)).where("under")
    found = rows.groupBy("contract_name", "run").agg(
        F.min_by("previous", "date").alias("peak_date"),
        F.min_by("date", F.struct("price", "date")).alias("trough_date"),
        F.max_by("following", "date").alias("recovery_date"),
        F.count(F.lit(1)).alias("days"),
        F.min("price").alias("least"),
        F.max("high").alias("high"),
    )
    depth = F.when(F.col("high") > 0, 1.0 - F.col("least") / F.col("high")).alias("depth")
    return found.select("contract_name", "peak_date", "trough_date", "recovery_date", "days", depth)


def trend_backtest(adjusted: DataFrame, n: int = 10) -> DataFrame:
    """Mean return per date of holding each series long or short by its trend, and its growth.

    The position of a day is set by the day before: long when that day's price
    was above the mean of its last ``n`` days, short when below. Days before a
    series has a signal hold no position. The windows hold one row per series
    and day, the last one a row per date.
    """
    days = Window.partitionBy("contract_name").orderBy("date")
    past = days.rowsBetween(1 - n, Window.currentRow)
    rows = daily_prices(adjusted).withColumns(
        {"mean": F.avg("price").over(past), "seen": F.count("price").over(past), "earlier": F.lag("price").over(days)}
    )
    equal = F.abs(F.col("price") - F.col("mean")) <= ROUNDING * F.greatest(F.abs("price"), F.abs("mean"))
    signal = F.when(equal, 0).when(F.col("price") > F.col("mean"), 1).otherwise(-1)
    rows = rows.withColumn("signal", F.when(F.col("seen") == n, signal))
    rows = rows.withColumn("position", F.lag("signal").over(days)).where(F.col("position").isNotNull())
    earned = F.col("position") * F.coalesce(F.try_divide("price", "earlier") - 1.0, F.lit(0.0))
    dates = rows.groupBy("date").agg(F.count(F.lit(1)).alias("series"), F.avg(earned).alias("rtn"))
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dates.withColumn("value", F.product(1.0 + F.col("rtn")).over(upto))

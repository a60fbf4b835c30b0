"""Series computations written as windows over whole series: plain statements
of what the chunked operators return, for short series without null keys."""

from pyspark.sql import Window
from pyspark.sql import functions as F

def series(*order):
    return Window.partitionBy("contract_name").orderBy(*(order or ["local_time"]))


def running(*order):
    return series(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def close_returns(bars):
    filled = bars.withColumns(
        {
            "_close": F.last("close_price", ignorenulls=True).over(running()),
            "_contract": F.last("contract", ignorenulls=True).over(running()),
            "c0": F.first("close_price", ignorenulls=True).over(series().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    )
    return filled.withColumn("rtn", F.coalesce(F.try_divide("_close", F.lag("_close").over(series())) - 1.0, F.lit(0.0)))


def neutralized(bars):
    opened = close_returns(bars).where("market_hour = 'open'")
    start = F.min("local_time").over(Window.partitionBy("contract_name", "_contract"))
    flagged = opened.withColumn("_start", F.col("local_time") == start)
    return flagged.withColumn("rtn_adj", F.when(F.col("_start"), 0.0).otherwise(F.col("rtn")))


def roll_adjustment(bars):
    n = neutralized(bars)
    grown = [(F.col("c0") * F.product(1.0 + F.col(r)).over(running())).alias(name) for r, name in (("rtn", "unadj"), ("rtn_adj", "adj"))]
    return n.where("c0 is not null").select("contract_name", "local_time", F.col("_contract").alias("contract"), *grown)


def fill_gaps(df, columns, directions):
    for d in directions:
        df = df.withColumns({c: F.last(c, ignorenulls=True).over(running() if d == "forward" else running(F.desc("local_time"))) for c in columns})
    return df


def compound_returns(returns, starts):
    joined = returns.join(starts.where("start_price is not null"), "contract_name")
    return joined.select("contract_name", "local_time", (F.col("start_price") * F.product(1.0 + F.coalesce("rtn", F.lit(0.0))).over(running())).alias("price"))

"""Returns, roll adjustment and price series built from returns.

The roll-adjusted close (``roll_adjustment``) is the core of the analysis:
on every open bar of a series it gives two continuous prices compounded from
the series' first close,

* ``unadj`` from the bar-to-bar close returns, and
* ``adj`` from the same returns with the return of each contract's first open
  bar set to zero, so the price jump at a roll disappears.

Returns are taken over all bars, closed ones included, before the open-bar
filter; a closed bar whose close moves therefore shows in the next open
bar's return. ``unadj`` is rebuilt from returns and equals the raw close only
when closed bars are flat.

All ordered computations split every series into monthly chunks
(:mod:`barsmith.operators.chunked`), so no task holds a whole series however
long it is. Rows that several steps read are staged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..session import StagedTable
from . import chunked


def is_open() -> Column:
    return F.col("market_hour") == "open"


def bar_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return of every bar, closed bars included; 0 on the first."""
    S.require(bars, ["contract_name", "local_time", "close_price"], "bars")
    rows = StagedTable(bars.select("contract_name", "local_time", "close_price"), "closes").rows
    return chunked.close_returns(rows).select("contract_name", "local_time", "rtn")


def neutralize_rolls(bars: DataFrame) -> DataFrame:
    """Open-bar returns with each contract's first open bar set to zero."""
    return chunked.neutralized(bars).select(
        "contract_name", "local_time", F.col("_contract").alias("contract"), F.col("rtn_adj").alias("rtn")
    )


def roll_gaps(bars: DataFrame) -> DataFrame:
    """Per series and contract, the raw return on the contract's first open bar.

    That bar's return is set to zero on the adjusted basis, so ``gap`` is the
    price jump the roll adjustment removes: over a series, the product of
    ``1 + gap`` equals the ratio of the unadjusted to the adjusted close.
    """
    return chunked.neutralized(bars).where("_start").select(
        "contract_name", F.col("_contract").alias("contract"), "local_time", F.col("rtn").alias("gap")
    )


def roll_gap_summary(gaps: DataFrame) -> DataFrame:
    """Per series and year, the number of rolls and the mean and largest absolute gap.

    A series' first contract is no roll, and bars without a contract belong to
    none, so their gaps are left out.
    """
    named = gaps.where(F.col("contract").isNotNull())
    first = named.groupBy("contract_name").agg(F.min("local_time").alias("_first"))
    rolls = named.join(first, "contract_name").where(F.col("local_time") > F.col("_first"))
    size = F.abs("gap")
    return rolls.groupBy("contract_name", F.year("local_time").alias("year")).agg(
        F.count(F.lit(1)).alias("rolls"), F.avg(size).alias("mean_abs_gap"), F.max(size).alias("max_abs_gap")
    )


def start_prices(bars: DataFrame) -> DataFrame:
    """Each series' first non-null close and its time, open market or not."""
    t = F.when(F.col("close_price").isNotNull(), F.col("local_time"))
    return (
        bars.groupBy("contract_name")
        .agg(F.min(t).alias("local_time"), F.min_by("close_price", t).alias("start_price"))
        .where(F.col("local_time").isNotNull())
    )


def roll_adjustment(bars: DataFrame, carry=()) -> DataFrame:
    """Roll-adjusted (``adj``) and unadjusted (``unadj``) close on open bars.

    ``carry`` names further bar columns to keep (such as the raw prices).
    Series without any non-null close give no rows.
    """
    return chunked.roll_adjustment(bars, carry)


def roll_spread(adjusted: DataFrame) -> DataFrame:
    """``adj - unadj`` per open bar: the cumulative effect of rolling."""
    return adjusted.select("contract_name", "local_time", (F.col("adj") - F.col("unadj")).alias("spread"))


PRICE_FIELDS = ["open", "high", "low", "close"]


def adjusted_prices_wide(bars: DataFrame) -> DataFrame:
    """Open bars with raw prices and ``spread``, one row per bar.

    The adjusted price of a field is its raw price plus the spread, so a
    bar's high - low is the same on both bases.
    """
    adj = roll_adjustment(bars, carry=["open_price", "high_price", "low_price", "close_price"])
    return adj.withColumn("spread", F.col("adj") - F.col("unadj"))


def roll_adjusted_ohlc(bars: DataFrame) -> DataFrame:
    """Four rows per open bar (``field``), with ``unadj`` and ``adj`` prices."""
    wide = adjusted_prices_wide(bars)
    entries = [
        F.struct(F.lit(f).alias("field"), F.col(f"{f}_price").alias("unadj"), (F.col(f"{f}_price") + F.col("spread")).alias("adj"))
        for f in PRICE_FIELDS
    ]
    return wide.select("contract_name", "local_time", F.inline(F.array(*entries)))


def basis_prices(wide: DataFrame, basis: str) -> dict[str, Column]:
    """The four prices of ``wide`` on one basis, ``adj`` or ``unadj``."""
    if basis not in ("adj", "unadj"):
        raise ValueError(f"basis must be adj or unadj, not {basis!r}")
    shift = F.col("spread") if basis == "adj" else F.lit(0.0)
    return {f: F.col(f"{f}_price") + shift for f in PRICE_FIELDS}


def by_basis(wide: DataFrame, ids: list[str], make) -> DataFrame:
    """One row per input row and basis: ``make(prices)`` gives the value columns.

    The bases become rows with ``stack``-like ``inline`` in the same stage, so
    no second exchange is planned.
    """
    entries = []
    for basis in ("adj", "unadj"):
        values = make(basis_prices(wide, basis))
        entries.append(F.struct(F.lit(basis).alias("roll"), *[v.alias(k) for k, v in values.items()]))
    return wide.select(*ids, F.inline(F.array(*entries)))


def adjusted_in_year(bars: DataFrame, year: int) -> DataFrame:
    """One local year of the roll adjustment, compounded over the whole history."""
    return roll_adjustment(bars).where(F.year("local_time") == year)


def dedupe_observations(observations: DataFrame) -> DataFrame:
    """Per series and local time, the observation with the greatest ``obs_id``."""
    keep = [c for c in observations.columns if c not in ("contract_name", "local_time", "obs_id")]
    return (
        observations.groupBy("contract_name", "local_time")
        .agg(F.max_by(F.struct(*keep), F.col("obs_id")).alias("_o"))
        .select("contract_name", "local_time", "_o.*")
    )


def summed_events(events: DataFrame) -> DataFrame:
    """Adjustments per series and bar; rows equal in every value but the id count once."""
    S.require(events, S.RETURN_EVENT_FIELDS, "return events")
    return (
        events.select("contract_name", "local_time", "adjustment", "reason")
        .distinct()
        .groupBy("contract_name", "local_time")
        .agg(F.sum("adjustment").alias("adjustment"))
    )


def apply_return_events(returns: DataFrame, events: DataFrame) -> DataFrame:
    """Add summed supplied adjustments to bar returns; unmatched events are ignored."""
    ev = summed_events(events)
    return returns.join(ev, ["contract_name", "local_time"], "left").select(
        "contract_name", "local_time", (F.col("rtn") + F.coalesce(F.col("adjustment"), F.lit(0.0))).alias("rtn")
    )


def series_scans(df: DataFrame, products: dict | None = None, forward=(), key="contract_name", order="local_time") -> DataFrame:
    """Running products and forward fills over each group of ``key`` in
    ``order``, from one staged copy of the input.

    ``products`` maps new column names to factors: each gets the product of
    its factor up to and including the row. ``forward`` names columns whose
    NULLs take the latest earlier non-NULL value.
    """
    products = products or {}
    factors = {f"_factor_{n}": c for n, c in products.items()}
    out = StagedTable(df.withColumns(factors), "series").rows
    for n in products:
        out = chunked.running_product(out, F.col(f"_factor_{n}"), n, key, order)
    if forward:
        out = chunked.forward_fill(out, list(forward), key, order)
    return out.drop(*factors)


def compound_returns(returns: DataFrame, starts: DataFrame, rtn: str = "rtn") -> DataFrame:
    """``start_price × Π(1 + r)`` per series up to and including each row.

    A null return counts as 0; a series without a start price gives no rows.
    """
    joined = returns.join(starts.where(F.col("start_price").isNotNull()), "contract_name", "inner")
    factor = 1.0 + F.coalesce(F.col(rtn), F.lit(0.0))
    grown = series_scans(joined.select("contract_name", "local_time", "start_price", rtn), {"_growth": factor})
    return grown.select("contract_name", "local_time", (F.col("start_price") * F.col("_growth")).alias("price"))


def fill_gaps(df: DataFrame, columns=("close_price",), directions=("forward", "backward"), key="contract_name", order="local_time") -> DataFrame:
    """Fill NULLs within each group of ``key`` in ``order``, in the directions
    asked, in that order. Every row is kept, those with a null key or time too."""
    fills = {"forward": chunked.forward_fill, "backward": chunked.backward_fill}
    for d in directions:
        if d not in fills:
            raise ValueError(f"direction must be forward or backward, not {d!r}")
    out = StagedTable(df, "gaps").rows
    for d in directions:
        out = fills[d](out, list(columns), key, order)
    return out


def mask_closed(bars: DataFrame) -> DataFrame:
    """On closed bars volumes become 0 and open, high and low NULL."""
    closed = F.col("market_hour") == "closed"
    return bars.withColumns(
        {
            **{c: F.when(closed, F.lit(0).cast("long")).otherwise(F.col(c)) for c in S.VOLUME_COLUMNS},
            **{c: F.when(closed, F.lit(None).cast("double")).otherwise(F.col(c)) for c in ("open_price", "high_price", "low_price")},
        }
    )


OFFSETS = ["high_add", "low_add", "close_add"]


def carried_offsets(df: DataFrame, observed: Column) -> DataFrame:
    """Replace the offsets by those of the series' latest observed open bar.

    ``observed`` marks rows whose own offsets count; the others, closed or
    unobserved, take the latest earlier counted offsets, or 0 when none.
    """
    counted = df.withColumns({c: F.when(observed, F.col(c)) for c in OFFSETS})
    filled = fill_gaps(counted, OFFSETS, ("forward",))
    return filled.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in OFFSETS})


def ohlc_from_offsets(bars: DataFrame, observations: DataFrame) -> DataFrame:
    """High, low and close rebuilt as the bar's open plus supplied offsets."""
    obs = dedupe_observations(observations).select("contract_name", "local_time", *OFFSETS).withColumn("_seen", F.lit(True))
    joined = bars.select("contract_name", "local_time", "open_price", "market_hour").join(
        obs, ["contract_name", "local_time"], "left"
    )
    carried = carried_offsets(joined, is_open() & F.col("_seen").isNotNull())
    return carried.select(
        "contract_name",
        "local_time",
        (F.col("open_price") + F.col("high_add")).alias("high_price"),
        (F.col("open_price") + F.col("low_add")).alias("low_price"),
        (F.col("open_price") + F.col("close_add")).alias("close_price"),
    )

"""Hour windows across markets: alignment, session gates, window returns,
volumes, ranges and cumulative returns.

A bar is put on an anchor market's clock in one of two ways:

* ``wall_clock`` reads the bar's own local time as the anchor's clock (a
  Tokyo 09:00 bar counts as 09:00 in New York); times that the anchor's clock
  skips in spring are dropped;
* ``instant`` converts the bar's UTC instant to the anchor's wall clock.

Both are row-level expressions, so alignment never joins and never
multiplies rows. The anchor's session gate is a semi join against its open
dates (a small, checked broadcast) plus an hour test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clocks import CLOSED_HOURS, ZONE_TZ, exists_on_clock, utc_to_clock
from ..functions.prices import percent_change, ratio_return, relative_range
from .adjust import basis_prices
from ..session import StagedTable
from .axis import spread
from .dims import bounded_broadcast

BOUNDS = ("half_open", "closed", "endpoints")

# Presets of the cross-market report: (zone, first hour, last hour) with
# both hours included.
VOLUME_PRESETS = {"NYC": ("NYC", 9, 12, True), "London": ("London", 8, 11, False)}
VOLUME_FROM = dt.date(2020, 1, 1)
RANGE_PRESETS = {"NYC": ("NYC", 9, 12, "wall_clock"), "London": ("London", 8, 12, "instant")}
RANGE_FROM = dt.date(2022, 1, 1)
CUMULATIVE_PRESETS = {"NYC": ("NYC", 9, 12), "London": ("London", 8, 11)}


def check_hours(h1: int, h2: int) -> None:
    if h1 > h2:
        raise ValueError(f"first hour {h1} is after last hour {h2}")


def hour_filter(clock, h1: int, h2: int, bounds: str) -> Column:
    """``half_open``: [h1, h2); ``closed``: [h1, h2]; ``endpoints``: h1 or h2."""
    check_hours(h1, h2)
    h = F.hour(F.col(clock) if isinstance(clock, str) else clock)
    if bounds == "half_open":
        return (h >= h1) & (h < h2)
    if bounds == "closed":
        return h.between(h1, h2)
    if bounds == "endpoints":
        return h.isin(h1, h2)
    raise ValueError(f"bounds must be one of {BOUNDS}, not {bounds!r}")


def hour_window(bars: DataFrame, clock: str = "local_time", h1: int = 9, h2: int = 12) -> DataFrame:
    """Bars kept under each of the three bound rules, with column ``bounds``."""
    check_hours(h1, h2)
    rules = [F.struct(F.lit(b).alias("bounds"), hour_filter(clock, h1, h2, b).alias("_keep")) for b in BOUNDS]
    return (
        bars.select("contract_name", "local_time", F.inline(F.array(*rules)))
        .where("_keep")
        .select("bounds", "contract_name", "local_time")
    )


def zone_tz(zone: str, mapping: dict | None = None) -> str:
    tz = (mapping or ZONE_TZ).get(zone)
    if tz is None:
        raise ValueError(f"unknown zone {zone!r}")
    return tz


def anchor_time(zone: str, align: str, tz: str | Column | None = None) -> tuple[Column, Column]:
    """The aligned time of a bar on ``zone``'s clock and a keep condition."""
    tz = zone_tz(zone) if tz is None else tz
    if align == "instant":
        return utc_to_clock("utc_time", tz), F.lit(True)
    if align == "wall_clock":
        return F.col("local_time"), exists_on_clock("local_time", tz)
    raise ValueError(f"align must be wall_clock or instant, not {align!r}")


def align(df: DataFrame, zone: str = "NYC", how: str = "wall_clock", tz: str | Column | None = None) -> DataFrame:
    """Add ``anchor_time``; with ``wall_clock`` drop times the anchor skips."""
    t, keep = anchor_time(zone, how, tz)
    return df.where(keep).withColumn("anchor_time", t)


def open_dates(days: DataFrame, zone: str) -> DataFrame:
    """The anchor zone's open dates, distinct, as a checked broadcast."""
    return bounded_broadcast(
        days.where((F.col("zone") == zone) & (F.col("market_day") == "open")).select(F.col("date").alias("_gate_date")).distinct()
    )


def gate_on_session(aligned: DataFrame, days: DataFrame, zone: str = "NYC", closed_hours=CLOSED_HOURS) -> DataFrame:
    """Rows whose ``anchor_time`` is an open slot of the anchor market.

    A semi join cannot multiply rows, however many series the anchor has.
    """
    dated = aligned.where(~F.hour("anchor_time").isin(*closed_hours)).withColumn("_gate_date", F.to_date("anchor_time"))
    return dated.join(open_dates(days, zone), "_gate_date", "left_semi").drop("_gate_date")


def _kept_window_bars(adjusted, days, h1, h2, zone, how, bounds):
    check_hours(h1, h2)
    a = align(adjusted, zone, how)
    a = a.where(hour_filter("anchor_time", h1, h2, bounds))
    return gate_on_session(a, days, zone)


def window_return(adjusted: DataFrame, days: DataFrame, h1: int = 9, h2: int = 12, zone: str = "NYC", how: str = "wall_clock") -> DataFrame:
    """Per series and aligned date, ``adj`` at the last kept bar over the first, minus 1.

    Bars are kept in hours [h1, h2) of the anchor clock while the anchor is
    open. A date with one kept bar gives no row.
    """
    kept = _kept_window_bars(adjusted, days, h1, h2, zone, how, "half_open")
    t = F.col("anchor_time")
    g = kept.groupBy("contract_name", F.to_date(t).alias("date")).agg(
        F.min(t).alias("_t0"), F.max(t).alias("_t1"), F.min_by("adj", t).alias("_p0"), F.max_by("adj", t).alias("_p1")
    )
    return g.where(F.col("_t0") < F.col("_t1")).select("contract_name", "date", ratio_return("_p1", "_p0").alias("value"))


def avg_window_return(returns: DataFrame) -> DataFrame:
    """Mean window return per series, in percent."""
    return returns.groupBy("contract_name").agg((F.avg("value") * 100.0).alias("value"))


def total_window_return(adjusted: DataFrame, days: DataFrame, h1: int = 9, h2: int = 12, zone: str = "NYC", how: str = "wall_clock") -> DataFrame:
    """Percent change between the first and last kept bar in hours h1 and h2,
    per series, aligned date and basis."""
    kept = _kept_window_bars(adjusted, days, h1, h2, zone, how, "endpoints")
    t = F.col("anchor_time")
    aggs = [F.min(t).alias("_t0"), F.max(t).alias("_t1")]
    for b in ("adj", "unadj"):
        aggs += [F.min_by(b, t).alias(f"_{b}0"), F.max_by(b, t).alias(f"_{b}1")]
    g = kept.groupBy("contract_name", F.to_date(t).alias("date")).agg(*aggs).where(F.col("_t0") < F.col("_t1"))
    entries = [F.struct(F.lit(b).alias("roll"), percent_change(f"_{b}1", f"_{b}0").alias("rtn")) for b in ("adj", "unadj")]
    return g.select("contract_name", "date", F.inline(F.array(*entries)))


def avg_total_window_return(totals: DataFrame) -> DataFrame:
    return totals.groupBy("contract_name", "roll").agg(F.avg("rtn").alias("rtn"))


def rank_by_return(averages: DataFrame) -> DataFrame:
    """Series in ascending order of mean window return, ``rank`` 1 for the least.

    The input has one row per series. Ranks are counted inside the partitions
    of a global sort, and each partition starts after the rows of those before
    it, so no single task holds every series.
    """
    order = [F.col("value").asc_nulls_last(), F.col("contract_name")]
    sliced = StagedTable(averages.select("contract_name", "value").repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranks").rows
    sizes = sliced.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ranked = sliced.withColumn("_row", inside).join(starts, "_part")
    return ranked.select("contract_name", "value", (F.col("_start") + F.col("_row")).cast("int").alias("rank"))


def _preset_rows(presets: dict, make) -> Column:
    """An array with one struct per preset, for a single-pass ``inline``."""
    return F.array(*[make(name, spec) for name, spec in presets.items()])


def window_volume(bars: DataFrame, presets: dict = VOLUME_PRESETS, since: dt.date = VOLUME_FROM) -> DataFrame:
    """Daily buy and sell volume inside each preset's hour window, aligned by
    instant. Zeros and NULLs are left out; a day with neither side gives no row.

    Every preset is evaluated in the same pass over the bars.
    """

    def make(name, spec):
        zone, h1, h2, open_only = spec
        t = utc_to_clock("utc_time", zone_tz(zone))
        keep = F.hour(t).between(h1, h2) & (F.to_date(t) >= F.lit(since))
        if open_only:
            keep = keep & (F.col("market_hour") == "open")
        return F.struct(F.lit(name).alias("window"), F.to_date(t).alias("date"), keep.alias("_keep"))

    rows = bars.select("contract_name", "buy_vol", "sell_vol", F.inline(_preset_rows(presets, make))).where("_keep")
    g = rows.groupBy("window", "contract_name", "date").agg(
        F.sum(F.nullif("buy_vol", F.lit(0))).alias("buy_vol"), F.sum(F.nullif("sell_vol", F.lit(0))).alias("sell_vol")
    )
    return g.where(F.col("buy_vol").isNotNull() | F.col("sell_vol").isNotNull())


def window_range(wide: DataFrame, presets: dict = RANGE_PRESETS, since: dt.date = RANGE_FROM) -> DataFrame:
    """Per preset, series, aligned date and basis: (greatest high - least low)
    over the close of the latest bar with a close, inside the hour window.
    No session gate."""

    def make(name, spec):
        zone, h1, h2, how = spec
        t = F.col("local_time") if how == "wall_clock" else utc_to_clock("utc_time", zone_tz(zone))
        keep = F.hour(t).between(h1, h2) & (F.to_date(t) >= F.lit(since))
        return F.struct(F.lit(name).alias("window"), t.alias("_t"), keep.alias("_keep"))

    rows = wide.select("contract_name", "open_price", "high_price", "low_price", "close_price", "spread", F.inline(_preset_rows(presets, make))).where("_keep")
    t = F.col("_t")
    aggs = []
    for b in ("adj", "unadj"):
        p = basis_prices(rows, b)
        aggs += [
            F.max(p["high"]).alias(f"_{b}_hi"),
            F.min(p["low"]).alias(f"_{b}_lo"),
            F.max_by(p["close"], F.when(p["close"].isNotNull(), t)).alias(f"_{b}_c"),
        ]
    g = rows.groupBy("window", "contract_name", F.to_date(t).alias("date")).agg(*aggs)
    entries = [
        F.struct(F.lit(b).alias("roll"), relative_range(f"_{b}_hi", f"_{b}_lo", f"_{b}_c").alias("true_range"))
        for b in ("adj", "unadj")
    ]
    return g.select("window", "contract_name", "date", F.inline(F.array(*entries)))


def rolling_range(ranges: DataFrame, rows: int = 10) -> DataFrame:
    """Mean of the last ``rows`` window ranges per preset, series and basis.

    Counts rows, not days; a row is kept only when all ``rows`` values in its
    frame are present, so each group's first ``rows - 1`` rows are dropped.
    """
    w = Window.partitionBy("window", "contract_name", "roll").orderBy("date").rowsBetween(-(rows - 1), 0)
    return (
        ranges.withColumns({"rolling_ma": F.avg("true_range").over(w), "_n": F.count("true_range").over(w)})
        .where(F.col("_n") == rows)
        .select("window", "contract_name", "date", "roll", "true_range", "rolling_ma")
    )


def cumulative_kept(adjusted: DataFrame, presets: dict = CUMULATIVE_PRESETS) -> DataFrame:
    """Adjusted bars inside each preset's hour window, aligned by instant:
    window, contract_name, time, adj, unadj."""

    def make(name, spec):
        zone, h1, h2 = spec
        check_hours(h1, h2)
        t = utc_to_clock("utc_time", zone_tz(zone))
        return F.struct(F.lit(name).alias("window"), t.alias("time"), F.hour(t).between(h1, h2).alias("_keep"))

    return adjusted.select("contract_name", "adj", "unadj", F.inline(_preset_rows(presets, make))).where("_keep").drop("_keep")


def cumulative_window_return(kept: DataFrame) -> DataFrame:
    """Buy-and-hold return of every series on a time axis shared by all series.

    The axis is the distinct kept times of a preset. At each axis time a
    series' price is that of its latest kept bar at or before it; ``t0`` is
    the first axis time at which every series has a price, and the value is
    ``p(t) / p(t0) - 1`` for later axis times.

    The dense panel (series × axis times) is the output itself. Only the kept
    bars move: each price is spread over the axis times for which it holds.
    """
    # Four branches read the kept bars: stage them once.
    k = StagedTable(kept.select("window", "contract_name", "time", "adj", "unadj"), "kept-bars").rows
    axis = k.select("window", "time").distinct().withColumn("_day", F.to_date("time"))
    firsts = k.groupBy("window", "contract_name").agg(F.min("time").alias("_first"))
    # One row per preset: these two are broadcast, bounded by the preset list.
    t0 = firsts.groupBy("window").agg(F.max("_first").alias("_t0"), F.max(F.to_date("_first")).alias("_d0"))
    last_day = axis.groupBy("window").agg(F.max("_day").alias("_dn"))
    spans = (
        firsts.select("window", "contract_name")
        .join(F.broadcast(t0), "window")
        .join(F.broadcast(last_day), "window")
        .select("window", "contract_name", "_t0", F.explode(F.sequence("_d0", "_dn")).alias("_day"))
    )
    # Kept bars before t0 decide p(t0); only the latest one per series is needed.
    before = (
        k.join(F.broadcast(t0.select("window", "_t0")), "window")
        .where(F.col("time") <= F.col("_t0"))
        .groupBy("window", "contract_name")
        .agg(F.max_by(F.struct("adj", "unadj"), "time").alias("_p"))
        .select("window", "contract_name", F.col("_p.adj").alias("_adj0"), F.col("_p.unadj").alias("_unadj0"))
    )
    days = spans.join(before, ["window", "contract_name"], "left")
    held = spread(days, axis.select("window", "time"), k, ["window"], "time", ["adj", "unadj"])
    later = held.where(F.col("time") > F.col("_t0"))
    entries = [F.struct(F.lit(b).alias("roll"), ratio_return(b, f"_{b}0").alias("value")) for b in ("adj", "unadj")]
    return later.select("window", "time", "contract_name", F.inline(F.array(*entries)))


def lookback_cumulative_return(kept: DataFrame, back: int = 2, cutoff_window: str = "NYC") -> DataFrame:
    """Cumulative window return over the trailing ``back + 1`` calendar years.

    ``full`` cuts the full-history curve; ``rebased`` compounds only bars of
    those years. The cut-off year comes from the ``cutoff_window`` preset's axis and
    applies to both presets.
    """
    # The year, the full and the rebased curve all read the kept bars.
    kept = StagedTable(kept.select("window", "contract_name", "time", "adj", "unadj"), "lookback-bars").rows
    cutoff = kept.where(F.col("window") == cutoff_window).select(F.max(F.year("time")) - back).scalar()
    full = cumulative_window_return(kept).where(F.year("time") >= cutoff).withColumn("base", F.lit("full"))
    rebased = cumulative_window_return(kept.where(F.year("time") >= cutoff)).withColumn("base", F.lit("rebased"))
    return full.unionByName(rebased).select("base", "window", "time", "contract_name", "roll", "value")

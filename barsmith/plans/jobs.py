"""Ready-made jobs over a folder of tables.

Each job takes a Spark session and the folder holding the tables
(``bar_feed``, ``zones``, ``market_days``, ``instruments``, ``observations``,
``return_events``, one ``<name>.parquet`` each), composes the operators and
returns a DataFrame. Jobs that produce files write them under the session's
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back. Default parameters are the standard settings of the analysis.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import calendar_fields as _calendar_fields
from ..functions import format_minute, parse_minute, price_math as _price_math, shift_minutes, shift_years, truncate_ntz
from ..functions.prices import number_of_contract, series_of_contract, zone_of_series
from ..operators import activity, adjust, calendar, daily, ingest, outliers, performance, quality, reshape, revisions, rolls, stats, summaries, volatility, volumebars, windows
from ..session import StagedTable, work_path
from ..sources import adjusted as adjusted_store, sinks, store
from ..sources.tables import read_table, read_with_fallback as _read_with_fallback, table_path

SPAN_LAST = dt.datetime(2024, 12, 31, 23, 55)
SPAN_YEARS = 4
SPAN_START, _ = calendar.span_from_years(SPAN_LAST, SPAN_YEARS)


# ---------------------------------------------------------------- inputs


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_feed")


# Bar columns read by the common job families; naming them lets the scan and
# every shuffle carry only these.
ROLL_INPUT = ("contract_name", "local_time", "close_price", "contract", "market_hour")
OHLC = ("open_price", "high_price", "low_price", "close_price")
VOLUME_INPUT = ("contract_name", "local_time", "market_hour", "buy_vol", "sell_vol")
CLOSES = ("contract_name", "local_time", "close_price")
TIMES = ("contract_name", "local_time")
CONTRACTS = (*TIMES, "nyc_time", "contract")


def bars(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Current bars built from the deliveries, limited to ``columns`` if given."""
    return ingest.current_bars(feed(spark, data_dir), columns=columns)


def market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_days")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-adjusted closes with the UTC instant kept for alignment."""
    return adjust.roll_adjustment(bars(spark, data_dir, ROLL_INPUT + ("utc_time",)), carry=["utc_time"])


def adjusted_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bars(spark, data_dir, ROLL_INPUT + OHLC + ("utc_time",))
    out = adjust.roll_adjustment(b, carry=["utc_time", "open_price", "high_price", "low_price", "close_price"])
    return out.withColumn("spread", F.col("adj") - F.col("unadj"))


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.instrument_universe(calendar.zone_counts(instruments(spark, data_dir), zones(spark, data_dir)))


def rolls_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll dates of every series that has deliveries, by the zone of its first one."""
    series = feed(spark, data_dir).groupBy("contract_name").agg(F.min_by("zone", "bar_id").alias("zone"))
    return rolls.contract_rolls(series, rolls.roll_schedule(market_days(spark, data_dir)))


# ---------------------------------------------------------------- calendar


def instrument_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe(spark, data_dir).select("zone", "contract_name")


def time_spine(spark: SparkSession, data_dir: str, years: int = SPAN_YEARS, counts: dict | None = None) -> DataFrame:
    """Slots of the last ``years`` whole years (at least 2); ``counts`` gives the series per zone instead of the instruments."""
    series = universe(spark, data_dir) if counts is None else calendar.instrument_universe(calendar.counts_frame(spark, counts))
    return calendar.time_spine(series, *calendar.span_from_years(SPAN_LAST, years)).select("contract_name", "zone", "utc_time")


def localize_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feed(spark, data_dir).select("bar_id", "contract_name", "zone", "utc_time")
    return calendar.localize_clocks(rows, zones(spark, data_dir)).select("bar_id", "utc_time", "nyc_time", "local_time")


def calendar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.calendar_series(instruments(spark, data_dir), zones(spark, data_dir))


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = calendar.clock_calendar(calendar_series(spark, data_dir), zones(spark, data_dir), SPAN_START, SPAN_LAST)
    return kept.select("contract_name", "utc_time", "nyc_time", "local_time")


def session_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.session_mask(feed(spark, data_dir)).select("bar_id", "market_hour")


def market_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = feed(spark, data_dir).select("contract_name", "zone", F.to_date("local_time").alias("date")).distinct()
    return calendar.market_day_status(keys, market_days(spark, data_dir)).select("contract_name", "date", "market_day")


def pick_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.pick_trading_days(market_days(spark, data_dir)).select("zone", "date", "market_day")


def non_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.non_trading_days(market_days(spark, data_dir))


def build_trading_calendar(spark: SparkSession, data_dir: str, years: int = SPAN_YEARS, counts: dict | None = None) -> DataFrame:
    """Build and write the calendar of the last ``years`` years; return the written table.

    ``counts`` gives the series per zone instead of the instruments.
    """
    series = calendar_series(spark, data_dir) if counts is None else calendar.instrument_universe(calendar.counts_frame(spark, counts))
    cal = calendar.trading_calendar(series, zones(spark, data_dir), market_days(spark, data_dir), *calendar.span_from_years(SPAN_LAST, years))
    path = work_path(spark, "calendar")
    sinks.write_parquet(cal.withColumn("year", F.year("local_time")), path, partition_by=("zone", "year"))
    return spark.read.parquet(path).select(*cal.columns)


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.distinct_days(feed(spark, data_dir))


# ---------------------------------------------------------------- rolls


def roll_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolls.roll_schedule(market_days(spark, data_dir))


def contract_rolls(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolls_table(spark, data_dir)


def roll_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolls.roll_bars(bars(spark, data_dir, TIMES), rolls_table(spark, data_dir))


def label_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolls.label_contracts(bars(spark, data_dir, TIMES), rolls_table(spark, data_dir))


def contract_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolls.contract_starts(bars(spark, data_dir, CONTRACTS), series=("NYC1", "Chicago2"), k=6)


def first_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolls.first_n(bars(spark, data_dir, (*TIMES, "contract")), 2)


def roll_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolls.roll_markers(bars(spark, data_dir, (*CLOSES, "contract")))


def trim_contract_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolls.trim_contract_tail(bars(spark, data_dir, (*CONTRACTS, "close_price")))


def edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolls.edge_rows(bars(spark, data_dir, (*TIMES, "market_hour")).where(adjust.is_open()))


# ---------------------------------------------------------------- quality


def check_trading_days(spark: SparkSession, data_dir: str, mode: str = "warn") -> DataFrame:
    """Series-years without 250 open days; ``mode`` says whether finding any warns or fails."""
    found = quality.check_trading_days(bars(spark, data_dir, ("contract_name", "local_time", "market_day")))
    quality.enforce(found, "series-years with an unexpected number of trading days", mode)
    return found


def bar_table_audit(spark: SparkSession, data_dir: str, mode: str = "warn") -> DataFrame:
    """Findings and verdict of every quality check; ``mode`` fail ends the run when any check finds something."""
    current = StagedTable(bars(spark, data_dir), "audited-bars").rows
    audit = quality.audit(current, feed(spark, data_dir))
    quality.report(audit, mode)
    return audit


def check_session_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_session_hours(bars(spark, data_dir, (*TIMES, "market_hour")))


def check_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_ohlc(bars(spark, data_dir, OHLC))


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_duplicates(feed(spark, data_dir))


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every current bar, and write good and quarantined bars apart."""
    flagged = quality.quarantine_flags(bars(spark, data_dir))
    base = work_path(spark, "quarantine")
    sinks.write_bars(flagged.where(~F.col("bad")).select(*S.BAR_COLUMNS), f"{base}/good")
    sinks.write_bars(flagged.where(F.col("bad")).select(*S.BAR_COLUMNS, "reason"), f"{base}/bad")
    good = spark.read.parquet(f"{base}/good").select("contract_name", "local_time", F.lit(False).alias("bad"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{base}/bad").select("contract_name", "local_time", F.lit(True).alias("bad"), "reason")
    return good.unionByName(bad)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.table_profile(bars(spark, data_dir, TIMES))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.series_coverage(bars(spark, data_dir, ("contract_name", "local_time")))


def calendar_status_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.calendar_status_grid(bars(spark, data_dir, (*TIMES, "market_day")))


# ---------------------------------------------------------------- ingestion and files


def ingest_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, build and write the current bars; report OHLC and duplicate findings."""
    raw = feed(spark, data_dir)
    path = work_path(spark, "current-bars")
    sinks.write_bars(ingest.current_bars(raw), path)
    written = sinks.read_partitioned_bars(spark, path)
    quality.report(quality.ohlc_findings(written))
    quality.enforce(quality.check_duplicates(written), "duplicate or missing bar cells", "warn")
    return written


UPSERT_SPLIT = dt.datetime(2023, 7, 1)


def upsert_bar_deliveries(spark: SparkSession, data_dir: str, split: dt.datetime = UPSERT_SPLIT) -> DataFrame:
    """Store the deliveries received before ``split``, merge the rest as one
    batch (twice, to show it changes nothing) and return the current bars."""
    raw = feed(spark, data_dir)
    path = work_path(spark, "delivery-store")
    store.create_store(raw.where(F.col("received_at") < F.lit(split)), path)
    batch = raw.where(F.col("received_at") >= F.lit(split))
    store.merge_batch(spark, batch, path)
    store.merge_batch(spark, batch, path)
    return store.current_from_store(spark, path)


def update_roll_adjusted_close(spark: SparkSession, data_dir: str, split: dt.datetime = UPSERT_SPLIT) -> DataFrame:
    """Store the roll-adjusted prices of the deliveries received before ``split``,
    take in the rest as one batch and return the stored prices."""
    raw = feed(spark, data_dir)
    path = work_path(spark, "adjusted-prices")
    adjusted_store.take_in_deliveries(spark, raw.where(F.col("received_at") < F.lit(split)), path)
    adjusted_store.take_in_deliveries(spark, raw.where(F.col("received_at") >= F.lit(split)), path)
    return adjusted_store.roll_adjusted_prices(spark, path)


def read_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_with_fallback(spark, table_path(data_dir, "bar_feed"), table_path(data_dir, "bar_feed_sample"), S.FEED_FIELDS[:-1])


def sample_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.sample_extracts(bars(spark, data_dir), work_path(spark, "samples"))


def export_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    year = reshape.latest_year(bars(spark, data_dir))
    pq, csv = sinks.export_sample(year, work_path(spark, "export"), "bars_sample")
    return sinks.read_csv_like(spark, csv, pq)


# ---------------------------------------------------------------- filters and extracts


def clip_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.clip_years(bars(spark, data_dir), "local_time", 2022, 2024)


def select_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.select_bars(bars(spark, data_dir, (*CLOSES, "zone", "market_hour")))


def hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.hour_window(bars(spark, data_dir, TIMES), "local_time", 9, 12)


def mask_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.mask_closed(bars(spark, data_dir, (*VOLUME_INPUT, *OHLC))).select(*TIMES, *OHLC, "buy_vol", "sell_vol")


def ohlc_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.ohlc_from_offsets(bars(spark, data_dir, (*TIMES, "open_price", "market_hour")), read_table(spark, data_dir, "observations"))


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.candles(bars(spark, data_dir, (*TIMES, "nyc_time", *OHLC)), "NYC1", dt.date(2023, 3, 14))


def latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.latest_year(bars(spark, data_dir))


def first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.first_month(reshape.latest_year(bars(spark, data_dir)))


def trailing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.trailing_years(bars(spark, data_dir), back=2)


def drop_first_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.drop_first_date(daily.daily_volume(bars(spark, data_dir, VOLUME_INPUT)))


# ---------------------------------------------------------------- returns and roll adjustment


def roll_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.roll_gap_summary(adjust.roll_gaps(bars(spark, data_dir, ROLL_INPUT)))


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.yearly_performance(adjust.roll_adjustment(bars(spark, data_dir, ROLL_INPUT)))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fall of a series' roll-adjusted daily price below its earlier high."""
    return performance.drawdown_episodes(adjust.roll_adjustment(bars(spark, data_dir, ROLL_INPUT)))


def trend_backtest(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """What holding every series long or short by its trend over ``n`` days would have earned."""
    return performance.trend_backtest(adjust.roll_adjustment(bars(spark, data_dir, ROLL_INPUT)), n)


def current_volatility(spark: SparkSession, data_dir: str, halflife: float = 240) -> DataFrame:
    """How strongly each series moves at every open bar; weights halve every ``halflife`` bars (a day's open bars)."""
    return volatility.current_volatility(neutralize_rolls(spark, data_dir), halflife)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open bars' closes beside the median of their neighbours, with a flag on those far off."""
    return outliers.price_outliers(bars(spark, data_dir, ROLL_INPUT))


def volume_bars(spark: SparkSession, data_dir: str, size: int = 100_000) -> DataFrame:
    """Roll-adjusted bars of at least ``size`` traded contracts each."""
    volumes = ("buy_vol", "sell_vol")
    wide = adjust.roll_adjustment(bars(spark, data_dir, ROLL_INPUT + OHLC + volumes), carry=[*OHLC, *volumes])
    return volumebars.volume_bars(wide.withColumn("spread", F.col("adj") - F.col("unadj")), size)


def unusual_volume(spark: SparkSession, data_dir: str, days: int = 20, times: float = 5.0) -> DataFrame:
    """Open bars beside the usual volume at their time of day, with a flag on those with ``times`` as much."""
    return activity.unusual_volume(bars(spark, data_dir, VOLUME_INPUT), days, times)


def value_areas(spark: SparkSession, data_dir: str, share: float = 0.7) -> DataFrame:
    """The busiest price of every contract and the price range that holds most of its volume."""
    current = bars(spark, data_dir, (*ROLL_INPUT, *S.VOLUME_COLUMNS))
    return activity.value_areas(activity.volume_at_price(current), share)


def range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of the bar ranges of every series and month, and answer each year from these."""
    path = work_path(spark, "range-summaries")
    sinks.write_parquet(summaries.monthly_range_summaries(bar_range(spark, data_dir)), path)
    return summaries.range_quantiles(spark.read.parquet(path), F.year("month").alias("year"))


def closes_known_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' price as it was known at the end of every trading session, beside today's value."""
    return revisions.closes_known_then(feed(spark, data_dir), market_days(spark, data_dir), zones(spark, data_dir))


def cross_market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every two series over the hours 9 to 12 of New York, at the same instants."""
    return performance.cross_market_correlation(window_return(spark, data_dir, how="instant"))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every bar as a table and return it."""
    path = work_path(spark, "bar-history")
    sinks.write_parquet(revisions.bar_revision_history(feed(spark, data_dir)), path)
    return spark.read.parquet(path)


def missing_bar_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.missing_bar_spans(build_trading_calendar(spark, data_dir), feed(spark, data_dir))


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.bar_returns(bars(spark, data_dir, CLOSES))


def neutralize_rolls(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.neutralize_rolls(bars(spark, data_dir, ROLL_INPUT))


def roll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.roll_gaps(bars(spark, data_dir, ROLL_INPUT))


def start_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.start_prices(bars(spark, data_dir, CLOSES)).select("contract_name", "local_time", "start_price")


def roll_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.roll_adjustment(bars(spark, data_dir, ROLL_INPUT))


def roll_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.roll_spread(adjust.roll_adjustment(bars(spark, data_dir, ROLL_INPUT)))


def roll_adjusted_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.roll_adjusted_ohlc(bars(spark, data_dir, ROLL_INPUT + OHLC))


def adjusted_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.adjusted_in_year(bars(spark, data_dir, ROLL_INPUT), 2023)


def apply_return_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjust.apply_return_events(adjust.bar_returns(bars(spark, data_dir, CLOSES)), read_table(spark, data_dir, "return_events"))


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = adjust.dedupe_observations(read_table(spark, data_dir, "observations"))
    starts = instruments(spark, data_dir).select("contract_name", "start_price")
    return adjust.compound_returns(obs.select("contract_name", "local_time", "rtn"), starts)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bars(spark, data_dir, CLOSES)
    return adjust.fill_gaps(b, ["close_price"], ("forward", "backward"))


def bars_from_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble bars on the calendar from supplied data, write them and report
    their OHLC check."""
    from ..operators.assemble import bars_from_returns as assemble

    series = calendar.with_calendar_name(calendar_series(spark, data_dir))
    shared = calendar.shared_calendars(series)
    cal = calendar.market_calendar(shared, zones(spark, data_dir), market_days(spark, data_dir), SPAN_START, SPAN_LAST)
    schedule = rolls.roll_schedule(market_days(spark, data_dir))
    built = assemble(
        cal,
        instruments(spark, data_dir),
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "return_events"),
        schedule,
        series,
    )
    path = work_path(spark, "assembled-bars")
    # The bars come in even parts of a few days each, so they needn't be moved again.
    sinks.write_parquet(sinks.with_partition_columns(built), path, sinks.PARTITIONS)
    written = sinks.read_partitioned_bars(spark, path)
    quality.report(quality.ohlc_findings(written))
    return written


# ---------------------------------------------------------------- daily measures


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_volume(bars(spark, data_dir, VOLUME_INPUT))


def avg_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.avg_daily_volume(daily.daily_volume(bars(spark, data_dir, VOLUME_INPUT)))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_bars(bars(spark, data_dir, ROLL_INPUT + OHLC))


def bar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.bar_range(bars(spark, data_dir, ROLL_INPUT + OHLC))


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_range(daily.daily_bars(bars(spark, data_dir, ROLL_INPUT + OHLC)))


def avg_bar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.mean_by_basis(daily.bar_range(bars(spark, data_dir, ROLL_INPUT + OHLC)))


def avg_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.mean_by_basis(daily.daily_range(daily.daily_bars(bars(spark, data_dir, ROLL_INPUT + OHLC))))


def daily_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_first(bars(spark, data_dir, ("contract_name", "nyc_time", *OHLC)), "nyc_time")


# ---------------------------------------------------------------- histograms


def daily_volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    dv = daily.drop_first_date(daily.daily_volume(bars(spark, data_dir, VOLUME_INPUT)))
    sides = dv.select(
        "contract_name",
        F.inline(F.array(F.struct(F.lit("buy").alias("side"), F.col("buy_vol").alias("v")), F.struct(F.lit("sell").alias("side"), F.col("sell_vol").alias("v")))),
    )
    return stats.histogram(sides, "v", ["contract_name", "side"])


def window_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    wr = windows.window_return(adjusted(spark, data_dir), market_days(spark, data_dir))
    return stats.histogram(wr.withColumn("pct", F.col("value") * 100.0), "pct", ["contract_name"])


def bar_range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.histogram(daily.bar_range(bars(spark, data_dir, ROLL_INPUT + OHLC)), "price_range", ["contract_name", "roll"])


def daily_range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    dr = daily.daily_range(daily.daily_bars(bars(spark, data_dir, ROLL_INPUT + OHLC)))
    return stats.histogram(dr, "price_range", ["contract_name", "roll"])


def total_window_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    tw = windows.total_window_return(adjusted(spark, data_dir), market_days(spark, data_dir))
    return stats.histogram(tw, "rtn", ["contract_name", "roll"])


# ---------------------------------------------------------------- hour windows


def zone_clock(spark: SparkSession, data_dir: str, zone: str) -> Column:
    """The time zone that ``zones`` gives for a market's clock, as a scalar subquery."""
    return zones(spark, data_dir).where(F.col("zone") == zone).select(F.min("tz")).scalar()


def align_instant(spark: SparkSession, data_dir: str, zone: str = "London") -> DataFrame:
    b = bars(spark, data_dir, (*TIMES, "utc_time"))
    return windows.align(b, zone, "instant", zone_clock(spark, data_dir, zone)).select(*TIMES, "anchor_time")


def align_wall_clock(spark: SparkSession, data_dir: str, zone: str = "NYC") -> DataFrame:
    return windows.align(bars(spark, data_dir, TIMES), zone, "wall_clock", zone_clock(spark, data_dir, zone)).select(*TIMES, "anchor_time")


def gate_on_session(spark: SparkSession, data_dir: str, zone: str = "NYC") -> DataFrame:
    aligned = windows.align(bars(spark, data_dir, TIMES), zone, "wall_clock").select(*TIMES, "anchor_time")
    return windows.gate_on_session(aligned, market_days(spark, data_dir), zone)


def window_return(spark: SparkSession, data_dir: str, how: str = "wall_clock") -> DataFrame:
    return windows.window_return(adjusted(spark, data_dir), market_days(spark, data_dir), 9, 12, "NYC", how)


def avg_window_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.avg_window_return(window_return(spark, data_dir))


def rank_by_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rank_by_return(avg_window_return(spark, data_dir))


def total_window_return(spark: SparkSession, data_dir: str, how: str = "wall_clock") -> DataFrame:
    return windows.total_window_return(adjusted(spark, data_dir), market_days(spark, data_dir), 9, 12, "NYC", how)


def avg_total_window_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.avg_total_window_return(total_window_return(spark, data_dir))


def window_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_volume(bars(spark, data_dir, ("contract_name", "utc_time", "market_hour", "buy_vol", "sell_vol")))


def window_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.window_range(adjusted_wide(spark, data_dir))


def rolling_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.rolling_range(windows.window_range(adjusted_wide(spark, data_dir)))


def cumulative_window_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.cumulative_window_return(windows.cumulative_kept(adjusted(spark, data_dir)))


def lookback_cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.lookback_cumulative_return(windows.cumulative_kept(adjusted(spark, data_dir)), back=2)


# ---------------------------------------------------------------- reshaping and functions


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    b = bars(spark, data_dir, CLOSES).select(F.lit("bars").alias("source"), "contract_name", "local_time", "close_price")
    o = read_table(spark, data_dir, "observations").select(F.lit("observations").alias("source"), "contract_name", "local_time", "rtn")
    return reshape.union_tables(b, o).select("source", "contract_name", "local_time", "close_price", "rtn")


def to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.to_long(bars(spark, data_dir, (*TIMES, *OHLC)))


def to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.to_wide(daily.bar_range(bars(spark, data_dir, ROLL_INPUT + OHLC)), ["contract_name", "local_time"], "roll", "price_range", ["adj", "unadj"])


def aligned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.aligned_panel(bars(spark, data_dir, ("contract_name", "nyc_time", "close_price")), "nyc_time", "close_price")


def sample_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.sample_day(market_days(spark, data_dir), 1, 123)


def contract_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = feed(spark, data_dir).where(F.col("contract").isNotNull()).select("contract").distinct()
    series = series_of_contract("contract")
    return c.select("contract", series.alias("series"), number_of_contract("contract").alias("number"), zone_of_series(series).alias("zone"))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = _calendar_fields("local_time")
    return feed(spark, data_dir).select("bar_id", *[fields[k].alias(k) for k in ("date", "year", "quarter", "month", "day", "hour", "weekday")])


def format_parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feed(spark, data_dir)
    text = format_minute("local_time")
    return f.select(
        "bar_id",
        text.alias("text"),
        parse_minute(text).alias("parsed"),
        truncate_ntz("local_time", "hour").alias("hour_start"),
        truncate_ntz("local_time", "day").alias("day_start"),
        shift_minutes("local_time", 5).alias("plus5"),
        shift_years("local_time", -2).alias("minus2y"),
    )


def price_math(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _price_math("open_price", "high_price", "low_price", "close_price")
    return feed(spark, data_dir).select("bar_id", *[m[k].alias(k) for k in ("ratio", "pct", "abs_body", "rounded", "mean_ohlc")])


def null_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feed(spark, data_dir)
    kept = f.na.drop(how="all", subset=S.PRICE_COLUMNS)
    return kept.select(
        "bar_id",
        F.coalesce("close_price", "open_price").alias("close_price"),
        F.coalesce("buy_vol", F.lit(0).cast("long")).alias("buy_vol"),
        F.coalesce("sell_vol", F.lit(0).cast("long")).alias("sell_vol"),
    )


# ---------------------------------------------------------------- analysis reports


def roll_adjustment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from .reports import roll_adjustment_summary

    return roll_adjustment_summary(bars(spark, data_dir), market_days(spark, data_dir), work_path(spark, "roll-adjustment-report"))


def cross_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from .reports import cross_market_summary

    return cross_market_summary(bars(spark, data_dir), work_path(spark, "cross-market-report"))

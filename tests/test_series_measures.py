"""Measures of whole series on small bars built here, with the values worked out by hand or by a plain loop."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barsmith.operators import activity, calendar, outliers, performance, reshape, summaries, volatility, volumebars, windows
from barsmith.plans import jobs, reports
from tests.test_worked_cases import bars_frame, close_to

T = dt.datetime


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def daily_closes(spark, prices, series="NYC1"):
    rows = [(series, T(2024, 1, 1) + dt.timedelta(days=i), float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "contract_name string, local_time timestamp_ntz, adj double")


def test_volume_bars_take_in_whole_bars_and_drop_the_excess(spark):
    volumes = [(60, 0), (None, 50), (-5, 0), (30, 30), (40, 39), (0, 0)]
    rows = [(T(2024, 1, 31, 23) + dt.timedelta(hours=i), b, s, float(10 + i)) for i, (b, s) in enumerate(volumes)]
    wide = spark.createDataFrame(rows, "local_time timestamp_ntz, buy_vol long, sell_vol long, open_price double").select(
        F.lit("NYC1").alias("contract_name"), "*", F.lit(1.0).alias("spread"),
        F.expr("open_price + 2").alias("high_price"), F.expr("open_price - 1").alias("low_price"),
        F.expr("if(hour(local_time) = 0, null, open_price)").alias("close_price"),
    )
    found = rows_of(volumebars.volume_bars(wide, 100), "bar")
    # 60 + 50 fill the first; -5 counts as 0; 60 + 79 fill the second; the last bar has no volume.
    assert [(r[1], r[2].hour, r[3].hour, r[8]) for r in found] == [(1, 23, 0, 110), (2, 1, 3, 139), (3, 4, 4, 0)]
    assert found[0][4:8] == (11.0, 14.0, 10.0, 11.0)


@pytest.mark.parametrize("size", [1, 7, 50, 400, 10_000])
def test_volume_bars_of_many_months_match_a_loop(spark, size):
    rng, rows, want = random.Random(size), [], []
    for name in ("NYC1", "NYC2"):
        held, bar = 0, 1
        for i in range(300):
            volume = rng.choice([0, 1, 5, 20, 60])
            rows.append((name, T(2023, 1, 1) + dt.timedelta(days=i, minutes=rng.randrange(1000)), volume))
            want.append((rows[-1][0], bar, volume))
            held += volume
            if held >= size:
                held, bar = 0, bar + 1
    totals = {}
    for name, bar, volume in want:
        totals[name, bar] = totals.get((name, bar), 0) + volume
    wide = spark.createDataFrame(rows, "contract_name string, local_time timestamp_ntz, buy_vol long")
    wide = wide.withColumns({"sell_vol": F.lit(None).cast("long"), **{c: F.lit(1.0) for c in ("spread", *volumebars.PRICES)}})
    got = {(r.contract_name, r.bar): r.volume for r in volumebars.volume_bars(wide, size).collect()}
    assert got == totals


def test_volatility_weighs_recent_returns_most_and_crosses_blocks(spark):
    returns = [0.0, 0.01, None, -0.02, 0.005, 0.0, 0.03]
    rows = [("NYC1", T(2024, 1, 29) + dt.timedelta(days=i), r) for i, r in enumerate(returns)]
    df = spark.createDataFrame(rows, "contract_name string, local_time timestamp_ntz, rtn double")
    for block_rows in (1, 3, 100):
        got = [r[2] for r in rows_of(volatility.current_volatility(df, halflife=2, block_rows=block_rows), "local_time")]
        for i, value in enumerate(got):
            weights = [0.5 ** ((i - j) / 2) for j in range(i + 1)]
            mean = sum(w * (returns[j] or 0) ** 2 for j, w in enumerate(weights)) / sum(weights)
            assert close_to(value, mean**0.5)


def test_outliers_are_judged_within_their_contract(spark):
    closes = [100, 101, 100, 900, 101, 100, 500, 501, 500, 500]
    rows = [
        {"local_time": T(2024, 1, 31, 20) + dt.timedelta(hours=i), "close_price": float(c), "contract": "NYC1_1" if i < 5 else None if i == 5 else "NYC1_2"}
        for i, c in enumerate(closes)
    ]
    for block_rows in (2, 1000):
        found = rows_of(outliers.price_outliers(bars_frame(spark, rows), k=2, limit=10, block_rows=block_rows), "local_time")
        assert [r[2] for r in found if r[5]] == [900.0, 501.0]
        assert found[3][3:5] == (101.0, 1.0)  # of 101, 100, 900, 101, 100
        assert found[6][3:5] == (500.0, 0.0)  # the roll is no neighbour; without a spread, any difference counts


def test_drawdowns_end_at_the_earlier_high(spark):
    found = rows_of(performance.drawdown_episodes(daily_closes(spark, [10, 8, 6, 6, 10, 11, 11 - 1e-12, 5.5])), "peak_date")
    day = lambda d: dt.date(2024, 1, d)
    assert found == [("NYC1", day(1), day(3), day(5), 3, 0.4), ("NYC1", day(7), day(8), None, 1, 0.5)]
    assert rows_of(performance.drawdown_episodes(daily_closes(spark, [1, 2, 2])), "peak_date") == []


def test_trend_positions_use_only_earlier_days(spark):
    found = rows_of(performance.trend_backtest(daily_closes(spark, [10, 12, 9, 18]), n=2), "date")
    # Long from 12 (above 11) to 9, then short from 9 (below 10.5) to 18.
    assert [(r[0].day, r[1]) for r in found] == [(3, 1), (4, 1)]
    assert close_to(found[0][2], -0.25) and close_to(found[1][2], -1.0) and close_to(found[1][3], 0.0)


def test_volume_is_judged_by_its_time_of_day(spark):
    at = lambda day, hour: T(2024, 1, day, hour)
    nine, ten = [10, 20, None, 60, 59, 0], [100, 100, 100, 100, -5, 100]
    rows = [("NYC1", at(i + 1, h), "open", v, 0) for h, volumes in ((9, nine), (10, ten)) for i, v in enumerate(volumes)]
    rows += [("NYC1", at(3, 11), "closed", 9_999, 0), ("NYC2", at(9, 9), "open", 9_999, 0)]
    bars = spark.createDataFrame(rows, "contract_name string, local_time timestamp_ntz, market_hour string, buy_vol long, sell_vol long")
    found = rows_of(activity.unusual_volume(bars, days=2, times=3), "local_time")
    assert [(t.day, v, pytest.approx(usual), flag) for _, t, v, usual, flag in found if t.hour == 9] == [(3, 0, 15, False), (4, 60, 10, True), (5, 59, 30, False), (6, 0, 59.5, False)]
    assert [(v, flag) for _, t, v, _, flag in found if t.hour == 10] == [(100, False), (100, False), (0, False), (100, False)]
    assert all(r[0] == "NYC1" for r in found) and len(found) == 8


def test_value_area_is_the_narrowest_range_with_most_volume(spark):
    # Ten levels of width 1 from 100 to 110; the volumes of levels 0, 3, 4, 5 and 9 are 20, 30, 30, 15 and 5.
    closes = [(100.0, 20), (103.2, 10), (103.9, 20), (104.5, 30), (105.0, 15), (110.0, 5), (101.0, 0), (102.0, None), (None, 900)]
    # The second bar has no label and belongs to the contract before it; the closed one does not count.
    rows = [("NYC1", None if i == 1 else "NYC1_1", c, v, 0, "open") for i, (c, v) in enumerate(closes)]
    rows += [("NYC1", "NYC1_1", 200.0, 9, 9, "closed"), ("NYC1", "NYC1_2", 7.0, 3, 4, "open"), ("NYC1", "NYC1_3", 7.0, 0, 0, "open")]
    rows = [(*r, T(2024, 1, 28) + dt.timedelta(days=i)) for i, r in enumerate(rows)]
    bars = spark.createDataFrame(rows, "contract_name string, contract string, close_price double, buy_vol long, sell_vol long, market_hour string, local_time timestamp_ntz")
    profile = activity.volume_at_price(bars, levels=10)
    assert [(r.level, r.price, r.volume) for r in profile.where("contract = 'NYC1_1'").orderBy("level").collect()] == [(0, 100.5, 20), (3, 103.5, 30), (4, 104.5, 30), (5, 105.5, 15), (9, 109.5, 5)]
    assert rows_of(activity.value_areas(profile), "contract") == [("NYC1", "NYC1_1", 100, 103.5, 103.5, 105.5), ("NYC1", "NYC1_2", 7, 7.0, 7.0, 7.0)]
    assert rows_of(activity.value_areas(profile, share=0.6), "contract")[0][4:] == (103.5, 104.5)


def test_range_quantiles_from_merged_months_stay_in_bounds(spark):
    rng = random.Random(5)
    values = [(T(2023, 1, 1) + dt.timedelta(hours=i), rng.choice([rng.random(), 0.5])) for i in range(12_000)]
    ranges = spark.createDataFrame(values + [(T(2023, 1, 1), None)], "local_time timestamp_ntz, price_range double")
    stored = summaries.monthly_range_summaries(ranges.select(F.lit("NYC1").alias("contract_name"), F.lit("adj").alias("roll"), "*"))
    assert stored.count() == 17
    for period in ((), (F.year("month").alias("year"),)):
        for row in summaries.range_quantiles(stored, *period).collect():
            group = [v for t, v in values if "year" not in row or t.year == row.year]
            assert row.n == len(group)
            for name, q in summaries.QUANTILES.items():
                v = row[name]
                assert v in group
                assert sum(x < v for x in group) <= (q + 0.01) * len(group)
                assert sum(x > v for x in group) <= (1 - q + 0.01) * len(group)


def test_wall_clock_alignment_follows_the_given_time_zone(spark):
    # 02:30 on 10 March 2024 is skipped in New York, but not in London or Tokyo.
    bars = bars_frame(spark, [{"local_time": T(2024, 3, 10, 2, 30), "close_price": 1.0}, {"local_time": T(2024, 3, 10, 3, 30), "close_price": 1.0}])
    zones = spark.createDataFrame([("NYC", "Asia/Tokyo")], "zone string, tz string")
    given = zones.where("zone = 'NYC'").select(F.min("tz")).scalar()
    assert windows.align(bars, "NYC").count() == 1
    assert windows.align(bars, "NYC", tz=given).count() == 2


def test_wall_clock_job_reads_the_zones_table(spark, tmp_path, sf001):
    for name in ("bar_feed", "zones"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "zones":
            table = table.withColumn("tz", F.when(F.col("zone") == "NYC", "Asia/Tokyo").otherwise(F.col("tz")))
        else:
            moved = table.limit(1).withColumns({c: F.lit("2024-03-10 02:30:00").cast("timestamp_ntz") for c in ("local_time", "nyc_time", "utc_time")})
            table = table.limit(10).unionByName(moved.withColumn("contract_name", F.lit("Skipped1")))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    kept = jobs.align_wall_clock(spark, str(tmp_path)).where("contract_name = 'Skipped1'")
    assert kept.count() == 1  # the time exists in Tokyo


def test_lookback_keeps_or_rebases_the_curve(spark):
    times = [T(2020, 6, 1, 10), T(2021, 6, 1, 10), T(2022, 6, 1, 10), T(2023, 6, 1, 10)]
    rows = [("NYC", "NYC1", t, p, p) for t, p in zip(times, (1.0, 2.0, 3.0, 6.0))]
    kept = spark.createDataFrame(rows, "window string, contract_name string, time timestamp_ntz, adj double, unadj double")
    found = {(r.base, r.time.year): r.value for r in windows.lookback_cumulative_return(kept, back=1).where("roll = 'adj'").collect()}
    # The last two years: on the full history's base of 1, and compounded anew from 3.
    assert found == {("full", 2022): 2.0, ("full", 2023): 5.0, ("rebased", 2023): 1.0}


def test_panel_fills_backward_then_forward(spark):
    bars = bars_frame(spark, [
        {"contract_name": "NYC1", "local_time": T(2024, 1, 1), "close_price": 1.0},
        {"contract_name": "NYC1", "local_time": T(2024, 1, 3), "close_price": 3.0},
        {"contract_name": "NYC2", "local_time": T(2024, 1, 2), "close_price": 20.0},
    ])
    found = {(r.contract_name, r.nyc_time.day): r.close_price for r in reshape.aligned_panel(bars).collect()}
    assert found == {("NYC1", 1): 1.0, ("NYC1", 2): 3.0, ("NYC1", 3): 3.0, ("NYC2", 1): 20.0, ("NYC2", 2): 20.0, ("NYC2", 3): 20.0}


def test_calendar_marks_sessions_and_drops_the_repeated_hour(spark):
    series = spark.createDataFrame([("NYC1", "NYC")], "contract_name string, zone string")
    zones = spark.createDataFrame([("NYC", "America/New_York")], "zone string, tz string")
    days = spark.createDataFrame([("NYC", dt.date(2024, 11, 4), "open"), ("NYC", dt.date(2024, 11, 3), "closed")], "zone string, date date, market_day string")
    # 3 November 2024 has 25 hours in New York; its second 01:00 hour is dropped.
    cal = calendar.trading_calendar(series, zones, days, T(2024, 11, 3, 4), T(2024, 11, 5, 4, 55))
    per_day = {(r.date.day, r.market_hour): r["count"] for r in cal.groupBy("date", "market_hour").count().collect()}
    assert per_day == {(3, "closed"): 24 * 12, (4, "open"): 20 * 12, (4, "closed"): 4 * 12}


def test_candles_split_a_bar_into_body_and_wicks(spark):
    day = T(2023, 3, 14, 9)
    prices = [(10.0, 15.0, 8.0, 12.0), (12.0, 13.0, 7.0, 9.0), (5.0, 5.0, 5.0, 5.0), (None, 2.0, 1.0, 1.5)]
    rows = [
        dict(zip(("open_price", "high_price", "low_price", "close_price"), p), local_time=day + dt.timedelta(minutes=5 * i)) for i, p in enumerate(prices)
    ]
    rows.append({**rows[0], "local_time": day + dt.timedelta(days=1)})
    found = rows_of(reshape.candles(bars_frame(spark, rows)), "local_time")
    assert [r[2:] for r in found] == [("up", 2.0, 3.0, -2.0), ("down", -3.0, 1.0, -2.0)]


def test_sample_day_is_an_open_tuesday_and_stays_the_same(spark):
    days = spark.createDataFrame(
        [("NYC", dt.date(2024, 1, 1) + dt.timedelta(days=i), "open" if i % 14 == 1 else "closed") for i in range(100)], "zone string, date date, market_day string"
    )
    picks = {reshape.sample_day(d, 1, 123).first().date for d in (days, days.orderBy(F.desc("date")), days.unionByName(days))}
    assert len(picks) == 1 and (picks.pop() - dt.date(2024, 1, 2)).days % 14 == 0


def test_reports_give_the_same_numbers_as_the_single_jobs(spark, sf001):
    found = {(r.contract_name, r.basis): r.value for r in jobs.roll_adjustment_report(spark, sf001).where("section = 'last_close'").collect()}
    last = jobs.roll_adjusted_close(spark, sf001).groupBy("contract_name").agg(F.max_by("adj", "local_time"), F.max_by("unadj", "local_time")).collect()
    assert len(found) == 2 * len(last)
    assert all(close_to(found[r[0], "adj"], r[1]) and close_to(found[r[0], "unadj"], r[2]) for r in last)
    market = jobs.cross_market_report(spark, sf001).where("section = 'avg_window_buy_volume'")
    volumes = jobs.window_volume(spark, sf001).groupBy("window", "contract_name").agg(F.avg("buy_vol")).collect()
    assert {(r.basis, r.contract_name): r.value for r in market.collect()} == pytest.approx({(r[0], r[1]): r[2] for r in volumes})
    assert set(reports.SUMMARY_COLUMNS) == set(market.columns)

"""Hand-worked cases: small tables built here, with the values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.functions.clocks import ZONE_TZ, clock_to_utc, session_status, utc_to_clock
from barsmith.operators import adjust, calendar, daily, quality, stats, windows

T = dt.datetime


def bars_frame(spark, rows):
    """Bars from dicts; missing columns are filled with defaults."""
    full = []
    for r in rows:
        lt = r["local_time"]
        close = r.get("close_price")
        d = {
            "contract_name": r.get("contract_name", "NYC1"),
            "zone": r.get("zone", "NYC"),
            "contract": r.get("contract", "NYC1_1"),
            "utc_time": r.get("utc_time", lt),
            "nyc_time": r.get("nyc_time", lt),
            "local_time": lt,
            "weekday": lt.weekday(),
            "market_day": r.get("market_day", "open"),
            "hour": lt.hour,
            "market_hour": r.get("market_hour", "open"),
            "quarter": f"{lt.year}Q{(lt.month - 1) // 3 + 1}",
            "open_price": r.get("open_price", None if close is None else close - 1),
            "high_price": r.get("high_price", None if close is None else close + 2),
            "low_price": r.get("low_price", None if close is None else close - 3),
            "close_price": close,
            "buy_vol": r.get("buy_vol", 0),
            "sell_vol": r.get("sell_vol", 0),
        }
        full.append(tuple(d[c] for c in S.BAR_COLUMNS))
    return spark.createDataFrame(full, S.struct_type(S.BAR_FIELDS))


def roll_rows(closed_close=110.0):
    return [
        {"local_time": T(2024, 1, 12, 16, 50), "contract": "NYC1_1", "close_price": 100.0, "buy_vol": 10},
        {"local_time": T(2024, 1, 12, 16, 55), "contract": "NYC1_1", "close_price": 110.0, "buy_vol": 20},
        {"local_time": T(2024, 1, 12, 17, 0), "contract": "NYC1_1", "market_hour": "closed", "close_price": closed_close, "buy_vol": 0},
        {"local_time": T(2024, 1, 15, 0, 0), "contract": "NYC1_2", "close_price": 121.0, "buy_vol": 30},
        {"local_time": T(2024, 1, 15, 0, 5), "contract": "NYC1_2", "close_price": 133.1, "buy_vol": 40},
    ]


def close_to(a, b, rel=1e-9):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def test_roll_adjustment_and_spread(spark):
    b = bars_frame(spark, roll_rows())
    got = adjust.roll_adjustment(b).orderBy("local_time").collect()
    assert [r.local_time for r in got] == [T(2024, 1, 12, 16, 50), T(2024, 1, 12, 16, 55), T(2024, 1, 15, 0, 0), T(2024, 1, 15, 0, 5)]
    for r, u, a in zip(got, [100, 110, 121, 133.1], [100, 110, 110, 121]):
        assert close_to(r.unadj, u) and close_to(r.adj, a)
    spreads = [r.spread for r in adjust.roll_spread(adjust.roll_adjustment(b)).orderBy("local_time").collect()]
    for s, want in zip(spreads, [0, 0, -11, -12.1]):
        assert close_to(s, want)


def test_closed_bar_that_moves_changes_unadj_only(spark):
    b = bars_frame(spark, roll_rows(closed_close=100.0))
    got = adjust.roll_adjustment(b).orderBy("local_time").collect()
    for r, u, a in zip(got, [100, 110, 133.1, 146.41], [100, 110, 110, 121]):
        assert close_to(r.unadj, u) and close_to(r.adj, a)


def test_daily_bars_ranges_and_volume(spark):
    b = bars_frame(spark, roll_rows())
    got = {(r.local_date, r.roll): r for r in daily.daily_bars(b).collect()}
    d1, d2 = dt.date(2024, 1, 12), dt.date(2024, 1, 15)
    for roll in ("adj", "unadj"):
        r = got[(d1, roll)]
        assert (r.open_price, r.high_price, r.low_price, r.close_price) == pytest.approx((99, 112, 97, 110))
    assert tuple(got[(d2, "unadj")][3:]) == pytest.approx((120, 135.1, 118, 133.1))
    assert tuple(got[(d2, "adj")][3:]) == pytest.approx((109, 123, 107, 121))
    ranges = {(r.local_date, r.roll): r.price_range for r in daily.daily_range(daily.daily_bars(b)).collect()}
    assert ranges[(d2, "adj")] == pytest.approx(16 / 121)
    assert ranges[(d2, "unadj")] == pytest.approx(17.1 / 133.1)
    vol = {r.date: r.buy_vol for r in daily.daily_volume(b).collect()}
    assert vol == {d1: 30, d2: 70}
    assert daily.avg_daily_volume(daily.daily_volume(b)).collect()[0].buy_vol == pytest.approx(50)


def test_high_minus_low_is_the_same_on_both_bases(spark):
    b = bars_frame(spark, roll_rows())
    ohlc = adjust.roll_adjusted_ohlc(b).groupBy("local_time").pivot("field").agg(F.first("unadj").alias("u"), F.first("adj").alias("a"))
    for r in ohlc.collect():
        assert close_to(r.high_u - r.low_u, r.high_a - r.low_a)


CLOCK_CASES = [
    # UTC, NYC, Chicago, London, Frankfurt, Tokyo
    (T(2023, 3, 12, 6, 55), T(2023, 3, 12, 1, 55), T(2023, 3, 12, 0, 55), T(2023, 3, 12, 6, 55), T(2023, 3, 12, 7, 55), T(2023, 3, 12, 15, 55)),
    (T(2023, 3, 12, 7, 0), T(2023, 3, 12, 3, 0), T(2023, 3, 12, 1, 0), T(2023, 3, 12, 7, 0), T(2023, 3, 12, 8, 0), T(2023, 3, 12, 16, 0)),
    (T(2023, 3, 20, 13, 0), T(2023, 3, 20, 9, 0), T(2023, 3, 20, 8, 0), T(2023, 3, 20, 13, 0), T(2023, 3, 20, 14, 0), T(2023, 3, 20, 22, 0)),
    (T(2023, 10, 29, 0, 30), T(2023, 10, 28, 20, 30), T(2023, 10, 28, 19, 30), T(2023, 10, 29, 1, 30), T(2023, 10, 29, 2, 30), T(2023, 10, 29, 9, 30)),
    (T(2023, 10, 29, 1, 30), T(2023, 10, 28, 21, 30), T(2023, 10, 28, 20, 30), T(2023, 10, 29, 1, 30), T(2023, 10, 29, 2, 30), T(2023, 10, 29, 10, 30)),
    (T(2023, 11, 5, 5, 30), T(2023, 11, 5, 1, 30), T(2023, 11, 5, 0, 30), T(2023, 11, 5, 5, 30), T(2023, 11, 5, 6, 30), T(2023, 11, 5, 14, 30)),
    (T(2023, 11, 5, 6, 30), T(2023, 11, 5, 1, 30), T(2023, 11, 5, 1, 30), T(2023, 11, 5, 6, 30), T(2023, 11, 5, 7, 30), T(2023, 11, 5, 15, 30)),
    (T(2023, 11, 5, 7, 30), T(2023, 11, 5, 2, 30), T(2023, 11, 5, 1, 30), T(2023, 11, 5, 7, 30), T(2023, 11, 5, 8, 30), T(2023, 11, 5, 16, 30)),
]


def test_wall_clocks_follow_daylight_saving(spark):
    zones_order = ["NYC", "Chicago", "London", "Frankfurt", "Tokyo"]
    df = spark.createDataFrame([(c[0],) for c in CLOCK_CASES], "utc_time timestamp_ntz")
    got = df.select("utc_time", *[utc_to_clock("utc_time", ZONE_TZ[z]).alias(z) for z in zones_order]).orderBy("utc_time").collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in CLOCK_CASES]


def test_repeated_autumn_hours_are_dropped(spark):
    zones = calendar.zone_table(spark)
    raw = spark.createDataFrame(
        [("Chicago1", "Chicago", c[0]) for c in CLOCK_CASES[5:]] + [("London1", "London", c[0]) for c in CLOCK_CASES[3:5]],
        "contract_name string, zone string, utc_time timestamp_ntz",
    )
    kept = calendar.dedupe_first(calendar.localize_clocks(raw, zones))
    got = sorted((r.contract_name, r.utc_time) for r in kept.collect())
    assert got == [
        ("Chicago1", T(2023, 11, 5, 5, 30)),
        ("Chicago1", T(2023, 11, 5, 7, 30)),
        ("London1", T(2023, 10, 29, 0, 30)),
    ]


def test_session_hours(spark):
    df = spark.createDataFrame(
        [("open", 16), ("open", 21), ("open", 17), ("open", 20), ("open", 23), ("closed", 21)], "market_day string, hour int"
    )
    assert [r[0] for r in df.select(session_status("market_day", "hour")).collect()] == ["open", "open", "closed", "closed", "open", "closed"]


def weekday_days(spark, zone, start, end, holidays=()):
    rows, d = [], start
    while d <= end:
        status = "closed" if d.weekday() >= 5 else ("holiday" if d in holidays else "open")
        rows.append((zone, d, status))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "zone string, date date, market_day string")


def test_pick_trading_days_gives_exact_counts(spark):
    days = weekday_days(spark, "NYC", dt.date(2021, 1, 1), dt.date(2024, 12, 31))
    picked = calendar.pick_trading_days(days, n=250, seed=7)
    counts = {r.y: r.n for r in picked.where(F.col("market_day") == "holiday").groupBy(F.year("date").alias("y")).agg(F.count("*").alias("n")).collect()}
    assert counts == {2021: 11, 2022: 10, 2023: 10, 2024: 12}
    again = calendar.pick_trading_days(days, n=250, seed=7)
    assert sorted(picked.collect()) == sorted(again.collect())


def window_bars(spark, extra_copy=False):
    rows = []
    series = [("NYC1", "NYC", [(8, 55, 99), (9, 0, 100), (11, 55, 102), (12, 0, 103), (12, 55, 105), (13, 0, 106)])]
    if extra_copy:
        series.append(("NYC2", "NYC", series[0][2]))
    series.append(("London1", "London", [(9, 0, 200), (11, 55, 202), (14, 0, 210), (16, 55, 220.5)]))
    for name, zone, points in series:
        for h, m, c in points:
            rows.append((name, zone, T(2024, 1, 16, h, m), float(c)))
    df = spark.createDataFrame(rows, "contract_name string, zone string, local_time timestamp_ntz, close_price double")
    tz = F.create_map(*[x for z, t in ZONE_TZ.items() for x in (F.lit(z), F.lit(t))])
    df = df.withColumn("utc_time", clock_to_utc("local_time", tz[F.col("zone")]))
    return df.select(
        "contract_name", "zone", F.concat("contract_name", F.lit("_1")).alias("contract"), "utc_time",
        utc_to_clock("utc_time", ZONE_TZ["NYC"]).alias("nyc_time"), "local_time", F.lit(1).alias("weekday"),
        F.lit("open").alias("market_day"), F.hour("local_time").alias("hour"), F.lit("open").alias("market_hour"),
        F.lit("2024Q1").alias("quarter"), (F.col("close_price") - 1).alias("open_price"), (F.col("close_price") + 1).alias("high_price"),
        (F.col("close_price") - 2).alias("low_price"), "close_price", F.lit(1).cast("long").alias("buy_vol"), F.lit(1).cast("long").alias("sell_vol"),
    )


@pytest.mark.parametrize("copy", [False, True])
def test_window_returns_under_both_alignments(spark, copy):
    b = window_bars(spark, copy)
    days = spark.createDataFrame([("NYC", dt.date(2024, 1, 16), "open")], "zone string, date date, market_day string")
    adj = adjust.roll_adjustment(b, carry=["utc_time"])
    wall = {r.contract_name: r.value for r in windows.window_return(adj, days, 9, 12, "NYC", "wall_clock").collect()}
    inst = {r.contract_name: r.value for r in windows.window_return(adj, days, 9, 12, "NYC", "instant").collect()}
    assert wall["NYC1"] == pytest.approx(0.02) and wall["London1"] == pytest.approx(0.01)
    assert inst["NYC1"] == pytest.approx(0.02) and inst["London1"] == pytest.approx(0.05)
    for how in ("wall_clock", "instant"):
        tot = {(r.contract_name, r.roll): r.rtn for r in windows.total_window_return(adj, days, 9, 12, "NYC", how).collect()}
        assert tot[("NYC1", "adj")] == pytest.approx(5.0)
        assert ("London1", "adj") not in tot
    if copy:
        assert wall["NYC2"] == pytest.approx(0.02)
    with pytest.raises(ValueError):
        windows.window_return(adj, days, 12, 9)


def test_cumulative_return_on_shared_axis(spark):
    t = [T(2024, 1, 16, 9, 0), T(2024, 1, 16, 9, 5), T(2024, 1, 16, 9, 10), T(2024, 1, 16, 9, 15), T(2024, 1, 17, 9, 0)]
    rows = [("A", t[0], 100.0), ("A", t[1], 110.0), ("A", t[2], 121.0), ("A", t[4], 132.0), ("B", t[1], 50.0), ("B", t[3], 55.0), ("B", t[4], 45.0)]
    kept = spark.createDataFrame([("NYC", n, tt, p, p) for n, tt, p in rows], "window string, contract_name string, time timestamp_ntz, adj double, unadj double")
    got = {(r.contract_name, r.time): r.value for r in windows.cumulative_window_return(kept).where(F.col("roll") == "adj").collect()}
    assert set(got) == {(s, x) for s in "AB" for x in t[2:]}
    want = {("A", t[2]): 0.10, ("A", t[3]): 0.10, ("A", t[4]): 0.20, ("B", t[2]): 0.0, ("B", t[3]): 0.10, ("B", t[4]): -0.10}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_rolling_range_counts_rows(spark):
    ranges = spark.createDataFrame(
        [("NYC", "A", dt.date(2024, 1, i), "adj", float(i)) for i in range(1, 13)], "window string, contract_name string, date date, roll string, true_range double"
    )
    got = [r.rolling_ma for r in windows.rolling_range(ranges).orderBy("date").collect()]
    assert got == pytest.approx([5.5, 6.5, 7.5])


def test_histogram_bins(spark):
    df = spark.createDataFrame([("A", float(i)) for i in range(31)] + [("B", 3.0), ("B", 3.0)], "g string, v double")
    h = stats.histogram(df, "v", "g", 30).collect()
    a = sorted((r.bin, r["count"]) for r in h if r.g == "A")
    assert len(a) == 30 and a[-1] == (30, 2) and all(c == 1 for _, c in a[:-1])
    assert all(r.mean == pytest.approx(15) for r in h if r.g == "A")
    assert [(r.bin, r["count"], r.bin_lo, r.bin_hi) for r in h if r.g == "B"] == [(1, 2, 3.0, 3.0)]


def open_year(spark, drop_date=None, drop_hour=None):
    """Bars of one series: 250 open weekdays of 2023, one bar per open hour."""
    rows, d, n = [], dt.date(2023, 1, 2), 0
    while n < 250:
        if d.weekday() < 5:
            n += 1
            if d != drop_date:
                for h in list(range(0, 17)) + [21, 22, 23]:
                    if (d, h) != drop_hour:
                        rows.append({"local_time": T(d.year, d.month, d.day, h, 0), "close_price": 100.0})
        d += dt.timedelta(days=1)
    return bars_frame(spark, rows)


def test_damaged_days_and_hours_are_found(spark):
    assert quality.check_trading_days(open_year(spark)).count() == 0
    found = quality.check_trading_days(open_year(spark, drop_date=dt.date(2023, 3, 1))).collect()
    assert [(r.contract_name, r.year, r.days) for r in found] == [("NYC1", 2023, 249)]
    assert quality.check_session_hours(open_year(spark)).count() == 0
    found = quality.check_session_hours(open_year(spark, drop_hour=(dt.date(2023, 3, 1), 10))).collect()
    assert [(r.date, r.hours) for r in found] == [(dt.date(2023, 3, 1), 19)]


def test_broken_bar_and_duplicates_are_found(spark):
    b = bars_frame(spark, [
        {"local_time": T(2024, 1, 16, 10, 0), "open_price": 10.0, "high_price": 9.0, "low_price": 11.0, "close_price": 10.0},
        {"local_time": T(2024, 1, 16, 10, 5), "close_price": 10.0},
    ])
    counts = quality.check_ohlc(b).collect()[0]
    assert tuple(counts) == (1, 1, 1, 1, 1)
    repeated = b.unionByName(b.where(F.col("local_time") == T(2024, 1, 16, 10, 5)))
    found = quality.check_duplicates(repeated).collect()
    assert {r.n for r in found} == {2} and len(found) == len(quality.DUPLICATE_COLUMNS)
    nulled = b.withColumn("close_price", F.when(F.col("local_time") == T(2024, 1, 16, 10, 0), None).otherwise(F.col("close_price")))
    found = quality.check_duplicates(nulled).collect()
    assert [(r.column, r.n) for r in found] == [("close_price", 0)]

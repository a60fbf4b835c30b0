"""Yearly measures, revisions, missing spans, histogram edges, ranks and the
checks' verdicts on rows worked out by hand."""

import datetime as dt
import logging
import random

import pytest

from barsmith.operators import adjust, calendar, performance, quality, revisions, stats, windows

T = dt.datetime


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_yearly_performance(spark):
    prices = [(T(2023, 12, 29, 9), 50.0), (T(2023, 12, 29, 10), 100.0), (T(2024, 1, 2), 110.0), (T(2024, 1, 5), 99.0), (T(2024, 1, 8), 108.9)]
    got = rows(performance.yearly_performance(spark.createDataFrame([("A", t, p) for t, p in prices], "contract_name string, local_time timestamp_ntz, adj double")), "year")
    assert got[0] == ("A", 2023, 1, None, None, 0.0)
    assert got[1][:3] == ("A", 2024, 3) and got[1][3:] == pytest.approx((0.089, (0.04 / 3) ** 0.5 * 250**0.5, 0.1))


def test_correlation_counts_shared_dates(spark):
    value = {"A": [1.0, 2.0, 3.0, None], "B": [2.0, 4.0, 6.0, 1.0], "C": [5.0, 5.0, None, None]}
    table = spark.createDataFrame([(k, dt.date(2024, 1, i + 1), v) for k, vs in value.items() for i, v in enumerate(vs)], "contract_name string, date date, value double")
    assert rows(performance.cross_market_correlation(table), "contract_a", "contract_b") == [("A", "B", 3, pytest.approx(1.0)), ("A", "C", 2, None), ("B", "C", 2, None)]


def test_roll_gap_summary_leaves_out_the_first_contract(spark):
    gaps = [("A", None, T(2023, 1, 1), 9.0), ("A", "A_1", T(2023, 1, 2), 9.0), ("A", "A_2", T(2023, 4, 1), -0.2), ("A", "A_3", T(2023, 7, 1), 0.1), ("B", "B_1", T(2023, 1, 1), 0.5)]
    got = rows(adjust.roll_gap_summary(spark.createDataFrame(gaps, "contract_name string, contract string, local_time timestamp_ntz, gap double")), "year")
    assert got == [("A", 2023, 2, pytest.approx(0.15), 0.2)]


def test_revisions(spark):
    t, at = T(2024, 1, 1), lambda h: T(2024, 1, 2, h)
    feed = [(1, at(1), 1.0), (2, at(2), 1.0), (3, at(3), None), (4, at(3), float("nan")), (5, at(4), 2.0), (6, at(5), 1.0)]
    schema = "bar_id long, contract_name string, utc_time timestamp_ntz, received_at timestamp_ntz, close_price double, contract string, open_price double, high_price double, low_price double, buy_vol long, sell_vol long"
    got = revisions.bar_revision_history(spark.createDataFrame([(i, "A", t, r, c, "A_1", 1.0, 1.0, 1.0, 0, 0) for i, r, c in feed], schema))
    assert rows(got.select("version", "known_from", "known_to", "close_price"), "version") == [(1, at(1), at(3), 1.0), (2, at(3), at(4), None), (3, at(4), at(5), 2.0), (4, at(5), None, 1.0)]


def test_missing_spans(spark):
    at = lambda i: T(2024, 1, 1, i)
    slots = spark.createDataFrame([(s, at(i), "closed" if i == 3 else "open") for s in "AB" for i in range(7)], "contract_name string, utc_time timestamp_ntz, market_hour string")
    feed = spark.createDataFrame([("A", at(0)), ("A", at(5)), ("A", at(5))], "contract_name string, utc_time timestamp_ntz")
    assert rows(revisions.missing_bar_spans(slots, feed), "contract_name", "first_time") == [("A", at(1), at(4), 3), ("A", at(6), at(6), 1), ("B", at(0), at(6), 6)]


def test_missing_spans_over_many_months_match_a_loop(spark):
    rng, slots, feed, want = random.Random(6), [], [], []
    for series, chance in (("A", 0.5), ("B", 0.97), ("C", 0.0)):
        span = None
        for i in range(300):
            at = T(2023, 1, 1) + dt.timedelta(days=i)
            slots.append((series, at, "open"))
            if rng.random() < chance:
                feed.append((series, at))
                span = None
            elif span is None:
                span = [series, at, at, 1]
                want.append(span)
            else:
                span[2:] = [at, span[3] + 1]
    schema = "contract_name string, utc_time timestamp_ntz"
    got = revisions.missing_bar_spans(spark.createDataFrame(slots, schema + ", market_hour string"), spark.createDataFrame(feed, schema))
    assert rows(got, "contract_name", "first_time") == [tuple(w) for w in want]


def test_missing_spans_keep_days_not_slots(spark, monkeypatch):
    staged = []

    class Counted(revisions.StagedTable):
        def __init__(self, df, name):
            super().__init__(df, name)
            staged.append(self.rows.count())

    monkeypatch.setattr(revisions, "StagedTable", Counted)
    at = lambda i: T(2024, 1, 1) + dt.timedelta(minutes=5 * i)
    slots = spark.createDataFrame([(s, at(i), "open") for s in "AB" for i in range(3 * 288)], "contract_name string, utc_time timestamp_ntz, market_hour string")
    feed = spark.createDataFrame([("A", at(300))], "contract_name string, utc_time timestamp_ntz")
    assert rows(revisions.missing_bar_spans(slots, feed), "contract_name", "first_time") == [("A", at(0), at(299), 300), ("A", at(301), at(863), 563), ("B", at(0), at(863), 864)]
    assert 0 < max(staged) <= 6


def test_histogram_values_lie_in_their_bins(spark):
    table = spark.createDataFrame([("a", float(v)) for v in (0, 23, 46)] + [("b", 0.1 * v) for v in range(31)], "k string, v double")
    got = stats.histogram(table, "v", "k")
    assert [r["bin"] for r in got.where("k = 'a'").orderBy("bin").collect()] == [1, 16, 30]
    bins = got.where("k = 'b'").collect()
    for v in (0.1 * v for v in range(30)):
        assert sum(b["bin_lo"] <= v < b["bin_hi"] for b in bins) == 1
    assert sum(b["count"] for b in bins) == 31


def test_ranks_over_several_partitions(spark):
    values = [(f"s{i:03}", None if i % 50 == 7 else float(i // 3 % 40)) for i in range(200)]
    got = rows(windows.rank_by_return(spark.createDataFrame(values, "contract_name string, value double")), "rank")
    want = sorted(values, key=lambda v: (v[1] is None, v[1] or 0.0, v[0]))
    assert got == [(*v, i + 1) for i, v in enumerate(want)]


def test_more_series_get_more_partitions(spark):
    def spine(n):
        series = spark.createDataFrame([(f"NYC{i}", "NYC") for i in range(n)], "contract_name string, zone string")
        return calendar.time_spine(series, T(2023, 1, 1), T(2024, 12, 31, 23, 55))

    assert spine(30).rdd.getNumPartitions() > spine(3).rdd.getNumPartitions()
    assert spine(1).count() == 731 * 288


def test_span_and_counts_are_checked(spark):
    assert calendar.span_from_years(T(2024, 12, 31, 23, 55), 4) == (T(2021, 1, 1), T(2024, 12, 31, 23, 55))
    for years, error in ((2.5, TypeError), (1, ValueError)):
        with pytest.raises(error):
            calendar.span_from_years(T(2024, 12, 31), years)
    with pytest.raises(TypeError):
        calendar.counts_frame(spark, {"NYC": 1.5})


def test_checks_warn_or_fail(spark, caplog):
    bars = spark.createDataFrame([(5.0, 4.0, 1.0, 2.0), (2.0, 4.0, 1.0, 2.0)], "open_price double, high_price double, low_price double, close_price double")
    found = quality.ohlc_findings(bars)
    with caplog.at_level(logging.INFO):
        quality.report(found)
    assert "open_above_high: 1 finding(s)" in caplog.text and "low_above_high: 0 finding(s)" in caplog.text
    with pytest.raises(ValueError, match="open_above_high"):
        quality.report(found, "fail")

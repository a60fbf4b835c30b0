"""Values spread over a time axis, and what is worked out once for many series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.operators import calendar
from barsmith.operators.assemble import bars_from_returns
from barsmith.operators.axis import spread
from barsmith.sources import sinks

T = dt.datetime


@pytest.mark.parametrize(
    ("backward", "want"),
    [(False, [None, None, 1.0, 1.0, 2.0, 2.0, 2.0, 2.0, 3.0, 3.0]), (True, [1.0, 1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 3.0, 3.0, 3.0])],
)
def test_values_hold_over_days_without_any(spark, backward, want):
    # Two axis times a day; values on the second, third and fifth day.
    times = [T(2024, 1, d, h) for d in range(1, 6) for h in (9, 15)]
    axis = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    values = spark.createDataFrame([("A", times[2], 1.0), ("A", times[4], 2.0), ("A", times[8], 3.0)], "contract_name string, t timestamp_ntz, v double")
    days = spark.createDataFrame([(s, t.date()) for s in "AB" for t in times[::2]], "contract_name string, _day date")
    rows = spread(days, axis, values, [], "t", ["v"], backward).orderBy("contract_name", "t").collect()
    assert [(r.contract_name, r.t, r.v) for r in rows] == [*(("A", t, v) for t, v in zip(times, want)), *(("B", t, None) for t in times)]


def test_series_of_one_zone_share_a_calendar(spark):
    zones = calendar.zone_table(spark)
    days = spark.createDataFrame([("NYC", dt.date(2024, 11, 4), "open")], "zone string, date date, market_day string")
    # "Both" is listed in two zones, so its repeated times differ from those of either.
    series = spark.createDataFrame([("A", "NYC"), ("B", "NYC"), ("Both", "NYC"), ("Both", "London")], "contract_name string, zone string")
    assert calendar.shared_calendars(calendar.with_calendar_name(series)).count() == 3
    span = (T(2024, 11, 2, 22), T(2024, 11, 4, 20))
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(calendar.trading_calendar(series, zones, days, *span)) == rows(calendar.market_calendar(series, zones, days, *span))


def test_bars_of_series_that_share_a_calendar(spark):
    times = [T(2024, 1, 12, 9), T(2024, 1, 12, 10), T(2024, 1, 16, 9)]
    slots = spark.createDataFrame(
        [("NYC", "NYC", t, t, t, t.weekday(), "open", t.hour, "open") for t in times],
        "contract_name string, zone string, utc_time timestamp_ntz, nyc_time timestamp_ntz, local_time timestamp_ntz, weekday int, market_day string, hour int, market_hour string",
    )
    series = spark.createDataFrame([("A", "NYC"), ("B", "NYC")], "contract_name string, calendar string")
    instruments = spark.createDataFrame([("A", 100.0), ("B", 10.0)], "contract_name string, start_price double")
    observations = spark.createDataFrame([(1, "A", times[1], 0.1, 1.0, -1.0, 0.5, 7, 8)], S.struct_type(S.OBSERVATION_FIELDS))
    events = spark.createDataFrame([], S.struct_type(S.RETURN_EVENT_FIELDS))
    schedule = spark.createDataFrame([("NYC", "2024Q1", dt.date(2024, 1, 15))], "zone string, quarter string, roll_date date")
    found = bars_from_returns(slots, instruments, observations, events, schedule, series).orderBy("contract_name", "local_time").collect()
    assert [(r.contract, round(r.open_price, 6), round(r.high_price, 6), r.buy_vol) for r in found] == [
        ("A_1", 100.0, 100.0, 0), ("A_1", 110.0, 111.0, 7), ("A_2", 110.0, 111.0, 0), ("B_1", 10.0, 10.0, 0), ("B_1", 10.0, 10.0, 0), ("B_2", 10.0, 10.0, 0),
    ]


def test_extracts_work_out_the_bars_once(spark, tmp_path):
    times = spark.createDataFrame([(T(2023, 5, 1),), (T(2024, 2, 1),), (T(2024, 3, 1),)], "local_time timestamp_ntz")
    # A new text each time that a row is worked out.
    bars = times.withColumn("mark", F.expr("java_method('java.util.UUID', 'randomUUID')"))
    found = {(r.extract, r.local_time.month): r.mark for r in sinks.sample_extracts(bars, str(tmp_path)).collect()}
    assert set(found) == {("year", 2), ("year", 3), ("month", 2)}
    assert found["year", 2] == found["month", 2]

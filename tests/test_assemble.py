"""Bars assembled from supplied returns, worked out by hand."""

import datetime as dt

import pytest

from barsmith import schema as S
from barsmith.operators.assemble import bars_from_returns

T = dt.datetime

CALENDAR = [
    (T(2024, 1, 12, 16, 50), "open"),
    (T(2024, 1, 12, 16, 55), "open"),
    (T(2024, 1, 12, 17, 0), "closed"),
    (T(2024, 1, 15, 0, 0), "open"),
    (T(2024, 1, 15, 0, 5), "open"),
]


def calendar(spark):
    rows = [("NYC1", "NYC", t, t, t, t.weekday(), "open", t.hour, h) for t, h in CALENDAR]
    return spark.createDataFrame(
        rows,
        "contract_name string, zone string, utc_time timestamp_ntz, nyc_time timestamp_ntz, local_time timestamp_ntz, "
        "weekday int, market_day string, hour int, market_hour string",
    )


def test_bars_from_returns(spark):
    t1, t2, t3, t4, t5 = (t for t, _ in CALENDAR)
    instruments = spark.createDataFrame([("NYC1", "NYC", 100.0)], "contract_name string, zone string, start_price double")
    observations = spark.createDataFrame(
        [
            (1, "NYC1", t1, 0.0, 2.0, -1.0, 0.5, 10, 5),
            (2, "NYC1", t2, 0.1, 3.0, -2.0, 1.0, 20, 6),
            # A closed bar: its return, offsets and volumes do not count.
            (3, "NYC1", t3, 0.5, 9.0, 9.0, 9.0, 99, 99),
            (4, "NYC1", t5, -0.1, 1.0, -1.0, 0.2, 7, 8),
        ],
        S.struct_type(S.OBSERVATION_FIELDS),
    )
    events = spark.createDataFrame([(1, "NYC1", t4, 0.02, "roll")], S.struct_type(S.RETURN_EVENT_FIELDS))
    schedule = spark.createDataFrame([("NYC", "2024Q1", dt.date(2024, 1, 15))], "zone string, quarter string, roll_date date")
    got = {r.local_time: r for r in bars_from_returns(calendar(spark), instruments, observations, events, schedule).collect()}

    opens = {t1: 100.0, t2: 110.0, t3: 110.0, t4: 112.2, t5: 100.98}
    offsets = {t1: (2, -1, 0.5), t2: (3, -2, 1), t3: (3, -2, 1), t4: (3, -2, 1), t5: (1, -1, 0.2)}
    volumes = {t1: (10, 5), t2: (20, 6), t3: (0, 0), t4: (0, 0), t5: (7, 8)}
    contracts = {t1: "NYC1_1", t2: "NYC1_1", t3: "NYC1_1", t4: "NYC1_2", t5: "NYC1_2"}
    assert set(got) == set(opens)
    for t, bar in got.items():
        hi, lo, cl = offsets[t]
        assert bar.open_price == pytest.approx(opens[t])
        assert (bar.high_price, bar.low_price, bar.close_price) == pytest.approx((opens[t] + hi, opens[t] + lo, opens[t] + cl))
        assert (bar.buy_vol, bar.sell_vol) == volumes[t]
        assert bar.contract == contracts[t]
        assert bar.quarter == "2024Q1"

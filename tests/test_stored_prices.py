"""Stored roll-adjusted prices equal a rebuild after any sequence of deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.operators.adjust import roll_adjustment
from barsmith.operators.ingest import current_bars
from barsmith.sources import adjusted

T = dt.datetime


def delivery(i, name, day, close, contract, received, hour="open"):
    at = T(2023, 12, 1) + dt.timedelta(days=day)
    given = {"bar_id": i, "contract_name": name, "zone": "NYC", "contract": contract, "close_price": close, "market_hour": hour}
    return {**given, "utc_time": at, "nyc_time": at, "local_time": at, "received_at": T(2025, 1, received)}


@pytest.fixture(scope="module")
def feed(spark):
    rows = []
    for name in ("NYC1", "NYC2"):
        for day in range(0, 150, 7):
            rows.append(delivery(len(rows), name, day, 100.0 + day, f"{name}_{1 + day // 60}", 1))
    n = len(rows)
    rows += [
        delivery(n, "NYC1", 70, 50.0, "NYC1_2", 2),  # a corrected close
        delivery(n + 1, "NYC1", 63, 163.0, "NYC1_1", 3),  # a corrected contract
        delivery(n + 2, "NYC1", -5, 10.0, "NYC1_1", 4),  # an earlier first close
        delivery(n + 3, "NYC3", 10, 7.0, None, 5),  # a new series
        delivery(n + 4, "NYC1", 77, 177.0, "NYC1_2", 6, "closed"),  # a corrected session
        delivery(n + 5, "NYC2", 0, 100.0, "NYC2_1", 7),  # sent again unchanged
    ]
    kind = S.struct_type(S.FEED_FIELDS)
    return spark.createDataFrame([tuple(r.get(f.name) for f in kind) for r in rows], kind).cache()


def prices(df):
    return [(*r[:3], pytest.approx(r[3]), pytest.approx(r[4])) for r in df.orderBy("contract_name", "local_time").collect()]


def stored(spark, path):
    return [tuple(r) for r in adjusted.roll_adjusted_prices(spark, path).orderBy("contract_name", "local_time").collect()]


def test_every_delivery_gives_the_table_of_a_rebuild(spark, feed, tmp_path):
    path, reworked = str(tmp_path), []
    for day in range(1, 8):
        batch = feed.where(F.dayofmonth("received_at") == day)
        reworked.append(adjusted.take_in_deliveries(spark, batch, path))
        assert stored(spark, path) == prices(roll_adjustment(current_bars(feed.where(F.dayofmonth("received_at") <= day))))
    # Two series of five months. The close corrected in February is made up for by the next bar's
    # return in the same month, so no other month changes.
    assert reworked[0] == 10 and reworked[1] == 1
    assert reworked[4] == 1 and reworked[6] == 0


def test_a_run_that_stops_after_merging_is_made_good(spark, feed, tmp_path, monkeypatch):
    path = str(tmp_path)
    first = F.dayofmonth("received_at") == 1
    adjusted.take_in_deliveries(spark, feed.where(first), path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(adjusted, "_changed_months", stop)
        adjusted.take_in_deliveries(spark, feed.where(~first), path)
    adjusted.take_in_deliveries(spark, feed.limit(1), path)
    assert stored(spark, path) == prices(roll_adjustment(current_bars(feed)))

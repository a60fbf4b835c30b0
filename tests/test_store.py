"""Merging deliveries into the stored table, also after a merge that stopped half-way."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.operators import ingest
from barsmith.operators.ingest import current_bars
from barsmith.sources import store


@pytest.fixture(scope="module")
def feed(spark):
    """Bars of two zones over three months; later deliveries revise every third one."""
    start, rows = dt.datetime(2024, 1, 30), []
    for i in range(60):
        at = start + dt.timedelta(hours=13 * i)
        for zone in ("NYC", "Tokyo"):
            given = {"contract_name": f"{zone}1", "zone": zone, "utc_time": at, "nyc_time": at, "local_time": at, "close_price": float(i)}
            rows.append({**given, "received_at": at})
            if i % 3 == 0:
                rows.append({**given, "received_at": at + dt.timedelta(days=9), "close_price": -1.0})
    kind = S.struct_type(S.FEED_FIELDS)
    table = [tuple({**r, "bar_id": i}.get(f.name) for f in kind) for i, r in enumerate(rows)]
    return spark.createDataFrame(table, kind).cache()


def bars(df):
    return sorted(map(tuple, df.select("contract_name", "utc_time", "close_price").collect()))


@pytest.mark.parametrize("day", [1, 45, 400])
def test_merge_equals_rebuild(spark, feed, tmp_path, day):
    split = F.col("received_at") < F.lit(str(dt.datetime(2024, 1, 30) + dt.timedelta(days=day))).cast("timestamp_ntz")
    path = str(tmp_path / "store")
    store.create_store(feed.where(split), path)
    for _ in range(2):
        store.merge_batch(spark, feed.where(~split), path)
        assert bars(store.current_from_store(spark, path)) == bars(current_bars(feed))


def test_stopped_merge_is_finished_by_the_next(spark, feed, tmp_path, monkeypatch):
    path, late = tmp_path / "store", F.col("close_price") < 0
    store.create_store(feed.where(~late), str(path))

    def stop_half_way(spark, path, by):
        shutil.rmtree(f"{path}/zone=NYC/month=202402")  # the old rows are gone, the new ones not yet in place
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(store, "_swap_in", stop_half_way)
        store.merge_batch(spark, feed.where(late), str(path))
    store.merge_batch(spark, feed.where(late), str(path))
    assert bars(store.current_from_store(spark, str(path))) == bars(current_bars(feed))


def test_merge_leaves_other_partitions_alone(spark, feed, tmp_path):
    path = tmp_path / "store"
    store.create_store(feed, str(path))
    files = lambda: {str(f) for f in path.rglob("zone=*/month=*/*.parquet")}
    before = files()
    batch = feed.where("zone = 'Tokyo' and month(local_time) = 2")
    assert store.merge_batch(spark, batch, str(path)) == [("Tokyo", 202402)]
    assert {f.split("zone=")[1].rsplit("/", 1)[0] for f in before - files()} == {"Tokyo/month=202402"}


def test_correction_that_moves_a_bar_leaves_no_second_copy(spark, feed, tmp_path):
    path = str(tmp_path / "store")
    # The only bar of a month, and bars that get another zone or another month.
    lone = feed.limit(1).withColumns({"contract_name": F.lit("Lone1"), "zone": F.lit("London"), "bar_id": F.lit(-1).cast("long")})
    moved = lone.withColumn("zone", F.lit("Frankfurt")).unionByName(
        feed.where("zone = 'NYC' and close_price between 20 and 24").withColumn("local_time", F.expr("local_time + interval 40 days"))
    )
    later = moved.withColumns({"received_at": F.expr("received_at + interval 1 year"), "bar_id": F.col("bar_id") + 1_000})
    store.create_store(feed.unionByName(lone), path)
    store.merge_batch(spark, later, path)
    assert bars(store.current_from_store(spark, path)) == bars(current_bars(feed.unionByName(lone).unionByName(later)))


def test_only_days_with_a_clock_change_are_compared(spark, tmp_path, monkeypatch):
    """Hourly bars of New York over the end of daylight saving; a later delivery corrects a wrong clock."""
    kind, compared, flag = S.struct_type(S.FEED_FIELDS), [], ingest.repeated_clock_flag
    rows = []
    for i in range(30 * 24):
        at = dt.datetime(2024, 10, 20) + dt.timedelta(hours=i)
        clock = at - dt.timedelta(hours=4 if at < dt.datetime(2024, 11, 3, 6) else 5)
        given = {"contract_name": "NYC1", "zone": "NYC", "utc_time": at, "nyc_time": clock, "local_time": clock, "close_price": float(i), "received_at": at}
        rows.append(given)
        if i == 100:
            rows.append({**given, "nyc_time": clock + dt.timedelta(hours=1), "received_at": at - dt.timedelta(hours=1)})
    feed = spark.createDataFrame([tuple({**r, "bar_id": i}.get(f.name) for f in kind) for i, r in enumerate(rows)], kind)
    want = bars(current_bars(feed))
    assert len(want) == 30 * 24 - 1

    def counted(df):
        compared.append(df.count())
        return flag(df)

    monkeypatch.setattr(ingest, "repeated_clock_flag", counted)
    store.create_store(feed, str(tmp_path / "store"))
    assert bars(store.current_from_store(spark, str(tmp_path / "store"))) == want
    assert 0 < sum(compared) <= 4 * 24

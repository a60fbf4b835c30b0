"""Alerts for series without new bars, and stored batches, on deliveries built here."""

import datetime as dt

from barsmith import schema as S
from barsmith.session import work_path
from barsmith.streaming import feed
from barsmith.streaming.alerts import alerts_table, start_alert_stream
from barsmith.streaming.replay import replay

T = dt.datetime


def deliveries(spark, rows):
    kind = S.struct_type(S.FEED_FIELDS)
    full = [{"bar_id": i, "contract_name": n, "utc_time": bar, "received_at": at} for i, (n, bar, at) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in kind) for r in full], kind)


def found(spark, alerts):
    return sorted(((r.contract_name, r.raised_at, r.last_bar, r.cleared_at) for r in alerts_table(spark, alerts).collect()), key=lambda r: r[:2])


def watch(spark, rows, parts):
    landing, alerts, checkpoint = (work_path(spark, n) for n in ("landing", "alerts", "checkpoint"))
    start = lambda: start_alert_stream(spark, landing, alerts, checkpoint)
    replay(deliveries(spark, rows), landing, start, parts)
    once = found(spark, alerts)
    start().awaitTermination()  # a restart without new deliveries
    assert found(spark, alerts) == once
    return once


def test_alerts_are_raised_without_the_series_and_cleared_by_new_bars(spark):
    day = lambda d, h=0: T(2024, 1, d, h)
    rows = [
        ("Quiet1", day(1), day(1, 1)),  # never heard of again
        ("Gap1", day(1), day(1)),
        ("Gap1", day(1), day(3)),  # an old bar again clears nothing
        ("Gap1", day(3), day(4)),  # a new bar that comes a day late clears nothing
        ("Gap1", day(4), day(4, 12)),
        ("Late1", day(1), day(2, 6)),  # stale from its first delivery on
        *[("Busy1", day(1, 0) + dt.timedelta(hours=h), day(1, 0) + dt.timedelta(hours=h)) for h in range(0, 96, 6)],
    ]
    want = [
        ("Gap1", day(2), day(1), day(4, 12)),
        ("Late1", day(2, 6), day(1), None),
        ("Quiet1", day(2), day(1), None),
    ]
    for parts in (1, 5):
        assert watch(spark, rows, parts) == want


def test_batches_are_kept_while_they_are_merged(spark, monkeypatch):
    merge, kept = feed.merge_batch, []

    def watched(spark, batch, path):
        kept.append(batch.is_cached)
        return merge(spark, batch, path)

    monkeypatch.setattr(feed, "merge_batch", watched)
    landing, store, checkpoint = (work_path(spark, n) for n in ("landing", "store", "checkpoint"))
    rows = deliveries(spark, [("A1", T(2024, 1, d), T(2024, 1, d)) for d in range(1, 9)]).selectExpr("* except (zone, nyc_time, local_time)", "'NYC' zone", "utc_time nyc_time", "utc_time local_time")
    replay(rows, landing, lambda: feed.start_feed_stream(spark, landing, store, checkpoint), 2)
    assert kept == [True, True] and feed.current_bars_table(spark, store).count() == 8

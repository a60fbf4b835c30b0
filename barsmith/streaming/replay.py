"""Replays a table of deliveries as a stream: the backfill path of the stream jobs.

The deliveries land as files in order of arrival, in several slices. After each
slice the stream runs until it has caught up and stops, so every slice also
restarts it from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import work_path
from ..sources.tables import read_table
from .alerts import alerts_table, start_alert_stream
from .feed import current_bars_table, daily_volume_table, start_feed_stream

SLICES = 4


def arrival_slices(deliveries: DataFrame, parts: int = SLICES) -> list[DataFrame]:
    """Deliveries in ``parts`` slices of equally long spans of arrival time, in order."""
    at = F.col("received_at")
    first, last = deliveries.agg(F.min(at), F.max(at)).first()
    cuts = [F.lit(str(first + (last - first) * i / parts)).cast("timestamp_ntz") for i in range(1, parts)] if first else []
    lower = [F.lit(True), *(at >= c for c in cuts)]
    upper = [*(at < c for c in cuts), F.lit(True)]
    return [deliveries.where(a & b) for a, b in zip(lower, upper)]


def replay(deliveries: DataFrame, landing: str, start: Callable[[], StreamingQuery], parts: int = SLICES) -> None:
    """Land the deliveries slice by slice and let the stream catch up after each."""
    for part in arrival_slices(deliveries, parts):
        part.write.mode("append").parquet(landing)
        query = start()
        query.awaitTermination()


def stream_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current bars kept by a stream that read ``bar_feed`` in order of arrival."""
    landing, store, checkpoint = (work_path(spark, n) for n in ("landing", "stream-store", "stream-checkpoint"))
    replay(read_table(spark, data_dir, "bar_feed"), landing, lambda: start_feed_stream(spark, landing, store, checkpoint))
    return current_bars_table(spark, store)


def streaming_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume kept by a stream that read ``bar_feed`` in order of arrival."""
    landing, store, checkpoint, daily = (work_path(spark, n) for n in ("landing", "stream-store", "stream-checkpoint", "stream-daily"))
    replay(read_table(spark, data_dir, "bar_feed"), landing, lambda: start_feed_stream(spark, landing, store, checkpoint, daily))
    return daily_volume_table(spark, daily)


def stale_series_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that a stream over ``bar_feed`` raised for series without new bars for a day."""
    landing, alerts, checkpoint = (work_path(spark, n) for n in ("landing", "alerts", "alert-checkpoint"))
    replay(read_table(spark, data_dir, "bar_feed"), landing, lambda: start_alert_stream(spark, landing, alerts, checkpoint))
    return alerts_table(spark, alerts)

"""Alerts for series that stop getting new bars, raised while deliveries stream in.

The clock of the stream is ``received_at``. A series is stale once its newest
bar is ``limit`` old. Spark keeps the newest bar of every series in its state
store with a timer for the moment it goes stale, so an alert is raised as soon
as any delivery shows that this moment has passed, not when the series comes
back. Alerts are appended to a table: one row when an alert is raised and one
when it is cleared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.clocks import epoch_micros
from .feed import FILES_PER_BATCH, delivery_stream

HOUR = 3_600_000_000
LIMIT_HOURS = 24
EVENTS = "contract_name string, raised long, last_bar long, cleared long"
STATE = "newest long, raised long, last_bar long"
#: Stands for "no alert is raised" in the state.
NONE = -(2**63)
#: Milliseconds that the watermark stays behind, so that deliveries of its very moment still count.
DELAY = 1


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, limit: int) -> Iterator[pd.DataFrame]:
    """Follow one series through a micro-batch, or through the timer of its newest bar."""
    newest, raised, last_bar = state.get if state.exists else (NONE, NONE, NONE)
    events = []
    if state.hasTimedOut:
        if (state.getCurrentWatermarkMs() + DELAY) * 1000 >= newest + limit:
            raised, last_bar = newest + limit, newest
            events.append((key[0], raised, last_bar, None))
    else:
        moments = pd.concat([b.groupby("received")["bar"].max() for b in batches]).groupby(level=0).max()
        for now, bar in moments.items():
            if raised == NONE and newest != NONE and newest + limit < now:
                raised, last_bar = newest + limit, newest
                events.append((key[0], raised, last_bar, None))
            newest = max(newest, bar)
            stale = now >= newest + limit
            if stale and raised == NONE:
                raised, last_bar = now, newest
                events.append((key[0], raised, last_bar, None))
            elif not stale and raised != NONE:
                events.append((key[0], raised, last_bar, now))
                raised = last_bar = NONE
    state.update((int(newest), int(raised), int(last_bar)))
    if raised == NONE:
        state.setTimeoutTimestamp(max((newest + limit) // 1000 - DELAY - 1, state.getCurrentWatermarkMs() + 1))
    if events:
        yield pd.DataFrame(events, columns=["contract_name", "raised", "last_bar", "cleared"]).astype({"cleared": "Int64"})


def alert_events(deliveries: DataFrame, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    """A stream of raised and cleared alerts from a stream of deliveries in order of ``received_at``.

    Deliveries received at one moment must arrive in one micro-batch.
    """
    limit = int(limit_hours * HOUR)
    rows = deliveries.select(
        "contract_name", epoch_micros("utc_time").alias("bar"), epoch_micros("received_at").alias("received"), F.timestamp_micros(epoch_micros("received_at")).alias("at")
    )
    watched = rows.withWatermark("at", f"{DELAY} milliseconds").groupBy("contract_name")
    return watched.applyInPandasWithState(lambda k, b, s: _watch(k, b, s, limit), EVENTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def start_alert_stream(
    spark: SparkSession, landing: str, alerts: str, checkpoint: str, limit_hours: float = LIMIT_HOURS, files_per_batch: int = FILES_PER_BATCH, available_now: bool = True
) -> StreamingQuery:
    """Watch the deliveries landing in a folder and append alert events to the table ``alerts``."""
    events = alert_events(delivery_stream(spark, landing, files_per_batch), limit_hours)
    writer = events.writeStream.format("parquet").option("path", alerts).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def alerts_table(spark: SparkSession, alerts: str) -> DataFrame:
    """One row per alert; ``cleared_at`` is null while the series is stale."""

    def moment(micros: str):
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col(micros) / 1_000_000).cast("decimal(18,6)"))

    events = spark.read.schema(EVENTS).parquet(alerts).groupBy("contract_name", "raised").agg(F.max("last_bar").alias("last_bar"), F.max("cleared").alias("cleared"))
    return events.select("contract_name", moment("raised").alias("raised_at"), moment("last_bar").alias("last_bar"), moment("cleared").alias("cleared_at"))

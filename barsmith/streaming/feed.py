"""Bar deliveries as a stream: keep the current bars and daily volume up to date.

Deliveries land as files in a folder. Structured Streaming reads them in
micro-batches and each batch is merged into the delivery store
(:mod:`barsmith.sources.store`) with the same rule as a full rebuild: the
latest delivery of a series and UTC slot wins, however late it arrives, so
no watermark drops anything. Daily volume is re-aggregated for the zones and
months a batch touched and swapped into its own partitioned table, so a
re-delivered bar replaces its old volume instead of adding to it.

Progress lives in the checkpoint folder: a restart resumes after the last
committed batch, and a batch replayed after a failure merges to the same
result, since a merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schema as S
from ..operators.daily import daily_volume
from ..operators.ingest import BOOKKEEPING
from ..session import path_exists
from ..sources.store import STORE_PARTITIONS, current_from_store, merge_batch, partition_filter, read_store, with_month

#: Most landed files merged at once.
FILES_PER_BATCH = 1_000
DAILY_COLUMNS = ["contract_name", "date", "buy_vol", "sell_vol"]


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Deliveries arriving as Parquet files under ``landing``."""
    return (
        spark.readStream.schema(S.struct_type(S.FEED_FIELDS))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def refresh_daily_volume(spark: SparkSession, store: str, daily: str, touched: list[tuple]) -> None:
    """Recompute daily volume of the touched (zone, month) partitions."""
    if not touched:
        return
    bars = read_store(spark, store).where(partition_filter(touched)).where(~F.col("hidden"))
    days = daily_volume(bars).select(*DAILY_COLUMNS)
    zone_of = bars.select("contract_name", "zone").distinct()
    out = with_month(days.join(zone_of, "contract_name").withColumn("local_time", F.col("date"))).drop("local_time")
    writer = out.write.mode("overwrite").partitionBy(*STORE_PARTITIONS)
    if path_exists(spark, daily):
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(daily)


def start_feed_stream(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    daily: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that merges every micro-batch into ``store`` (and
    refreshes ``daily`` when given). With ``available_now`` it processes what
    has landed, in several batches, and stops."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # A merge reads the batch several times; kept, its files are read only once.
        kept = batch.select(*S.BAR_COLUMNS, *BOOKKEEPING).persist()
        touched = merge_batch(spark, kept, store)
        kept.unpersist()
        if daily is not None:
            refresh_daily_volume(spark, store, daily, touched)

    writer = delivery_stream(spark, landing, files_per_batch).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing: str, store: str, checkpoint: str, daily: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> None:
    q = start_feed_stream(spark, landing, store, checkpoint, daily, files_per_batch, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current_bars_table(spark: SparkSession, store: str) -> DataFrame:
    return current_from_store(spark, store)


def daily_volume_table(spark: SparkSession, daily: str) -> DataFrame:
    return spark.read.parquet(daily).select(*DAILY_COLUMNS)


__all__ = [
    "current_bars_table",
    "daily_volume_table",
    "delivery_stream",
    "read_store",
    "refresh_daily_volume",
    "run_until_caught_up",
    "start_feed_stream",
]

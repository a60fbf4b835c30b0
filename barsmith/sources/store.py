"""A stored table of bar deliveries that new batches merge into.

The store keeps, per series and UTC slot, the latest delivery with its
``received_at`` and ``bar_id`` so later merges can compare, plus a ``hidden``
flag for rows that lose a repeated wall-clock time. Keeping the hidden rows
matters: a late delivery of an earlier slot can change which row of a
repeated hour wins, and the loser must still be there to come back.

The store is partitioned by zone and local month. A merge rewrites only the
partitions its batch touches: their new rows are first written in full to a
folder inside the store that readers skip, then swapped in with dynamic
partition overwrite. A merge that stops during the swap is finished from that
folder by the next one, so no stored bar is lost. Merging the same batch twice
leaves the table unchanged.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators.dims import bounded_broadcast
from ..operators.ingest import BOOKKEEPING, latest_deliveries, repeated_clock_losers, require_feed
from ..session import path_exists

STORE_COLUMNS = S.BAR_COLUMNS + BOOKKEEPING + ["hidden"]
STORE_PARTITIONS = ["zone", "month"]
#: Folder in the store for rows about to be swapped in; readers skip names with a leading underscore.
STAGED = "_merge/rows"


def with_month(bars: DataFrame) -> DataFrame:
    """Add the partition column ``month``, such as 202403."""
    return bars.withColumn("month", F.year("local_time") * 100 + F.month("local_time"))


def _resolved(deliveries: DataFrame, losers: DataFrame) -> DataFrame:
    """The latest deliveries as the store keeps them; ``losers`` are the slots that lose a repeated clock time."""
    rows = latest_deliveries(deliveries, keep=S.BAR_COLUMNS + BOOKKEEPING)
    lost = bounded_broadcast(losers.select(F.col("contract_name").alias("_series"), F.col("utc_time").alias("_slot"), F.struct("hidden").alias("_lost")))
    same = F.col("contract_name").eqNullSafe(F.col("_series")) & F.col("utc_time").eqNullSafe(F.col("_slot"))
    hidden = F.when(F.col("_lost").isNull(), F.lit(False)).otherwise(F.col("_lost.hidden"))
    return with_month(rows.join(lost, same, "left").withColumn("hidden", hidden).select(*STORE_COLUMNS))


def create_store(feed: DataFrame, path: str) -> None:
    """Build the store from deliveries, replacing anything at ``path``."""
    require_feed(feed)
    losers = repeated_clock_losers(feed)
    rows = _resolved(S.with_nan_as_null(feed), losers.rows)
    rows.hint("rebalance", *STORE_PARTITIONS).write.mode("overwrite").partitionBy(*STORE_PARTITIONS).parquet(path)
    losers.drop()


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored bars, hidden ones included."""
    return spark.read.parquet(path).where(F.col("bar_id").isNotNull())


def current_from_store(spark: SparkSession, path: str) -> DataFrame:
    """The current bars held by the store."""
    return read_store(spark, path).where(~F.col("hidden")).select(*S.BAR_COLUMNS)


def touched_partitions(spark: SparkSession, incoming: DataFrame, path: str) -> list[tuple]:
    """The partitions that a batch changes, as (zone, month) pairs.

    Besides those the batch falls into, these are the ones that hold an earlier
    delivery of its bars: a correction may move a bar to another zone or month.
    """
    # One row per zone and month touched: bounded by markets × months.
    into = {tuple(r) for r in with_month(incoming).select(*STORE_PARTITIONS).distinct().collect()}
    if not into or not path_exists(spark, f"{path}/_SUCCESS"):
        return sorted(into)
    first, last = incoming.agg(F.min("utc_time"), F.max("utc_time")).first()
    # The time range lets the scan skip files; only the key columns are read.
    near = read_store(spark, path).where(F.col("utc_time").between(F.lit(first), F.lit(last)) & ~F.coalesce(partition_filter(sorted(into)), F.lit(False)))
    keys = incoming.select("contract_name", "utc_time").distinct()
    held = near.join(keys, ["contract_name", "utc_time"], "left_semi").select(*STORE_PARTITIONS).distinct()
    return sorted(into | {tuple(r) for r in held.collect()})


def merge_batch(spark: SparkSession, batch: DataFrame, path: str) -> list[tuple]:
    """Merge a batch of deliveries into the store at ``path``.

    A batch row replaces the stored bar of its series and UTC slot when it was
    received later (ties: greater ``bar_id``); repeated clocks are then
    resolved again in the touched partitions. Returns the rewritten
    partitions as (zone, month) pairs. Creates the store when it does not
    exist yet.
    """
    require_feed(batch)
    cols = S.BAR_COLUMNS + BOOKKEEPING
    incoming = S.with_nan_as_null(batch).select(*cols)
    finish_replacement(spark, path, STORE_PARTITIONS)
    touched = touched_partitions(spark, incoming, path)
    if touched and not path_exists(spark, f"{path}/_SUCCESS"):
        create_store(batch, path)
    elif touched:
        affected = read_store(spark, path).where(partition_filter(touched)).select(*cols)
        deliveries = affected.unionByName(incoming)
        losers = repeated_clock_losers(deliveries)
        replace_partitions(spark, _resolved(deliveries, losers.rows), path, STORE_PARTITIONS, touched)
        losers.drop()
    return touched


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, by: list[str], partitions: list[tuple]) -> None:
    """Replace the given partitions of the table at ``path`` by ``rows``, which lie in them.

    The rows are written in full beside the table first. A run that stops while
    they are swapped in is finished by :func:`finish_replacement`. Spark
    replaces only partitions that get rows, so each gets a hidden one without
    values: what was all of a partition may have moved elsewhere.
    """
    kinds = {f.name: f.dataType for f in rows.schema}
    marks = spark.createDataFrame(partitions, ", ".join(f"{c} {kinds[c].simpleString()}" for c in by))
    blank = [F.lit(True).alias("hidden") if c == "hidden" else F.col(c) if c in by else F.lit(None).cast(kinds[c]).alias(c) for c in rows.columns]
    staged = f"{path}/{STAGED}"
    rows.unionByName(marks.select(*blank)).hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(staged)
    _swap_in(spark, path, by)
    _remove(spark, staged)


def finish_replacement(spark: SparkSession, path: str, by: list[str]) -> None:
    """Swap in what a stopped run had written in full."""
    if path_exists(spark, f"{path}/{STAGED}/_SUCCESS"):
        _swap_in(spark, path, by)


def _swap_in(spark: SparkSession, path: str, by: list[str]) -> None:
    """Replace the table's partitions by the staged ones. Doing it again changes nothing."""
    staged = spark.read.parquet(f"{path}/{STAGED}")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def partition_filter(touched: list[tuple]):
    """A predicate selecting the given (zone, month) partitions."""
    months: dict[str, list[int]] = {}
    for zone, month in touched:
        months.setdefault(zone, []).append(month)
    return reduce(or_, [(F.col("zone") == zone) & F.col("month").isin(found) for zone, found in months.items()], F.lit(False))


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)

"""Roll-adjusted prices kept as a stored table and brought up to date with each delivery.

Three tables lie under one folder:

* ``bars``: the delivery store that batches merge into,
* ``months``: for every series and month, a fingerprint of its bars, what they
  do to later months, and what was carried into them from earlier ones,
* ``prices``: the roll-adjusted prices.

A batch can change a price only where a month's bars changed or where something
else is carried into a month. Both show in ``months``, so only those months are
worked through again; all other prices stay as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import chunked
from ..operators.chunked import KEY, ROLL_INPUT
from ..session import StagedTable, path_exists
from .store import finish_replacement, merge_batch, read_store, replace_partitions, touched_partitions

PARTITIONS = ["year", "bucket"]
#: Series are dealt over so many folders a year; only folders with a changed price are rewritten.
BUCKETS = 32
PRICE_COLUMNS = ["contract_name", "local_time", "contract", "unadj", "adj"]


def _year(chunk: str = "_chunk") -> Column:
    return F.floor((F.col(chunk) - 1) / 12).cast("int")


def _month(chunk: str = "_chunk") -> Column:
    """The month of a chunk as in the delivery store, such as 202403."""
    return _year(chunk) * 100 + (F.col(chunk) - 1) % 12 + 1


def _placed(rows: DataFrame, year) -> DataFrame:
    return rows.withColumns({"year": year, "bucket": F.pmod(F.xxhash64("contract_name"), F.lit(BUCKETS)).cast("int")})


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    finish_replacement(spark, path, PARTITIONS)
    return spark.read.parquet(path).where(~F.col("hidden"))


def _replace(spark: SparkSession, kept: DataFrame | None, fresh: DataFrame, path: str, partitions: list[tuple]) -> None:
    """Write ``fresh`` and the ``kept`` rows beside it into the given partitions."""
    rows = fresh.withColumn("hidden", F.lit(False))
    if kept is not None:
        within = F.struct(*PARTITIONS).isin([F.struct(*map(F.lit, p)) for p in partitions])
        rows = rows.unionByName(kept.where(within))
    replace_partitions(spark, rows, path, PARTITIONS, partitions)


def take_in_deliveries(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Merge a batch of deliveries and update the prices it changes; creates the tables if missing.

    Returns the number of series-months worked through again. Taking in a batch
    twice changes nothing, and a run that stops is made good by the next one.
    """
    bars_path, months_path, prices_path, open_path = (f"{path}/{n}" for n in ("bars", "months", "prices", "open"))
    touched = {month for _, month in touched_partitions(spark, batch, bars_path)}
    if path_exists(spark, f"{open_path}/_SUCCESS"):  # left by a run that stopped after merging
        touched |= {r.month for r in spark.read.parquet(open_path).collect()}
    if not touched:
        return 0
    spark.createDataFrame([(m,) for m in sorted(touched)], "month int").write.mode("overwrite").parquet(open_path)
    merge_batch(spark, batch, bars_path)

    changed = _changed_months(spark, bars_path, months_path, sorted(touched))
    todo = changed.rows.where("price_changes")
    count = todo.count()
    stored = _stored(spark, prices_path)
    if count:
        parts = [tuple(r) for r in todo.select(*PARTITIONS).distinct().collect()]
        months = [r.month for r in todo.select(_month().alias("month")).distinct().collect()]
        bars = read_store(spark, bars_path).where(F.col("month").isin(months) & ~F.col("hidden")).select(*ROLL_INPUT)
        keyed = bars.withColumns({"_group": chunked.group_of("contract_name"), "_chunk": chunked.chunk_of()})
        carried = todo.where("fingerprint is not null").select(*KEY, "carried.*")
        prices = chunked.compounded(chunked.neutralized_rows(keyed, carried)).select(*PRICE_COLUMNS)
        kept = None
        if stored is not None:
            known = stored.withColumns({"_group": chunked.group_of("contract_name"), "_chunk": chunked.chunk_of()})
            kept = known.join(todo.select(*KEY), KEY, "left_anti").select(*stored.columns)
        _replace(spark, kept, _placed(prices, F.year("local_time")), prices_path, parts)
    # Last, so that a run that stops before finds the same changes again.
    if not changed.rows.isEmpty():
        old = _stored(spark, months_path)
        kept = old.join(changed.rows.select(*KEY), KEY, "left_anti").select(*old.columns) if old is not None else None
        parts = [tuple(r) for r in changed.rows.select(*PARTITIONS).distinct().collect()]
        _replace(spark, kept, changed.rows.where("fingerprint is not null").drop("price_changes"), months_path, parts)
    spark.createDataFrame([], "month int").write.mode("overwrite").parquet(open_path)
    return count


def _changed_months(spark: SparkSession, bars_path: str, months_path: str, touched: list[int]) -> StagedTable:
    """All months of the series with a changed bar, as ``months`` rows.

    ``price_changes`` marks those whose prices differ from the stored ones; a
    month that lost all its bars has no fingerprint.
    """
    bars = read_store(spark, bars_path).where(F.col("month").isin(touched) & ~F.col("hidden"))
    rows = StagedTable(bars.select(*ROLL_INPUT), "touched-bars").rows
    rows = rows.withColumns({"_group": chunked.group_of("contract_name"), "_chunk": chunked.chunk_of()})
    prints = rows.groupBy(*KEY).agg(F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*ROLL_INPUT)).alias("x")).alias("fingerprint"))
    effects = chunked.chunk_summaries(rows)
    packed = effects.select(*KEY, F.struct(*[c for c in effects.columns if c not in KEY]).alias("effect"))
    now = prints.join(packed, KEY)
    stored = _stored(spark, months_path)
    if stored is None:
        stored = now.limit(0).withColumn("carried", F.lit(None).cast(_carried_type(effects)))
    before = stored.select(*KEY, F.col("fingerprint").alias("old_print"), F.col("effect").alias("old_effect"), F.col("carried").alias("old_carried"))
    in_touched = _month().isin(touched)
    both = StagedTable(before.join(now, KEY, "full"), "months").rows
    differs = in_touched & ~F.col("fingerprint").eqNullSafe(F.col("old_print"))
    series = both.where(differs).select("_group").distinct()
    all_months = both.join(series, "_group", "left_semi").withColumns(
        {
            "differs": differs,
            "effect": F.when(in_touched, F.col("effect")).otherwise(F.col("old_effect")),
            "fingerprint": F.when(in_touched, F.col("fingerprint")).otherwise(F.col("old_print")),
        }
    )
    present = all_months.where(F.col("fingerprint").isNotNull()).select(*KEY, "effect.*")
    carried = chunked.carried_in(present)
    carried = carried.select(*KEY, F.struct(*[c for c in carried.columns if c not in KEY]).alias("carried"))
    found = all_months.join(carried, KEY, "left").withColumn("price_changes", F.col("differs") | ~F.col("carried").eqNullSafe(F.col("old_carried")))
    found = _placed(found.withColumn("contract_name", F.col("_group.contract_name")), _year())
    return StagedTable(found.select(*KEY, "fingerprint", "effect", "carried", *PARTITIONS, "price_changes"), "changed-months")


def _carried_type(effects: DataFrame):
    carried = chunked.carried_in(effects)
    return carried.select(F.struct(*[c for c in carried.columns if c not in KEY]).alias("carried")).schema[0].dataType


def roll_adjusted_prices(spark: SparkSession, path: str) -> DataFrame:
    """The stored roll-adjusted prices."""
    return _stored(spark, f"{path}/prices").select(*PRICE_COLUMNS)

"""Values that hold from one time to another, spread over a time axis.

A panel of every series at every time of an axis is far larger than the values
it shows. Here only the values move: they are gathered by series and day, what a
day takes from other days is found on one small row per series and day, and the
rows of the panel are made at the very end, from the axis times of the day. No
panel row is shuffled or staged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Days of a series whose panel rows one task makes: about 600,000 five-minute rows.
SERIES_DAYS_PER_TASK = 2_000


def spread(days: DataFrame, axis: DataFrame, values: DataFrame, by: list[str], time: str, fields: list[str], backward: bool = False) -> DataFrame:
    """Every row of ``days`` at every axis time of its day, with the ``fields`` that hold then.

    ``days`` has one row per series and ``_day``, with ``contract_name``, the
    columns ``by`` that tell which axis it is on, and others to carry along.
    ``axis`` has ``by``, ``time`` and others, with no time twice. ``values`` has
    ``contract_name``, ``by``, ``time`` and the ``fields``; its times lie on the
    axis. It is read twice, so it should be a staged table.

    A value holds from its time until the next one's. With ``backward`` it holds
    from just after the one before, and the last one for good. Times without any
    value give nulls.
    """
    key = [*by, "contract_name"]
    entry = F.struct(time, *fields)
    known = values.where(F.col("contract_name").isNotNull()).withColumn("_day", F.to_date(time))
    ends = known.groupBy(*key, "_day").agg(F.min_by(entry, time).alias("_first"), F.max_by(entry, time).alias("_last"))
    in_order = Window.partitionBy(*key).orderBy("_day")
    before = F.last("_last", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    if backward:
        # The running frame of the descending order reads each day once.
        falling = Window.partitionBy(*key).orderBy(F.col("_day").desc())
        later = F.last("_first", ignorenulls=True).over(falling.rowsBetween(Window.unboundedPreceding, -1))
        carried = F.coalesce(later, F.col("_last"), before)
    else:
        carried = before
    listed = days.withColumn("_listed", F.lit(True)).join(ends, [*key, "_day"], "full_outer")
    listed = listed.withColumn("_carried", carried).where("_listed").drop("_listed", "_first", "_last")

    gathered = known.groupBy(*key, "_day").agg(F.sort_array(F.collect_list(entry)).alias("_values"))
    filled = listed.join(gathered, [*key, "_day"], "left")
    pieces = _with_slots(filled, axis, by, time, days.count()).withColumn("_piece", F.explode(_pieces(time, backward)))
    kept, shown = [c for c in days.columns if c != "_day"], [c for c in axis.columns if c not in by]
    rows = pieces.select(*kept, F.col("_piece.value").alias("_value"), F.explode("_piece.slots").alias("_slot"))
    return rows.select(*kept, *[F.col(f"_slot.{c}") for c in shown], *[F.col(f"_value.{f}") for f in fields])


def repeat(days: DataFrame, axis: DataFrame, by: list[str], time: str) -> DataFrame:
    """Every row of ``days`` at every axis time of its day; see :func:`spread`."""
    kept, shown = [c for c in days.columns if c != "_day"], [c for c in axis.columns if c not in by]
    rows = _with_slots(days, axis, by, time, days.count()).select(*kept, F.explode("_slots").alias("_slot"))
    return rows.select(*kept, *[F.col(f"_slot.{c}") for c in shown])


def _with_slots(days: DataFrame, axis: DataFrame, by: list[str], time: str, n: int) -> DataFrame:
    """The ``n`` rows of ``days`` with the axis rows of their day, ``_slots``, and the times of these."""
    others = [c for c in axis.columns if c not in by and c != time]
    slots = axis.groupBy(*by, F.to_date(time).alias("_day")).agg(F.sort_array(F.collect_list(F.struct(time, *others))).alias("_slots"))
    slots = slots.withColumn("_times", F.col(f"_slots.{time}"))
    # Rows of days say little about the panel rows they become, so the number of tasks is given.
    tasks, place = n // SERIES_DAYS_PER_TASK + 1, [*by, "_day"]
    return days.repartition(tasks, *place).join(slots.repartition(tasks, *place).hint("shuffle_hash"), place)


def _pieces(time: str, backward: bool) -> Column:
    """The day's stretches of axis times with the value that holds in each."""
    values, slots, carried = F.col("_values"), F.col("_slots"), F.col("_carried")
    size, end = F.coalesce(F.array_size(values), F.lit(0)), F.size(slots) + 1

    def at(i: Column) -> Column:
        """Place on the axis of the day's value number ``i``, from 0."""
        return F.array_position("_times", F.get(values, i)[time]).cast("int")

    def piece(value: Column, first: Column, until: Column) -> Column:
        return F.struct(value.alias("value"), F.slice(slots, first, until - first).alias("slots"))

    if backward:
        own = F.transform(values, lambda v, i: piece(v, F.when(i > 0, at(i - 1) + 1).otherwise(1), at(i) + 1))
        rest = piece(carried, F.when(size > 0, at(size - 1) + 1).otherwise(1), end)
    else:
        own = F.transform(values, lambda v, i: piece(v, at(i), F.when(i + 1 < size, at(i + 1)).otherwise(end)))
        rest = piece(carried, F.lit(1), F.when(size > 0, at(F.lit(0))).otherwise(end))
    return F.concat(F.coalesce(own, F.array()), F.array(rest))

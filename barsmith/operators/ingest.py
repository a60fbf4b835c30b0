"""From raw bar deliveries to the table of current bars.

A bar can be delivered several times (re-sends, late revisions). The current
bar of a series and UTC slot is its latest delivery: greatest ``received_at``,
then greatest ``bar_id``. After that, wall clocks that repeat in the autumn
daylight-saving change are resolved per series: the earliest UTC slot keeps a
repeated New York time, then, among the survivors, a repeated local time.

Scale: the first step is an aggregation on ``(contract_name, utc_time)``, so
re-sent copies of a hot series collapse map-side before the shuffle, and no
task ever holds more than the copies of one slot. The clock checks group by
``(contract_name, clock)``, also fine-grained keys that spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..session import StagedTable
from .dims import bounded_broadcast

BOOKKEEPING = ["bar_id", "received_at"]


def require_feed(feed: DataFrame) -> DataFrame:
    return S.require(feed, S.FEED_FIELDS[:-1], "bar deliveries")


def latest_deliveries(feed: DataFrame, keep=None) -> DataFrame:
    """One row per ``(contract_name, utc_time)``: its latest delivery.

    Ordering is ``received_at`` then ``bar_id``, so the result does not
    depend on the order rows arrive in. ``keep`` lists the columns carried
    (default: the bar columns plus ``bar_id`` and ``received_at``).
    """
    keep = keep or (S.BAR_COLUMNS + BOOKKEEPING)
    carried = [c for c in keep if c not in ("contract_name", "utc_time")]
    return (
        feed.groupBy("contract_name", "utc_time")
        .agg(F.max_by(F.struct(*carried), F.struct("received_at", "bar_id")).alias("_b"))
        .select("contract_name", "utc_time", "_b.*")
    )


def repeated_clock_flag(df: DataFrame) -> DataFrame:
    """Add ``hidden``: true on rows that lose a repeated wall-clock time.

    Per series, a row is hidden when an earlier UTC slot has the same New York
    time; among the rest, when an earlier UTC slot has the same local time.
    """
    by_nyc = Window.partitionBy("contract_name", "nyc_time")
    by_local = Window.partitionBy("contract_name", "local_time")
    step = df.withColumn("_nyc_dup", F.col("utc_time") > F.min("utc_time").over(by_nyc))
    first_local = F.min(F.when(~F.col("_nyc_dup"), F.col("utc_time"))).over(by_local)
    return step.withColumn(
        "hidden", F.col("_nyc_dup") | (F.col("utc_time") > first_local)
    ).drop("_nyc_dup")


def repeated_clock_losers(deliveries: DataFrame) -> StagedTable:
    """The slots that lose a repeated wall-clock time, with the ``hidden`` that :func:`repeated_clock_flag` gives them.

    Two slots of a series can only have the same wall clock if their clocks
    differ from UTC by different amounts. Series and days on which that happens
    are few, and only their slots are compared.
    """
    near = None
    for clock in ("nyc_time", "local_time"):
        shift, day = F.col(clock) - F.col("utc_time"), F.to_date("utc_time")
        found = deliveries.groupBy("contract_name", F.to_date(clock)).agg(
            F.min(shift).alias("least"), F.max(shift).alias("most"), F.count_if(shift.isNull()).alias("unknown"), F.min(day).alias("first"), F.max(day).alias("last")
        )
        # Deliveries without a time are compared with those of all days that they may meet.
        days = F.concat(F.coalesce(F.sequence("first", "last"), F.array().cast("array<date>")), F.array(F.lit(None).cast("date")))
        found = found.where("least != most or unknown > 0").select(F.col("contract_name").alias("series"), F.explode(days).alias("day"))
        near = found if near is None else near.unionByName(found)
    changes = StagedTable(near.distinct(), "clock-changes")
    same = F.col("contract_name").eqNullSafe(F.col("series")) & F.to_date("utc_time").eqNullSafe(F.col("day"))
    clocks = deliveries.select("contract_name", "utc_time", "nyc_time", "local_time", *BOOKKEEPING).join(bounded_broadcast(changes.rows), same, "left_semi")
    flagged = repeated_clock_flag(latest_deliveries(clocks, keep=clocks.columns))
    losers = flagged.where(F.col("hidden").isNull() | F.col("hidden")).select("contract_name", "utc_time", "hidden")
    staged = StagedTable(losers, "repeated-clocks")
    changes.drop()
    return staged


def current_bars(feed: DataFrame, keep_bookkeeping: bool = False, columns=None) -> DataFrame:
    """The current-bars table: one row per series and local time.

    ``columns`` limits the bar columns carried (default: all of them). The
    latest-delivery step packs the carried columns into one struct, which
    Spark cannot prune afterwards, so a job that needs few columns should
    name them here; the scan then reads only those, the two wall clocks and
    the delivery order.

    Nulls stay null and broken bars are kept as delivered; ``quarantine`` in
    :mod:`barsmith.operators.quality` separates them when needed.
    """
    require_feed(feed)
    cols = list(columns) if columns else list(S.BAR_COLUMNS)
    unknown = [c for c in cols if c not in S.BAR_COLUMNS]
    if unknown:
        raise ValueError(f"not bar columns: {unknown}")
    cols = [c for c in S.BAR_COLUMNS if c in cols]
    # The slot key, the clocks the daylight-saving check reads, the delivery order.
    needed = list(dict.fromkeys(["contract_name", "utc_time", "nyc_time", "local_time", *cols, *BOOKKEEPING]))
    feed = S.with_nan_as_null(feed.select(*needed))
    flagged = repeated_clock_flag(latest_deliveries(feed, keep=needed))
    out = flagged.where(~F.col("hidden"))
    return out.select(*cols, *(BOOKKEEPING if keep_bookkeeping else []))

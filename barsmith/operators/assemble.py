"""Assembling OHLC and volume bars on the trading calendar from supplied data.

Inputs are the calendar, start prices, per-bar observations (return, offsets
of high, low and close from the open, volumes) and sparse return
adjustments such as roll costs. Per series in local-time order:

* the bar return is the observed return on open bars (0 on closed or
  unobserved ones) plus the summed adjustments;
* the open price compounds those returns from the start price;
* high, low and close are the open plus the offsets of the latest observed
  open bar (0 before any);
* volumes are the observation's on open bars, else 0;
* the contract label follows the zone's roll schedule.

Prices change only at observed and adjusted bars, so only these are compounded
and moved (:func:`barsmith.operators.axis.spread`). The other bars of the calendar
take the latest values when the result is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.clocks import quarter_label
from ..session import StagedTable
from .adjust import OFFSETS, dedupe_observations, is_open, series_scans, summed_events
from .axis import spread
from .rolls import contract_rolls, label_contracts


def bars_from_returns(calendar: DataFrame, instruments: DataFrame, observations: DataFrame, events: DataFrame, schedule: DataFrame, series: DataFrame | None = None) -> DataFrame:
    """The bars of every series with a start price; see the module notes.

    ``calendar`` has the slots of each series. Where several series share one,
    it is listed once, and ``series`` gives the ``calendar`` (its
    ``contract_name``) of each ``contract_name``.
    """
    slots = StagedTable(calendar.withColumnRenamed("contract_name", "calendar"), "slots").rows
    if series is None:
        series = slots.select("calendar", F.col("calendar").alias("contract_name"))
    starts = instruments.where(F.col("start_price").isNotNull()).select("contract_name", "start_price").dropDuplicates(["contract_name"])
    priced = series.select("contract_name", "calendar").distinct().join(starts, "contract_name")

    obs = dedupe_observations(observations).select(
        "contract_name", "local_time", "rtn", *OFFSETS, F.col("buy_vol").alias("_buy"), F.col("sell_vol").alias("_sell"), F.lit(True).alias("_seen")
    )
    given = obs.join(summed_events(events), ["contract_name", "local_time"], "full_outer").join(priced.select("contract_name", "calendar"), "contract_name")
    given = given.join(slots.select("calendar", "local_time", "market_hour"), ["calendar", "local_time"])
    r = F.when(is_open(), F.coalesce(F.col("rtn"), F.lit(0.0))).otherwise(F.lit(0.0)) + F.coalesce(F.col("adjustment"), F.lit(0.0))
    # Offsets and volumes count on observed open bars; others carry the latest
    # counted offsets (0 before any).
    observed = is_open() & F.col("_seen").isNotNull()
    given = given.withColumns({c: F.when(observed, F.col(c)) for c in (*OFFSETS, "_buy", "_sell")})
    known = series_scans(given, {"_growth": 1.0 + r}, OFFSETS).withColumn("_at", F.col("local_time"))
    fields = ["_growth", *OFFSETS, "_buy", "_sell", "_at"]
    known = StagedTable(known.select("calendar", "contract_name", "local_time", *fields), "known-bars").rows

    dates = slots.select("calendar", "zone", F.to_date("local_time").alias("_day")).where(F.col("_day").isNotNull()).distinct()
    days = priced.join(dates, "calendar")
    rolls = contract_rolls(days.select("contract_name", "zone").distinct(), schedule)
    labels = label_contracts(days.select("contract_name", F.col("_day").cast("timestamp_ntz").alias("local_time")).distinct(), rolls)
    days = days.join(labels.select("contract_name", F.to_date("local_time").alias("_day"), "contract"), ["contract_name", "_day"], "left")

    # The zone is that of the slot, for series listed in several.
    days = days.select("calendar", "contract_name", "start_price", "_day", "contract").distinct()
    g = spread(days, slots, known, ["calendar"], "local_time", fields)
    g = g.withColumns(
        {
            "open_price": F.col("start_price") * F.coalesce(F.col("_growth"), F.lit(1.0)),
            **{c: F.coalesce(F.col(c), F.lit(0.0)) for c in OFFSETS},
            **{v: F.when(F.col("_at") == F.col("local_time"), F.col(own)) for v, own in (("buy_vol", "_buy"), ("sell_vol", "_sell"))},
        }
    )
    g = g.withColumns(
        {
            "high_price": F.col("open_price") + F.col("high_add"),
            "low_price": F.col("open_price") + F.col("low_add"),
            "close_price": F.col("open_price") + F.col("close_add"),
            **{v: F.coalesce(F.col(v), F.lit(0)).cast("long") for v in S.VOLUME_COLUMNS},
            "quarter": quarter_label("local_time"),
        }
    )
    return g.select(*S.BAR_COLUMNS)

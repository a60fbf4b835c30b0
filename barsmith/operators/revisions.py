"""What was known of each bar and when, and which bars never came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.clocks import clock_to_utc, utc_to_clock
from ..session import StagedTable
from . import chunked
from .dims import bounded_broadcast

VALUES = ["contract", "open_price", "high_price", "low_price", "close_price", "buy_vol", "sell_vol"]
#: Days of different calendars up to which their slots are sent to all tasks; a list of five-minute slots takes about 5 KB.
LISTED_DAYS = 20_000
#: What days with the same slots have in common: date, number of slots and sum of their hashes.
DAY_KIND = ["day", "n", "hashes"]


def bar_revision_history(feed: DataFrame) -> DataFrame:
    """Every version of every bar with the time span in which it was the known one.

    Of deliveries received at the same time the greatest ``bar_id`` counts. A
    delivery that repeats the values of the one before starts no new version.
    The windows hold the deliveries of one bar.
    """
    values = [S.nan_to_null(c).alias(c) if c.endswith("_price") else F.col(c) for c in VALUES]
    key = ["contract_name", "utc_time"]
    last = feed.groupBy(*key, "received_at").agg(F.max_by(F.struct(*values), "bar_id").alias("v"))
    bar = Window.partitionBy(*key).orderBy("received_at")
    first = F.row_number().over(bar) == 1
    changed = last.withColumn("changed", first | ~F.col("v").eqNullSafe(F.lag("v").over(bar))).where("changed")
    numbered = changed.withColumns({"version": F.row_number().over(bar), "known_to": F.lead("received_at").over(bar)})
    return numbered.select(*key, "version", F.col("received_at").alias("known_from"), "known_to", "v.*")


def missing_bar_spans(calendar: DataFrame, feed: DataFrame) -> DataFrame:
    """Longest runs of open calendar slots for which a series has no delivery.

    A run goes on over closed hours and days. Slots and deliveries meet as one
    row per series and day, which lists the day's runs between its deliveries.
    Only the runs at its ends can go on in other days, so only these are put
    together.
    """
    days, lists = _open_days(calendar.where(F.col("market_hour") == "open"))
    there = feed.groupBy("contract_name", F.to_date("utc_time").alias("day")).agg(F.collect_set("utc_time").alias("there"))
    # The lists come last, so that they are not shuffled with the days.
    listed = days.join(there, ["contract_name", "day"], "left").join(bounded_broadcast(lists, LISTED_DAYS), DAY_KIND)
    runs = StagedTable(listed.select("contract_name", "day", _day_runs().alias("runs")), "missing-in-days").rows

    n = F.size("runs")
    inner = runs.select("contract_name", F.explode(F.slice("runs", F.lit(2), F.greatest(n - 2, F.lit(0)))).alias("r"))
    ends = runs.select("contract_name", "day", F.get("runs", F.lit(0)).alias("first"), F.when(n > 1, F.get("runs", n - 1)).alias("last"))
    # The run at the start of a day belongs to the latest day before it with a delivery.
    earlier = Window.partitionBy("contract_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("begun", F.last(F.when(F.col("last").isNotNull(), F.col("day")), ignorenulls=True).over(earlier))
    both = F.array(F.struct("begun", F.col("first").alias("r")), F.struct(F.col("day").alias("begun"), F.col("last").alias("r")))
    joined = ends.select("contract_name", F.inline(both)).where("r.slots > 0").groupBy("contract_name", "begun")
    whole = joined.agg(F.min("r.first_time").alias("first_time"), F.max("r.last_time").alias("last_time"), F.sum("r.slots").alias("slots"))
    return inner.where("r.slots > 0").select("contract_name", "r.*").unionByName(whole.drop("begun"))


def _open_days(slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The days of each series, and the times of their slots in order (``slots``) and in reverse (``back``).

    Most series share their slots with others. A day's slots are told apart by
    their number and the sum of their hashes, and listed from one series only.
    """
    slots = slots.select("contract_name", "utc_time", F.to_date("utc_time").alias("day"))
    # Of each hash 44 bits count, so that the sum of a day's slots fits a long.
    hashes = F.sum(F.shiftright(F.xxhash64("utc_time"), 20)).alias("hashes")
    days = StagedTable(slots.groupBy("contract_name", "day").agg(F.count(F.lit(1)).alias("n"), hashes), "open-days").rows
    shown = days.groupBy(*DAY_KIND).agg(F.min("contract_name").alias("shown")).withColumnRenamed("day", "on")
    listed = slots.join(bounded_broadcast(shown), F.col("contract_name").eqNullSafe(F.col("shown")) & (F.col("day") == F.col("on")))
    times = F.sort_array(F.collect_list("utc_time"))
    lists = StagedTable(listed.groupBy(*DAY_KIND).agg(times.alias("slots"), F.reverse(times).alias("back")), "slot-lists").rows
    return days, lists


def _day_runs() -> Column:
    """Runs of a day's ``slots`` before, between and after those that are ``there``; empty ones have no slots."""
    there = F.sort_array(F.array_intersect("slots", F.coalesce("there", F.array().cast("array<timestamp_ntz>"))))
    starts = F.concat(F.array(F.lit(1).cast("long")), F.transform(there, lambda t: F.size("slots") + 2 - F.array_position("back", t)))
    stops = F.concat(F.transform(there, lambda t: F.array_position("slots", t) - 1), F.array(F.size("slots").cast("long")))

    def run(start: Column, stop: Column) -> Column:
        time = lambda place: F.get("slots", (place - 1).cast("int"))
        n = stop - start + 1
        return F.struct(F.when(n > 0, time(start)).alias("first_time"), F.when(n > 0, time(stop)).alias("last_time"), n.alias("slots"))

    return F.zip_with(starts, stops, run)


def closes_known_then(feed: DataFrame, days: DataFrame, zones: DataFrame, hour: int = 17) -> DataFrame:
    """Each series' latest close as it was known at ``hour`` of every open date, beside today's value.

    Two times matter: a bar must lie before the decision, and the version of it
    that counts must have been received by then. A version answers the decisions
    from the moment it is known until it is replaced or a newer bar is known for
    good. These spans are short, so few of them hold a decision, and only those
    are matched with dates: versions and decisions never meet in bulk.
    """
    tick = F.make_dt_interval(secs=F.lit(0.000001))
    close = S.nan_to_null("close_price")
    received = feed.groupBy("contract_name", "utc_time", "received_at").agg(F.max_by(close, "bar_id").alias("close"))
    bar = Window.partitionBy("contract_name", "utc_time").orderBy("received_at")
    whole = bar.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    versions = received.withColumns({"replaced": F.lead("received_at").over(bar), "current_close": F.last("close").over(whole)})
    versions = versions.where(F.col("close").isNotNull()).withColumn("known", F.greatest("received_at", F.col("utc_time") + tick))
    # From here on the bar has a close at every later moment.
    versions = versions.withColumn("lasting", F.when(F.col("replaced").isNull(), F.col("known")))
    spans = chunked.least_later(StagedTable(versions, "close-versions").rows, "lasting", "newer", order=["utc_time", "received_at"])

    listed = zones.select("zone", "tz").dropDuplicates(["zone"])
    series = feed.groupBy("contract_name").agg(F.min_by("zone", "bar_id").alias("zone")).join(listed, "zone")
    opened = days.where(F.col("market_day") == "open").select("zone", "date").distinct()

    def decision(utc: Column) -> Column:
        """The date of the first decision at or after an instant."""
        return F.to_date(utc_to_clock(utc, F.col("tz")) + F.make_dt_interval(hours=F.lit(24 - hour)) - tick)

    until = F.date_sub(decision(F.least("replaced", "newer")), 1)
    placed = spans.join(bounded_broadcast(series), "contract_name").withColumns(
        {"first": decision(F.col("known")), "last": F.coalesce(until, days.select(F.max("date")).scalar())}
    )
    asked = placed.where("first <= last").withColumn("date", F.explode(F.sequence("first", "last"))).join(bounded_broadcast(opened), ["zone", "date"])
    answer = F.max_by(F.struct("utc_time", "close", "current_close", "tz"), "utc_time").alias("b")
    decided = clock_to_utc(F.col("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour)), F.col("b.tz"))
    return asked.groupBy("contract_name", "date").agg(answer).select(
        "contract_name",
        "date",
        decided.alias("decided_at"),
        F.col("b.utc_time").alias("bar_time"),
        F.col("b.close").alias("known_close"),
        F.col("b.current_close"),
    )

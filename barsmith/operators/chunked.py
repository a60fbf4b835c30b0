"""Roll adjustment split into time chunks of each series.

A window over a whole series runs in one task, so a series holding a large
share of the bars (or a table with few series) leaves the cluster idle while
a handful of tasks work. Here every series is cut into chunks (one per local
month by default) and all row-level work runs in windows partitioned by
series *and* chunk: a series spreads over as many tasks as it has months.

What a row needs from earlier chunks comes from one pass over the chunk's
rows, reduced to one small summary row per chunk:

* the last non-null close and contract label, carried into later chunks, and
  the first non-null close (the series' start price is the first of these);
* the product of ``1 + r`` over the chunk's open bars whose return does not
  depend on earlier chunks;
* a short list of *candidate* bars: the bar whose return divides by the close
  carried in from earlier chunks, and the first open bar of each contract
  label seen in the chunk (a contract's first open bar has its return set to
  zero on the adjusted basis).

On the summary table (series x months, small), in one partitioning by
series, the carried values are filled forward across chunks, each contract's
first open bar is found among the candidates, and the products of earlier
chunks are taken. A final pass per
chunk joins its summary row, keyed on series and chunk like the rows
themselves, and compounds within the chunk. The rows are staged once, so both
passes read them without recomputing the bars. The result equals that of one
window over the whole series, up to floating-point rounding of the products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..session import StagedTable

KEY = ["_group", "_chunk"]
ROLL_INPUT = ["contract_name", "local_time", "close_price", "contract", "market_hour"]


def chunk_of(ts: str = "local_time", unit: str = "month") -> Column:
    """Chunk number of a time: months (or days) since year 0 / 1970.

    Rows without a time form the first chunk, as nulls sort first.
    """
    t = F.col(ts)
    if unit == "month":
        return F.coalesce((F.year(t) * 12 + F.month(t)).cast("int"), F.lit(-(2**31)))
    if unit == "day":
        return F.coalesce(F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")), F.lit(-(2**31)))
    raise ValueError(f"unit must be month or day, not {unit!r}")


def _within(order: str = "local_time"):
    return Window.partitionBy(*KEY).orderBy(order)


def _running(order: str = "local_time"):
    return _within(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _chunks():
    return Window.partitionBy("_group").orderBy("_chunk")


def _growth(close: Column, prev: Column) -> Column:
    """``1 + r`` for a close-to-close return, ``r`` 0 where it is undefined."""
    return 1.0 + F.coalesce(F.try_divide(close, prev) - 1.0, F.lit(0.0))


def group_of(keys) -> Column:
    """The values of ``keys`` as one struct, which equals itself in joins even
    where a value is null, so rows with a null key stay."""
    return F.struct(*_names(keys))


def chunked_rows(bars: DataFrame, carry=(), unit: str = "month") -> DataFrame:
    """The bars with their group and chunk number, staged, since both passes read them."""
    S.require(bars, ROLL_INPUT, "bars")
    rows = StagedTable(bars.select(*dict.fromkeys([*ROLL_INPUT, *carry])), "bars").rows
    return rows.withColumns({"_group": group_of("contract_name"), "_chunk": chunk_of("local_time", unit)})


def chunk_summaries(rows: DataFrame) -> DataFrame:
    """One row per series and chunk that says what the chunk's rows do to later ones."""
    t, place = F.col("local_time"), F.struct("local_time")
    is_open = F.col("market_hour") == "open"
    run = _running()
    inner = rows.select(*KEY, "local_time", "close_price", "contract", "market_hour").withColumns(
        {
            "_cin": F.last("close_price", ignorenulls=True).over(run),
            "_kin": F.last("contract", ignorenulls=True).over(run),
        }
    )
    inner = inner.withColumn("_pin", F.lag("_cin").over(_within()))
    inner = inner.withColumns(
        {
            # The first bar with a close in the chunk divides by the carried close.
            "_is_f": F.col("_cin").isNotNull() & F.col("_pin").isNull(),
            "_fac": _growth(F.col("_cin"), F.col("_pin")),
            "_first": F.coalesce(t == F.min(F.when(is_open, t)).over(Window.partitionBy(*KEY, "_kin")), F.lit(False)),
        }
    )
    inner = inner.withColumn("_cand", is_open & (F.col("_is_f") | F.col("_first")))
    return inner.groupBy(*KEY).agg(
        F.max_by("close_price", F.when(F.col("close_price").isNotNull(), place)).alias("_last_close"),
        F.min_by("close_price", F.when(F.col("close_price").isNotNull(), place)).alias("_first_close"),
        F.max_by("contract", F.when(F.col("contract").isNotNull(), place)).alias("_last_contract"),
        F.coalesce(F.product(F.when(is_open & ~F.col("_cand"), F.col("_fac"))), F.lit(1.0)).alias("_g"),
        F.collect_list(
            F.when(
                F.col("_cand"),
                F.struct(t.alias("t"), F.col("_kin").alias("label"), "_is_f", "_fac", "_first"),
            )
        ).alias("_cands"),
    )


def carried_in(chunk: DataFrame) -> DataFrame:
    """What the rows of every chunk need from earlier ones, from the series' chunk summaries.

    Works on the summary rows of one series at a time, in chunk order: one
    small exchange by series.
    """
    before = _chunks().rowsBetween(Window.unboundedPreceding, -1)
    every = _chunks().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chunk = chunk.withColumns(
        {
            "_carry_close": F.last("_last_close", ignorenulls=True).over(before),
            "_carry_contract": F.last("_last_contract", ignorenulls=True).over(before),
            "c0": F.first("_first_close", ignorenulls=True).over(every),
        }
    )
    # Candidates with their label resolved (the prefix of a chunk takes the
    # carried contract) and the growth of the carried-close bar settled.
    carried_growth = _growth(F.col("_first_close"), F.col("_carry_close"))
    chunk = chunk.withColumn(
        "_res",
        F.transform(
            "_cands",
            lambda c: F.struct(
                c["t"].alias("t"),
                F.coalesce(c["label"], F.col("_carry_contract")).alias("label"),
                c["_first"].alias("first"),
                F.when(c["_is_f"], carried_growth).otherwise(c["_fac"]).alias("fac"),
            ),
        ),
    )
    # Labels whose first open bar lies in an earlier chunk.
    firsts = F.transform(F.filter("_res", lambda c: c["first"]), lambda c: c["label"])
    chunk = chunk.withColumn("_seen", F.flatten(F.collect_list(firsts).over(before)))

    def is_start(c):
        earlier_here = F.exists(
            "_res", lambda d: d["first"] & d["label"].eqNullSafe(c["label"]) & (d["t"] < c["t"])
        )
        seen = F.exists("_seen", lambda x: x.eqNullSafe(c["label"]))
        return c["first"] & ~seen & ~earlier_here

    one = F.lit(1.0)
    chunk = chunk.select(
        *KEY,
        "_carry_close",
        "_carry_contract",
        "c0",
        F.transform(F.filter("_res", is_start), lambda c: F.struct(c["label"].alias("label"), c["t"].alias("t"))).alias("_starts"),
        (F.col("_g") * F.aggregate("_res", one, lambda acc, c: acc * c["fac"])).alias("_p"),
        (F.col("_g") * F.aggregate("_res", one, lambda acc, c: acc * F.when(is_start(c), one).otherwise(c["fac"]))).alias("_pa"),
    )
    return chunk.select(
        *KEY,
        "_carry_close",
        "_carry_contract",
        "c0",
        "_starts",
        F.coalesce(F.product("_p").over(before), one).alias("_prior"),
        F.coalesce(F.product("_pa").over(before), one).alias("_prior_adj"),
    )


def neutralized(bars: DataFrame, carry=(), unit: str = "month") -> DataFrame:
    """Open bars with ``_contract``, ``rtn``, ``rtn_adj`` and ``_start`` (a
    contract's first open bar), computed chunk by chunk, plus what
    compounding needs: ``c0``, ``_prior`` and ``_prior_adj`` of the chunk."""
    rows = chunked_rows(bars, carry, unit)
    return neutralized_rows(rows, carried_in(chunk_summaries(rows)))


def neutralized_rows(rows: DataFrame, carried: DataFrame) -> DataFrame:
    """:func:`neutralized` for rows with their group and chunk, given what each chunk carries in."""
    # Only the summary moves: the rows keep their (series, chunk) partitioning,
    # so the windows below need no exchange and no task holds a whole series.
    joined = rows.join(carried.hint("shuffle_hash"), KEY)
    run = _running()
    filled = joined.withColumns(
        {
            "_close": F.coalesce(F.last("close_price", ignorenulls=True).over(run), F.col("_carry_close")),
            "_contract": F.coalesce(F.last("contract", ignorenulls=True).over(run), F.col("_carry_contract")),
        }
    )
    prev = F.coalesce(F.lag("_close").over(_within()), F.col("_carry_close"))
    opened = filled.withColumn("rtn", _growth(F.col("_close"), prev) - 1.0).where(F.col("market_hour") == "open")
    started = F.exists("_starts", lambda s: s["label"].eqNullSafe(F.col("_contract")) & (s["t"] == F.col("local_time")))
    return opened.withColumn("_start", started).withColumn(
        "rtn_adj", F.when(F.col("_start"), F.lit(0.0)).otherwise(F.col("rtn"))
    )


def roll_adjustment(bars: DataFrame, carry=(), unit: str = "month") -> DataFrame:
    """Roll-adjusted (``adj``) and unadjusted (``unadj``) close on open bars,
    computed chunk by chunk; see the module notes."""
    return compounded(neutralized(bars, carry, unit), carry)


def compounded(flagged: DataFrame, carry=()) -> DataFrame:
    """Both prices of the bars that :func:`neutralized` returns."""
    run = _running()
    return flagged.where(F.col("c0").isNotNull()).select(
        "contract_name",
        "local_time",
        F.col("_contract").alias("contract"),
        (F.col("c0") * F.col("_prior") * F.product(1.0 + F.col("rtn")).over(run)).alias("unadj"),
        (F.col("c0") * F.col("_prior_adj") * F.product(1.0 + F.col("rtn_adj")).over(run)).alias("adj"),
        *carry,
    )


# ---------------------------------------------------------------- generic scans
#
# Forward fill, backward fill and running products over a series, split the
# same way: a per-chunk summary, a carry from the other chunks of the series
# (a window over the small summary), then a window inside each chunk.


def _names(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def running_frame(key="contract_name", order="local_time", descending: bool = False):
    """Rows from a group's first row (its last, when ``descending``) up to
    and including the current one."""
    orders = [F.col(o).desc() if descending else F.col(o) for o in _names(order)]
    w = Window.partitionBy(*_names(key)).orderBy(*orders)
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _keyed(df: DataFrame, key, order, unit: str):
    """``df`` with its chunk (from the first ordering column), the summary
    window over a group's chunks, and the ordering inside a chunk."""
    orders = _names(order)
    rows = df.withColumns({"_group": group_of(key), "_chunk": chunk_of(orders[0], unit)})
    return rows, F.struct(*orders), _chunks(), Window.partitionBy(*KEY).orderBy(*orders)


def forward_fill(df: DataFrame, columns, key="contract_name", order="local_time", unit: str = "month") -> DataFrame:
    """Each NULL in ``columns`` takes the latest earlier non-NULL value of its group."""
    rows, t, over_chunks, inside = _keyed(df, key, order, unit)
    summary = rows.groupBy(*KEY).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), t)).alias(f"_last_{c}") for c in columns]
    )
    before = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *KEY, *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_in_{c}") for c in columns]
    )
    run = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(carry.hint("shuffle_hash"), KEY)
    return joined.withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(run), F.col(f"_in_{c}")) for c in columns}
    ).select(*df.columns)


def backward_fill(df: DataFrame, columns, key="contract_name", order="local_time", unit: str = "month") -> DataFrame:
    """Each NULL in ``columns`` takes the earliest later non-NULL value of its group."""
    rows, t, over_chunks, inside = _keyed(df, key, order, unit)
    summary = rows.groupBy(*KEY).agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), t)).alias(f"_first_{c}") for c in columns]
    )
    after = over_chunks.rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        *KEY, *[F.first(f"_first_{c}", ignorenulls=True).over(after).alias(f"_in_{c}") for c in columns]
    )
    # A descending running frame: one pass per chunk.
    ahead = running_frame(KEY, order, descending=True)
    joined = rows.join(carry.hint("shuffle_hash"), KEY)
    return joined.withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(ahead), F.col(f"_in_{c}")) for c in columns}
    ).select(*df.columns)


def running_product(df: DataFrame, factor: Column, name: str, key="contract_name", order="local_time", unit: str = "month") -> DataFrame:
    """Add ``name``: the product of ``factor`` over the group's rows up to and
    including the current one (NULL factors are skipped)."""
    rows, _, over_chunks, inside = _keyed(df.withColumn("_factor", factor), key, order, unit)
    summary = rows.groupBy(*KEY).agg(F.product("_factor").alias("_g"))
    before = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(*KEY, F.coalesce(F.product("_g").over(before), F.lit(1.0)).alias("_prior"))
    run = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(prior.hint("shuffle_hash"), KEY)
    product = F.col("_prior") * F.coalesce(F.product("_factor").over(run), F.lit(1.0))
    return joined.withColumn(name, product).select(*df.columns, name)


def close_returns(df: DataFrame, key="contract_name", order="local_time", unit: str = "month") -> DataFrame:
    """Add ``rtn``: close-to-close return over forward-filled closes, 0 where
    undefined; the first bar of a chunk divides by the close carried in."""
    rows, t, over_chunks, inside = _keyed(df, key, order, unit)
    summary = rows.groupBy(*KEY).agg(
        F.max_by("close_price", F.when(F.col("close_price").isNotNull(), t)).alias("_last")
    )
    before = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*KEY, F.last("_last", ignorenulls=True).over(before).alias("_in"))
    run = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(carry.hint("shuffle_hash"), KEY)
    filled = joined.withColumn("_close", F.coalesce(F.last("close_price", ignorenulls=True).over(run), F.col("_in")))
    prev = F.coalesce(F.lag("_close").over(inside), F.col("_in"))
    return filled.withColumn("rtn", _growth(F.col("_close"), prev) - 1.0).select(*df.columns, "rtn")


def row_places(df: DataFrame, key="contract_name", order="local_time", unit: str = "month") -> DataFrame:
    """Add ``_group`` and ``place``: the number of rows of the group before this one.

    ``df`` is read twice, so it should be a staged table.
    """
    rows, _, over_chunks, inside = _keyed(df, key, order, unit)
    counts = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    before = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select(*KEY, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    joined = rows.join(earlier.hint("shuffle_hash"), KEY)
    place = F.col("_earlier") + F.row_number().over(inside) - 1
    return joined.withColumn("place", place).select(*df.columns, "_group", "place")


def running_sum(df: DataFrame, value: str, name: str, key="contract_name", order="local_time", unit: str = "month") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and including the current one.

    ``df`` is read twice, so it should be a staged table.
    """
    rows, _, over_chunks, inside = _keyed(df, key, order, unit)
    sums = rows.groupBy(*KEY).agg(F.sum(value).alias("_sum"))
    before = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select(*KEY, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier"))
    joined = rows.join(earlier.hint("shuffle_hash"), KEY)
    run = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn(name, F.col("_earlier") + F.coalesce(F.sum(value).over(run), F.lit(0))).select(*df.columns, name)


def least_later(df: DataFrame, value: str, name: str, key="contract_name", order="local_time", unit: str = "month") -> DataFrame:
    """Add ``name``: the smallest ``value`` among the group's rows after this one.

    ``df`` is read twice, so it should be a staged table.
    """
    rows, _, over_chunks, _ = _keyed(df, key, order, unit)
    summary = rows.groupBy(*KEY).agg(F.min(value).alias("_least"))
    after = over_chunks.rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(*KEY, F.min("_least").over(after).alias("_in"))
    joined = rows.join(carry.hint("shuffle_hash"), KEY)
    behind = Window.partitionBy(*KEY).orderBy(*[F.col(o).desc() for o in _names(order)]).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(name, F.least(F.min(value).over(behind), F.col("_in"))).select(*df.columns, name)

"""Column layouts of the bar tables and checks that a DataFrame carries them.

Every operator declares the columns it reads; ``require`` fails fast with the
missing or mistyped names instead of letting Spark fail deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STR = T.StringType()
DBL = T.DoubleType()
LONG = T.LongType()
INT = T.IntegerType()
NTZ = T.TimestampNTZType()
DATE = T.DateType()

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
VOLUME_COLUMNS = ["buy_vol", "sell_vol"]

# The current-bars table: one row per series and local time.
BAR_FIELDS: list[tuple[str, T.DataType]] = [
    ("contract_name", STR),
    ("zone", STR),
    ("contract", STR),
    ("utc_time", NTZ),
    ("nyc_time", NTZ),
    ("local_time", NTZ),
    ("weekday", INT),
    ("market_day", STR),
    ("hour", INT),
    ("market_hour", STR),
    ("quarter", STR),
    ("open_price", DBL),
    ("high_price", DBL),
    ("low_price", DBL),
    ("close_price", DBL),
    ("buy_vol", LONG),
    ("sell_vol", LONG),
]
BAR_COLUMNS = [name for name, _ in BAR_FIELDS]

# Raw deliveries: the bar columns plus delivery bookkeeping.
FEED_FIELDS: list[tuple[str, T.DataType]] = (
    [("bar_id", LONG)] + BAR_FIELDS + [("received_at", NTZ), ("note", STR)]
)
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]

ZONE_FIELDS = [("zone", STR), ("tz", STR)]
MARKET_DAY_FIELDS = [("zone", STR), ("date", DATE), ("market_day", STR)]
INSTRUMENT_FIELDS = [("contract_name", STR), ("zone", STR), ("start_price", DBL)]
OBSERVATION_FIELDS = [
    ("obs_id", LONG),
    ("contract_name", STR),
    ("local_time", NTZ),
    ("rtn", DBL),
    ("high_add", DBL),
    ("low_add", DBL),
    ("close_add", DBL),
    ("buy_vol", LONG),
    ("sell_vol", LONG),
]
RETURN_EVENT_FIELDS = [
    ("event_id", LONG),
    ("contract_name", STR),
    ("local_time", NTZ),
    ("adjustment", DBL),
    ("reason", STR),
]


def struct_type(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def require(df: DataFrame, fields, what: str = "input") -> DataFrame:
    """Raise ``ValueError`` unless ``df`` has every named column with its type.

    ``fields`` is a list of names or of ``(name, type)`` pairs. Integer widths
    may be wider than asked (an int where a long is expected is accepted).
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing, wrong = [], []
    for item in fields:
        name, want = (item, None) if isinstance(item, str) else item
        if name not in have:
            missing.append(name)
        elif want is not None and not _compatible(have[name], want):
            wrong.append(f"{name} is {have[name].simpleString()}, expected {want.simpleString()}")
    if missing or wrong:
        parts = []
        if missing:
            parts.append("missing columns " + ", ".join(missing))
        if wrong:
            parts.append("; ".join(wrong))
        raise ValueError(f"{what}: " + "; ".join(parts))
    return df


def _compatible(have: T.DataType, want: T.DataType) -> bool:
    if have == want:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(want, T.LongType) and isinstance(have, integral):
        return True
    if isinstance(want, T.DoubleType) and isinstance(have, (T.FloatType,) + integral):
        return True
    return False


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN turned into SQL NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, columns=PRICE_COLUMNS) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def conform(df: DataFrame, fields) -> DataFrame:
    """Select ``fields`` in order, cast to their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in fields])

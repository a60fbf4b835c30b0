"""Price arithmetic, identifier parsing and null handling as column expressions.

Division goes through ``try_divide`` so a zero close gives NULL rather than
an error (ANSI mode) or infinity (as pandas would).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import nan_to_null


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relative_range(high, low, close) -> Column:
    """``(high - low) / close``; NULL when any is NULL or close is 0.

    Not Wilder's true range: the previous close plays no part.
    """
    return F.try_divide(_col(high) - _col(low), _col(close))


def ratio_return(last, first) -> Column:
    """``last / first - 1``; NULL when undefined."""
    return F.try_divide(_col(last), _col(first)) - F.lit(1.0)


def percent_change(last, first) -> Column:
    return F.lit(100.0) * ratio_return(last, first)


def row_mean(*cols) -> Column:
    """Mean across columns ignoring NULLs; NULL when all are NULL."""
    cs = [_col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs), F.lit(0.0))
    count = sum((F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cs), F.lit(0))
    return F.try_divide(total, F.nullif(count, F.lit(0)).cast("double"))


def price_math(open_, high, low, close) -> dict[str, Column]:
    """Ratio, percent change, absolute body, half-even rounding and row mean."""
    o, h, lo, c = (nan_to_null(x) for x in (open_, high, low, close))
    return {
        "ratio": relative_range(h, lo, c),
        "pct": percent_change(c, o),
        "abs_body": F.abs(c - o),
        "rounded": F.bround(c, 2),
        "mean_ohlc": row_mean(o, h, lo, c),
    }


def series_of_contract(contract) -> Column:
    """Text before the last ``_`` of a contract label; underscores inside stay."""
    return F.regexp_extract(_col(contract), r"^(.*)_[^_]*$", 1)


def number_of_contract(contract) -> Column:
    """The integer after the last ``_``; NULL when it is not a whole number."""
    return F.regexp_extract(_col(contract), r"_([^_]*)$", 1).try_cast("int")


def zone_of_series(series) -> Column:
    """Series name with its digits removed, such as ``NYC`` from ``NYC1``."""
    return F.translate(_col(series), "0123456789", "")


def contract_label(series, number) -> Column:
    """``<series>_<number>``."""
    return F.concat_ws("_", _col(series), _col(number).cast("string"))

"""Small dimension tables: checked broadcast and scalar subqueries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row limit below which a dimension is broadcast. Zones and market days are
# bounded by the number of markets and the calendar span, never by bar volume.
BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows.

    The check counts the rows (cheap for a dimension). Beyond the bound the
    table is returned as it is and Spark plans a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scalar(df: DataFrame) -> Column:
    """A one-row, one-column aggregate used as a scalar subquery in a filter."""
    return df.scalar()

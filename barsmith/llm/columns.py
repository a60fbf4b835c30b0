"""Turning a Python function of one value into a column expression."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

#: Results packed at once.
PACKED = 500
#: Rows that Spark hands to Python at once where they are whole texts; its default of 10,000 suits numbers.
TEXTS_PER_BATCH = 1_000


def limit_text_batches(spark: SparkSession) -> None:
    """Has the session hand whole texts to Python in smaller batches. It changes memory use, not results."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def each_value(fn: Callable, returns: str) -> Callable[[Column], Column]:
    """An Arrow-batched column function that applies ``fn`` to every value.

    ``returns`` is the result type as DDL; for a list of fields, ``fn`` returns
    a tuple of them. Values are read from the Arrow batch one at a time and
    results packed some at a time, so a batch of long texts is never held twice;
    memory that a batch has used goes back to the system after it.
    """
    result = DataType.fromDDL(returns)
    kind = to_arrow_type(result)
    names = result.fieldNames() if isinstance(result, StructType) else None

    def apply(column: pa.Array) -> pa.Array:
        packed = [pa.array([], kind)]
        for start in range(0, len(column), PACKED):
            found = (fn(_value(v)) for v in column.slice(start, PACKED))
            packed.append(pa.array((dict(zip(names, x)) for x in found) if names else found, kind))
        whole = pa.concat_arrays(packed)
        del packed
        pa.default_memory_pool().release_unused()
        return whole

    return F.arrow_udf(apply, result)


def _value(value: pa.Scalar):
    """A Python value; lists of integers come as NumPy arrays."""
    if pa.types.is_list(value.type) and pa.types.is_integer(value.type.value_type) and value.is_valid:
        return value.values.to_numpy()
    return value.as_py()

"""Writing bar tables and sample extracts.

Bar tables are written as Parquet partitioned by zone and local year, so a
reader that filters on a zone or a time range touches only those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..session import StagedTable

PARTITIONS = ("zone", "year")


def with_partition_columns(bars: DataFrame, clock: str = "local_time") -> DataFrame:
    return bars.withColumn("year", F.year(clock))


def write_bars(bars: DataFrame, path: str, clock: str = "local_time") -> None:
    """Write a bar table partitioned by zone and local year, replacing ``path``.

    Rows are rebalanced on the partition columns first: each folder is
    written by few tasks (few files), and adaptive execution splits a folder
    that holds a large share of the rows (a busy zone) over several tasks.
    """
    out = with_partition_columns(bars, clock).hint("rebalance", *PARTITIONS)
    out.write.mode("overwrite").partitionBy(*PARTITIONS).parquet(path)


def read_partitioned_bars(spark: SparkSession, path: str, columns=S.BAR_COLUMNS) -> DataFrame:
    """Read a table written by :func:`write_bars` back with its bar columns."""
    return spark.read.parquet(path).select(*columns)


def write_parquet(df: DataFrame, path: str, partition_by=()) -> None:
    """Save ``df`` as Parquet at ``path``, creating folders and replacing earlier output."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def export_sample(df: DataFrame, folder: str, name: str) -> tuple[str, str]:
    """Write the same rows as Parquet and as CSV with a header row.

    Returns the two paths. No row-number column is added; NULLs are empty
    CSV fields. Earlier output at the same paths is replaced.
    """
    base = f"{folder.rstrip('/')}/{name}"
    pq, csv = f"{base}.parquet", f"{base}.csv"
    df.write.mode("overwrite").parquet(pq)
    df.write.mode("overwrite").option("header", True).csv(csv)
    return pq, csv


def read_csv_like(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Read CSV written by :func:`export_sample` with the Parquet file's types."""
    schema = spark.read.parquet(parquet_path).schema
    return spark.read.schema(schema).option("header", True).csv(csv_path)


def sample_extracts(bars: DataFrame, folder: str, year_name: str = "bars_year_sample", month_name: str = "bars_month_sample") -> DataFrame:
    """Write the one-year and one-month extracts as Parquet and CSV.

    The year extract holds the bars of the table's greatest local year; the
    month extract its earliest month. Returns both, with column ``extract``.
    """
    from ..operators.reshape import first_month, latest_year

    # The bars are worked out once, and each later step reads what is written.
    base, spark = folder.rstrip("/"), bars.sparkSession
    staged = StagedTable(bars, "extract-bars")
    export_sample(latest_year(staged.rows), folder, year_name)
    staged.drop()
    y = spark.read.parquet(f"{base}/{year_name}.parquet")
    export_sample(first_month(y), folder, month_name)
    m = spark.read.parquet(f"{base}/{month_name}.parquet")
    return y.select(F.lit("year").alias("extract"), *bars.columns).unionByName(
        m.select(F.lit("month").alias("extract"), *bars.columns)
    )

"""Physical-plan properties the jobs rely on at scale."""

import re

from barsmith.plans import jobs


def scan_schema(df) -> str:
    """The scans' read schemas, printed in full."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    return " ".join(re.findall(r"ReadSchema: (struct<[^\n]*?>)", plan))


def test_bar_scan_reads_only_named_columns(spark, sf001):
    read = scan_schema(jobs.bars(spark, sf001, jobs.ROLL_INPUT))
    assert "close_price" in read and "market_hour" in read
    for unused in ("open_price", "high_price", "buy_vol", "sell_vol", "note", "weekday"):
        assert unused not in read


def test_all_bar_columns_when_none_named(spark, sf001):
    read = scan_schema(jobs.bars(spark, sf001))
    for col in ("open_price", "buy_vol", "sell_vol", "weekday"):
        assert col in read
    assert "note" not in read


def physical(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_broadcast_only_under_its_bound(spark):
    from barsmith.operators.dims import bounded_broadcast

    facts = spark.range(1000).selectExpr("id % 3 AS k", "id")
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k long, name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in physical(facts.join(bounded_broadcast(dim, max_rows=3), "k"))
        assert "BroadcastHashJoin" not in physical(facts.join(bounded_broadcast(dim, max_rows=2), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_chunked_summaries_join_without_broadcasting_bars(spark, sf001):
    from barsmith.operators import chunked

    plan = physical(chunked.roll_adjustment(jobs.bars(spark, sf001, jobs.ROLL_INPUT)))
    assert "ShuffledHashJoin" in plan
    assert "BroadcastHashJoin" not in plan

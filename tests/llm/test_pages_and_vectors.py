"""Web archives as round trips, and nearest neighbours against comparing everything."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import archives, neighbours
from barsmith.session import work_path

NESTED = "before WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\n after"  # made up: a page that shows a record


def test_archive_round_trip(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/1", long), (2, "http://a/2", NESTED), (3, None, None), (4, "http://a/4", long), (5, "x\r\ny", ""), (6, "http://a/6", "short"), (7, "http://a/7", "short"), (8, "http://a/8", NESTED * 20), (8, "http://a/8", NESTED * 20), (None, "u", "nameless")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    folder = work_path(spark, "test-archives")
    archives.write_archives(pages.repartition(3), folder)
    got = archives.read_archives(spark, folder).collect()
    key = lambda r: (r[0] or 0, str(r[1]))
    want = sorted(((k, "revisit" if k == 1 else "response", 4 if k == 1 else None, None if k == 1 else html or "", len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest()) for k, _, html in rows), key=key)
    assert sorted(((r["key"], r["record_type"], r["refers_to"], r["payload"], r["payload_bytes"], r["payload_digest"]) for r in got), key=key) == want


def test_archive_read_in_small_splits(spark):
    """Tasks that start in the middle of a file agree on its records."""
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"page {i} " + NESTED * (i % 4)) for i in range(300)], "page_id long, url string, html string")
    folder = work_path(spark, "test-archives")
    archives.write_archives(pages.coalesce(1), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = {r["key"]: r["payload"] for r in archives.read_archives(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {r["page_id"]: r["html"] for r in pages.collect()}


def test_no_record_is_lost_when_splits_change(spark):
    """The number of cores, and with it the splits of a file, may change before the records are read."""
    pages = spark.range(3_000).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.expr("concat(id, repeat(' some text', 300))").alias("html"))
    folder = work_path(spark, "test-archives")
    archives.write_archives(pages.coalesce(1), folder)
    setting = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(setting, "4")
    try:
        records = archives.read_archives(spark, folder)
        spark.conf.set(setting, "8")
        assert sorted(r.key for r in records.select("key").collect()) == list(range(3_000))
    finally:
        spark.conf.unset(setting)


def test_no_pages(spark):
    folder = work_path(spark, "test-archives")
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert archives.read_archives(spark, folder).count() == 0


def exact(rows, queries, k):
    ids, vectors = zip(*rows)
    vectors = np.array(vectors, np.float64)
    out = {}
    for q, v in queries:
        scores = vectors @ np.array(v, np.float64)
        order = sorted((i for i in range(len(ids)) if ids[i] != q), key=lambda i: (-round(scores[i], 9), ids[i]))[:k]
        out[q] = [ids[i] for i in order]
    return out


def found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append(r["id"])
    return out


def test_recall_with_vectors_of_any_length(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6_000, 16)) * rng.uniform(0.2, 2, (6_000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got, want = found(neighbours.search(table, table.where("vec_id % 100 = 0"), 20)), exact(rows, rows[::100], 20)
    assert all(len(g) == 20 for g in got.values()) and got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.9


@pytest.mark.parametrize("passes", [1, 3])
def test_no_neighbour_is_missed(spark, monkeypatch, passes):
    """Vectors without any structure, where no shortcut leads to the nearest ones."""
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_PASS", 40 * 64 // passes + 1)
    x = np.random.default_rng(2).normal(size=(20_000, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(neighbours.search(table, table.where("vec_id % 500 = 0"), 20)) == exact(rows, rows[::500], 20)


def test_one_long_vector_hides_no_others(spark):
    x = np.random.default_rng(3).normal(size=(3_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 100
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(neighbours.search(table, table.where("vec_id % 100 = 0"), 20)) == exact(rows, rows[::100], 20)


def test_odd_vectors(spark):
    good = [(i, [float(i % 5), 1.0]) for i in range(60)] + [(100 + i, [9.0, 9.0]) for i in range(40)]
    bad = [(200, None), (201, [0.0, 0.0]), (202, [float("nan"), 1.0]), (203, [float("inf"), 1.0]), (204, [None, 1.0]), (205, []), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(k, v, "x") for k, v in good + bad], "vec_id long, embedding array<double>, node string")
    assert found(neighbours.search(table, table, 5)) == exact(good, good, 5)
    few = table.where("vec_id < 3")
    assert found(neighbours.search(few, few, 5)) == exact(good[:3], good[:3], 5)


@pytest.mark.parametrize("keep", ["vec_id = 200", "false"])
def test_no_usable_vectors(spark, keep):
    table = spark.createDataFrame([(200, None)], "vec_id long, embedding array<double>").where(keep)
    assert neighbours.search(table, table, 5).count() == 0

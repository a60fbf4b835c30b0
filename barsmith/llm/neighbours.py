"""Nearest neighbours by inner product, found by comparing every query with every vector.

The vectors are dealt out to all cores. Each task goes through its part once,
with all queries in memory, multiplies blocks of both as matrices and keeps the
best vectors of each query; the best of all parts are the result. Nothing is
left out or rounded, so the neighbours are the true ones for any number of
vectors, any lengths and any distribution. Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import StagedTable

#: Components of the queries that go through the vectors together; more queries take further passes.
COMPONENTS_PER_PASS = 1 << 22
#: Scores computed at a time, and pairs whose components are multiplied one by one.
SCORES, PAIRS = 1 << 21, 1 << 14


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows ``id``, ``vector`` without nulls, zero vectors and components that are null or not finite."""
    value = F.col(vector).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(key).cast("long").alias("id"), value.alias("vector")).where("id is not null and vector is not null").where(~F.coalesce(bad, F.lit(True)) & F.exists(value, lambda x: x != 0))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), dimension)


def _products(queries: np.ndarray, vectors: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Inner products of some pairs, summed in the order of the components, so that equal scores come out equal."""
    parts = [slice(i, i + PAIRS) for i in range(0, len(row), PAIRS)]
    return np.concatenate([np.empty(0), *(np.cumsum(queries[row[p]] * vectors[column[p]], axis=1)[:, -1] for p in parts)])


def keep_best(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, near: np.ndarray, best: np.ndarray) -> None:
    """Updates the best ids (``near``) and scores (``best``) of each query, best first, with more vectors.

    Ties go to the smaller id. Places not taken yet have the score -inf.
    """
    most = near.shape[1]
    scores = queries @ vectors.T
    floor = best[:, -1]
    if len(ids) >= most and np.isneginf(floor).any():
        floor = np.maximum(floor, np.partition(scores, len(ids) - most, axis=1)[:, -most])
    # The order of summation changes a product by less than this.
    rounding = 4 * queries.shape[1] * np.finfo(float).eps * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    row, column = np.nonzero(scores >= (floor - rounding)[:, None])
    score = np.concatenate((best.ravel(), _products(queries, vectors, row, column)))
    found = np.concatenate((near.ravel(), ids[column]))
    row = np.concatenate((np.repeat(np.arange(len(queries)), most), row))
    order = np.lexsort((found, -score, row))
    starts = np.searchsorted(row[order], np.arange(len(queries)))
    chosen = order[starts[:, None] + np.arange(most)]
    near[:], best[:] = found[chosen], score[chosen]


def _compare(query_ids: np.ndarray, queries: np.ndarray, most: int):
    """A task that gives the ``most`` best of its vectors for each query."""

    def compare(batches):
        near, best = np.zeros((len(queries), most), np.int64), np.full((len(queries), most), -np.inf)
        for batch in batches:
            if batch.num_rows:
                ids, vectors = batch["node"].to_numpy(), _matrix(batch["vector"], queries.shape[1])
                step = max(1, SCORES // len(ids))
                for start in range(0, len(queries), step):
                    some = slice(start, start + step)
                    keep_best(queries[some], ids, vectors, near[some], best[some])
        for start in range(0, len(queries), 10_000):
            some = slice(start, start + 10_000)
            row, place = np.nonzero(best[some] > -np.inf)
            columns = (query_ids[some][row], near[some][row, place], best[some][row, place])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "node", "score"])

    return compare


def search(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of all ``vectors`` for each query, the query's own row left out.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. Vectors must have
    one length; the most frequent one is taken and vectors of another take no
    part. Queries that are null, zero or not finite have no result.
    """
    rows = usable(vectors, key, vector)
    common = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimension = common["d"] if common else 0
    rows = rows.where(F.size("vector") == dimension)
    classes = StagedTable(rows.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("n")), "distinct-vectors").rows

    wanted = StagedTable(usable(queries, key, vector).where(F.size("vector") == dimension).distinct(), "queries").rows
    passes = 1 + wanted.count() * dimension // COMPONENTS_PER_PASS
    dealt = classes.select("node", "vector").repartition(vectors.sparkSession.sparkContext.defaultParallelism)
    found = None
    for i in range(passes):
        asked = wanted.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow().combine_chunks()
        matrix = _matrix(asked["vector"].combine_chunks(), dimension) if len(asked) else np.empty((0, dimension))
        # The query's own row may be among the best, so one more is kept.
        compared = dealt.mapInArrow(_compare(asked["id"].to_numpy(), matrix, k + 1), "query_id long, node long, score double")
        part = StagedTable(compared, "nearest").rows
        found = found.unionByName(part) if found else part

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "node"))
    nearest = found.withColumn("place", place).where(F.col("place") <= k + 1)
    # Of equal vectors a query can use only the k + 1 with the smallest ids.
    turn = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    copies = rows.join(classes.where("n > 1"), "vector").select("node", "id").distinct()
    copies = copies.withColumn("turn", turn).where(F.col("turn") <= k + 1).groupBy("node").agg(F.collect_list("id").alias("ids"))
    every = nearest.join(copies, "node", "left").select("query_id", "score", F.explode(F.coalesce("ids", F.array("node"))).alias("id")).where("id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

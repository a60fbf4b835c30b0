"""Mixing sources to target weights by weighted fair queueing.

Every source shuffles its documents and lines them up, a second time after the
first if it may repeat. A document's virtual finish time is the number of words
of its source up to and including it, divided by the source's target. Serving
all documents in the order of finish times keeps every source at its target
share at any moment; the mix is the part of that order within the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.dims import bounded_broadcast
from ..session import StagedTable

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (3, 1, 2)
#: Words in the mix, as a share of all words.
BUDGET = 1.5
#: How often the mix may go through a source.
PASSES = 2
#: Rows summed up or sorted by one task.
ROWS_PER_BLOCK = 50_000
SEED = 17
#: Rows up to which the chosen documents are sent to all tasks instead of moving the texts to them.
BROADCAST_ROWS = 500_000


def source_targets(sources: DataFrame, weights: tuple[int, ...], budget: float, passes: int) -> DataFrame:
    """Adds to ``source``, ``source_size`` the words the mix should take of each source.

    The sources, by code point with null last, have the weights in turn. A
    target stops at ``passes`` times its source's size, and what is above is
    shared again by weight among the others. Once the sources are ordered by
    how soon they reach their limit, the level at which the others stop follows
    from running sums.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighted = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(passes))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = soonest.rowsBetween(Window.unboundedPreceding, -1)
    later = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = weighted.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(common * F.col("weight")).alias("target"))


def word_count(text: Column) -> Column:
    """Number of words in each text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """How often each document is in the mix.

    Returns ``key``, ``size`` (words), ``source_size``, ``target`` (of the
    document's source) and ``copies``, from 0 to ``passes``. The order within a
    source depends on the keys alone, so a rerun gives the same mix. Documents
    without words take no budget and are in the mix once. Repeated rows are
    separate documents; a null source is a source of its own. ``place`` is the
    hash that a document is shuffled by.
    """
    sizes = documents.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _place(key, text).alias("place"))
    rows = StagedTable(sizes, "mix-sizes").rows
    documents_in, words_in = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks = 1 + documents_in // ROWS_PER_BLOCK
    # A block holds the documents whose shuffled place lies in one range, so blocks follow one another.
    block = F.floor((F.shiftright("place", 1).cast("double") / float(2**63) + 0.5) * blocks).cast("long")
    rows = rows.withColumn("block", block)
    sums = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    earlier = F.sum("words").over(Window.partitionBy("source").orderBy("block")) - F.col("words")
    starts = sums.select(F.col("source").alias("s"), F.col("block").alias("b"), earlier.alias("start"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, passes)
    starts = starts.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")

    within = F.sum("size").over(Window.partitionBy("source", "block").orderBy("place", "size", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = rows.withColumn("upto", within).join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    queued = queued.select("key", "source", "size", "place", "source_size", "target", (F.col("start") + F.col("upto")).alias("upto"))
    queued = StagedTable(queued, "mix-queue").rows

    order = [_service_order(F.lit(p)) for p in range(passes)]
    too_late = _first_left_out(queued.where("size > 0").select("size", F.explode(F.array(*order)).alias("served")), budget * words_in, blocks)
    copies = sum((F.when(o < too_late, 1).otherwise(0) for o in order), F.lit(0))
    return queued.select(F.col("key").alias(key), "size", "source_size", "target", F.when(F.col("size") == 0, 1).otherwise(copies).alias("copies"), "place")


def mixed_documents(documents: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """The mix itself: every document as often as the mix takes it, with all its columns.

    Rows equal in key and text are taken equally often.
    """
    chosen = mix_sources(documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).alias("source")), "text", "source", "key", weights, budget, passes)
    chosen = StagedTable(chosen.groupBy("place").agg(F.max("copies").alias("copies")).where("copies > 0"), "mix").rows
    rows = documents.select(F.struct("*").alias("document"), _place(key, text).alias("place")).join(bounded_broadcast(chosen, BROADCAST_ROWS), "place")
    return rows.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def _place(key: str, text: str) -> Column:
    return F.xxhash64(F.lit(SEED), F.col(key), F.col(text))


def _service_order(a_pass: Column) -> Column:
    """Virtual finish time of a document's copy in one pass through its source, made unique by its place."""
    finish = F.try_divide(F.col("upto") + a_pass * F.col("source_size"), F.col("target"))
    return F.struct(finish.alias("finish"), F.col("place").alias("place"), a_pass.alias("pass"))


def _first_left_out(copies: DataFrame, budget: float, blocks: int) -> Column:
    """The first copy, in service order, that no longer fits the budget.

    The budget ends near finish time 1, when all sources reach their targets.
    Running sums over slices of time find the slice in which it ends, and only
    that slice is sorted.
    """
    sliced = copies.withColumn("slice", F.least(F.floor(F.col("served.finish") * blocks), F.lit(2 * blocks)).cast("long"))
    sums = sliced.groupBy("slice").agg(F.sum("size").alias("words"))
    ending = sums.withColumn("upto", F.sum("words").over(Window.orderBy("slice"))).where(F.col("upto") > budget).orderBy("slice").first()
    if ending is None:
        return F.struct(F.lit(float("inf")).alias("finish"), F.lit(0).cast("long").alias("place"), F.lit(0).alias("pass"))
    upto = F.sum("size").over(Window.orderBy("served").rowsBetween(Window.unboundedPreceding, Window.currentRow)) + (ending["upto"] - ending["words"])
    rest = sliced.where(F.col("slice") == ending["slice"]).withColumn("upto", upto).where(F.col("upto") > budget)
    first = rest.agg(F.min("served").alias("served")).first()["served"]
    return F.struct(F.lit(first["finish"]).alias("finish"), F.lit(first["place"]).cast("long").alias("place"), F.lit(first["pass"]).alias("pass"))

"""Dealing documents out to shards of nearly equal bytes, copies kept together.

The distinct texts, in the order of their hashes, form a line of atomic groups
whose sizes are known. The line is cut into contiguous shards so that the
largest shard is as small as possible: a binary search finds the smallest
capacity for which filling shard after shard greedily needs no more shards
than there are. Within this capacity a second search makes the smallest shard
as large as possible, so that one large group leaves no other shard empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import StagedTable

#: Atomic groups on the line. Texts whose hashes fall into one group stay
#: together, so the search needs a fixed amount of memory however many texts
#: there are; a group is about a 65,536th of all bytes, or one large text or
#: set of copies.
GROUPS = 1 << 16
#: Rows numbered by one task.
ROWS_PER_BLOCK = 100_000


def smallest_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """End positions (exclusive) of the contiguous shards with the smallest possible maximum size
    and, among those, the largest possible minimum.

    ``sizes`` are non-negative integers. Shards are empty only when there are
    too few groups.
    """
    ends = np.cumsum(sizes)

    def fill(capacity: int) -> list[int]:
        cuts, used = [], 0
        for _ in range(shards):
            cut = int(np.searchsorted(ends, used + capacity, side="right"))
            cuts.append(cut)
            used = int(ends[cut - 1]) if cut else 0
        return cuts

    total = int(ends[-1]) if len(ends) else 0
    low, high = max(-(-total // shards), int(sizes.max(initial=0))), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fill(middle)[-1] == len(sizes) else (middle + 1, high)
    return _even_cuts(np.concatenate(([0], ends)), shards, low)


def _even_cuts(bounds: np.ndarray, shards: int, capacity: int) -> np.ndarray:
    """End positions of shards of at most ``capacity`` whose smallest is as large as possible; ``bounds`` are the sizes up to each position."""
    first = np.searchsorted(bounds, bounds - capacity)

    def reach(least: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Up to where (exclusive) a shard that ends at a position may start, and the positions where each shard may end."""
        last = np.minimum(np.searchsorted(bounds, bounds - least, side="right"), np.arange(1, len(bounds) + 1))
        ends = [np.arange(len(bounds)) == 0]
        for _ in range(shards):
            before = np.concatenate(([0], np.cumsum(ends[-1])))
            ends.append(before[last] > before[first])
        return last, ends

    low, high = 0, int(bounds[-1]) // shards
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if reach(middle)[1][-1][-1] else (low, middle - 1)
    last, ends = reach(low)
    cuts = [len(bounds) - 1]
    for shard in range(shards - 1, 0, -1):
        end = cuts[-1]
        starts = first[end] + np.flatnonzero(ends[shard][first[end] : last[end]])
        cuts.append(int(starts[np.abs(bounds[starts] - bounds[end] * shard / (shard + 1)).argmin()]))
    return np.array(cuts[::-1])


def shard_documents(documents: DataFrame, shards: int, text: str = "text", key: str = "doc_id", groups: int = GROUPS) -> DataFrame:
    """Assigns every document to a shard from 0 to ``shards`` - 1 and a place in it.

    A document's size is its UTF-8 bytes plus 1 (a null text has none, and all
    null texts are one group). Returns ``key``, ``size``, ``text_crc32`` (null
    for a null text), ``shard`` and ``slot``, which counts from 0 in each shard
    without gaps. Repeated rows are kept, each with a slot of its own.
    """
    value = F.col(text)
    sized = documents.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(value.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(value), F.lit(groups)).cast("int").alias("group"),
    )
    sized = StagedTable(sized, "sized-documents").rows
    sizes = np.zeros(groups, np.int64)
    rows = 0
    for r in sized.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        sizes[r["group"]] = r["size"]
        rows += r["n"]
    cuts = F.array(*[F.lit(int(c)) for c in smallest_cuts(sizes, shards)[:-1]])
    shard = F.size(F.filter(cuts, lambda cut: cut <= F.col("group")))

    block = F.pmod(F.xxhash64("key", "text_crc32"), F.lit(1 + rows // ROWS_PER_BLOCK))
    placed = sized.select("key", "size", "text_crc32", shard.alias("shard"), block.alias("block"))
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    starts = counts.select("shard", "block", before.alias("start"))
    row = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "text_crc32", "size")) - 1
    numbered = placed.withColumn("row", row).join(starts, ["shard", "block"])
    return numbered.select(F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("start") + F.col("row")).alias("slot"))

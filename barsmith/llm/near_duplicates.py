"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; bit i is set when it is set in more than
half of the hashes of the document's word shingles. Documents whose
fingerprints differ in at most ``distance`` bits are linked, and linked
documents form groups.

All pairs within the distance are found with vantage-point trees. Two
fingerprints that differ in at most 3 bits differ in at most 1 bit on their
lower or on their upper half, so each half gets a tree of its own with half the
search radius, which makes the triangle bounds much sharper. A tree node holds
a vantage point and a border distance: fingerprints within the border belong to
the inner branch, others to the outer one. Of two near fingerprints that a
border parts, the outer one lies within the radius of the border and also visits
the inner branch. The top of each tree is learned from a sample, with borders
that few fingerprints lie near, and deals all fingerprints out to shards; inside
a shard the search goes on by further vantage points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.dims import bounded_broadcast
from ..session import StagedTable
from .columns import each_value
from .components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Shingles hashed at a time, so that very long texts need little memory.
BLOCK = 1 << 16
#: Fingerprints per shard that the upper tree aims at.
SHARD_SIZE = 20_000
#: Vantage points tried for each cut of the upper tree.
VANTAGE_POINTS = 12
#: Fingerprints the upper tree is learned from; they shape the shards only.
SAMPLE = 20_000
#: Rows up to which findings are sent to all tasks instead of moving the texts to them.
BROADCAST_ROWS = 500_000
#: Fingerprint pairs compared at once.
PAIRS = 1 << 21


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit integer.

    Letters A-Z count as a-z; words end at ASCII white space. A text with
    fewer words than a shingle is one shingle; a null text or one without
    words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    stops = ends[width - 1 :].tolist()
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(stops), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i : i + BLOCK], stops[i : i + BLOCK])], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(stops), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column with the fingerprint of each text as a long."""
    return each_value(lambda t: simhash(t, shingle_words), "long")(text.cast("binary"))


def hamming(a, b) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _best_border(away: np.ndarray, radius: int) -> tuple[float, int]:
    """Cost and place of the best border among the distances of a group to a vantage point.

    The cost is the share of points within the radius of the border for each bit
    that the cut tells about a point. A border leaves a tenth or more on either side.
    """
    counts = np.bincount(away, minlength=radius + 1)
    inner = counts.cumsum() / len(away)
    padded = np.pad(counts, radius) / len(away)
    near = sum(padded[i + 1 : i + 1 + len(counts)] for i in range(2 * radius))
    usable = (inner >= 0.1) & (inner <= 0.9)
    if not usable.any():
        return np.inf, 0
    share = np.where(usable, inner, 0.5)
    bits = -share * np.log2(share) - (1 - share) * np.log2(1 - share)
    cost = np.where(usable, near / bits, np.inf)
    return float(cost.min()), int(cost.argmin())


def build_tree(points: np.ndarray, leaf: float, radius: int) -> tuple | None:
    """Vantage-point tree that is cut until about ``leaf`` points are left in a branch.

    A node is a tuple of vantage point, border distance, inner and outer branch;
    a branch that is not cut further is None.
    """
    if len(points) <= max(leaf, 1):
        return None
    tried = points[:: -(-len(points) // VANTAGE_POINTS)]
    (cost, border), vantage = min((_best_border(hamming(points, v), radius), int(v)) for v in tried)
    if cost == np.inf:
        return None
    inside = hamming(points, points.dtype.type(vantage)) <= border
    return vantage, border, build_tree(points[inside], leaf, radius), build_tree(points[~inside], leaf, radius)


def route(points: np.ndarray, tree: tuple | None, radius: int):
    """Yields (shard, positions in ``points`` that belong there, positions that only visit).

    Two near points that a border parts meet in the inner branch, which the
    outer one of them visits.
    """
    shard = 0
    stack = [(tree, np.arange(len(points)), np.empty(0, np.int64))]
    while stack:
        node, home, guests = stack.pop()
        if node is None:
            yield shard, home, guests
            shard += 1
            continue
        vantage, border, inner, outer = node
        own, other = (hamming(points[x], points.dtype.type(vantage)).astype(int) for x in (home, guests))
        visiting = home[(own > border) & (own <= border + radius)]
        stack.append((outer, home[own > border], guests[other > border - radius]))
        stack.append((inner, home[own <= border], np.concatenate((guests[other <= border + radius], visiting))))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets that hold a[i] and b[i]; ``root`` points every member at its set's smallest member."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def linked_sets(points: np.ndarray, home: int, distance: int) -> np.ndarray:
    """For fingerprints of which the first ``home`` belong to a shard, the set of each one.

    Every pair of a shard's own fingerprint with any other at most ``distance``
    bits away ends up in one set, named by its smallest position.
    """
    root = np.arange(len(points))
    tasks = [(np.arange(len(points)), np.arange(home))]
    while tasks:
        queries, stored = tasks.pop()
        if not len(queries) or not len(stored):
            continue
        if len(stored) > 1_000:
            vantage = points[stored[len(stored) // 2]]
            own, other = hamming(points[stored], vantage).astype(int), hamming(points[queries], vantage).astype(int)
            border = int(np.median(own))
            border -= border == own.max()
            if border >= own.min():
                tasks.append((queries[other <= border + distance], stored[own <= border]))
                tasks.append((queries[other > border - distance], stored[own > border]))
                continue
        rows = max(1, PAIRS // len(stored))
        for i in range(0, len(queries), rows):
            part = queries[i : i + rows]
            a, b = np.nonzero(hamming(points[part][:, None], points[stored][None, :]) <= distance)
            _merge(root, part[a], stored[b])
    return root


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has distinct fingerprints in its column ``fp``. Of a group of
    close fingerprints only as many links as it has members are returned.
    """
    total = prints.count()
    radius = distance // 2
    share = min(1.0, SAMPLE / max(1, total))
    sample = prints.where(F.pmod(F.xxhash64("fp"), F.lit(1_000_003)) < share * 1_000_003).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    halves = [(sample & np.uint64(0xFFFFFFFF)).astype(np.uint32), (sample >> np.uint64(32)).astype(np.uint32)]
    trees = [build_tree(half, SHARD_SIZE * len(half) / max(1, total), radius) for half in halves]

    def deal(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for side, tree in enumerate(trees):
                half = ((prints >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                for shard, home, guests in route(half, tree, radius):
                    at = np.concatenate((home, guests))
                    if len(at):
                        own = np.arange(len(at)) < len(home)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), 2 * shard + side)), pa.array(prints[at].view(np.int64)), pa.array(own)], ["shard", "fp", "own"])

    def link(table: pa.Table) -> pa.Table:
        own = table["own"].to_numpy()
        order = np.argsort(~own, kind="stable")
        points = table["fp"].to_numpy()[order]
        root = linked_sets(points.view(np.uint64), int(own.sum()), distance)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": points[linked], "b": points[root[linked]]})

    shards = prints.select("fp").mapInArrow(deal, "shard long, fp long, own boolean")
    return shards.groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document with its fingerprint and group.

    Returns ``key``, ``fp`` (long) and ``component_id``, the smallest key of
    the group (a document alone is its own group). Documents without words
    share fingerprint 0 and are linked like any others. Rows repeat as in the
    input; rows with a null key get the group of their text. ``component`` (a
    fingerprint of the group) and ``text_hash`` (XXH64) help to find rows again.
    """
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), fingerprint(F.col(text), shingle_words).alias("fp"))
    staged = StagedTable(rows, "fingerprints").rows
    firsts = StagedTable(staged.groupBy("fp").agg(F.min("key").alias("first")), "distinct-fingerprints").rows
    groups = connected_components(fingerprint_links(firsts.select("fp"), distance)).rows
    grouped = firsts.join(groups, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select(F.col("fp").alias("named_fp"), "component", "component_id")
    return staged.join(named, F.col("fp") == F.col("named_fp"), "left").select(F.col("key").alias(key), "fp", "component_id", "component", "text_hash")


def one_of_each_group(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates, with all their columns: of each group the one with the smallest key stays."""
    groups = StagedTable(near_duplicate_groups(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", "key", shingle_words, distance), "groups").rows
    row = F.struct(F.col("key").isNull().alias("nameless"), "key", "text_hash")
    kept = groups.groupBy("component").agg(F.min(row).alias("r")).select(F.xxhash64("r.key").alias("kept_key"), F.col("r.text_hash").alias("kept_text"))
    repeated = groups.groupBy(F.xxhash64("key").alias("kept_key"), F.col("text_hash").alias("kept_text")).agg(F.count("*").alias("n")).where("n > 1").drop("n")

    def among(rows: DataFrame, these: DataFrame, how: str) -> DataFrame:
        these = bounded_broadcast(these, BROADCAST_ROWS)
        return rows.join(these, (F.xxhash64(rows[key]) == these["kept_key"]) & (F.xxhash64(rows[text]) == these["kept_text"]), how)

    staying = among(documents, kept, "left_semi")
    return among(staying, repeated, "left_anti").unionByName(among(staying, repeated, "left_semi").dropDuplicates([key, text]))

"""Removing long passages that occur more than once, by bucket refinement.

As in the construction of a suffix array, text positions are put into buckets
by the bytes that follow them, and buckets are refined until they tell strings
of the full length apart: the identifier of a bucket for strings of length 2n
comes from the identifier for length n at the same position and the one at n
bytes further on. Identifiers are hashes of the strings, so equal strings have
equal identifiers in every task and nothing is exchanged while refining.

Sorting all positions of a large corpus would move many times its size. So
strings of the full length are grouped first: each belongs to the smallest
bucket of short strings (q-grams) inside it, its anchor, and neighbours with one
anchor form a block. Equal strings lie in blocks with equal middle parts.
Blocks whose middle occurs once hold no repeated string; where all blocks with
a middle are equal, all their strings are repeated; only for the rest are single
strings compared.

A string is one of bytes or, for passages counted in words, one of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.dims import bounded_broadcast
from ..session import StagedTable
from .columns import each_value

#: Length in bytes of the strings that must not repeat.
LENGTH = 400
#: Length of the strings in the first buckets that anchors are chosen from.
GRAM = 32
#: Most strings in a block.
BLOCK = 128
#: Strings looked at together, so that very long texts need little memory.
SEGMENT = 1 << 18
#: Rows up to which findings about texts are sent to all tasks instead of moving the texts to them.
BROADCAST_ROWS = 500_000

#: Words whose bytes are looked at together.
WORDS = 1 << 16

_PLACE = np.uint64((1 << 20) - 1)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)]
_BYTES = np.random.Generator(np.random.PCG64(1)).integers(0, 2**64, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

TEXT_KEY = ["text_hash", "n_bytes"]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifier of the pair of two identifiers."""
    x = a * _MIX[0]
    x += b
    x ^= x >> np.uint64(29)
    x *= _MIX[1]
    x ^= x >> np.uint64(32)
    return x


def _refined(ids: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Bucket identifiers for strings of ``wanted`` bytes from those for ``length`` bytes."""
    while length < wanted:
        step = min(length, wanted - length)
        ids = _pair(ids[: len(ids) - step], ids[step:])
        length += step
    return ids


def _word_edges(text: bytes) -> np.ndarray:
    """First byte of every word and the byte after its last one."""
    inside = np.concatenate(([False], ~_SPACE[np.frombuffer(text, np.uint8)], [False]))
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def _word_ids(text: bytes) -> np.ndarray:
    """Identifiers of the words of a text, in order."""
    edges = _word_edges(text)
    found = [np.empty(0, np.uint64)]
    for some in (edges[i : i + WORDS] for i in range(0, len(edges), WORDS)):
        begin = some[0, 0]
        data, starts = np.frombuffer(text, np.uint8, some[-1, 1] - begin, begin), some[:, 0] - begin
        place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
        found.append(np.add.reduceat(np.where(_SPACE[data], np.uint64(0), _pair(_BYTES[data], place.astype(np.uint64))), starts))
    return np.concatenate(found)


def _units(text: bytes, words: bool) -> np.ndarray:
    """What strings are made of: the bytes of a text or the identifiers of its words."""
    return _word_ids(text) if words else np.frombuffer(text, np.uint8)


def _ids(units: np.ndarray) -> np.ndarray:
    return _BYTES[units] if units.dtype == np.uint8 else units


def _segments(text: bytes, length: int, words: bool = False):
    """Pieces of a text, each with its place, that together have every string of ``length`` bytes or words once."""
    units = _units(text, words)
    for start in range(0, len(units) - length + 1, SEGMENT):
        yield start, units[start : start + SEGMENT + length - 1]


def blocks_of(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of strings in a piece of text: first and last string, identifier of the middle part and of the whole."""
    gram, block = max(1, min(GRAM, length // 4)), max(1, min(BLOCK, length // 2))
    grams = _refined(_ids(data), 1, gram)
    middles = _refined(grams, gram, length - block + 1)
    strings = _refined(middles, length - block + 1, length)

    width, reach = length - gram + 1, 1
    smallest = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    while reach < width:
        step = min(reach, width - reach)
        smallest = np.minimum(smallest[: len(smallest) - step], smallest[step:])
        reach += step
    anchor = (smallest & _PLACE).astype(np.int64)
    part = (anchor - np.arange(len(anchor))) // block

    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]))))
    last = np.append(first[1:], len(anchor)) - 1
    places = ((anchor[first] - first) * length + last - first).astype(np.uint64)
    middle = _pair(middles[anchor[first] - part[first] * block], part[first].astype(np.uint64))
    return first, last, middle, _pair(_pair(strings[first], strings[last]), places)


def _block_rows(length: int, words: bool):
    def rows(batches):
        for batch in batches:
            for text_hash, text in zip(*batch.columns):
                data = text.as_py()
                for start, piece in _segments(data, length, words):
                    first, last, middle, whole = blocks_of(piece, length)
                    columns = [np.full(len(first), text_hash.as_py()), np.full(len(first), len(data)), first + start, last + start, middle.view(np.int64), whole.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*TEXT_KEY, "first", "last", "middle", "whole"])

    return rows


def _string_rows(length: int, words: bool):
    def rows(batches):
        for batch in batches:
            for text_hash, text, blocks in zip(*batch.columns):
                data = text.as_py()
                units = _units(data, words)
                for b in blocks.as_py():
                    strings = _refined(_ids(units[b["first"] : b["last"] + length]), 1, length)
                    n = len(strings)
                    columns = [np.full(n, text_hash.as_py()), np.full(n, len(data)), np.arange(b["first"], b["last"] + 1), np.full(n, b["middle"]), strings.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*TEXT_KEY, "first", "middle", "string"])

    return rows


def _batched(rows, size: int = 50_000):
    """Joins the small record batches that ``rows`` yields into larger ones."""

    def joined(batches):
        waiting, n = [], 0
        for batch in rows(batches):
            waiting.append(batch)
            n += batch.num_rows
            if n >= size:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, n = [], 0
                pa.default_memory_pool().release_unused()
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return joined


def _runs(ranges: list[tuple]) -> list[dict]:
    """The runs that ranges cover together, in order."""
    ranges = np.array(ranges, np.int64)
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    end = np.maximum.accumulate(ranges[:, 1])
    new = np.concatenate(([True], ranges[1:, 0] > end[:-1]))
    stops = end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]
    return [{"start": int(a), "stop": int(b)} for a, b in zip(ranges[new, 0], stops)]


def _merged_spans(length: int):
    def merge(strings: list[dict]) -> list[dict]:
        """Runs covered by strings, given as ranges of their starts."""
        return _runs([(s["first"], s["last"] + length) for s in strings])

    return merge


def _keyed(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes")]


def repeated_spans(documents: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH, words: bool = False) -> DataFrame:
    """Spans of bytes covered by strings of ``length`` bytes that also start elsewhere.

    With ``words``, lengths and places count words, which white space separates.

    Returns one row per different text that has such spans: ``text_hash``
    (XXH64, seed 42) and ``n_bytes`` name the text, ``spans`` lists the maximal
    runs as ``start``, ``stop`` (exclusive), in order. Strings never cross the
    end of a text; null and short texts have none.
    """
    texts = documents.select(*_keyed(F.col(text)), F.xxhash64(key).alias("row"), F.col(text).cast("binary").alias("text")).where(F.col("n_bytes") >= length)
    schema = "text_hash long, n_bytes long, first long, last long, middle long, whole long"
    found = texts.select("text_hash", "text").mapInArrow(_batched(_block_rows(length, words)), schema)
    blocks = StagedTable(found, "blocks")

    middles = blocks.rows.groupBy("middle").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1")
    middles = StagedTable(middles.select("middle", "mixed"), "middles")
    shared = StagedTable(blocks.rows.join(bounded_broadcast(middles.rows), "middle"), "shared-blocks")
    blocks.drop()
    middles.drop()
    place = [*TEXT_KEY, "first", "last"]
    equal = shared.rows.where("not mixed").select(*place)

    mixed = shared.rows.where("mixed")
    variants = StagedTable(mixed.groupBy("middle", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("b")), "block-variants").rows
    copied = mixed.join(bounded_broadcast(variants.where("n > 1").select("middle", "whole")), ["middle", "whole"]).select(*place)

    # One block of each kind shows its strings, read from one of the texts that are equal to its own.
    shown = variants.groupBy(*[F.col(f"b.{c}").alias(c) for c in TEXT_KEY]).agg(F.collect_list(F.struct("b.first", "b.last", "middle")).alias("blocks"))
    shown = StagedTable(shown, "blocks-to-read").rows
    rows = texts.select(*TEXT_KEY, "row").join(bounded_broadcast(shown.select(*TEXT_KEY), BROADCAST_ROWS), TEXT_KEY).groupBy(*TEXT_KEY).agg(F.min("row").alias("row"))
    readers = texts.join(bounded_broadcast(shown.join(rows, TEXT_KEY), BROADCAST_ROWS), [*TEXT_KEY, "row"]).select("text_hash", "text", "blocks")
    strings = readers.mapInArrow(_batched(_string_rows(length, words)), "text_hash long, n_bytes long, first long, middle long, string long")
    alike = strings.withColumn("n", F.count("*").over(Window.partitionBy("middle", "string"))).where("n > 1").select(*TEXT_KEY, "first", F.col("first").alias("last"))

    ranges = equal.unionByName(copied).unionByName(alike)
    gathered = ranges.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("first", "last")).alias("strings"))
    merge = each_value(_merged_spans(length), "array<struct<start: long, stop: long>>")
    spans = StagedTable(gathered.select(*TEXT_KEY, merge(F.col("strings")).alias("spans")), "repeated-spans").rows
    shared.drop()
    return spans


def without_spans(row: dict, whole_letters: bool = False) -> tuple[int, int, bytes]:
    """Number of bytes removed, number of spans and the remaining bytes of ``text`` without its ``spans``.

    Its ``passages`` go too; these are spans counted in words. With
    ``whole_letters``, a letter of which a span covers some bytes goes entirely.
    """
    text, spans = row["text"] or b"", row["spans"] or []
    if row.get("passages"):
        words = _word_edges(text)
        spans = _runs([(s["start"], s["stop"]) for s in spans] + [(words[p["start"], 0], words[p["stop"] - 1, 1]) for p in row["passages"]])
    edges = [0, *(edge for s in spans for edge in (s["start"], s["stop"])), len(text)]
    parts = (text[a:b] for a, b in zip(edges[::2], edges[1::2]))
    kept = b"".join(p.decode("utf-8", "ignore").encode() for p in parts) if whole_letters and spans else b"".join(parts)
    return len(text) - len(kept), len(spans), kept


def remove_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH, whole_letters: bool = False, words: int | None = None) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts elsewhere, in any document.

    All places of a repeated string are removed, the first too, and strings are
    judged on the input. Returns every column of ``documents`` inside the struct
    ``document``, with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the
    remaining bytes; a null text counts as empty). Rows repeat as in the input.
    With ``whole_letters``, letters that a cut would split go too, so that
    ``kept`` is valid UTF-8. Given a number of ``words``, passages of that many
    words that also start elsewhere are removed too, however short the words are.
    """
    spans = bounded_broadcast(repeated_spans(documents, text, key, length), BROADCAST_ROWS)
    rows = documents.select(F.struct("*").alias("document"), *_keyed(F.col(text)), F.col(text).cast("binary").alias("text"))
    found = rows.join(spans, TEXT_KEY, "left")
    if words:
        passages = repeated_spans(documents, text, key, words, words=True).withColumnRenamed("spans", "passages")
        found = found.join(bounded_broadcast(passages, BROADCAST_ROWS), TEXT_KEY, "left")
    given = F.struct("text", "spans", *(["passages"] if words else []))
    cut = each_value(lambda row: without_spans(row, whole_letters), "n_removed long, n_spans long, kept binary")(given)
    result = found.select("document", F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"), cut.alias("cut"))
    return result.select("document", "n_bytes", "cut.*")

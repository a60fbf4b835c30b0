"""Groups spelling variants: words that differ by one inserted, deleted or replaced letter.

Words are arranged in a trie by how often they use each of a few groups of
letters. One edit adds a letter to one group, takes one from another, or both, so
a search for the words near a given one goes down the trie with a budget of one
surplus and one missing letter. The words at its leaves are then compared.

The trie is dealt over tasks by halves of words: one edit leaves the first or
the second half as it is, so near words meet where that half and the length
agree. This is the trie's first level. Blocks are small, since distinct words,
not their occurrences, fill them, and a task holds a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import StagedTable

#: Groups of letters: code points by their remainder.
GROUPS = 8
#: Letters that a task holds at once, unless a single block has more.
CELLS = 4_000_000
#: Partial paths or word pairs that a search step works on at once.
STEP = 200_000
PAIR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


class _Trie:
    """The words of some blocks by their letter-group counts. Rows are kept in trie order."""

    def __init__(self, block: np.ndarray, codes: np.ndarray):
        counts = np.stack([((codes % GROUPS == g) & (codes > 0)).sum(1) for g in range(GROUPS)], 1)
        self.order = np.lexsort([*counts.T[::-1], block])
        self.counts, block = counts[self.order], block[self.order]
        self.width = int(counts.max()) + 3
        #: Node of every row, level by level, and each level's nodes as parent and count.
        node = np.cumsum(np.concatenate(([0], block[1:] != block[:-1])))
        self.root, self.children = node, []
        for g in range(GROUPS):
            key = node * self.width + self.counts[:, g] + 1
            new = np.concatenate(([True], key[1:] != key[:-1]))
            self.children.append(key[new])
            node = np.cumsum(new) - 1
        self.first = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1], [True])))

    def near(self, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of an asked row and a row of a leaf that its search reaches, in bounded pieces."""
        none = np.zeros(len(asked), bool)
        stack = [(0, asked, self.root[asked], none, none)]
        while stack:
            level, rows, node, surplus, missing = stack.pop()
            if level == GROUPS:
                yield from self._leaf_pairs(rows, node)
                continue
            if len(rows) > STEP:
                stack.append((level, rows[STEP:], node[STEP:], surplus[STEP:], missing[STEP:]))
                rows, node, surplus, missing = rows[:STEP], node[:STEP], surplus[:STEP], missing[:STEP]
            children, parts = self.children[level], []
            for change, open_ in ((-1, ~missing), (0, np.ones(len(rows), bool)), (1, ~surplus)):
                key = node[open_] * self.width + self.counts[rows[open_], level] + change + 1
                child = np.searchsorted(children, key)
                hit = children[np.minimum(child, len(children) - 1)] == key
                kept = np.flatnonzero(open_)[hit]
                parts.append((rows[kept], child[hit], surplus[kept] | (change == 1), missing[kept] | (change == -1)))
            stack.append((level + 1, *(np.concatenate(p) for p in zip(*parts))))

    def _leaf_pairs(self, rows: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = self.first[leaf + 1] - self.first[leaf]
        piece = np.cumsum(size) // STEP
        for start, end in zip(*_runs(piece)):
            n, r = size[start:end], rows[start:end]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(r, n), np.repeat(self.first[leaf[start:end]], n) + within


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal neighbours."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate(([0], cuts)), np.concatenate((cuts, [len(values)]))


def _one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether ``b`` is ``a`` with one letter replaced, or inserted where it is ``longer``; and where they first differ."""
    differs = a != b
    first = differs.argmax(1)
    shifted = a[:, :-1] != b[:, 1:]
    last = np.where(shifted.any(1), shifted.shape[1] - 1 - shifted[:, ::-1].argmax(1), -1)
    return np.where(longer, last < first, differs.sum(1) == 1), first


def _search(blocks: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near words within whole blocks, in both directions."""
    words, n = blocks["word"].to_numpy(), blocks["n"].to_numpy()
    short, second = blocks["length"].to_numpy(), blocks["second"].to_numpy()
    half = blocks["half"].to_numpy()
    new = (short[1:] != short[:-1]) | (second[1:] != second[:-1]) | (half[1:] != half[:-1])
    block = np.cumsum(np.concatenate(([0], new)))
    letters = words.astype("U")
    codes = letters.view(np.uint32).reshape(len(words), -1)
    codes = np.pad(codes, ((0, 0), (0, 1)))
    trie = _Trie(block, codes)
    words, n, short, second, codes = (x[trie.order] for x in (words, n, short, second, codes))
    longer = (codes > 0).sum(1) > short
    for a, b in trie.near(np.flatnonzero(~longer)):
        ahead = longer[b] | (a < b)
        a, b = a[ahead], b[ahead]
        near, first = _one_edit(codes[a], codes[b], longer[b])
        # Words that agree in both halves also meet by their first half.
        near &= ~second[a] | (first < short[a] // 2)
        a, b = a[near], b[near]
        both, other = np.concatenate((a, b)), np.concatenate((b, a))
        yield pa.RecordBatch.from_arrays([pa.array(words[both], pa.string()), pa.array(words[other], pa.string()), pa.array(n[other])], schema=PAIR)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather whole blocks up to a bounded size and search each lot."""
    held, cells = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        cells += batch.num_rows * (batch["length"][-1].as_py() + 2)
        if cells > CELLS:
            table = pa.Table.from_batches(held)
            same = np.ones(table.num_rows, bool)
            for name in ("length", "second", "half"):
                column = table[name].to_numpy()
                same &= column == column[-1]
            cut = table.num_rows - int(same.sum())
            if cut:
                yield from _search(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                cells = (table.num_rows - cut) * (held[-1]["length"][-1].as_py() + 2)
    if held:
        yield from _search(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n`` for every two words of ``words`` (``word``, ``n``; distinct) one edit apart, both ways."""
    size = F.length("word")

    def blocks(length):
        half = F.floor(length / 2).cast("int")
        first = F.struct(length.alias("length"), F.lit(False).alias("second"), F.left("word", half).alias("half"))
        return [first, F.struct(length.alias("length"), F.lit(True).alias("second"), F.right("word", half).alias("half"))]

    # A word meets those as long as itself or longer by one, and those shorter by one.
    placed = words.select("word", "n", F.inline(F.array(*blocks(size), *blocks(size - 1))))
    keys = ["length", "second", "half"]
    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_near_words, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to.

    Every round doubles the steps taken. A form is at least twice as frequent as
    its word, so chains are short and a few rounds do.
    """
    links = StagedTable(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.rows.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = StagedTable(links.rows.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links.drop()
        links = longer
        if longer.rows.where("moved").isEmpty():
            return longer.rows.drop("moved")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Each distinct word with the more frequent spelling it is a variant of.

    ``words`` has one row per occurrence in ``word``; null words and other columns
    are ignored. Words of fewer than ``min_length`` letters or ``min_count``
    occurrences take no part. ``form`` is the most frequent near word (of equals,
    the first in code-point order) if it is at least ``ratio`` times as frequent,
    else null, and ``root`` the word that following forms leads to.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = StagedTable(counted.where(F.col("n") >= min_count), "words").rows
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_words(known).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = known.join(near, "word", "left")
    frequent = -F.col("best.n") >= ratio * F.col("n")
    found = StagedTable(
        joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")),
        "variants",
    ).rows
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

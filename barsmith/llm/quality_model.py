"""Scores the quality of documents with a generalised additive model.

The model adds up one table lookup for each measure of a text and one for each of
a few pairs of measures. The tables are learned from labelled documents by
boosting shallow trees, one measure after the other in turn, and can be read and
plotted. Scoring a document costs a few additions.

Measures cover the whole text; a document's source, language and id play no part.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import each_value

MEASURES = [
    "log_words", "letters_per_word", "distinct_words", "commonest_word", "symbols_per_word", "ends_per_word",
    "upper_case", "digits", "other_characters", "repeated_lines", "words_per_line",
]
SYMBOLS, ENDS = "#*$%&|<>", ".!?"
BLANK, UPPER, LETTER, DIGIT, SYMBOL, END, OTHER = range(7)
#: Characters that are measured at once.
BLOCK = 1_000_000

#: Most labelled documents that the model learns from; beyond it a sample by a hash of the id.
TRAINING_ROWS = 50_000
BINS, COARSE = 32, 4
ROUNDS, RATE, PAIRS = 80, 0.15, 6
#: Keeps the values of leaves with few documents small.
SHRINK = 5.0


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""

    def kind(c: str) -> int:
        if c.isalpha():
            return UPPER if c.isupper() else LETTER
        return BLANK if c.isspace() else DIGIT if c.isdigit() else SYMBOL if c in SYMBOLS else END if c in ENDS else OTHER

    return np.array([kind(chr(i)) for i in range(0x110000)], np.uint8)


def _blocks(text: str):
    """The text in blocks of bounded size, cut at line ends or blanks where there are any."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        if end < len(text):
            cut = max(text.rfind("\n", start, end), text.rfind(" ", start, end))
            end = cut + 1 if cut > start else end
        yield text[start:end]
        start = end


def measures(text: str | None) -> list[float]:
    """The ``MEASURES`` of a text; null is measured like an empty one."""
    kinds, counts, lines, repeated, n_lines = np.zeros(7, np.int64), {}, set(), 0, 0
    for block in _blocks(text or ""):
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds += np.bincount(_kinds()[codes], minlength=7)
        for word in block.split():
            counts[word] = counts.get(word, 0) + 1
        for line in map(hash, filter(str.strip, block.split("\n"))):
            n_lines += 1
            repeated += line in lines
            lines.add(line)
    n = sum(counts.values())
    letters, visible = kinds[UPPER] + kinds[LETTER], kinds.sum() - kinds[BLANK]
    words, letters_, visible_, lines_ = max(n, 1), max(letters, 1), max(visible, 1), max(n_lines, 1)
    return [
        float(np.log2(n + 1)), visible / words, len(counts) / words, max(counts.values(), default=0) / words, kinds[SYMBOL] / words,
        kinds[END] / words, kinds[UPPER] / letters_, kinds[DIGIT] / visible_, kinds[OTHER] / visible_, repeated / lines_, n / lines_,
    ]


@dataclass
class QualityModel:
    """``start`` plus a value from each table gives the log-odds of good quality."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)], 1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of measures."""
        bins, total = self.bins(rows), np.full(len(rows), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for i, j, table in self.pairs:
            total += table[bins[:, i] // COARSE, bins[:, j] // COARSE]
        return 1 / (1 + np.exp(-total))


def _gain(g, h):
    return g * g / (h + SHRINK)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins; place 0 leaves it whole."""
    left_g, left_h = np.concatenate(([0.0], g.cumsum()[:-1])), np.concatenate(([0.0], h.cumsum()[:-1]))
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
    place = int(gains.argmax())
    return float(gains[place]), place


def _leaves(g: np.ndarray, h: np.ndarray, cut: int) -> np.ndarray:
    """The value of every bin once the row is cut in two."""
    parts = [np.full(len(p), -p.sum() / (q.sum() + SHRINK)) for p, q in ((g[:cut], h[:cut]), (g[cut:], h[cut:]))]
    return np.concatenate(parts)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree of up to four leaves over the bins of one measure."""
    cut = _best_cut(g, h)[1]
    halves = [(g[:cut], h[:cut]), (g[cut:], h[cut:])]
    return np.concatenate([_leaves(p, q, _best_cut(p, q)[1]) for p, q in halves if len(p)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts one measure and then, in each half, the other."""
    best = (-1.0, None)
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        for cut in range(1, len(a)):
            halves = [(a[:cut].sum(0), b[:cut].sum(0)), (a[cut:].sum(0), b[cut:].sum(0))]
            cuts = [_best_cut(*half) for half in halves]
            gain = cuts[0][0] + cuts[1][0]
            if gain > best[0]:
                upper, lower = (_leaves(*half, c[1]) for half, c in zip(halves, cuts))
                table = np.concatenate([np.tile(upper, (cut, 1)), np.tile(lower, (len(a) - cut, 1))])
                best = (gain, table.T if turned else table)
    return best


def fit(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """Learn the tables from rows of measures and whether each is good.

    Without both kinds of label every score is the share of good ones, or a half
    if there are no labels.
    """
    rate = (good.sum() + 0.5) / (len(good) + 1)
    steps = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    # Half of the edges from either kind, so that the rare one is told apart as finely.
    kinds = [rows[good == k] for k in (0, 1)]
    edges = [np.unique(np.concatenate([np.quantile(k[:, i], steps) for k in kinds if len(k)] or [[]])) for i in range(len(MEASURES))]
    model = QualityModel(float(np.log(rate / (1 - rate))), edges)
    if not 0 < good.sum() < len(good):
        return model
    bins, total = model.bins(rows), np.full(len(rows), model.start)
    model.tables = [np.zeros(BINS) for _ in edges]

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return p - good, p * (1 - p)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            g, h = (np.bincount(bins[:, i], s, BINS) for s in slopes())
            step = RATE * _tree(g, h)
            table += step
            total += step[bins[:, i]]

    size = BINS // COARSE

    def cells(i, j):
        place = bins[:, i] // COARSE * size + bins[:, j] // COARSE
        return place, *(np.bincount(place, s, size * size).reshape(size, size) for s in slopes())

    gains = {(i, j): _pair_tree(*cells(i, j)[1:])[0] for i, j in combinations(range(len(edges)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pairs = [(i, j, np.zeros((size, size))) for i, j in chosen]
    for _ in range(ROUNDS // 4):
        for i, j, table in model.pairs:
            place, g, h = cells(i, j)
            step = RATE * _pair_tree(g, h)[1]
            table += step
            total += step.ravel()[place]
    return model


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``measures`` of every whole text."""
    return documents.select("doc_id", each_value(measures, "array<double>")(F.col("text")).alias("measures"))


def learn_quality(rows: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the model to the measured documents that have a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_rows`` of them are used, chosen by a hash of the id, so the sample
    is the same in every run.
    """
    known = rows.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows).select("measures", "quality").toPandas()
    values = np.array(sample["measures"].tolist(), np.float64).reshape(len(sample), len(MEASURES))
    return fit(values, sample["quality"].to_numpy(np.int64))


def quality_score(model: QualityModel, measures_: Column) -> Column:
    """Probability of good quality from the measures of a text."""

    def score(column: pa.Array) -> pa.Array:
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
        return pa.array(model.scores(values))

    return F.arrow_udf(score, "double")(measures_)

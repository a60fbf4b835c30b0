"""Quality rules whose cutoffs limit how many good documents they reject.

Fixed rules drop documents that are too short or mostly repeat themselves. For
the other measures, cutoffs are learned from documents with a quality label,
in each stratum (language) by itself. A cutoff is only used if the exact
binomial bound proves, at the given confidence, that it rejects at most the
allowed share of good documents. The allowed share is split evenly over the
measures, and the error probability over all tests of all strata and measures
(Bonferroni); cutoffs of one measure are tried from the laxest to the
strictest until one fails, which needs no further correction.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import StagedTable
from .columns import each_value

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
#: Greatest share of a stratum's good documents that the learned cutoffs may reject.
FALSE_REJECTION = 0.05
#: Probability that any of the guarantees fails.
ERROR = 0.05
#: Measures are compared in steps of a tenth up to this number of steps, and in steps of a hundredth part beyond.
EVEN_STEPS = 2_000
#: Bytes of a text that are split into words at once.
BLOCK = 1 << 20

BASE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Measures with learned cutoffs, as expressions of the base counts. A document is rejected above a cutoff.
MEASURES = {
    "symbols_per_100_chars": "try_divide(100.0 * n_symbols, word_chars)",
    "dup_lines_per_100_words": "try_divide(100.0 * n_dup_lines, n_words)",
    "repeat_words_per_100_words": "try_divide(100.0 * n_repeat_words, n_words)",
    "chars_per_word": "try_divide(1.0 * word_chars, n_words)",
}


_GAP = re.compile(rb"[ \t-\r]")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_window_words(words: np.ndarray, width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words that occur at least twice, first occurrences included.

    ``words`` holds a 64-bit hash of each word.
    """
    n = len(words) - width + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = windows * _MIX + words[i : i + n]
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == n:
        return 0
    again = counts[place] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[width:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def _blocks(text: bytes):
    """The text in blocks that end at white space, so that a long text is never split into words at once."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + BLOCK)
        end = gap.end() if gap else len(text)
        yield text[start:end]
        start = end


def base_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The counts in ``BASE`` of a UTF-8 text; all 0 for null. Words end at ASCII white space."""
    hashes, chars, symbols = [np.empty(0, np.uint64)], 0, 0
    for block in _blocks(text or b""):
        words = block.split()
        joined = b"".join(words)
        chars += len(joined.decode("utf-8", "replace"))
        symbols += len(joined) - len(joined.translate(None, SYMBOLS))
        hashes.append(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    words = np.concatenate(hashes)
    if not len(words):
        return 0, 0, 0, 0, 0
    lines = [hash(line) for line in text.split(b"\n") if line.strip()]
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_window_words(words)


def at_most_probability(n: int, k: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials with chance ``p`` each."""
    i = np.arange(k + 1)
    steps = np.log((n - i[1:] + 1) / i[1:]) + math.log(p / (1 - p))
    return float(np.exp(n * math.log1p(-p) + np.concatenate(([0.0], np.cumsum(steps)))).sum())


def safe_cutoff(counts: np.ndarray, allowed: float, error: float) -> int | None:
    """The strictest step above which provably at most the ``allowed`` share of good documents lies.

    ``counts[s]`` is the number of good documents measured at step ``s``. None
    if not even the laxest cutoff can be proven safe.
    """
    n, best = int(counts.sum()), None
    above = n - np.cumsum(counts)
    for rejected in sorted(set(above.tolist())):  # from the laxest cutoff to the strictest
        if rejected > allowed * n or at_most_probability(n, rejected, allowed) > error:
            break
        best = int(np.argmax(above <= rejected))
    return best


def _step(measure: str) -> Column:
    tenths = F.expr(MEASURES[measure]) * 10
    beyond = EVEN_STEPS + F.ceil(F.log(tenths / EVEN_STEPS) / math.log(1.01))
    return F.when(tenths > EVEN_STEPS, beyond).otherwise(F.ceil(tenths)).cast("int")


def learn_cutoffs(measured: DataFrame, labels: DataFrame, key: str = "doc_id", quality: str = "quality", allowed: float = FALSE_REJECTION, error: float = ERROR) -> list[tuple]:
    """Cutoffs as (stratum, measure, step), learned from all good labelled documents that pass the base rules.

    ``measured`` has ``key``, ``stratum``, ``base_failed`` and the base counts.
    A document with several labels is good only if all are. A stratum with too
    few good documents gets no cutoffs, so nothing more is rejected there.
    """
    good = labels.groupBy(F.col(key).alias("labelled")).agg(F.min(quality).alias("quality")).where("quality = 1")
    steps = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _step(m).alias("step")) for m in MEASURES]))
    held = measured.where("not base_failed").join(good, F.col("key") == F.col("labelled")).select("stratum", steps.alias("m"))
    found: dict[tuple, dict[int, int]] = {}
    for r in held.groupBy("stratum", "m.measure", "m.step").agg(F.count("*").alias("n")).collect():
        found.setdefault((r["stratum"], r["measure"]), {})[r["step"]] = r["n"]
    cutoffs = []
    for (stratum, measure), at in found.items():
        steps = sorted(at)
        best = safe_cutoff(np.array([at[s] for s in steps]), allowed / len(MEASURES), error / len(found))
        if best is not None:
            cutoffs.append((stratum, measure, steps[best]))
    return cutoffs


def quality_verdicts(documents: DataFrame, labels: DataFrame, text: str = "text", stratum: str = "lang", key: str = "doc_id") -> DataFrame:
    """One row per document with its counts, whether the base rules drop it and whether it is kept.

    Returns ``key``, the base counts, ``base_failed`` and ``kept``. An empty or
    null text has no words and fails; a null stratum is a stratum of its own.
    """
    counts = each_value(base_counts, BASE)(F.col(text).cast("binary"))
    rows = documents.select(F.col(key).alias("key"), F.col(stratum).alias("stratum"), counts.alias("c")).select("key", "stratum", "c.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = StagedTable(rows.withColumn("base_failed", failed), "measured").rows
    above = F.lit(False)
    for value, measure, step in learn_cutoffs(measured, labels, key):
        above = above | (F.col("stratum").eqNullSafe(F.lit(value)) & (_step(measure) > step))
    kept = F.when(F.col("base_failed"), False).otherwise(~above)
    return measured.select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))

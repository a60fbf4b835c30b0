"""Language identification with rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three letters, words padded with blanks), most frequent first. A document is
profiled the same way and given the language whose profile is nearest by
out-of-place distance: the sum, over the document's n-grams, of how far each
one's rank lies from its rank in the language, or the full profile length for
an n-gram the language lacks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import each_value

PROFILE_SIZE = 300
#: Labelled documents per language that a profile is learned from, about: each
#: document is taken by its own hash, at the rate that gives this many.
DOCUMENTS_PER_LANGUAGE = 2_000
#: Characters counted at a time, so that very long texts need little memory.
BLOCK = 1 << 20
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _sorted_counts(codes: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order and how often (or with what weight) each occurs."""
    if weights is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes, kind="stable")
        codes, weights = codes[order], weights[order]
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    if weights is None:
        return codes[starts], np.diff(np.append(starts, len(codes)))
    return codes[starts], np.add.reduceat(weights, starts)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a text as integers (21 bits a letter), with their counts; empty without letters."""
    letters = f" {_NOT_LETTERS.sub(' ', text.lower()).strip()} "
    if not any(map(str.isalpha, set(letters))):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found, start = [], 0
    while start < len(letters) - 1:
        end = letters.find(" ", start + BLOCK)
        end = len(letters) - 1 if end < 0 else end  # the blank belongs to the words on both sides
        one = np.frombuffer(letters[start : end + 1].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        found.append(_sorted_counts(np.concatenate((one[one != 32], two, three[one[1:-1] != 32]))))
        start = end
    if len(found) == 1:
        return found[0]
    return _sorted_counts(*(np.concatenate(part) for part in zip(*found)))


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles of the learned languages: ``ranks[i, j]`` is the rank of n-gram
    ``grams[j]`` in language ``languages[i]``, ``PROFILE_SIZE`` if it lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language of a text and its closeness to that profile, from 0 (nothing in common) to 1.

        A null text, one without a letter, or no learned language gives
        ``und`` and 0. Of equally near languages the first by name is taken.
        """
        grams, counts = ngram_counts(text) if text else (np.empty(0), np.empty(0))
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], PROFILE_SIZE)
        places = np.where(ranks < PROFILE_SIZE, np.abs(ranks - np.arange(len(top))), PROFILE_SIZE)
        distance = places.sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(top))


def _count_by_language(batches):
    """Adds up the n-gram counts of a task's labelled texts."""
    total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        parts: dict[str, list] = {lang: [counted] for lang, counted in total.items()}
        for lang, text in zip(*batch.columns):
            parts.setdefault(lang.as_py(), []).append(ngram_counts(text.as_py()))
        total = {lang: _sorted_counts(*(np.concatenate(p) for p in zip(*found))) for lang, found in parts.items() if any(len(f[0]) for f in found)}
    for lang, (grams, counts) in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", documents: int = DOCUMENTS_PER_LANGUAGE) -> LanguageProfiles:
    """Learns a profile for every value of ``lang`` from about ``documents`` texts each.

    Rows with a null text or language teach nothing; repeated rows are taken
    or left together. The result holds ``PROFILE_SIZE`` n-grams a language.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(key)).alias("h")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageProfiles([], np.empty(0, np.int64), np.empty((0, 0), np.int64))
    limit = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, documents / n))])
    chosen = rows.where(F.pmod("h", F.lit(1_000_003)) < limit[F.col("lang")] * 1_000_003)
    counted = chosen.select("lang", "text").mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = counted.withColumn("place", place).where(F.col("place") < PROFILE_SIZE).collect()
    languages = sorted({r["lang"] for r in top})
    grams = np.array(sorted({r["gram"] for r in top}), np.int64)
    ranks = np.full((len(languages), len(grams)), PROFILE_SIZE, np.int64)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["place"]
    return LanguageProfiles(languages, grams, ranks)


def predicted_language(profiles: LanguageProfiles, text: Column) -> Column:
    """Column with the struct ``lang``, ``score`` predicted for each text."""
    return each_value(profiles.predict, "lang string, score double")(text)

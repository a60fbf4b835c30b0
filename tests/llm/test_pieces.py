"""Piece encoding against an exhaustive search, and exact round trips."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import jobs, pieces
from barsmith.llm.pieces import MARKER, Decoder, Encoder, Vocabulary, best_pieces, piece_finder


def small_vocabulary(seed=0, splits=False):
    rng = random.Random(seed)
    words = {"a", "b", "c", MARKER} | {"".join(rng.choices("abc" + MARKER, k=rng.randint(2, 5))) for _ in range(40)}
    scored = {w: (256 + i, -rng.random() * 3 - 1) for i, w in enumerate(sorted(words))}
    return Vocabulary(f"small-{seed}", scored, list(range(256)), max(map(len, words)), -20.0, splits)


def total(ids, vocabulary):
    score = dict(vocabulary.pieces.values())
    return sum(score.get(i, vocabulary.unknown_score) for i in ids)


@pytest.mark.parametrize("seed", range(5))
def test_streaming_search_finds_the_best_score(seed):
    vocabulary = small_vocabulary(seed)
    text = "".join(random.Random(seed).choices("abcz" + MARKER, k=2_000))
    parts = list(best_pieces(text, vocabulary, piece_finder(vocabulary)))
    best = [0.0] + [-math.inf] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = best[end - 1] + vocabulary.unknown_score
        for begin in range(max(0, end - vocabulary.longest), end):
            if piece := vocabulary.pieces.get(text[begin:end]):
                best[end] = max(best[end], best[begin] + piece[1])
    assert total([i for p in parts for i in p], vocabulary) == pytest.approx(best[-1])
    assert len(parts) > 5  # ids were final long before the end


TEXTS = ["", " ", "  two  blanks ", "plain words, and more.", f"a marker {MARKER} of its own{MARKER}", "línea\n\n tab\t 😀 \r\n", "x" * 5_000, "日本語のテキスト", "\x00\x1f"]


def test_round_trip():
    vocabulary = pieces.load_vocabulary()
    encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
    for text in TEXTS:
        assert decoder.decode(encoder.encode(text)) == text
    assert encoder.encode(None) is None and decoder.decode(None) is None
    for outside in (-1, 0, 10**6):
        with pytest.raises((IndexError, TypeError)):
            decoder.decode(np.array([outside]))


def test_columns(spark):
    vocabulary = pieces.load_vocabulary()
    docs = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string")
    got = docs.select("text", pieces.encode(F.col("text"), vocabulary).alias("ids")).select("text", pieces.decode(F.col("ids"), vocabulary).alias("back")).collect()
    assert all(r["text"] == r["back"] for r in got)
    assert docs.limit(0).select(pieces.encode(F.col("text"), vocabulary)).count() == 0


def test_documents_are_encoded_once(spark):
    texts = [*TEXTS, "twice", "twice", None]
    encoded = jobs.encoded_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == 1  # no second function that encodes again to decode
    encoder = Encoder(pieces.load_vocabulary())
    ids = [None if t is None else encoder.encode(t).tolist() for t in texts]
    expected = [(i, None if x is None else len(x), x, None if x is None else True) for i, x in enumerate(ids)]
    assert sorted(map(tuple, encoded.collect())) == expected

"""The additive quality model: held-out accuracy, its measures and odd input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import jobs, quality_model
from barsmith.llm.quality_model import MEASURES, fit, measures


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.document_quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    shares = {r.quality: (r["count"], r.kept) for r in scored.groupBy("quality").agg(F.count("*").alias("count"), F.avg("predicted").alias("kept")).collect()}
    assert shares[0][0] > 100 and shares[0][1] < 0.05
    assert shares[1][0] > 500 and shares[1][1] > 0.99


def test_measures_of_a_text():
    found = dict(zip(MEASURES, measures("Go home now!\nGO home\nGo home now!\n\n# 42")))
    assert found["log_words"] == pytest.approx(np.log2(11))
    assert found["letters_per_word"] == pytest.approx(29 / 10)
    assert found["distinct_words"] == pytest.approx(6 / 10)  # Go, home, now!, GO, #, 42
    assert found["commonest_word"] == pytest.approx(3 / 10)
    assert found["symbols_per_word"] == pytest.approx(1 / 10)
    assert found["ends_per_word"] == pytest.approx(2 / 10)
    assert found["upper_case"] == pytest.approx(4 / 24)
    assert found["digits"] == pytest.approx(2 / 29)
    assert found["repeated_lines"] == pytest.approx(1 / 4)
    assert found["words_per_line"] == pytest.approx(10 / 4)


@pytest.mark.parametrize("text", ["word and word! " * 400, "one line\n" * 700, "x" * 5_000])
def test_blocks_change_no_measure(monkeypatch, text):
    whole = measures(text)
    monkeypatch.setattr(quality_model, "BLOCK", 900)
    parted = dict(zip(MEASURES, measures(text)))
    same = ["upper_case", "digits", "other_characters"] + (["distinct_words", "commonest_word", "symbols_per_word"] if " " in text else [])
    assert {m: parted[m] for m in same} == {m: dict(zip(MEASURES, whole))[m] for m in same}


def test_pairs_tell_what_no_single_measure_does():
    rng = np.random.default_rng(2)
    rows = rng.random((4_000, len(MEASURES)))
    good = ((rows[:, 2] > 0.5) == (rows[:, 7] > 0.5)).astype(np.int64)
    model = fit(rows[:3_000], good[:3_000])
    assert (2, 7) in [p[:2] for p in model.pairs]
    assert np.mean((model.scores(rows[3_000:]) > 0.5) == good[3_000:]) > 0.9


def test_without_both_kinds_of_label_the_share_is_the_score():
    rows = np.ones((3, len(MEASURES)))
    assert fit(rows[:0], np.zeros(0, int)).scores(rows).tolist() == [0.5] * 3
    assert fit(rows, np.ones(3, int)).scores(rows) == pytest.approx([3.5 / 4] * 3)


def test_odd_rows_are_scored(spark, tmp_path):
    texts = [None, "", " \n", "퟿ é 漢字", "word " * 300_000]
    rows = [(i, t, 7.0) for i, t in enumerate(texts)] + [(0, "again", 7.0), (None, "no id", 7.0)]
    spark.createDataFrame(rows, "doc_id long, text string, score double").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1), (4, 0), (4, 0), (3, None), (2, 5)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    found = jobs.document_quality_scores(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in found)

"""Every stage of the document pipeline on small tables made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, fp string, spans string"
SYLLABLES = {"en": ["the", "ing", "th", "and", "er"], "fr": ["é", "ou", "que", "eau", "è"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def row(doc_id, text, lang, source):
    return (doc_id, text, lang, source, None if text is None else len(text), "x", "x", "x")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    shared = prose(rng, "fr", 120)
    found = [row(i, prose(rng, lang, 150), lang, "ab"[i % 2]) for i, lang in enumerate(["en", "fr"] * 6)]
    # Passages that begin and end inside letters of two bytes: é and è start with the same byte.
    found += [row(20 + i, prose(rng, "fr", 150) + edge + shared + edge + prose(rng, "fr", 150), "fr", "a") for i, edge in enumerate("éèé")]
    copied = prose(rng, "en", 80)
    found += [row(30, copied, "en", "b"), row(31, copied, "en", None), row(31, copied, "en", None)]
    found += [row(40, None, None, None), row(41, "", "en", "a"), row(42, "12 !?", None, "b"), row(None, prose(rng, "en", 90), "en", "a")]
    return found


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages(spark, rows, tmp_path, empty):
    docs = spark.createDataFrame([] if empty else rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "tokens":
            assert docs.columns == before.columns
        kept[name] = docs
    if empty:
        assert docs.count() == 0
        return
    ids = {name: [r[0] for r in table.select("doc_id").collect()] for name, table in kept.items()}
    clean = {*range(12), 20, 21, 22, 30, None}
    assert set(ids["language"]) == clean | {31}
    assert sorted(ids["near duplicates"], key=str) == sorted(clean, key=str)
    assert sorted(ids["repeated passages"], key=str) == sorted(clean, key=str)
    texts = {r["doc_id"]: r for r in kept["repeated passages"].collect()}
    given = {r[0]: r[1] for r in rows}
    assert all(texts[i]["text"] == given[i] for i in clean - {20, 21, 22})
    for i in (20, 21, 22):
        text = texts[i]["text"]
        assert "�" not in text and texts[i]["n_chars"] == len(text) < len(given[i]) - 400
        assert given[i].startswith(text[:400]) and given[i].endswith(text[-400:])
    assert set(ids["tokens"]) <= clean and kept["tokens"].where(~F.col("restored")).count() == 0


def test_language_of_the_text_replaces_a_wrong_or_missing_one(spark, rows):
    given = [(*r[:2], {0: "fr", 1: None}.get(r[0], r[2]), *r[3:]) for r in rows[:12]]
    kept = corpus_pipeline.known_languages(spark, spark.createDataFrame(given, SCHEMA), "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {r[0]: r[2] for r in rows[:12]}


def test_documents_without_any_language_label(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_languages(spark, docs, "")
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted((r[0] for r in rows if r[0] not in (40, 41, 42)), key=str)


def test_run(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).where("restored").count() > 10


def test_repeated_passage_of_51_short_words_is_cut(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    passages = {n: [word() for _ in range(n)] for n in (50, 51)}
    own = [[word() for _ in range(60)] for _ in range(8)]
    rows = [row(i, " ".join(own[2 * i] + passages[50 + i // 2] + own[2 * i + 1]), "en", "a") for i in range(4)]
    kept = corpus_pipeline.without_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), "")
    texts = {r.doc_id: r.text.split() for r in kept.collect()}
    assert texts == {i: own[2 * i] + (passages[50] if i < 2 else []) + own[2 * i + 1] for i in range(4)}

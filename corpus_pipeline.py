"""Turns raw documents into token ids for training, stage by stage.

Every stage takes the documents that the one before it kept, written as
Parquet, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import jobs, language, mixing, near_duplicates, repeats
from barsmith.llm.columns import limit_text_batches
from barsmith.session import StagedTable


#: Passages of more than 50 words must not repeat, however short their words are.
PASSAGE_WORDS = 51


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those that have nothing in common with any learned language.

    The others get the language that their text is in as ``lang``, whatever their
    source said. Where no language could be learned, only documents without a
    letter are dropped.
    """
    limit_text_batches(spark)
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # As a generated row, the prediction is made once, not for the filter and again for the result.
    once = F.inline(F.array(F.struct(language.predicted_language(profiles, F.col("text")).alias("predicted"))))
    predicted = docs.select(F.struct("*").alias("document"), once)
    changed = {"lang": F.col("predicted.lang")}
    return predicted.where("predicted.score > 0").select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    limit_text_batches(spark)
    return near_duplicates.one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts long passages that occur more than once out of the texts.

    Long are those of over 50 words and, whatever their number of words, those of
    400 bytes, as texts need not have spaces. A letter that a cut would split is removed. Null texts stay null, and a text
    of which nothing is left stays as an empty one.
    """
    limit_text_batches(spark)
    cut = repeats.remove_repeats(docs, whole_letters=True, words=PASSAGE_WORDS)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("document.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length(text).cast("long")).otherwise(F.col("document.n_chars"))}
    return cut.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes every document as often as the mix of sources wants it."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every document."""
    limit_text_batches(spark)
    return jobs.encoded_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("mix", mixed_by_source),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = StagedTable(stage(spark, docs, sf_dir), name.replace(" ", "-")).rows
    return docs

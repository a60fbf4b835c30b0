"""Ready-made jobs over a folder of tables (``documents``, ``pages``, ``embeddings``, ``labels``).

Each takes a Spark session and the folder and returns one row per document,
page, finding or search result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import StagedTable, work_path
from . import archives, language, licences, mixing, near_duplicates, neighbours, pieces, quality_model, quality_rules, repeats, sharding


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    found = neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning, to measure accuracy."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    profiles = language.learn_profiles(documents.where(~held_out))
    predicted = documents.select("doc_id", held_out.alias("held_out"), language.predicted_language(profiles, F.col("text")).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and reads every record back."""
    archive = work_path(spark, "archives")
    archives.write_archives(_table(spark, folder, "pages"), archive)
    records = archives.read_archives(spark, archive)
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs learned from the labelled ones."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality_scores(spark: SparkSession, folder: str, keep_from: float = 0.3) -> DataFrame:
    """Probability that each document is good; a fifth of them is held out from learning, to measure accuracy."""
    rows = StagedTable(quality_model.measured(_table(spark, folder, "documents")), "measures").rows
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    rows = rows.withColumn("held_out", F.coalesce(remainder == 0, F.lit(False)))
    model = quality_model.learn_quality(rows.where(~F.col("held_out")), _table(spark, folder, "labels"))
    scored = rows.select("doc_id", "held_out", quality_model.quality_score(model, F.col("measures")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in the documents."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all strings of 400 bytes that occur again are removed.

    ``text`` is the remaining text; letters that a cut has split are replaced in it.
    """
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return cut.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives back its text."""
    return encoded_documents(_table(spark, folder, "documents"))


def encoded_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``piece_ids`` and ``restored`` for each document; null texts have null results."""
    encoded = documents.select("doc_id", pieces.encode_and_restore(F.col("text"), pieces.load_vocabulary()).alias("p"))
    return encoded.select("doc_id", F.size("p.piece_ids").alias("n_pieces"), "p.piece_ids", "p.restored")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document, by source weights."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

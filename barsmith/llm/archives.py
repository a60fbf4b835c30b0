"""Writing web pages to WARC archives and reading them back in parallel.

Archives are plain WARC 1.1 files. Pages with equal payloads of some length are
stored once: one record is a ``response`` with the payload, the others are
``revisit`` records that refer to it.

A file is read by many tasks at once, each starting at any byte, so a task
cannot know whether the start of a record that it sees is one or belongs to the
text of a page. Every such candidate names the place where its successor must
begin. Pointer jumping from the start of each file, with jumps of doubling
length, finds the candidates that the chain of records really visits; the rest
is text inside payloads and is put back there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dims import bounded_broadcast
from ..session import StagedTable

MAGIC = "WARC/1.1\r\n"
BLANK_LINE = "\r\n\r\n"
#: Payloads of fewer bytes are always stored in full.
MIN_REVISIT_BYTES = 1_000
RECORD_NAME = "urn:page:"


def write_archives(pages: DataFrame, folder: str, payload: str = "html", key: str = "page_id", url: str = "url", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes one WARC record per row to the new folder ``folder``.

    A null payload is written as an empty one, a null URL is left out. Of
    equal payloads the row with the largest key is the response; rows that
    repeat it with the same key are responses too. Null keys come last.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), text.alias("payload"), F.octet_length(text).alias("bytes"), F.sha1(text.cast("binary")).alias("digest"))
    copies = rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1")
    known = rows.join(bounded_broadcast(copies.select("digest", "original")), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("key").eqNullSafe(F.col("original"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(BLANK_LINE))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    header = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_NAME}"), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit(">")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_NAME}"), F.col("original"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\\r\\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block_bytes),
    ]
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *header), F.lit(BLANK_LINE), http, F.when(revisit, "").otherwise(F.col("payload")))
    known.select(record.alias("value")).write.text(folder, lineSep=BLANK_LINE)


def reachable_records(candidates: DataFrame) -> StagedTable:
    """The candidates that the chain of records from the start of each file visits.

    ``candidates`` has ``file``, ``start`` and ``successor`` (the place where the
    next record must begin). In round k every candidate knows its 2^k-th
    successor, and all records up to 2^k steps from the start are known. Returns
    ``file``, ``start``.
    """
    chain = StagedTable(candidates.select("file", "start", F.col("successor").alias("jump"), (F.col("start") == 0).alias("reached")), "record-chain")
    while not chain.rows.where("reached and jump is not null").isEmpty():
        rows = chain.rows
        hit = rows.where("reached").select("file", F.col("jump").alias("start"), F.lit(True).alias("hit")).distinct()
        onward = rows.select("file", F.col("start").alias("jump"), F.col("jump").alias("next"))
        further = rows.join(onward, ["file", "jump"], "left").join(hit, ["file", "start"], "left")
        following = StagedTable(further.select("file", "start", F.col("next").alias("jump"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached")), "record-chain")
        chain.drop()
        chain = following
    return chain


def _header(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", f"(?im)^{name}: *([^\\r\\n]*)", 1), F.lit(""))


def _between_brackets(name: str) -> Column:
    return F.regexp_extract(_header(name), f"<{RECORD_NAME}(.*)>", 1).try_cast("long")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Reads all records of the archives in ``folder``, one row each.

    Returns ``key``, ``record_type``, ``refers_to`` (the key of the response that
    a revisit record stands for), ``url``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` (SHA-1 of the full payload,
    lower-case hexadecimal). The digests of responses are computed from the
    payloads read.
    """
    scan = spark.read.text(folder, lineSep=MAGIC)
    named = scan.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"))
    # Read once: how Spark splits a file, and so these numbers, may change from scan to scan.
    parts = StagedTable(named, "archive-parts", codec="zstd").rows
    head = F.substring_index("value", BLANK_LINE, 1)
    length = F.octet_length("value")
    at = ["file", "split", "row"]
    sized = parts.select(*at, length.alias("length"), head.alias("head")).select(*at, "length", (F.octet_length("head") + len(BLANK_LINE)).alias("head_bytes"), _header("Content-Length").try_cast("long").alias("block_bytes"))
    before = F.sum(F.col("length") + len(MAGIC)).over(Window.partitionBy("file").orderBy("split", "row")) - F.col("length") - 2 * len(MAGIC)
    placed = StagedTable(sized.withColumn("start", before), "record-candidates").rows
    end = F.col("start") + len(MAGIC) + F.col("head_bytes") + F.col("block_bytes") + len(BLANK_LINE)
    candidates = placed.where("start >= 0")
    records = reachable_records(candidates.withColumn("successor", end)).rows.where("reached").select("file", "start", F.lit(True).alias("real"))

    owner = F.last(F.when(F.col("real"), F.col("start")), ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    owned = candidates.join(records, ["file", "start"], "left").select("row", "file", "start", owner.alias("record"))
    counted = owned.withColumn("parts", F.count("*").over(Window.partitionBy("file", "record")))
    split = StagedTable(counted.where("parts > 1"), "split-records").rows

    # Few records are split, so theirs are the only texts that move.
    others = split.select("row").unionByName(placed.where("start < 0").select("row"))
    whole = parts.join(bounded_broadcast(others), "row", "left_anti")
    pieces = parts.select("row", "value").join(bounded_broadcast(split.select("row", F.col("file").alias("in_file"), "start", "record")), "row")
    gathered = pieces.groupBy("in_file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
    joined = gathered.select(F.concat_ws(MAGIC, F.col("parts.value")).alias("value"))
    return _parsed(whole).unionByName(_parsed(joined))


def _parsed(records: DataFrame) -> DataFrame:
    """Columns of records given as text (``value``) without the leading version line."""
    head = F.substring_index("value", BLANK_LINE, 1)
    rest = F.expr(f"substr(value, length(head) + {len(BLANK_LINE)} + 1)")
    split = records.withColumn("head", head).withColumn("block", rest).withColumn("http", F.substring_index("block", BLANK_LINE, 1))
    revisit = _header("WARC-Type") == "revisit"
    payload = F.expr(f"substr(block, length(http) + {len(BLANK_LINE)} + 1, length(block) - length(http) - {2 * len(BLANK_LINE)})")
    declared = F.regexp_extract("http", "(?im)^Content-Length: *([0-9]+)", 1).try_cast("long")
    stored = split.withColumn("payload", F.when(~revisit, payload))
    return stored.select(
        _between_brackets("WARC-Record-ID").alias("key"),
        _header("WARC-Type").alias("record_type"),
        _between_brackets("WARC-Refers-To").alias("refers_to"),
        _header("WARC-Target-URI").alias("url"),
        "payload",
        F.when(revisit, declared).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.regexp_extract(_header("WARC-Payload-Digest"), "sha1:(.*)", 1)).otherwise(F.sha1(F.col("payload").cast("binary"))).alias("payload_digest"),
    )

"""Session settings the bar jobs rely on, and the shared work folder.

Intermediate tables and streaming checkpoints go under the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by every executor, so
a job that loses an executor can still read what was written. Only on a local
master may the setting be missing: a fresh folder is then created and
registered in the session. On a cluster a missing setting is an error, since
a folder on one machine would be invisible to the others.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators assume: ANSI arithmetic (division by zero handled with
# try_divide), adaptive execution for skewed joins and small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for single-machine runs and tests; clusters bring their own."""
    builder = (
        SparkSession.builder.master(master)
        .appName("barsmith")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up in the session if it is missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        configured = tempfile.mkdtemp(prefix="barsmith-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/barsmith/{name}-{uuid.uuid4().hex[:12]}"


class StagedTable:
    """Rows written once to the work folder, for jobs that read them several
    times. A lost executor then costs a re-read instead of a recomputation.

    ``rows`` reads the copy. ``drop`` deletes it as soon as nothing reads it
    any more; a copy that a job's result still reads is deleted when the
    session's JVM ends. Long texts are worth a ``codec`` that packs them tighter.
    """

    def __init__(self, df: DataFrame, name: str, codec: str = "snappy"):
        spark = df.sparkSession
        self.path = work_path(spark, f"stage-{name}")
        df.write.parquet(self.path, compression=codec)
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.deleteOnExit(self._path)
        self.rows = spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        self._fs.delete(self._path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))

"""Session helpers: the shared work folder, run folders and a local session for tools.

Jobs write their sinks (cleaned tables, reports, models, stream checkpoints) below the
folder the cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session; only a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_APP_FOLDER = "creditlens"
# Raised whenever derived tables or saved models are built differently, so that older ones are not reused.
STORED_VERSION = "2"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this application, setting one only locally."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
                "checkpoints, stream state and job outputs"
            )
        configured = tempfile.mkdtemp(prefix="creditlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the application's shared work folder (not created here)."""
    return "/".join([checkpoint_root(spark).rstrip("/"), _APP_FOLDER, *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return work_dir(spark, "runs", job, uuid.uuid4().hex)


def input_key(path: str, spark: SparkSession | None = None, tables=()) -> str:
    """A short key for an input folder (and the state of the listed tables in it).

    With ``tables``, the key also covers each table's size and modification time, so
    derived tables and models saved under the key are rebuilt when the input changes.
    """
    parts = [STORED_VERSION, path.rstrip("/")]
    if spark is not None:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for name in tables:
            p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}.parquet")
            fs = p.getFileSystem(conf)
            if fs.exists(p):
                summary = fs.getContentSummary(p)
                parts.append(f"{name}:{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def committed_attempt(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The first attempt folder below ``base`` whose ``marker`` file exists, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    for status in sorted(fs.listStatus(root), key=lambda st: st.getPath().getName()):
        attempt = f"{base}/{status.getPath().getName()}"
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{attempt}/{marker}")):
            return attempt
    return None


def new_attempt(base: str) -> str:
    """A fresh attempt folder below ``base``; an unfinished earlier attempt is left alone."""
    return f"{base}/{uuid.uuid4().hex}"


def derived_table(spark: SparkSession, data_dir: str, name: str, build, tables=()) -> DataFrame:
    """A table derived from ``data_dir``, written once per input state and read afterwards.

    Jobs that share an expensive derivation (the stratified split, the prepared
    training rows) read the same written table instead of recomputing it.  Each write
    goes to a new attempt folder and only a committed attempt is read, so an attempt cut
    short by a failure is never read and never deleted.
    """
    base = work_dir(spark, "derived", input_key(data_dir, spark, tables), name)
    path = committed_attempt(spark, base)
    if path is None:
        path = new_attempt(base)
        build().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def local_session(app_name: str = "creditlens", cores: int = 8, shuffle_partitions: int = 8):
    """A local session with adaptive execution, for command-line use and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )

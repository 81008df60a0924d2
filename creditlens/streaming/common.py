"""Shared pieces of the Structured Streaming jobs.

The streams read Parquet files as they land in a folder.  Re-delivered records are
removed with a stateful ``dropDuplicates`` on their key; its state lives in RocksDB so
the set of seen keys can exceed executor memory.  Results are written per micro-batch
into a folder named by the batch id.  A batch that runs again after a failure (Spark
replays the same batch id with the same input) writes a new attempt beside the earlier
one, and readers take one finished attempt of each batch, so a write that was cut short
loses nothing and a repeated one counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditlens.session import committed_attempt, new_attempt, path_exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def landing_stream(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing_dir`` (explicit schema, oldest first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def batch_writer(out_dir: str, partition_by=()):
    """A writer of one micro-batch into a new attempt folder below ``<out_dir>/batch_id=<id>``."""

    def write(df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(new_attempt(f"{out_dir}/batch_id={batch_id}"))

    return write


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has arrived."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def finished_batches(spark: SparkSession, out_dir: str, before: int | None = None) -> list[str]:
    """One finished attempt of every batch, or of those with an id below ``before``."""
    if not path_exists(spark, out_dir):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    names = [s.getPath().getName() for s in root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)]
    ids = sorted(int(n.partition("=")[2]) for n in names if n.startswith("batch_id="))
    found = [committed_attempt(spark, f"{out_dir}/batch_id={i}") for i in ids if before is None or i < before]
    return [path for path in found if path]


def read_batches(spark: SparkSession, out_dir: str, schema, before: int | None = None) -> DataFrame:
    """The finished outputs of a stream's batches (empty with ``schema`` before the first)."""
    empty = spark.createDataFrame([], schema)
    paths = finished_batches(spark, out_dir, before)
    return spark.read.schema(empty.schema).parquet(*paths).select(*empty.columns) if paths else empty

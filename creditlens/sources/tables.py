"""Reading the delivered tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data folder.  Tables
delivered with repeats (survey responses, sales, score log) promise that rows sharing a
key are identical copies, so de-duplicating by the key equals a distinct over all columns
while hashing only the key.  Spark plans it as a partial (map-side) aggregation followed
by one shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Key of each delivered table whose rows may be repeated as identical copies.
COPY_KEYS = {
    "survey_responses": ("response_id",),
    "sales_records": ("record_id",),
    "score_log": ("score_id",),
    "survey_uploads": ("upload_id", "line_no"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table."""
    return spark.read.parquet(table_path(data_dir, name))


def distinct_by_key(df: DataFrame, keys) -> DataFrame:
    """One row per key; for tables whose repeated keys are identical rows."""
    return df.dropDuplicates(list(keys))


def read_distinct(spark: SparkSession, data_dir: str, name: str, where=None) -> DataFrame:
    """Read a delivered table with repeated copies removed by its key.

    A row filter ``where`` is applied *before* de-duplication.  Because repeated keys are
    identical rows, this gives the same rows as filtering afterwards, but the filter
    reaches the Parquet scan (row-group skipping) and fewer rows are shuffled.
    """
    df = read_table(spark, data_dir, name)
    if where is not None:
        df = df.filter(where)
    keys = COPY_KEYS.get(name)
    return distinct_by_key(df, keys) if keys else df


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large input;
    a larger table is returned unmarked and joins by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

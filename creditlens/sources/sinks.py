"""Writing job outputs and reading them back.

Writing a result and returning the table read back cuts the lineage: later steps and
callers read the files instead of recomputing the plan, and a lost executor costs only
the tasks of the current stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# CSV options that round-trip text exactly: RFC 4180 quoting (a quote inside a field is
# doubled), no trimming of white space, empty text quoted so it differs from a null,
# and timestamps with all six fraction digits.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    # Nothing stands between two separators where a value is null; quotes mean empty text.
    # Text that equals this setting would be read as null too, so it names what can't occur.
    "nullValue": "\u0000null",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_headed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files in a new folder."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_headed_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headed CSV written by ``write_headed_csv`` with an explicit schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)

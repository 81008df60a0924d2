"""Reading headed survey CSV files straight from storage.

Spark's CSV reader keeps ``NA``, ``N/A``, ``null`` and similar text as strings and, with
schema inference, turns a whole column into text when one such value appears.  Here
every field is read as text first; each is stripped of Unicode white space, missing
tokens become null, and columns declared numeric are read with the number rule of the
uploads (thousands commas allowed, anything else null).  Other columns stay text.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.text import null_if_token, number_from_text, strip_ws


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The headed files at ``path``, by their first line.

    Only the first line of each file leaves its task; the header must fit on one line.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").withColumn("at", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "at").alias("header"))
    files: dict[str, list[str]] = {}
    for r in first.orderBy("file").collect():
        files.setdefault(r["header"].rstrip("\r"), []).append(r["file"])
    return files


def read_survey_csv(
    spark: SparkSession,
    path: str,
    numeric: Sequence[str] = (),
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Headed CSV files at ``path`` as a table: cleaned text, numeric columns as double.

    ``rename`` maps header names to column names (applied simultaneously, unknown names
    kept) before the numeric columns are typed.  Each file's columns are found by its own
    header, so files may order them differently; a column that a file lacks is null there.
    """
    rename = rename or {}
    table = None
    for header, files in files_by_header(spark, path).items():
        names = [c.strip() for c in next(csv.reader([header.removeprefix("\ufeff")]), [])]
        layout = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
        raw = (
            spark.read.schema(layout)
            .option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("emptyValue", "")
            .csv(files)
        )
        part = raw.select(*[null_if_token(strip_ws(F.col(f"_c{i}"))).alias(rename.get(c, c)) for i, c in enumerate(names)])
        table = part if table is None else table.unionByName(part, allowMissingColumns=True)
    if table is None:
        raise ValueError(f"no headed file at {path}")
    return table.select(*[number_from_text(c).alias(c) if c in numeric else F.col(f"`{c}`") for c in table.columns])

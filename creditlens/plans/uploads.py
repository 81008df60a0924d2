"""Jobs over raw survey uploads: alias map, header mapping, checks, ingest and re-uploads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.sources import uploads as U
from creditlens.sources.sinks import write_parquet
from creditlens.sources.tables import read_table
from creditlens.session import run_dir

log = logging.getLogger(__name__)

SURVEY_UPLOAD = U.UploadSpec(
    text_columns=("response_ref", "agent_code"),
    date_column="collected_on",
    numeric=S.NUMERIC_ANSWERS,
    categorical=S.CATEGORICAL_ANSWERS,
    label=S.LABEL_COLUMN,
    label_source=S.LABEL_SOURCE,
    threshold=S.QUALIFY_THRESHOLD,
)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "survey_uploads"), read_table(spark, data_dir, "field_aliases")


def field_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header rename map: one canonical name per alias, the highest seq winning."""
    return U.alias_map(read_table(spark, data_dir, "field_aliases"))


def upload_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload's header positions with their canonical column names."""
    uploads, aliases = _inputs(spark, data_dir)
    return U.header_map(uploads, aliases).select("upload_id", "position", "header", "column_name", "duplicate")


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every upload and expected survey column, whether its mapped header has it."""
    uploads, aliases = _inputs(spark, data_dir)
    report = U.required_columns(U.header_map(uploads, aliases), S.UPLOAD_EXPECTED_COLUMNS)
    return report


def check_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric answer: present uploaded values and those that do not read as numbers."""
    uploads, aliases = _inputs(spark, data_dir)
    return U.numeric_text_report(uploads, aliases, S.NUMERIC_ANSWERS)


def parsed_uploads(spark: SparkSession, data_dir: str) -> U.ParsedUploads:
    """Cleaned rows and quarantined lines of all first deliveries (not written)."""
    uploads, aliases = _inputs(spark, data_dir)
    return U.parse_uploads(uploads, aliases, SURVEY_UPLOAD)


def ingest_survey_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and label all uploads; write the cleaned table and the quarantine.

    Lines are parsed once and written once, split by whether they are returned; the
    quarantine (wrong field count, or a value that is not a number) is read from the
    written lines.  Returns the cleaned table; its label counts are logged.
    """
    parsed = parsed_uploads(spark, data_dir)
    out = run_dir(spark, "ingest_survey_uploads")
    # Partition values read back as text; ``returned`` is turned back into a boolean.
    lines = write_parquet(parsed.lines, f"{out}/lines", partition_by=["returned"])
    written = U.ParsedUploads(lines.withColumn("returned", F.col("returned").cast("boolean")), parsed.columns)
    write_parquet(written.quarantine, f"{out}/quarantine")
    cleaned = written.cleaned
    counts = cleaned.groupBy(S.LABEL_COLUMN).agg(F.count(F.lit(1)).alias("n")).collect()
    log.info("ingest_survey_uploads label counts: %s", {r[0]: r[1] for r in counts})
    return cleaned


def reupload_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that repeat an earlier file (same name, identical lines), with the original."""
    return U.repeated_uploads(read_table(spark, data_dir, "survey_uploads"))


def upload_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per upload and reason, with the file name, for sending back to offices.

    A line with a wrong field count has reason ``field_count``; a line with values that
    are not numbers has one reason ``bad_number:<column>`` per failing column.
    """
    uploads, _ = _inputs(spark, data_dir)
    lines = parsed_uploads(spark, data_dir).lines.filter(F.col("reason").isNotNull())
    reasons = lines.select(
        "upload_id",
        "line_no",
        F.explode(
            F.when(F.col("reason") == "field_count", F.array(F.lit("field_count"))).otherwise(
                F.transform(F.split(F.regexp_replace("reason", "^bad_number:", ""), ","), lambda c: F.concat(F.lit("bad_number:"), c))
            )
        ).alias("reason"),
    )
    names = uploads.filter(F.col("line_no") == 0).select("upload_id", "file_name")
    return (
        reasons.groupBy("upload_id", "reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"))
        .join(names, "upload_id", "left")
        .select("upload_id", "file_name", "reason", "n_lines", "first_line_no")
    )


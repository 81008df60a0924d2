"""Raw survey uploads: CSV files delivered one line per row, parsed inside Spark.

An upload is one file: line 0 is its header, the rest are data lines.  Headers use alias
names and any column order, so each upload gets a *layout*: the position of every
canonical column in its header.  The layout table (one small row per upload) is joined
to the data lines on ``upload_id``; each line is split by the rules of CSV quoting and its
fields are picked by position, cleaned and typed with JVM expressions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.dates import parse_date_text
from creditlens.functions.labels import at_least
from creditlens.sources.tables import bounded_broadcast
from creditlens.functions.text import (
    csv_fields,
    csv_value,
    is_number_text,
    null_if_token,
    number_from_text,
    strip_ws,
)

BOM = "﻿"

# Size checks before broadcasting per-upload rows and the alias map.
MAX_BROADCAST_UPLOADS = 200_000
MAX_ALIASES = 100_000

# Layouts of the collection date in upload files.
COLLECTED_ON_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def alias_map(aliases: DataFrame) -> DataFrame:
    """One canonical name per distinct alias: the entry with the highest ``seq`` wins."""
    return aliases.groupBy("alias").agg(F.max_by("canonical", "seq").alias("canonical"))


def line_text(c: Column | str = "line") -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, f"^{BOM}", ""), "\r$", "")


def header_map(uploads: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per upload and header position: stripped header, canonical name, duplicate flag.

    Names map through the alias table in one lookup (renames are simultaneous, never
    chained); a name that is no alias stays as it is.
    """
    headers = uploads.filter(F.col("line_no") == 0).select(
        "upload_id", F.posexplode(F.split(line_text(), ",", -1)).alias("position", "raw")
    )
    named = headers.select("upload_id", "position", strip_ws("raw").alias("header"))
    names = bounded_broadcast(alias_map(aliases).withColumnRenamed("alias", "header"), MAX_ALIASES)
    mapped = named.join(names, "header", "left").select(
        "upload_id",
        F.col("position").cast("int").alias("position"),
        "header",
        F.coalesce("canonical", "header").alias("column_name"),
    )
    same = Window.partitionBy("upload_id", "column_name")
    return mapped.withColumn("duplicate", F.count(F.lit(1)).over(same) > 1)


def layouts(header: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per upload: the header width and the first position of each wanted column (or null)."""
    return header.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("_n_header"),
        *[F.min(F.when(F.col("column_name") == c, F.col("position"))).alias(f"_pos_{c}") for c in columns],
    )


def required_columns(header: DataFrame, expected: Sequence[str]) -> DataFrame:
    """One row per upload and expected column: whether some header position maps to it."""
    present = header.groupBy("upload_id").agg(F.collect_set("column_name").alias("_names"))
    return present.select(
        "upload_id",
        F.explode(F.array(*[F.lit(c) for c in expected])).alias("column_name"),
        "_names",
    ).select("upload_id", "column_name", F.array_contains("_names", F.col("column_name")).alias("present"))


def first_deliveries(uploads: DataFrame) -> DataFrame:
    """Upload ids that are the first delivery of their file name (by received_at, then id)."""
    files = uploads.filter(F.col("line_no") == 0).select("upload_id", "file_name", "received_at")
    first = files.groupBy("file_name").agg(F.min(F.struct("received_at", "upload_id")).alias("_first"))
    return first.select(F.col("_first.upload_id").alias("upload_id"))


def data_lines(uploads: DataFrame) -> DataFrame:
    """Non-blank data lines with their raw fields."""
    text = line_text()
    return (
        uploads.filter(F.col("line_no") > 0)
        .select("upload_id", "line_no", text.alias("_text"))
        .filter(strip_ws("_text") != "")
        .select("upload_id", "line_no", csv_fields(F.col("_text")).alias("_fields"))
    )


def picked_fields(lines: DataFrame, layout: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lines joined to their upload's layout, with each wanted column as clean text (or null)."""
    # One upload may hold a large share of all lines: its layout row is broadcast (when the
    # number of uploads allows), so lines are never shuffled by upload.
    joined = lines.join(bounded_broadcast(layout, MAX_BROADCAST_UPLOADS), "upload_id", "inner")
    raw = joined.select(
        "upload_id",
        "line_no",
        (F.size("_fields") == F.col("_n_header")).alias("_width_ok"),
        *[
            F.when(F.col(f"_pos_{c}").isNotNull(), F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}") + 1)).alias(c)
            for c in columns
        ],
    )
    # Clean in separate projections so each regular expression runs once per field.
    values = raw.select("upload_id", "line_no", "_width_ok", *[csv_value(c).alias(c) for c in columns])
    stripped = values.select("upload_id", "line_no", "_width_ok", *[strip_ws(c).alias(c) for c in columns])
    return stripped.select("upload_id", "line_no", "_width_ok", *[null_if_token(c).alias(c) for c in columns])


@dataclass(frozen=True)
class UploadSpec:
    """What a survey upload holds: text id columns, a date, numeric and categorical answers."""

    text_columns: Sequence[str]
    date_column: str
    numeric: Sequence[str]
    categorical: Sequence[str]
    label: str
    label_source: str
    threshold: float

    @property
    def columns(self) -> list[str]:
        return [*self.text_columns, self.date_column, *self.numeric, *self.categorical]


@dataclass(frozen=True)
class ParsedUploads:
    """Every data line once, typed, with ``returned`` (field count matches) and ``reason``
    (null, ``field_count`` or ``bad_number:<columns>``); the cleaned rows and the
    quarantine are views of it, so one parse serves both."""

    lines: DataFrame
    columns: tuple

    @property
    def cleaned(self) -> DataFrame:
        return self.lines.filter("returned").select(*self.columns)

    @property
    def quarantine(self) -> DataFrame:
        return self.lines.filter(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason")


def parse_uploads(uploads: DataFrame, aliases: DataFrame, spec: UploadSpec, skip_redelivered: bool = True) -> ParsedUploads:
    """Typed, cleaned and labelled rows of the data lines, plus the quarantined lines.

    A line whose field count differs from its header's is quarantined and not returned; a
    present value that is not a number becomes null and quarantines the line, which is
    still returned.  Re-delivered files (same name as an earlier upload) are skipped.
    """
    header = header_map(uploads, aliases)
    layout = layouts(header, spec.columns)
    lines = data_lines(uploads)
    if skip_redelivered:
        lines = lines.join(bounded_broadcast(first_deliveries(uploads), MAX_BROADCAST_UPLOADS), "upload_id", "left_semi")
    fields = picked_fields(lines, layout, spec.columns)

    bad_number = F.filter(
        F.array(*[F.when(F.col(c).isNotNull() & ~is_number_text(c), F.lit(c)) for c in spec.numeric]),
        lambda x: x.isNotNull(),
    )
    typed = fields.select(
        "upload_id",
        "line_no",
        "_width_ok",
        bad_number.alias("_bad_numbers"),
        *[F.col(c) for c in spec.text_columns],
        parse_date_text(spec.date_column, COLLECTED_ON_FORMATS, allow_time=False).alias(spec.date_column),
        *[number_from_text(c).alias(c) for c in spec.numeric],
        *[F.col(c) for c in spec.categorical],
    ).withColumn(spec.label, at_least(spec.label_source, spec.threshold))

    reason = (
        F.when(~F.col("_width_ok"), F.lit("field_count"))
        .when(F.size("_bad_numbers") > 0, F.concat(F.lit("bad_number:"), F.array_join("_bad_numbers", ",")))
    )
    lines = typed.select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("line_no").cast("int").alias("line_no"),
        *spec.columns,
        spec.label,
        F.col("_width_ok").alias("returned"),
        reason.alias("reason"),
    )
    return ParsedUploads(lines, ("upload_id", "line_no", *spec.columns, spec.label))


def numeric_text_report(uploads: DataFrame, aliases: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Per numeric column over all data lines of all uploads: present values and non-numbers."""
    header = header_map(uploads, aliases)
    fields = picked_fields(data_lines(uploads), layouts(header, numeric), numeric)
    stats = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(c).alias("n_present"),
                F.count_if(F.col(c).isNotNull() & ~is_number_text(c)).alias("violations"),
            )
            for c in numeric
        ]
    )
    return (
        fields.agg(stats.alias("s"))
        .select(F.inline("s"))
        .withColumn("passed", F.col("violations") == 0)
    )


def repeated_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose file name and every line equal an earlier upload's, with that original.

    Uploads are grouped by (file name, line count, two order-free content fingerprints);
    within a group the first by (received_at, upload_id) is the original.  Each candidate
    is then confirmed line by line with a join on (original, line_no), so a fingerprint
    collision cannot produce a false repeat.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(20,0)")
    h2 = F.hash("line_no", "line").cast("decimal(20,0)")
    per_upload = uploads.groupBy("upload_id").agg(
        F.first("file_name").alias("file_name"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1).alias("_fp1"),
        F.sum(h2).alias("_fp2"),
    )
    group = ["file_name", "n_lines", "_fp1", "_fp2"]
    first = Window.partitionBy(*group).orderBy("received_at", "upload_id")
    candidates = (
        per_upload.withColumn("original_upload_id", F.first("upload_id").over(first))
        .filter(F.col("upload_id") != F.col("original_upload_id"))
        .select("upload_id", "original_upload_id", "n_lines")
    )
    cand_lines = uploads.select("upload_id", "line_no", "line").join(
        bounded_broadcast(candidates, MAX_BROADCAST_UPLOADS), "upload_id"
    )
    orig_lines = uploads.select(
        F.col("upload_id").alias("original_upload_id"), "line_no", F.col("line").alias("_orig_line")
    )
    matched = (
        cand_lines.join(orig_lines, ["original_upload_id", "line_no"], "inner")
        .filter(F.col("line") == F.col("_orig_line"))
        .groupBy("upload_id", "original_upload_id", "n_lines")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return matched.filter(F.col("_same") == F.col("n_lines")).select("upload_id", "original_upload_id", "n_lines")

"""Jobs over the survey responses table: validation, labels, summaries, splits and samples.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a DataFrame.  Jobs with sinks write them to a fresh run folder below the shared
work folder and return the written table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions.labels import above, at_least
from creditlens.functions.text import number_from_text, strip_ws
from creditlens.operators import quality, stats
from creditlens.operators.current import current_per_key, merge_current
from creditlens.operators.ranks import row_numbers
from creditlens.operators.sampling import seeded_sample, smallest_distinct, stratified_folds as _folds, stratified_split
from creditlens.session import run_dir
from creditlens.sources.csv_files import read_survey_csv
from creditlens.sources.sinks import read_headed_csv, write_headed_csv, write_parquet
from creditlens.sources.tables import read_distinct, read_table

log = logging.getLogger(__name__)

SURVEY = "survey_responses"


# ---------------------------------------------------------------- shared inputs

def survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey responses as stored, repeats included."""
    return read_table(spark, data_dir, SURVEY)


def distinct_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per response_id (re-delivered copies are identical rows)."""
    return read_distinct(spark, data_dir, SURVEY)


def with_label(df: DataFrame) -> DataFrame:
    """Add ``qualified_status``: 1 when daily sales reach the threshold, else 0 (null gives 0)."""
    return df.withColumn(S.LABEL_COLUMN, at_least(S.LABEL_SOURCE, S.QUALIFY_THRESHOLD))


def stripped_categories(df: DataFrame) -> DataFrame:
    """Categorical answers without leading and trailing Unicode white space (case kept)."""
    return df.withColumns({c: strip_ws(c) for c in S.CATEGORICAL_ANSWERS})


def labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct response ids with their label."""
    return with_label(distinct_survey(spark, data_dir).select("response_id", S.LABEL_SOURCE)).select(
        "response_id", S.LABEL_COLUMN
    )


# ---------------------------------------------------------------- validation

def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared survey rule over the stored table, one row per rule and column."""
    return quality.validation_report(
        survey_table(spark, data_dir),
        required=S.ANSWERS,
        numeric=S.NUMERIC_ANSWERS,
        ranges=S.NUMERIC_RANGES,
        allowed=S.ALLOWED_CODES,
    )


def validate_survey(spark: SparkSession, data_dir: str, report_only: bool = True) -> DataFrame:
    """Run all survey checks, write the report, log the verdict and return the report.

    With ``report_only=False`` a failed error-level rule raises, so that a pipeline stops
    before training on invalid data.
    """
    report = write_parquet(validation_report(spark, data_dir), run_dir(spark, "validate_survey"))
    passed = quality.verdict(report)
    log.info("survey validation verdict: %s", "passed" if passed else "failed")
    if not passed and not report_only:
        raise ValueError("survey validation failed; see the validation report")
    return report


def quarantine_invalid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split distinct responses into accepted and quarantined tables; return the quarantine.

    A response fails a numeric answer outside its inclusive range (nulls pass) and a
    categorical answer that, stripped, is null or not an allowed code.
    """
    flagged = distinct_survey(spark, data_dir).withColumn(
        "failed_columns", quality.failed_columns(S.NUMERIC_RANGES, S.ALLOWED_CODES, S.ANSWERS)
    )
    # One pass writes both tables: status=accepted and status=quarantine.
    status = F.when(F.size("failed_columns") > 0, "quarantine").otherwise("accepted")
    written = write_parquet(flagged.withColumn("status", status), run_dir(spark, "quarantine_invalid_responses"), ["status"])
    return written.filter(F.col("status") == "quarantine").select("response_id", "failed_columns")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the stored survey table (a warning report)."""
    return quality.null_counts(survey_table(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully repeated rows and repeated keys in each delivered table."""
    keys = {
        "survey_responses": ["response_id"],
        "sales_records": ["record_id"],
        "score_log": ["score_id"],
        "survey_uploads": ["upload_id", "line_no"],
    }
    parts = []
    for name, key in keys.items():
        summary = quality.duplicate_summary(read_table(spark, data_dir, name), key)
        parts.append(
            summary.select(
                F.lit(name).alias("table_name"),
                "n_rows",
                "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
                (F.col("n_rows") - F.col("n_keys")).alias("n_key_repeated"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric answer of a distinct response outside its allowed inclusive range."""
    return quality.range_violations(distinct_survey(spark, data_dir), "response_id", S.NUMERIC_RANGES)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stripped categorical values that are not allowed codes, with their row counts."""
    return quality.domain_violations(distinct_survey(spark, data_dir), S.ALLOWED_CODES)


def drop_incomplete_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a business and all 17 answers present; the dropped count is logged."""
    kept, obs = quality.drop_incomplete(survey_table(spark, data_dir), ["business_id", *S.ANSWERS])
    written = write_parquet(kept, run_dir(spark, "drop_incomplete_responses"))
    quality.log_observation(obs, "drop_incomplete_responses")
    return written


# ---------------------------------------------------------------- labels and summaries

def label_at_least(spark: SparkSession, data_dir: str) -> DataFrame:
    """qualified_status = 1 when daily sales reach 5000 (null gives 0), per distinct response."""
    return with_label(distinct_survey(spark, data_dir).select("response_id", S.LABEL_SOURCE))


def label_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """target = 1 when daily sales strictly exceed 100,000 (null gives 0), per distinct response."""
    return distinct_survey(spark, data_dir).select(
        "response_id", above(S.LABEL_SOURCE, S.TARGET_THRESHOLD).alias("target")
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per label class with their share."""
    return stats.value_shares(labelled_ids(spark, data_dir), S.LABEL_COLUMN)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of each numeric answer."""
    return stats.describe(distinct_survey(spark, data_dir), S.NUMERIC_ANSWERS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between all numeric answers over pairwise-complete distinct responses."""
    return stats.correlation_matrix(distinct_survey(spark, data_dir), S.NUMERIC_ANSWERS)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late survey responses and sales arrive, per lateness bucket (empty ones included)."""
    parts = [
        ("survey_responses", "submitted_at", "received_at"),
        ("sales_records", "sold_at", "recorded_at"),
    ]
    frames = []
    for name, happened, arrived in parts:
        lateness = F.timestamp_diff("SECOND", F.col(happened), F.col(arrived))
        bucket = None
        for label, lower in reversed(S.LATENESS_BUCKETS):
            bucket = F.when(lateness >= lower, F.lit(label)) if bucket is None else bucket.when(lateness >= lower, F.lit(label))
        bucket = bucket.otherwise(F.lit(S.LATENESS_BUCKETS[0][0]))
        counts = (
            read_distinct(spark, data_dir, name)
            .select(bucket.alias("bucket"))
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        # The five bucket names of this table, whether or not any row falls in them.
        grid = counts.agg(F.sum("n").alias("_total")).select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[F.lit(b) for b, _ in S.LATENESS_BUCKETS])).alias("bucket"),
            "_total",
        )
        frames.append(
            grid.join(counts, "bucket", "left").select(
                "table_name",
                "bucket",
                F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                F.try_divide(F.coalesce("n", F.lit(0)).cast("double"), F.col("_total")).alias("share"),
            )
        )
    return frames[0].unionByName(frames[1])


# ---------------------------------------------------------------- rows, splits, samples

def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct responses in key order with a few columns."""
    cols = ["response_id", "business_id", "submitted_at", "daily_sales", "business_type"]
    return smallest_distinct(survey_table(spark, data_dir).select(*cols), ["response_id"], "response_id", n)


def add_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based row ids of distinct responses by (submitted_at, response_id)."""
    ids = survey_table(spark, data_dir).select("response_id", "submitted_at").dropDuplicates(["response_id"])
    return row_numbers(ids, ["submitted_at", "response_id"]).select("response_id", "row_id")


def sample_for_explanation(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``n`` reproducible distinct responses (all if fewer), chosen by seeded hash."""
    return seeded_sample(survey_table(spark, data_dir), "response_id", n, seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three unshuffled stratified folds: rank by response_id within each label, mod 3."""
    return _folds(labelled_ids(spark, data_dir), "response_id", S.LABEL_COLUMN, k)


def split_frame(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Labelled distinct response ids with a reproducible stratified 'train'/'test' split."""
    return stratified_split(labelled_ids(spark, data_dir), "response_id", S.LABEL_COLUMN, test_share=test_share, seed=seed)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 80/20 split; writes the train and test parts (label last) and returns the split."""
    split = split_frame(spark, data_dir)
    rows = distinct_survey(spark, data_dir).join(split, "response_id")
    ordered = rows.select(*[c for c in rows.columns if c not in (S.LABEL_COLUMN, "split")], "split", S.LABEL_COLUMN)
    written = write_parquet(ordered, run_dir(spark, "split_train_test"), partition_by=["split"])
    return written.select("response_id", S.LABEL_COLUMN, "split")


# ---------------------------------------------------------------- cleaned copies

def cleaned_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct responses, categorical text stripped, with the label."""
    return with_label(stripped_categories(distinct_survey(spark, data_dir)))


def export_cleaned_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned survey as headed CSV, read the copy back, check it, count labels."""
    cleaned = cleaned_survey(spark, data_dir)
    path = f"{run_dir(spark, 'export_cleaned_survey')}/csv"
    write_headed_csv(cleaned, path)
    copy = read_headed_csv(spark, path, cleaned.schema)
    n_written, n_read = cleaned.count(), copy.count()
    if n_written != n_read:
        raise ValueError(f"CSV copy holds {n_read} rows, expected {n_written}")
    log.info("export_cleaned_survey: wrote and read back %d rows", n_read)
    return stats.value_shares(copy, S.LABEL_COLUMN).select(S.LABEL_COLUMN, "n", "share")


def load_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """A survey delivered as headed CSV files, as a typed, cleaned and labelled table.

    Text is stripped of Unicode white space and missing tokens become null; case and line
    breaks stay.  Logs the number of rows and of each label.
    """
    whole = ["response_id", *S.NUMERIC_ANSWERS]
    rows = read_survey_csv(spark, path)
    number = lambda c: F.coalesce(F.expr(f"try_cast(`{c}` AS bigint)"), number_from_text(c).cast("bigint")).alias(c)
    typed = with_label(rows.select(*[number(c) for c in whole], *S.CATEGORICAL_ANSWERS, "notes"))
    typed = write_parquet(typed, f"{run_dir(spark, 'load_survey_csv')}/survey")
    labels = {r[S.LABEL_COLUMN]: r["count"] for r in typed.groupBy(S.LABEL_COLUMN).count().collect()}
    log.info("load_survey_csv: %d rows, by label %s", sum(labels.values()), labels)
    return typed


CURRENT_COLUMNS = ["response_id", "submitted_at", *S.ANSWERS]


def current_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current answer set per business (not written): latest submitted_at, then
    received_at, then response_id, with the number of distinct responses."""
    rows = survey_table(spark, data_dir).filter(F.col("business_id").isNotNull())
    current = current_per_key(
        rows,
        key="business_id",
        id_col="response_id",
        order=["submitted_at", "received_at", "response_id"],
        payload=[c for c in CURRENT_COLUMNS if c != "response_id"] + ["received_at"],
        count_name="n_responses",
    )
    return current.select("business_id", "response_id", "submitted_at", "n_responses", *S.ANSWERS)


def merge_survey_batch(batch: DataFrame, table: str | None, target: str) -> str:
    """Merge newly received responses into the current table at ``table``, giving a new one at ``target``.

    The old table is left as it is, so a merge that was cut short can simply run again.
    Beside the current rows lie the ids counted so far, which makes re-deliveries count once.
    """
    spark = batch.sparkSession
    current, seen = (spark.read.parquet(f"{table}/{part}") for part in ("current", "ids")) if table else (None, None)
    merged, ids = merge_current(
        current, seen, batch.filter(F.col("business_id").isNotNull()), key="business_id", id_col="response_id",
        order=["submitted_at", "received_at", "response_id"], payload=S.ANSWERS, count_name="n_responses",
    )
    ids.write.parquet(f"{target}/ids")
    merged.write.parquet(f"{target}/current")
    return target


def upsert_current_survey(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """One current answer set per business: latest submitted_at, then received_at, then id.

    Responses are merged into the current table as they were received, ``days`` at a time.
    """
    rows = survey_table(spark, data_dir).select("business_id", "response_id", "submitted_at", "received_at", *S.ANSWERS)
    first, last = rows.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    out, table = run_dir(spark, "upsert_current_survey"), None
    for k in range((last - first).days // days + 1 if first else 1):
        batch = rows.filter(F.floor(F.datediff(F.to_date("received_at"), F.lit(first)) / days) == k)
        table = merge_survey_batch(batch, table, f"{out}/merge_{k}")
    return spark.read.parquet(f"{table}/current").select("business_id", "response_id", "submitted_at", "n_responses", *S.ANSWERS)

"""Streaming jobs: survey ingest, daily sales totals, model outcome monitoring, upload ingest.

Each job is a function that starts (or resumes, from its checkpoint) a Structured
Streaming query over a landing folder, processes every file that has arrived
(``availableNow``) and stops; a second function reads the job's result table.  Running
the job after each arrival, stopping it at any point and starting it again gives the
same table as one batch run over everything that arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions.labels import at_least
from creditlens.functions.text import strip_ws
from creditlens.sources import uploads as U
from creditlens.streaming.common import batch_writer, finished_batches, landing_stream, read_batches, run_available, use_rocksdb_state

# ---------------------------------------------------------------- survey responses

SURVEY_OUT_COLUMNS = [
    "response_id", "business_id", "submitted_at", "received_at", *S.NUMERIC_ANSWERS, *S.CATEGORICAL_ANSWERS, S.LABEL_COLUMN,
]


def clean_survey_rows(df: DataFrame) -> DataFrame:
    """Stripped categorical text (case kept) and the qualified label."""
    return df.select(
        "response_id",
        "business_id",
        "submitted_at",
        "received_at",
        *S.NUMERIC_ANSWERS,
        *[strip_ws(c).alias(c) for c in S.CATEGORICAL_ANSWERS],
        at_least(S.LABEL_SOURCE, S.QUALIFY_THRESHOLD).alias(S.LABEL_COLUMN),
    )


def run_survey_ingest(spark: SparkSession, landing_dir: str, work: str, schema, max_files_per_trigger: int | None = None) -> None:
    """Append each newly arrived distinct response, cleaned and labelled, exactly once.

    Re-deliveries are dropped against every response seen so far (keys kept in the
    state store, no lateness limit, so no response is ever dropped as late).  The file
    sink's commit log makes the append exactly-once across restarts.
    """
    use_rocksdb_state(spark)
    stream = landing_stream(spark, landing_dir, schema, max_files_per_trigger)
    cleaned = clean_survey_rows(stream.dropDuplicates(["response_id"]))
    query = (
        cleaned.writeStream.format("parquet")
        .option("path", f"{work}/cleaned")
        .option("checkpointLocation", f"{work}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def survey_ingest_result(spark: SparkSession, work: str) -> DataFrame:
    from creditlens.session import path_exists

    if not path_exists(spark, f"{work}/cleaned/_spark_metadata"):
        return spark.createDataFrame([], clean_survey_rows_schema(spark))
    return spark.read.parquet(f"{work}/cleaned").select(*SURVEY_OUT_COLUMNS)


def clean_survey_rows_schema(spark: SparkSession):
    types = {"response_id": "bigint", "business_id": "bigint", "submitted_at": "timestamp_ntz", "received_at": "timestamp_ntz"}
    types.update({c: "bigint" for c in S.NUMERIC_ANSWERS})
    types.update({c: "string" for c in S.CATEGORICAL_ANSWERS})
    types[S.LABEL_COLUMN] = "int"
    return ", ".join(f"{c} {types[c]}" for c in SURVEY_OUT_COLUMNS)


# ---------------------------------------------------------------- sales daily totals

SALES_PARTIAL = (
    "business_id bigint, sale_date date, n_sales bigint, gross_amount double, refund_amount double, "
    "net_amount double, n_null_amount bigint"
)


def sales_partials(records: DataFrame) -> DataFrame:
    """Per business and sale date: counts and sums of one set of distinct records."""
    amount = F.col("amount")
    return records.groupBy("business_id", F.to_date("sold_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("gross_amount"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("refund_amount"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("net_amount"),
        F.count_if(amount.isNull()).alias("n_null_amount"),
    )


def run_sales_totals(spark: SparkSession, landing_dir: str, work: str, schema, max_files_per_trigger: int | None = None) -> None:
    """Fold newly arrived distinct sales into per-business daily partial totals.

    Each micro-batch is reduced to one partial row per (business, date) before it is
    written, so the seller with a tenth (or a third) of all records adds one row per
    day and batch; late records simply add to their sale date's totals.
    """
    use_rocksdb_state(spark)
    stream = landing_stream(spark, landing_dir, schema, max_files_per_trigger).dropDuplicates(["record_id"])
    write = batch_writer(f"{work}/partials")
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: write(sales_partials(df), batch_id))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def sales_totals_result(spark: SparkSession, work: str) -> DataFrame:
    """Current daily totals: the partial rows of all batches added up."""
    parts = read_batches(spark, f"{work}/partials", SALES_PARTIAL)
    return parts.groupBy("business_id", "sale_date").agg(
        F.sum("n_sales").cast("bigint").alias("n_sales"),
        F.sum("gross_amount").alias("gross_amount"),
        F.sum("refund_amount").alias("refund_amount"),
        F.sum("net_amount").alias("net_amount"),
        F.sum("n_null_amount").cast("bigint").alias("n_null_amount"),
    )


# ---------------------------------------------------------------- model outcome monitor

MONITOR_PARTIAL = "model_name string, model_version string, month date, n_scored bigint, n_labelled bigint, n_correct bigint"


def monitor_partials(scores: DataFrame) -> DataFrame:
    return scores.groupBy("model_name", "model_version", F.trunc("scored_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count("actual").alias("n_labelled"),
        F.count_if(F.col("actual").isNotNull() & (F.col("predicted") == F.col("actual"))).alias("n_correct"),
    )


def run_outcome_monitor(spark: SparkSession, landing_dir: str, work: str, schema, max_files_per_trigger: int | None = None) -> None:
    """Fold newly arrived distinct scores into per model version and month counts."""
    use_rocksdb_state(spark)
    stream = landing_stream(spark, landing_dir, schema, max_files_per_trigger).dropDuplicates(["score_id"])
    write = batch_writer(f"{work}/partials")
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: write(monitor_partials(df), batch_id))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def outcome_monitor_result(spark: SparkSession, work: str) -> DataFrame:
    parts = read_batches(spark, f"{work}/partials", MONITOR_PARTIAL)
    agg = parts.groupBy("model_name", "model_version", "month").agg(
        F.sum("n_scored").cast("bigint").alias("n_scored"),
        F.sum("n_labelled").cast("bigint").alias("n_labelled"),
        F.sum("n_correct").cast("bigint").alias("n_correct"),
    )
    return agg.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_labelled")))


# ---------------------------------------------------------------- upload ingest

REGISTRY = "file_name string, upload_id bigint, received_at timestamp_ntz"


def run_upload_ingest(spark: SparkSession, landing_dir: str, work: str, schema, aliases: DataFrame, spec: U.UploadSpec) -> None:
    """Ingest newly arrived upload files; each upload's lines arrive together in one landing write.

    A durable registry of the file names of earlier batches (written last in every batch)
    decides which uploads repeat an earlier file; parsed lines (cleaned rows and quarantined
    lines, with their reason) are appended per batch id, so a replayed batch neither
    loses nor repeats a line.
    """
    registry_dir, lines_dir = f"{work}/registry", f"{work}/lines"
    write_lines, write_registry = batch_writer(lines_dir), batch_writer(registry_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        files = batch.filter(F.col("line_no") == 0).select("file_name", "upload_id", "received_at")
        seen = read_batches(spark, registry_dir, REGISTRY, before=batch_id).select("file_name").distinct()
        first = U.first_deliveries(batch).join(files, "upload_id").join(seen, "file_name", "left_anti")
        fresh = batch.join(first.select("upload_id"), "upload_id", "left_semi")
        parsed = U.parse_uploads(fresh, aliases, spec, skip_redelivered=False)
        # Every parsed line once (returned rows and quarantined lines), then the registry.
        write_lines(parsed.lines, batch_id)
        write_registry(first.select("file_name", "upload_id", "received_at"), batch_id)

    stream = landing_stream(spark, landing_dir, schema)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def upload_ingest_result(spark: SparkSession, work: str, spec: U.UploadSpec) -> DataFrame:
    """The cleaned table: every returned line of all processed uploads."""
    paths = finished_batches(spark, f"{work}/lines")
    if not paths:
        raise ValueError("no upload has been ingested yet")
    return U.ParsedUploads(spark.read.parquet(*paths), ("upload_id", "line_no", *spec.columns, spec.label)).cleaned


def upload_quarantine_result(spark: SparkSession, work: str) -> DataFrame:
    """The quarantine: lines with a wrong field count or a value that is not a number."""
    return spark.read.parquet(*finished_batches(spark, f"{work}/lines")).filter(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason")

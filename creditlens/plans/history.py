"""Businesses compared with their own records: what was known when they were scored, and what they declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.operators.asof import totals_as_of
from creditlens.plans.survey import current_survey
from creditlens.sources.tables import read_distinct


def features_as_of_score(spark: SparkSession, data_dir: str, span: str = "day") -> DataFrame:
    """Survey answers and sales totals of each scored business, as they had arrived when it was scored.

    One row per score with a known outcome.  A response or sale counts from its arrival, not from
    the time it speaks of, so a model trained on these rows learns nothing that
    scoring could not have known.  Of the responses the one submitted last is current.
    """
    answer = ["submitted_at", "received_at", "response_id", *S.ANSWERS]
    scores = read_distinct(spark, data_dir, "score_log", F.col("actual").isNotNull()).select(
        "business_id", F.col("scored_at").alias("time"), F.lit(True).alias("scored"), F.col("score_id").alias("id"), "actual"
    )
    sales = read_distinct(spark, data_dir, "sales_records").select(
        "business_id", F.col("recorded_at").alias("time"), F.lit(False).alias("scored"), F.col("record_id").alias("id"),
        F.lit(1).cast("long").alias("n_sales"), F.col("amount").alias("amount_sum"), F.col("sold_at").alias("last_sold_at"),
    )
    responses = read_distinct(spark, data_dir, "survey_responses", F.col("business_id").isNotNull()).select(
        "business_id", F.col("received_at").alias("time"), F.lit(False).alias("scored"), F.col("response_id").alias("id"), F.struct(*answer).alias("current")
    )
    rows = sales.unionByName(responses, allowMissingColumns=True).unionByName(scores, allowMissingColumns=True)
    # What arrives in the very moment of a score counts: false comes before true.
    known = totals_as_of(rows, "business_id", "time", ["scored", "id", "n_sales"], "scored", ["n_sales", "amount_sum"], ["last_sold_at", "current"], span)
    return known.select(
        F.col("id").alias("score_id"), "business_id", F.col("time").alias("scored_at"), "actual",
        "current.response_id", "current.submitted_at", *[f"current.{c}" for c in S.ANSWERS],
        F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"), F.coalesce("amount_sum", F.lit(0.0)).alias("amount_sum"), "last_sold_at",
    )


def verify_declared_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surveyed business's declared monthly revenue beside the sales of the month it answered in.

    Sales count by when they were made, however late they were recorded.  They are summed per
    business and month first, so a large seller's rows never meet in one task.
    """
    month = lambda c: F.trunc(F.col(c).cast("date"), "month").alias("month")
    declared = current_survey(spark, data_dir).select("business_id", "response_id", month("submitted_at"), F.col("monthly_revenue").alias("declared_revenue"))
    sales = read_distinct(spark, data_dir, "sales_records").groupBy("business_id", month("sold_at")).agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
    rows = declared.join(sales, ["business_id", "month"], "left")
    recorded = F.coalesce("total", F.lit(0.0))
    return rows.select(
        "business_id", "response_id", "month", "declared_revenue", F.coalesce("n", F.lit(0)).cast("long").alias("n_sales"),
        recorded.alias("recorded_revenue"), F.when(F.col("declared_revenue") > 0, recorded / F.col("declared_revenue")).alias("recorded_share"),
    )

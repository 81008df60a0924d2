"""Jobs over sales records: time parts, roll-ups, quantiles, seller concentration, payment mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.text import normalise_payment
from creditlens.operators import rollups as R
from creditlens.plans import profiles as P
from creditlens.plans import survey as SV
from creditlens.sources.tables import read_distinct

SALES = "sales_records"


def distinct_sales(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """One row per record_id (re-delivered records are identical copies)."""
    return read_distinct(spark, data_dir, SALES, where)


def sale_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day and hour of each sale's sale and arrival times (wall clock, no zone)."""
    parts = []
    for prefix, c in (("sold", "sold_at"), ("recorded", "recorded_at")):
        parts += [
            F.year(c).alias(f"{prefix}_year"),
            F.month(c).alias(f"{prefix}_month"),
            F.dayofmonth(c).alias(f"{prefix}_day"),
            F.hour(c).alias(f"{prefix}_hour"),
        ]
    return distinct_sales(spark, data_dir).select("record_id", *parts)


def _profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profiles(spark, data_dir).select("business_id")


def sales_rollup_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sum, sample sd, max and min of sale amounts per business profile."""
    rollup = R.numeric_rollup(distinct_sales(spark, data_dir), "business_id", "amount", "amount")
    return R.attach_to_parent(_profile_keys(spark, data_dir), rollup, "business_id", ["amount_sum"])


def sales_rollup_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count, credit share, distinct categories and top payment method per profile."""
    rollup = R.sales_categorical_rollup(distinct_sales(spark, data_dir))
    return R.attach_to_parent(_profile_keys(spark, data_dir), rollup, "business_id", ["n_sales", "n_categories"])


def sales_amount_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact sale count and approximate median, 90th and 99th percentile amount per seller.

    ``percentile_approx`` keeps a mergeable sketch per seller, so the hot seller is
    summarised map-side like any other; its rank error is at most ``n / accuracy``.
    """
    sales = distinct_sales(spark, data_dir, F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "business_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def hot_seller_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date: all sales, the top seller (ties to the smaller id) and its share."""
    per_seller = (
        distinct_sales(spark, data_dir)
        .groupBy(F.to_date("sold_at").alias("sale_date"), "business_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = F.max(F.struct(F.col("n"), (-F.col("business_id")).alias("neg_id")))
    return (
        per_seller.groupBy("sale_date")
        .agg(F.sum("n").alias("n_sales"), top.alias("_top"))
        .select(
            "sale_date",
            F.col("n_sales").cast("bigint").alias("n_sales"),
            (-F.col("_top.neg_id")).alias("top_business_id"),
            F.col("_top.n").alias("top_n"),
            (F.col("_top.n") / F.col("n_sales")).alias("top_share"),
        )
    )


def payment_mix_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per district and normalised payment method, with the share of the district's sales.

    Sales are first reduced per (seller, method), so the join to profiles moves one row
    per seller and method instead of every sale of the hot seller.
    """
    per_seller = (
        distinct_sales(spark, data_dir)
        .groupBy("business_id", normalise_payment("payment_method").alias("payment_method"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    )
    districts = P.profiles(spark, data_dir).select("business_id", "district")
    mix = (
        per_seller.join(districts, "business_id", "inner")
        .groupBy("district", "payment_method")
        .agg(F.sum("n").cast("bigint").alias("n_sales"), F.coalesce(F.sum("amt"), F.lit(0.0)).alias("amount_sum"))
    )
    from pyspark.sql import Window

    return mix.withColumn("share", F.col("n_sales") / F.sum("n_sales").over(Window.partitionBy("district")))


def applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One applicant row per business in the current survey or the registry (full outer join).

    Sales are reduced to one (count, amount sum) row per seller in a single aggregation
    before they meet the profiles, so the hot seller adds one row, not its history.
    """
    current = SV.current_survey(spark, data_dir).select(
        "business_id", "response_id", "daily_sales", "monthly_revenue", F.lit(True).alias("in_survey")
    )
    prof = P.business_features(spark, data_dir).select("business_id", "weekly_hours", "turnover")
    per_seller = distinct_sales(spark, data_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum("amount").alias("amount_sum")
    )
    profile_side = R.attach_to_parent(prof, per_seller, "business_id", ["n_sales", "amount_sum"]).withColumn(
        "in_profile", F.lit(True)
    )
    joined = current.join(profile_side, "business_id", "full")
    return joined.select(
        "business_id",
        F.coalesce("in_survey", F.lit(False)).alias("in_survey"),
        F.coalesce("in_profile", F.lit(False)).alias("in_profile"),
        "response_id",
        "daily_sales",
        "monthly_revenue",
        "weekly_hours",
        "turnover",
        "n_sales",
        "amount_sum",
    )

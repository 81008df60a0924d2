"""Jobs over business profiles: owner age, tenure, hours, turnover and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.operators import features as X
from creditlens.sources.tables import read_table

PROFILES = "business_profiles"


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFILES)


def owner_age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner age in years as of the fixed reference date, from birth dates entered as text."""
    return profiles(spark, data_dir).select("business_id", X.age_years("owner_birth_date", S.AS_OF_DATE).alias("age_years"))


def business_tenure_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in operation as of the fixed reference date (whole days / 365.25)."""
    return profiles(spark, data_dir).select(
        "business_id", X.tenure_years("business_start_date", S.AS_OF_DATE).alias("operation_years")
    )


def weekly_open_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly opening hours from opening and closing times entered as text."""
    return profiles(spark, data_dir).select(
        "business_id", X.weekly_hours("opening_time", "closing_time", "days_open").alias("weekly_hours")
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales divided by inventory value (null for zero inventory)."""
    return profiles(spark, data_dir).select("business_id", X.turnover("monthly_sales", "inventory_value").alias("turnover"))


def segment_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per customer segment (retail, service, wholesale)."""
    return profiles(spark, data_dir).select(
        "business_id", *X.one_hot("customer_segments", S.PROFILE_SEGMENTS, "segment_")
    )


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all businesses per normalised customer segment (nulls in the denominator)."""
    return X.value_shares(profiles(spark, data_dir), "customer_segments", "segment")


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner age, tenure, weekly hours, turnover and the segment shares on every profile.

    The three shares are aggregates of the whole table; they reach the driver as three
    numbers and are attached to every row as literals, with no join.
    """
    prof = profiles(spark, data_dir)
    known = X.value_shares(prof, "customer_segments", "segment").filter(F.col("segment").isin(*S.PROFILE_SEGMENTS))
    shares = {r["segment"]: r["share"] for r in known.collect()}
    return prof.select(
        "business_id",
        X.age_years("owner_birth_date", S.AS_OF_DATE).alias("age_years"),
        X.tenure_years("business_start_date", S.AS_OF_DATE).alias("operation_years"),
        X.weekly_hours("opening_time", "closing_time", "days_open").alias("weekly_hours"),
        X.turnover("monthly_sales", "inventory_value").alias("turnover"),
        *[F.lit(float(shares.get(s, 0.0))).alias(f"share_{s}") for s in S.PROFILE_SEGMENTS],
    )

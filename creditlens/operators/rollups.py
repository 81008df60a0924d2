"""Child-to-parent roll-ups: per-business aggregates of sales, attached to every profile.

All roll-ups are plain grouped aggregations, so Spark combines them map-side before the
shuffle: a seller holding a third of all sales contributes one partial row per task,
never its whole history to one task.  Only the small per-business results are joined
to the parent table, which keeps the join free of the sales skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.text import normalise_payment


def numeric_rollup(child: DataFrame, key: str, value: str, prefix: str) -> DataFrame:
    """Mean, sum, sample sd, max and min of ``value`` per key (nulls ignored)."""
    v = F.col(value)
    return child.groupBy(key).agg(
        F.avg(v).alias(f"{prefix}_mean"),
        F.sum(v).alias(f"{prefix}_sum"),
        F.stddev_samp(v).alias(f"{prefix}_sd"),
        F.max(v).alias(f"{prefix}_max"),
        F.min(v).alias(f"{prefix}_min"),
    )


def attach_to_parent(parent_keys: DataFrame, rollup: DataFrame, key: str, zero_columns=()) -> DataFrame:
    """Left-join a roll-up to every parent key; listed columns become 0 for parents without children."""
    joined = parent_keys.join(rollup, key, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(joined.schema[c].dataType)) for c in zero_columns})


def sales_categorical_rollup(sales: DataFrame, key: str = "business_id") -> DataFrame:
    """Per seller: sales count, share on credit, distinct categories and most common payment method.

    ``mode(..., deterministic=True)`` keeps one counter per distinct method in the
    aggregation buffer and breaks ties toward the smallest value.
    """
    return sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.avg(F.col("on_credit").cast("double")).alias("credit_share"),
        F.count_distinct("product_category").alias("n_categories"),
        F.mode(normalise_payment("payment_method"), True).alias("top_payment"),
    )

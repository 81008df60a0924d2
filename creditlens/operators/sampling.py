"""Reproducible splits, folds and samples with exact class counts.

``sampleBy`` and ``randomSplit`` give approximate sizes and depend on partitioning.
Here every row gets a seeded hash of its key (``seeded_hash``); rows are ranked by it
within their class with the bucketed ranks of ``ranks``, and a row is chosen when its
rank falls under the class quota.  The choice depends only on seed and key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.labels import seeded_hash
from creditlens.operators.ranks import largest_remainder_quotas, row_numbers


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    *,
    test_share: float = 0.2,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Mark ``ceil(test_share * n)`` rows 'test' and the rest 'train', class shares kept.

    The test rows of a class are those with the smallest seeded hash; class quotas are
    the floor or ceiling of ``test_share`` times the class size (largest remainder).
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return df.withColumn(split_col, F.lit(None).cast("string"))
    quotas = largest_remainder_quotas(counts, test_share, math.ceil(test_share * sum(counts.values()) - 1e-9))
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    ranked = row_numbers(hashed, ["_h", key], [label], name="_rank")
    quota = F.create_map(*[x for k, q in quotas.items() for x in (F.lit(k), F.lit(q))])
    return ranked.withColumn(
        split_col, F.when(F.col("_rank") < quota[F.col(label)], "test").otherwise("train")
    ).drop("_h", "_rank")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 3, fold_col: str = "fold") -> DataFrame:
    """Unshuffled stratified folds: rank by key within each class, fold = rank mod k."""
    ranked = row_numbers(df, [key], [label], name="_rank")
    return ranked.withColumn(fold_col, (F.col("_rank") % k).cast("int")).drop("_rank")


def smallest_distinct(df: DataFrame, order_cols, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order_cols``, one per ``key``, for tables whose
    repeated keys are identical rows (so every copy sorts to the same place).

    Instead of de-duplicating the whole table (a full shuffle), the ``k`` smallest rows are
    taken with a per-partition top-k (no shuffle); they hold every distinct key up to the
    k-th row, so when they hold at least ``n`` distinct keys the first ``n`` are exact.
    Otherwise ``k`` grows and the top-k is taken again.  Only k rows ever reach a task.
    """
    order_cols = list(order_cols)
    k = 2 * n
    while True:
        top = df.orderBy(*order_cols).limit(k)
        distinct = top.dropDuplicates([key])
        if distinct.count() >= n or top.count() < k:
            return distinct.orderBy(*order_cols).limit(n)
        k *= 4


def seeded_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct keys (all if fewer): those with the smallest seeded hash.

    Copies of a key share its hash, so the smallest distinct hashes come from a
    per-partition top-k of the raw rows without de-duplicating the table.
    """
    hashed = df.select(key).withColumn("_h", seeded_hash(seed, key))
    return smallest_distinct(hashed, ["_h", key], key, n).drop("_h")

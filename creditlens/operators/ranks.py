"""Exact ranks and running totals that never funnel a whole group into one task.

A window partitioned by a 0/1 label, or a global window, runs in one or two tasks.
Row numbers therefore come from a range-partitioned sort on the full key
(``row_numbers``).  Running totals over a key use bucketed prefix sums
(``prefix_sums``): the ordered key is first cut into ``n_buckets`` ranges per group at approximate
quantiles (``percentile_approx``), so a bucket holds about ``1 / n_buckets`` of a group.
Bucket totals form a small table whose exclusive prefix sums give each bucket's offset;
the running total inside a bucket is a window partitioned by (group, bucket).  The
result is exact: quantiles only choose where to cut, and a bucket's position is a
monotone function of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.session import checkpoint_root
from creditlens.sources.tables import bounded_broadcast

DEFAULT_BUCKETS = 64
# Groups whose cut points and bucket offsets are broadcast; more groups join by shuffle,
# which then spreads well because there are many keys.
MAX_BROADCAST_GROUPS = 10_000


def _numeric_key(df: DataFrame, name: str) -> Column:
    """A double that is non-decreasing in the column's order (timestamps as microseconds)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("double")
    return F.col(name).cast("double")


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    *,
    descending: bool = False,
    n_buckets: int = DEFAULT_BUCKETS,
    suffix: str = "_cum",
) -> DataFrame:
    """Add inclusive running sums ``<c><suffix>`` of ``sum_cols`` within each group.

    Rows are ordered by ``order_cols`` (all ascending, or all descending); the order must
    be total within a group for the sums to be unique.  The first order column decides
    the buckets.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    lead = order_cols[0]
    sign = -1.0 if descending else 1.0
    keyed = df.withColumn("_bkey", _numeric_key(df, lead) * F.lit(sign))

    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds_agg = F.percentile_approx("_bkey", probs, 10 * n_buckets).alias("_bounds")
    if group_cols:
        # One small row of cut points per group.  Groups may be few (a 0/1 label), so a
        # shuffle join on the group key would send each group to one task: the cut points
        # are broadcast instead, after checking how many groups there are.
        cut_points = keyed.groupBy(*group_cols).agg(bounds_agg)
        with_bounds = keyed.join(bounded_broadcast(cut_points, MAX_BROADCAST_GROUPS), group_cols, "inner")
    else:
        # A single row of cut points: bring it to the driver and inline it as a literal.
        cuts = keyed.agg(bounds_agg).first()["_bounds"] or []
        with_bounds = keyed.withColumn("_bounds", F.array(*[F.lit(float(x)) for x in cuts]).cast("array<double>"))
    bucketed = with_bounds.withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_bkey")))
    ).drop("_bounds")

    totals = bucketed.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols]
    )
    w_off = (
        Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        if group_cols
        else Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(w_off), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    joined = bucketed.join(bounded_broadcast(offsets, MAX_BROADCAST_GROUPS * n_buckets), [*group_cols, "_bucket"], "inner")
    order = [F.col(c).desc() for c in order_cols] if descending else [F.col(c).asc() for c in order_cols]
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        *df.columns,
        *[(F.sum(c).over(w_in) + F.col(f"_off_{c}")).alias(f"{c}{suffix}") for c in sum_cols],
    )
    return out


def row_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    *,
    name: str = "row_id",
    descending: bool = False,
) -> DataFrame:
    """Dense 0-based row numbers in ``order_cols`` order within each group (total order required).

    The rows are range-partitioned and sorted on the full key (group, order): Spark
    samples the whole composite key, so even a group or a tied value holding a third of
    all rows is spread over many partitions.  The sorted rows get their partition id and
    position, and are checkpointed so that both passes below see the same partitions.
    Per (partition, group) counts form a small table whose prefix sums give each
    partition's offset within its group; a row's number is that offset plus its
    position inside the partition.
    """
    keys = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    sorted_rows = df.orderBy(*[F.col(c).asc() for c in group_cols], *keys)
    tagged = sorted_rows.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = (
        Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group_cols, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One offset row per (partition, group) that occurs: at most partitions + groups rows.
    joined = tagged.join(bounded_broadcast(offsets, MAX_BROADCAST_GROUPS * DEFAULT_BUCKETS), ["_pid", *group_cols])
    return joined.select(*df.columns, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("long").alias(name))


def largest_remainder_quotas(counts: dict, share: float, total_round=None) -> dict:
    """Split ``ceil(share * n)`` (or ``total_round``) across classes by largest remainder.

    Each class gets the floor of ``share * count``; the rows still missing go one each to
    the classes with the largest fractional remainders, ties to the smaller class value.
    """
    import math
    from fractions import Fraction

    # Exact fractions, as rounding would break ties between remainders at random.
    part = Fraction(str(share))
    target = total_round if total_round is not None else math.ceil(part * sum(counts.values()))
    exact = {k: part * v for k, v in counts.items()}
    quotas = {k: math.floor(e) for k, e in exact.items()}
    missing = target - sum(quotas.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - quotas[k]), k))
    for k in order[: max(missing, 0)]:
        quotas[k] += 1
    return quotas

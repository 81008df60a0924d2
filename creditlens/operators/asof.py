"""What was known about a key at a point in time: running totals over its earlier rows.

Rows of a key are cut into spans of the calendar.  Each span is summed up in time order on
its own, so a key that holds a third of all rows is spread over as many tasks as there are
spans.  What earlier spans add follows from one row per span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import run_dir
from creditlens.sources.sinks import write_parquet


def totals_as_of(
    rows: DataFrame, key: str, time: str, order: Sequence[str], wanted: str, sums: Sequence[str] = (), tops: Sequence[str] = (), span: str = "day",
) -> DataFrame:
    """The rows marked in ``wanted``, with totals over the key's rows up to each, itself included.

    Rows follow ``time`` and then ``order``, which together must tell a key's rows apart.
    Columns in ``sums`` become their running sum and those in ``tops`` their greatest value
    so far, nulls ignored.  Sums are added in that order alone, so later rows never change
    them.  ``span`` is a unit of ``date_trunc``; the result does not depend on it but for rounding.
    Rows without a key or time are left out.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("_span", F.date_trunc(span, time))
    within = Window.partitionBy(key, "_span").orderBy(time, *order)
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    others = [c for c in rows.columns if c not in (*sums, *tops)]
    state = rows.select(
        *others, *[F.sum(c).over(running).alias(c) for c in sums], *[F.max(c).over(running).alias(c) for c in tops],
        F.lead(F.lit(1)).over(within).isNull().alias("_last"),
    )
    # Only the wanted rows and one row per span go on.
    spark = rows.sparkSession
    state = write_parquet(state.where(F.col(wanted) | F.col("_last")), f"{run_dir(spark, 'totals_as_of')}/state")
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = state.where("_last").select(
        key, "_span", *[F.sum(c).over(earlier).alias(f"_before_{c}") for c in sums], *[F.max(c).over(earlier).alias(f"_before_{c}") for c in tops],
    )
    total = {c: F.coalesce(F.col(f"_before_{c}") + F.col(c), f"_before_{c}", c) for c in sums}
    total |= {c: F.greatest(f"_before_{c}", c) for c in tops}
    return state.where(F.col(wanted)).join(before, [key, "_span"]).select(*[total.get(c, F.col(c)).alias(c) for c in rows.columns if c != "_span"])

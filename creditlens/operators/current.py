"""Latest-record-per-key tables that merge incrementally.

The current record of a key is the maximum of a struct ``(order..., payload...)``, an
associative and commutative choice, so it can be computed with map-side partial
aggregation (a key with very many records never gathers them in one task) and merged
batch by batch with the same result as one pass.  The number of distinct ids per key is
kept exact across batches by remembering the ids already counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _best_struct(order: Sequence[str], payload: Sequence[str]):
    fields = list(order) + [c for c in payload if c not in order]
    return F.struct(*[F.col(c) for c in fields]), fields


def current_per_key(
    rows: DataFrame,
    *,
    key: str,
    id_col: str,
    order: Sequence[str],
    payload: Sequence[str],
    count_name: str = "n_records",
) -> DataFrame:
    """One row per key: the record with the largest ``order`` tuple and the distinct id count."""
    best, fields = _best_struct(order, payload)
    distinct = rows.dropDuplicates([key, id_col])
    agg = distinct.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.max(best).alias("_best"),
    )
    return agg.select(key, count_name, *[F.col("_best")[f].alias(f) for f in fields])


def merge_current(
    current: DataFrame | None,
    seen_ids: DataFrame | None,
    batch: DataFrame,
    *,
    key: str,
    id_col: str,
    order: Sequence[str],
    payload: Sequence[str],
    count_name: str = "n_records",
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of records into a current table; return (current, seen ids).

    Ids already counted in earlier batches are not counted again, so re-delivered
    records in later batches leave the table unchanged.
    """
    batch_ids = batch.select(key, id_col).dropDuplicates([key, id_col])
    new_ids = batch_ids if seen_ids is None else batch_ids.join(seen_ids, [key, id_col], "left_anti")
    batch_state = current_per_key(
        batch, key=key, id_col=id_col, order=order, payload=payload, count_name=count_name
    ).drop(count_name)
    new_counts = new_ids.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    batch_state = batch_state.join(new_counts, key, "left").withColumn(
        count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")
    )
    _, fields = _best_struct(order, payload)
    cols = [key, count_name, *fields]
    combined = batch_state.select(*cols) if current is None else current.select(*cols).unionByName(batch_state.select(*cols))
    best, _ = _best_struct(order, payload)
    merged = combined.groupBy(key).agg(
        F.sum(count_name).cast("bigint").alias(count_name), F.max(best).alias("_best")
    )
    merged = merged.select(key, count_name, *[F.col("_best")[f].alias(f) for f in fields])
    seen = new_ids if seen_ids is None else seen_ids.unionByName(new_ids)
    return merged, seen

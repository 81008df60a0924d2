"""Label and hashing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def at_least(c: Column | str, threshold: float) -> Column:
    """1 when the value reaches ``threshold``, else 0; null and NaN give 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull() & ~F.isnan(col.cast("double")) & (col >= threshold), 1).otherwise(0).cast("int")


def above(c: Column | str, threshold: float) -> Column:
    """1 when the value strictly exceeds ``threshold``, else 0; null and NaN give 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull() & ~F.isnan(col.cast("double")) & (col > threshold), 1).otherwise(0).cast("int")


def seeded_hash(seed: int | str, key: Column | str) -> Column:
    """A reproducible pseudo-random non-negative long from ``md5('seed:key')``.

    The first 15 hex digits of the digest are read as an integer, so the value depends
    only on the seed and the key, never on partitioning or row order, and the same
    number can be computed in any SQL engine that has md5.
    """
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

"""Non-decreasing curves from scores to outcomes (isotonic regression), one per group.

Neighbouring scores whose mean outcomes fall are pooled until none do.  Pooling gives the
same blocks in any order, so ranges of scores are pooled in tasks of their own first, and only
the blocks that remain of each range meet in one task per group.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.ranks import MAX_BROADCAST_GROUPS
from creditlens.sources.tables import bounded_broadcast

# Tasks get this module's functions by value, so executors need numpy and pandas only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGES = 64


def pool(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbours until means rise: blocks of ``low`` to ``high`` score, with ``total`` over ``n`` rows."""
    kept: list[list] = []
    for low, high, total, n in blocks.sort_values("low")[["low", "high", "total", "n"]].itertuples(index=False):
        kept.append([low, high, int(total), int(n)])
        # Whole numbers are compared crosswise, so that equal means are seen as equal.
        while len(kept) > 1 and kept[-2][2] * kept[-1][3] >= kept[-1][2] * kept[-2][3]:
            _, high, total, n = kept.pop()
            kept[-1] = [kept[-1][0], high, kept[-1][2] + total, kept[-1][3] + n]
    return pd.DataFrame(kept, columns=["low", "high", "total", "n"])


def rising_curves(df: DataFrame, group: Sequence[str], score: str, outcome: str) -> DataFrame:
    """Blocks of the curve with the least squared distance to the 0/1 ``outcome``, per group.

    Scores and outcomes must not be null; equal scores get one value.
    """
    group = list(group)
    points = df.groupBy(*group, F.col(score).cast("double").alias("low")).agg(F.sum(outcome).cast("long").alias("total"), F.count("*").alias("n"))
    cuts = df.groupBy(*group).agg(F.percentile_approx(F.col(score).cast("double"), [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("_cuts"))
    # Few groups hold very many scores each, so a shuffle by group would load single tasks.
    ranged = points.join(bounded_broadcast(cuts, MAX_BROADCAST_GROUPS), group).withColumn("_range", F.size(F.filter("_cuts", lambda c: c < F.col("low"))))
    blocks = ranged.select(*group, "_range", "low", F.col("low").alias("high"), "total", "n")
    keys = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in group)

    def pooled(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        out = pool(part)
        for at, (name, value) in enumerate(zip(group, key)):
            out.insert(at, name, value)
        return out

    schema = f"{keys}, low double, high double, total long, n long"
    return blocks.groupBy(*group, "_range").applyInPandas(pooled, schema).groupBy(*group).applyInPandas(pooled, schema)


def read_curve(x: np.ndarray, lows: np.ndarray, highs: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The curve at ``x``: level within blocks and beyond the ends, straight between blocks."""
    at = np.clip(np.searchsorted(lows, x, side="right") - 1, 0, len(lows) - 1)
    after = np.minimum(at + 1, len(lows) - 1)
    gap = lows[after] - highs[at]
    part = np.clip((x - highs[at]) / np.where(gap > 0, gap, 1.0), 0.0, 1.0)
    # Kept between both means, so that rounding never makes the curve fall.
    return np.clip(means[at] + part * (means[after] - means[at]), means[at], means[after])


def apply_curves(df: DataFrame, curves: DataFrame, group: Sequence[str], score: str, name: str) -> DataFrame:
    """Add the value of each row's curve; null without a score or a curve.

    The fitted curves go to every task, as a model does.  They have few blocks: with outcomes
    of 0 and 1 their number grows far slower than that of the scores.
    """
    fitted = {}
    for key, part in curves.toPandas().groupby(list(group)):
        part = part.sort_values("low")
        fitted[key] = part["low"].to_numpy(), part["high"].to_numpy(), (part["total"] / part["n"]).to_numpy()

    @F.pandas_udf("double")
    def value(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for *keys, x in batches:
            out = pd.Series([None] * len(x), dtype="float64")
            known = pd.concat(keys, axis=1, keys=range(len(keys)))[x.notna()]
            for key, part in known.groupby(list(known.columns)):
                if key in fitted:
                    out.loc[part.index] = read_curve(x.loc[part.index].to_numpy(float), *fitted[key])
            yield out

    found = value(*group, score)
    return df.withColumn(name, F.when(F.col(score).isNotNull() & ~F.isnan(found), found))

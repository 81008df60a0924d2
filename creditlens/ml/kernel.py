"""A support vector machine with a radial kernel, fitted on all rows through landmarks.

The kernel between any two rows is approximated through their kernels with some hundred
landmark rows (Nystroem's method), which turns the machine into a linear one on as many
columns.  The fitted weights are folded back into one per landmark, so scoring a row takes its
distances to the landmarks and a sum.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasRawPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.labels import seeded_hash

# Tasks get this module's functions by value, so executors need numpy and pandas only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows that stand for all others; fewer training rows are all landmarks, which is exact.
LANDMARKS = 512
# Kernel columns in one partition take at most about this much memory.
PARTITION_BYTES = 100_000_000


def kernel(rows: np.ndarray, landmarks: np.ndarray, width: float) -> np.ndarray:
    """``exp(-width * squared distance)`` of every row to every landmark.

    Distances are added up feature by feature, so equal rows get equal values in any batch.
    """
    squares = np.zeros((len(rows), len(landmarks)))
    for x, y in zip(rows.T, landmarks.T, strict=True):
        squares += np.subtract.outer(x, y) ** 2
    return np.exp(-width * squares)


def on_batches(features: Column, run) -> Column:
    """Apply a function of many rows' features, which returns a row of numbers for each."""

    @F.pandas_udf("array<double>")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [run(np.stack(batch.iloc[at : at + 2_000].to_numpy())) for at in range(0, len(batch), 2_000)]
            yield pd.Series([x for part in parts for x in part])

    return array_to_vector(apply(vector_to_array(features)))


def in_small_partitions(data: DataFrame, rows: int, columns: int, most: int = PARTITION_BYTES) -> DataFrame:
    """Deal rows out evenly if ``columns`` numbers for each would make a partition larger than ``most`` bytes.

    Rows go round in turn, not by value, so many equal rows don't meet in one partition.
    """
    parts = math.ceil(8 * columns * rows / most)
    return data.repartition(max(parts, data.rdd.getNumPartitions())) if parts > 1 else data


class RadialMachine(Transformer, HasFeaturesCol, HasRawPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """The fitted machine, a saved pipeline stage that adds the margins of classes 0 and 1."""

    landmarks = Param(Params._dummy(), "landmarks", "features of each landmark", TypeConverters.identity)
    weights = Param(Params._dummy(), "weights", "weight of each landmark", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "added to every margin", TypeConverters.toFloat)
    width = Param(Params._dummy(), "width", "factor of the squared distance", TypeConverters.toFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        landmarks, weights = np.array(self.getOrDefault(self.landmarks)), np.array(self.getOrDefault(self.weights))
        intercept, width = self.getOrDefault(self.intercept), self.getOrDefault(self.width)

        def margins(rows: np.ndarray) -> np.ndarray:
            margin = (kernel(rows, landmarks, width) * weights).sum(axis=1) + intercept
            return np.stack([-margin, margin], axis=1)

        return dataset.withColumn(self.getRawPredictionCol(), on_batches(F.col(self.getFeaturesCol()), margins))


def fit_radial_machine(data: DataFrame, label: str, features: str = "features", c: float = 1.0, most: int = LANDMARKS, seed: int = 42) -> RadialMachine:
    """Minimise ``0.5 |w|^2 + c * sum of hinge losses`` over all rows of ``data``.

    The kernel's width is 1 / (features * variance of all their values together).  The
    landmarks are those distinct rows whose features hash lowest, so neither order nor partitions matter.
    """
    values = vector_to_array(features)
    spread = data.select(F.explode(values).alias("x")).agg(F.var_pop("x")).first()[0]
    distinct = data.select(values.alias("x")).distinct()
    landmarks = np.array([r["x"] for r in distinct.orderBy(seeded_hash(seed, F.col("x").cast("string")), "x").limit(most).collect()])
    width = 1.0 / (landmarks.shape[1] * spread) if spread else 1.0

    sizes, axes = np.linalg.eigh(kernel(landmarks, landmarks, width))
    kept = sizes > 1e-9 * sizes.max()
    to_columns = axes[:, kept] / np.sqrt(sizes[kept])
    columns = on_batches(F.col(features), lambda rows: kernel(rows, landmarks, width) @ to_columns)
    n = data.count()
    # Not persisted, as the fit keeps the columns in blocks of its own.
    mapped = in_small_partitions(data, n, to_columns.shape[1]).select(F.col(label), columns.alias(features))
    machine = LinearSVC(featuresCol=features, labelCol=label, regParam=1.0 / (c * n), standardization=False, maxIter=300, tol=1e-7).fit(mapped)
    stage = RadialMachine()
    stage.set(stage.landmarks, landmarks.tolist())
    stage.set(stage.weights, (to_columns @ machine.coefficients.toArray()).tolist())
    stage.set(stage.intercept, float(machine.intercept))
    stage.set(stage.width, float(width))
    stage.set(stage.featuresCol, features)
    return stage

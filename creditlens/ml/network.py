"""A feed-forward neural network for two classes, trained on all partitions at once.

Every round each partition goes through its rows in small steps, starting from the shared
weights; the mean of what the partitions arrive at, weighted by their rows, starts the next
round.  Only the weights travel, so a round costs the same shuffle at any number of rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.ml.kernel import on_batches

# Tasks get this module's functions by value, so executors need numpy and pandas only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Of each hidden layer: the value of a unit, and its slope as a function of that value.
ACTIVATIONS = {
    "relu": (lambda z: np.maximum(z, 0.0), lambda a: (a > 0).astype(float)),
    "tanh": (np.tanh, lambda a: 1.0 - a**2),
}


def layers_of(weights: np.ndarray, sizes: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The matrix and the offsets of every layer, as views of one long row of weights."""
    layers, at = [], 0
    for n, m in zip(sizes, sizes[1:]):
        layers.append((weights[at : at + n * m].reshape(n, m), weights[at + n * m : at + n * m + m]))
        at += n * m + m
    return layers


def first_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Even draws whose width keeps the spread of values alike in all layers; offsets start at 0."""
    draw = np.random.default_rng(seed)
    parts = []
    for n, m in zip(sizes, sizes[1:]):
        width = np.sqrt(6.0 / (n + m))
        parts += [draw.uniform(-width, width, n * m), np.zeros(m)]
    return np.concatenate(parts)


def loss_slope(weights: np.ndarray, sizes: Sequence[int], activation: str, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How the mean log-loss of the rows changes with each weight."""
    act, slope = ACTIVATIONS[activation]
    layers, values = layers_of(weights, sizes), [x]
    for w, b in layers[:-1]:
        values.append(act(values[-1] @ w + b))
    w, b = layers[-1]
    error = (1.0 / (1.0 + np.exp(-np.clip(values[-1] @ w + b, -500, 500))) - y[:, None]) / len(y)
    out = np.empty_like(weights)
    slopes = layers_of(out, sizes)
    for k in range(len(layers) - 1, -1, -1):
        slopes[k][0][:], slopes[k][1][:] = values[k].T @ error, error.sum(axis=0)
        if k:
            error = (error @ layers[k][0].T) * slope(values[k])
    return out


class NeuralNetwork(Transformer, HasFeaturesCol, HasProbabilityCol, DefaultParamsReadable, DefaultParamsWritable):
    """The fitted network, a saved pipeline stage that adds the probabilities of classes 0 and 1."""

    sizes = Param(Params._dummy(), "sizes", "units of each layer, features first", TypeConverters.toListInt)
    weights = Param(Params._dummy(), "weights", "weights of all layers in one row", TypeConverters.toListFloat)
    activation = Param(Params._dummy(), "activation", "activation of the hidden layers", TypeConverters.toString)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layers = layers_of(np.array(self.getOrDefault(self.weights)), self.getOrDefault(self.sizes))
        act = ACTIVATIONS[self.getOrDefault(self.activation)][0]

        def probabilities(rows: np.ndarray) -> np.ndarray:
            for k, (w, b) in enumerate(layers):
                # Added up unit by unit, so that equal rows get equal values in any batch.
                total = np.tile(b, (len(rows), 1))
                for column, row in zip(rows.T, w, strict=True):
                    total += np.multiply.outer(column, row)
                rows = act(total) if k < len(layers) - 1 else total
            p = 1.0 / (1.0 + np.exp(-np.clip(rows[:, 0], -500, 500)))
            return np.stack([1.0 - p, p], axis=1)

        return dataset.withColumn(self.getProbabilityCol(), on_batches(F.col(self.getFeaturesCol()), probabilities))


def fit_network(
    data: DataFrame, label: str, features: str = "features", hidden: Sequence[int] = (100,), rate: float = 0.001,
    activation: str = "relu", rounds: int = 20, passes: int = 5, step_rows: int = 32, seed: int = 42,
) -> NeuralNetwork:
    """Fit the network by steps of ``step_rows`` rows, sized by their running moments (Adam).

    Each of the ``rounds`` is one Spark job, in which every batch of rows is gone through
    ``passes`` times.  The fit depends on the rows, their partitions and the seed.
    """
    if activation not in ACTIVATIONS:
        raise ValueError(f"activation must be one of {sorted(ACTIVATIONS)}")
    rows = data.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"))
    first = rows.first()
    if first is None:
        raise ValueError("no rows to train on")
    sizes = [len(first["x"]), *hidden, 1]
    weights = first_weights(sizes, seed)

    for turn in range(rounds):
        start = weights

        def train(batches: Iterator[pd.DataFrame], start=start, turn=turn) -> Iterator[pd.DataFrame]:
            draw = np.random.default_rng([seed, turn, TaskContext.get().partitionId()])
            w, mean, square, step, seen = start.copy(), np.zeros_like(start), np.zeros_like(start), 0, 0
            for batch in batches:
                if batch.empty:
                    continue
                x, y = np.stack(batch["x"].to_numpy()), batch["y"].to_numpy(float)
                seen += len(y)
                for _ in range(passes):
                    order = draw.permutation(len(y))
                    for at in range(0, len(y), step_rows):
                        some = order[at : at + step_rows]
                        g, step = loss_slope(w, sizes, activation, x[some], y[some]), step + 1
                        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g**2
                        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            if seen:
                yield pd.DataFrame({"place": np.arange(len(w)), "total": w * seen, "n": seen})

        sums = rows.mapInPandas(train, "place long, total double, n long").groupBy("place")
        # One row per weight, however many partitions there are.
        found = sums.agg((F.sum("total") / F.sum("n")).alias("w")).toPandas()
        weights = found.sort_values("place")["w"].to_numpy(float)

    stage = NeuralNetwork()
    stage.set(stage.sizes, sizes)
    stage.set(stage.weights, weights.tolist())
    stage.set(stage.activation, activation)
    stage.set(stage.featuresCol, features)
    return stage

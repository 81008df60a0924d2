"""The neural network: its slopes, what the settings change, and its saved form."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditlens.ml import network as N
from creditlens.ml import train as T
from creditlens.session import run_dir


@pytest.mark.parametrize("activation", ["relu", "tanh"])
def test_slopes_equal_small_differences(activation):
    draw = np.random.default_rng(1)
    sizes, x, y = [3, 5, 4, 1], draw.normal(size=(20, 3)), draw.integers(0, 2, 20).astype(float)
    act = N.ACTIVATIONS[activation][0]
    # Offsets are not 0 here: a unit whose inputs are all 0 would stand on the kink of relu.
    w = draw.normal(size=len(N.first_weights(sizes, 7)))

    def loss(weights):
        value = x
        for k, (m, b) in enumerate(N.layers_of(weights, sizes)):
            value = value @ m + b if k == 2 else act(value @ m + b)
        return np.mean(np.log1p(np.exp(value[:, 0])) - y * value[:, 0])

    want = [(loss(w + d) - loss(w - d)) / 2e-6 for d in np.eye(len(w)) * 1e-6]
    assert np.allclose(N.loss_slope(w, sizes, activation, x, y), want, atol=1e-6)


def test_rate_and_activation_decide_the_fit(spark):
    # Class 1 where both numbers have the same sign, which no straight line separates.
    df = spark.range(3000).select(((F.xxhash64("id") % 1000) / 1000).alias("a"), ((F.xxhash64("id", F.lit(1)) % 1000) / 1000).alias("b"))
    df = df.withColumn("label", (F.col("a") * F.col("b") > 0).cast("int"))

    def scores(**settings):
        model = T.fit_pipeline(df, ["a", "b"], "label", "mlp", hidden=(20,), **settings)
        path = f"{run_dir(spark, 'network')}/model"
        model.write().save(path)
        rows = [m.transform(df).select("a", "b", "label", vector_to_array("probability")[1].alias("p")).toPandas() for m in (model, PipelineModel.load(path))]
        assert rows[0].equals(rows[1])
        return rows[0].p.to_numpy(), ((rows[0].p > 0.5) == (rows[0].label == 1)).mean()

    usual, right = scores(rate=0.01)
    slow, wrong = scores(rate=0.00001)
    tanh, also_right = scores(rate=0.01, activation="tanh")
    assert right >= 0.95 and also_right >= 0.95 and wrong < 0.85
    assert np.abs(usual - slow).max() > 0.1 and np.abs(usual - tanh).max() > 0.001
    with pytest.raises(ValueError):
        scores(activation="step")

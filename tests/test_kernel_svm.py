"""The radial machine against an exact one, solved by pairs of multipliers."""

import numpy as np

from creditlens.ml.kernel import in_small_partitions, kernel
from creditlens.plans import models


def exact_machine(x, y, width, c=1.0, gap=1e-3):
    """Multipliers and intercept of the dual problem: change the two that violate it most until none does."""
    k, alpha = kernel(x, x, width), np.zeros(len(x))
    slope = -np.ones(len(x))
    while True:
        up = ((y > 0) & (alpha < c)) | ((y < 0) & (alpha > 0))
        down = ((y < 0) & (alpha < c)) | ((y > 0) & (alpha > 0))
        worth = -y * slope
        i, j = np.where(up, worth, -np.inf).argmax(), np.where(down, worth, np.inf).argmin()
        if worth[i] - worth[j] < gap:
            return alpha * y, (worth[i] + worth[j]) / 2
        step = (worth[i] - worth[j]) / max(k[i, i] + k[j, j] - 2 * k[i, j], 1e-12)
        step = min(step, c - alpha[i] if y[i] > 0 else alpha[i], alpha[j] if y[j] > 0 else c - alpha[j])
        alpha[i] += y[i] * step
        alpha[j] -= y[j] * step
        slope += step * y * (k[:, i] - k[:, j])


def test_predictions_equal_the_exact_machine(spark, data_dir):
    rows = models.training_frame(spark, data_dir).toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    x, y = train[models.MANIFEST].to_numpy(float), np.where(train[models.LABEL] == 1, 1.0, -1.0)
    width = 1 / (x.shape[1] * x.var())
    weights, intercept = exact_machine(x, y, width)
    margin = kernel(test[models.MANIFEST].to_numpy(float), x, width) @ weights + intercept
    want = dict(zip(test.response_id, margin > 0, strict=True))

    got = models.train_kernel_svm(spark, data_dir).toPandas()
    assert set(got.response_id) == set(want) and ((got.raw_score > 0) == (got.prediction == 1)).all()
    same = np.mean([want[i] == (p == 1) for i, p in zip(got.response_id, got.prediction, strict=True)])
    right = got.merge(test, on="response_id").eval("prediction == qualified_status").mean()
    assert same >= 0.95 and right >= 0.8
    # The second call scores with the saved machine.
    again = models.train_kernel_svm(spark, data_dir).toPandas()
    assert again.sort_values("response_id").raw_score.tolist() == got.sort_values("response_id").raw_score.tolist()


def test_equal_rows_spread_over_small_partitions(spark):
    # Equal made-up rows in one partition; 10 columns of 8 bytes, at most 8,000 bytes each.
    data = spark.range(1_000).selectExpr("1.5 AS x").repartition(2, "x")
    sizes = in_small_partitions(data, 1_000, 10, most=8_000).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 1_000 and max(sizes) <= 150
    assert in_small_partitions(data, 1_000, 10) is data

"""Classifier families and their fitting, on Spark MLlib where it has them.

Each family maps the configured parameters of the credit models onto an MLlib
estimator.  Penalised linear models take ``C`` as in the usual ``0.5 |w|^2 + C * sum of
losses`` form; MLlib minimises the mean loss plus ``regParam / 2 * |w|^2``, so
``regParam = 1 / (C * n)`` gives the same optimum.  Features are assembled into one
vector column with a ``VectorAssembler`` stored in the saved pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.ml.kernel import fit_radial_machine
from creditlens.ml.network import fit_network

FEATURES_COL = "features"
ROWS_PER_PARTITION = 200_000
# Places of rows in trees that running fits may keep in memory; each takes 4 bytes, in up to three copies.
MOST_NODE_IDS = 300_000_000
FAMILIES = (
    "random_forest",
    "logistic_regression",
    "decision_tree",
    "gradient_boosting",
    "naive_bayes",
    "mlp",
    "svm",
    "kernel_svm",
)

# Families that this library fits itself.
OWN_FITS = {"kernel_svm": fit_radial_machine, "mlp": fit_network}


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="keep")


def estimator(family: str, label: str, n_rows: int | None = None, **params):
    """The MLlib estimator of a family with the credit models' default parameters."""
    common = {"featuresCol": FEATURES_COL, "labelCol": label}
    if family == "random_forest":
        p = {"numTrees": 100, "maxDepth": 5, "minInstancesPerNode": 1, "featureSubsetStrategy": "sqrt", "seed": 42,
             "maxMemoryInMB": 1024}
        p.update(params)
        return RandomForestClassifier(**common, **p)
    if family == "decision_tree":
        p = {"maxDepth": 5, "minInstancesPerNode": 1, "seed": 42}
        p.update(params)
        return DecisionTreeClassifier(**common, **p)
    if family == "gradient_boosting":
        p = {"maxIter": 100, "stepSize": 0.1, "maxDepth": 3, "lossType": "logistic", "seed": 42}
        p.update(params)
        return GBTClassifier(**common, **p)
    if family == "logistic_regression":
        c = params.pop("C", 1.0)
        p = {"regParam": 1.0 / (c * n_rows), "elasticNetParam": 0.0, "standardization": False, "maxIter": 1000, "tol": 1e-12}
        p.update(params)
        return LogisticRegression(**common, **p)
    if family == "svm":
        c = params.pop("C", 1.0)
        p = {"regParam": 1.0 / (c * n_rows), "standardization": False, "maxIter": 300, "tol": 1e-6}
        p.update(params)
        return LinearSVC(**common, **p)
    if family == "naive_bayes":
        return NaiveBayes(**common, modelType="gaussian", **params)
    raise ValueError(f"unknown model family {family}")


def node_memory(rows: int, trees: int, fits: int = 1) -> dict:
    """Forest parameters that keep each row's place in every tree, if they fit in memory.

    The trees are the same either way.  Without the places, every level sends all trees so
    far to each task, which walks every row down from the root again; this is slow for deep trees.
    """
    return {"cacheNodeIds": rows * trees * fits <= MOST_NODE_IDS, "checkpointInterval": -1}


def steady_rows(data: DataFrame) -> DataFrame:
    """The same rows in partitions and an order that only their values decide.

    Tree ensembles draw their samples by partition and place, so this makes a fit depend
    on the data and the seed alone, not on the files or the number of cores.
    """
    parts = max(8, -(-data.count() // ROWS_PER_PARTITION))
    return data.repartition(parts, *data.columns).sortWithinPartitions(*data.columns)


def fit_pipeline(train: DataFrame, features: Sequence[str], label: str, family: str, **params) -> PipelineModel:
    """Fit assembler + classifier on ``train`` (cached for the iterations of the fit)."""
    data = train.select(*features, F.col(label).cast("double").alias(label))
    data = steady_rows(data).persist()
    try:
        if family in OWN_FITS:
            ready = assembler(features)
            return PipelineModel([ready, OWN_FITS[family](ready.transform(data), label, FEATURES_COL, **params)])
        n = data.count() if family in ("logistic_regression", "svm") else None
        est = estimator(family, label, n, **params)
        return Pipeline(stages=[assembler(features), est]).fit(data)
    finally:
        data.unpersist()


def classifier(model: PipelineModel):
    """The fitted classifier stage of a pipeline."""
    return model.stages[-1]

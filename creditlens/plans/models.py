"""Model jobs on the survey: training each family, tuning, batch scoring and evaluation.

Features are the sixteen answers of the manifest (the label's source ``daily_sales`` is
left out), prepared by the survey preprocessing fitted on all distinct responses.  The
train/test split and the folds are the exact stratified ones of ``survey``.  Trained
models are saved as scoring bundles below the shared work folder, keyed by the input
folder, so scoring, evaluation and explanation jobs reload the same model instead of
training again.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.ml import train as T
from creditlens.ml.bundle import ScoringBundle, read_manifest
from creditlens.ml.search import search_forest
from creditlens.operators import metrics as M
from creditlens.operators.sampling import stratified_folds
from creditlens.plans import preprocessing as PP
from creditlens.plans import survey as SV
from creditlens.session import committed_attempt, derived_table, input_key, new_attempt, run_dir, work_dir
from creditlens.sources.sinks import write_parquet

log = logging.getLogger(__name__)

MANIFEST = list(S.MODEL_FEATURES)
LABEL = S.LABEL_COLUMN
ORIGINAL = [*S.NUMERIC_ANSWERS, *S.CATEGORICAL_ANSWERS]
SURVEY_TABLES = ("survey_responses",)


# ---------------------------------------------------------------- training data

def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared features, label and split of every distinct response, written once per input.

    Writing it cuts the lineage of preprocessing, splitting and ranking, so the
    iterative fits and every model job read a small table instead of replanning the chain.
    """

    def build() -> DataFrame:
        state = PP.fit_survey_state(spark, data_dir)
        prepared = PP.prepared_survey(spark, data_dir, state)
        split = SV.split_frame(spark, data_dir).select("response_id", "split")
        return prepared.join(split, "response_id").select("response_id", *MANIFEST, LABEL, "split")

    return derived_table(spark, data_dir, "training_frame", build, SURVEY_TABLES)


def model_dir(spark: SparkSession, data_dir: str, family: str) -> str:
    return work_dir(spark, "models", input_key(data_dir, spark, SURVEY_TABLES), family)


def _saved_bundle(spark: SparkSession, data_dir: str, family: str, rows_filter, name: str | None = None) -> tuple[ScoringBundle, str]:
    base = model_dir(spark, data_dir, name or family)
    path = committed_attempt(spark, base, "manifest/_SUCCESS")
    if path is None:
        path = new_attempt(base)
        state = PP.fit_survey_state(spark, data_dir)
        rows = training_frame(spark, data_dir)
        model = T.fit_pipeline(rows_filter(rows), MANIFEST, LABEL, family)
        ScoringBundle(state, MANIFEST, model).save(spark, path)
        log.info("saved %s bundle to %s", family, path)
    return ScoringBundle.load(spark, path), path


def trained_bundle(spark: SparkSession, data_dir: str, family: str = "random_forest") -> tuple[ScoringBundle, str]:
    """The saved bundle of ``family`` trained on the train split; trained and saved if absent."""
    return _saved_bundle(spark, data_dir, family, lambda rows: rows.filter(F.col("split") == "train"))


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct responses of the test split with their label."""
    split = training_frame(spark, data_dir).filter(F.col("split") == "test").select("response_id", LABEL)
    return SV.distinct_survey(spark, data_dir).join(split, "response_id")


def _train_and_score_test(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    bundle, _ = trained_bundle(spark, data_dir, family)
    scored = bundle.score(test_rows(spark, data_dir), keep=["response_id"])
    if family in ("svm", "kernel_svm"):
        return scored.select("response_id", "prediction", "raw_score")
    return scored.select("response_id", "prediction", "probability")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default forest (100 trees, depth 5, sqrt features, seed 42); test-split scores."""
    return _train_and_score_test(spark, data_dir, "random_forest")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single tree of depth at most 5; test-split scores (leaf class-1 shares)."""
    return _train_and_score_test(spark, data_dir, "decision_tree")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 boosted depth-3 trees at rate 0.1 with log-loss; test-split scores."""
    return _train_and_score_test(spark, data_dir, "gradient_boosting")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """A feed-forward network with one hidden layer of 100 units, learning rate 0.001; test-split scores."""
    return _train_and_score_test(spark, data_dir, "mlp")


def train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM with hinge loss and C = 1; test-split margins and predictions."""
    return _train_and_score_test(spark, data_dir, "svm")


def train_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVM with a radial kernel, hinge loss and C = 1; test-split margins and predictions."""
    return _train_and_score_test(spark, data_dir, "kernel_svm")


def _all_rows_model(spark: SparkSession, data_dir: str, family: str) -> ScoringBundle:
    bundle, _ = _saved_bundle(spark, data_dir, family, lambda rows: rows, name=f"{family}_all_rows")
    return bundle


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on all distinct responses; coefficients and intercept."""
    bundle = _all_rows_model(spark, data_dir, "logistic_regression")
    lr = T.classifier(bundle.model)
    rows = [(f, float(w)) for f, w in zip(MANIFEST, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on all distinct responses: class priors, means and variances."""
    bundle = _all_rows_model(spark, data_dir, "naive_bayes")
    nb = T.classifier(bundle.model)
    theta, sigma, pi = nb.theta.toArray(), nb.sigma.toArray(), nb.pi.toArray()
    rows = [
        (int(k), f, float(math.exp(pi[k])), float(theta[k][j]), float(sigma[k][j]))
        for k in range(len(pi))
        for j, f in enumerate(MANIFEST)
    ]
    return spark.createDataFrame(rows, "class int, feature string, prior double, mean double, variance double")


# ---------------------------------------------------------------- tuning

# Folder of the tuned forest among the saved models.
TUNED = "tuned_random_forest"
RF_GRID = {
    "numTrees": (100, 200),
    "maxDepth": (3, 5, 10),
    "minInstancesPerNode": (1, 2),
    "featureSubsetStrategy": ("sqrt", "log2"),
}


def features_per_split(subset: str, n_features: int) -> int:
    """How many features a forest draws for each split under a named rule."""
    return math.ceil(math.sqrt(n_features)) if subset == "sqrt" else max(1, math.ceil(math.log2(n_features)))


def grid_search_cv(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Tune the forest over the grid by 3-fold stratified CV accuracy; refit and save the best.

    Folds are those of ``stratified_folds`` restricted to the train split.  Candidates are
    fitted in parallel from driver threads; each fit is itself a distributed job.  Candidates that
    differ in depth alone share a fit, and rules that draw equally many features give equal
    forests, which are fitted once.  The best forest is saved with its preprocessing and
    manifest for ``tuned_bundle``.
    """
    rows = training_frame(spark, data_dir).filter(F.col("split") == "train")
    folds = stratified_folds(SV.labelled_ids(spark, data_dir), "response_id", LABEL).select("response_id", "fold")
    data = (
        rows.join(folds, "response_id")
        .select(*MANIFEST, F.col(LABEL).cast("double").alias(LABEL), "fold")
    )
    assembler = T.assembler(MANIFEST)
    data = assembler.transform(T.steady_rows(data)).select(T.FEATURES_COL, LABEL, "fold").persist()
    rf = T.estimator("random_forest", LABEL, **T.node_memory(data.count(), max(RF_GRID["numTrees"]), parallelism))
    drawn = {subset: str(features_per_split(subset, len(MANIFEST))) for subset in RF_GRID["featureSubsetStrategy"]}
    grid = RF_GRID | {"featureSubsetStrategy": sorted(set(drawn.values()))}
    try:
        scored, forest = search_forest(rf, data, grid, run_dir(spark, "grid_search_cv"), parallelism=parallelism)
    finally:
        data.unpersist()
    results = [
        (c["numTrees"], c["maxDepth"], c["minInstancesPerNode"], subset, accuracy)
        for c, accuracy in scored
        for subset, n in drawn.items() if n == c["featureSubsetStrategy"]
    ]
    ranked = sorted(results, key=lambda r: (-r[4], r[0], r[1], r[2], r[3]))
    best = ranked[0]
    log.info("grid search best accuracy %.4f with %s", best[4], best[:4])
    model = PipelineModel([assembler, forest])
    ScoringBundle(PP.fit_survey_state(spark, data_dir), MANIFEST, model).save(spark, new_attempt(model_dir(spark, data_dir, TUNED)))
    out = [(*r, i + 1) for i, r in enumerate(ranked)]
    return spark.createDataFrame(
        out, "n_trees int, max_depth int, min_leaf_rows int, feature_subset string, mean_accuracy double, rank int"
    )


def tuned_bundle(spark: SparkSession, data_dir: str) -> ScoringBundle:
    """The saved winner of the grid search; the search runs first if there is none."""
    base = model_dir(spark, data_dir, TUNED)
    if committed_attempt(spark, base, "manifest/_SUCCESS") is None:
        grid_search_cv(spark, data_dir)
    return ScoringBundle.load(spark, committed_attempt(spark, base, "manifest/_SUCCESS"))


# ---------------------------------------------------------------- scoring and evaluation

def score_new_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct response with the saved forest; predictions beside original answers."""
    bundle, _ = trained_bundle(spark, data_dir, "random_forest")
    rows = SV.distinct_survey(spark, data_dir)
    originals = [F.col(c).alias(f"original_{c}") for c in ORIGINAL]
    scored = bundle.score(rows.select("response_id", *ORIGINAL, *originals), keep=["response_id", *[f"original_{c}" for c in ORIGINAL]])
    out = scored.select("response_id", "prediction", "probability", *[f"original_{c}" for c in ORIGINAL])
    return write_parquet(out, f"{run_dir(spark, 'score_new_responses')}/predictions")


def predict_proba_all_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each class for every distinct response."""
    bundle, _ = trained_bundle(spark, data_dir, "random_forest")
    prepared = bundle.features(SV.distinct_survey(spark, data_dir), keep=["response_id"])
    scored = bundle.model.transform(prepared)
    return scored.select("response_id", F.posexplode(vector_to_array("probability")).alias("class", "probability")).select(
        "response_id", F.col("class").cast("int"), "probability"
    )


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered features the saved forest was trained on, read from the bundle."""
    _, path = trained_bundle(spark, data_dir, "random_forest")
    return read_manifest(spark, path)


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy of the tuned forest's bundle, reload it and score the test split with the copy.

    The result compares both copies per row: ``same`` is true when the reloaded bundle
    gives the same probability as the original.
    """
    bundle = tuned_bundle(spark, data_dir)
    copy = f"{run_dir(spark, 'persist_model')}/bundle"
    bundle.save(spark, copy)
    reloaded = ScoringBundle.load(spark, copy)
    rows = test_rows(spark, data_dir)
    a = bundle.score(rows, keep=["response_id"]).select("response_id", F.col("probability").alias("p_saved"))
    b = reloaded.score(rows, keep=["response_id"]).select("response_id", "prediction", F.col("probability").alias("probability"))
    return b.join(a, "response_id").select(
        "response_id", "prediction", "probability", (F.col("probability") == F.col("p_saved")).alias("same")
    )


def scored_test(spark: SparkSession, data_dir: str, family: str = "random_forest") -> DataFrame:
    bundle, _ = trained_bundle(spark, data_dir, family)
    return bundle.score(test_rows(spark, data_dir), keep=["response_id", LABEL])


def evaluate_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, class-1 precision, recall, F1, ROC AUC and test size of the saved forest.

    The test split is scored once and written; the metric report, the classification
    report and the confusion counts are all derived from that table.
    """
    out = run_dir(spark, "evaluate_held_out")
    scored = write_parquet(scored_test(spark, data_dir).select("response_id", LABEL, "prediction", "probability"), f"{out}/scored")
    scored = scored.withColumn("_all", F.lit("all"))
    cells = M.cell_counts(scored, ["_all"], LABEL, "prediction")
    bm = M.binary_metrics(cells, ["_all"])
    auc = M.roc_auc(scored, ["_all"], LABEL, "probability").select("_all", "auc")
    report = bm.join(auc, "_all").select(
        F.col("accuracy"), F.col("precision"), F.col("recall"), F.col("f1"), F.col("auc").alias("roc_auc"),
        F.col("n").cast("double").alias("n_samples"),
    ).unpivot([], ["accuracy", "precision", "recall", "f1", "roc_auc", "n_samples"], "metric", "value")
    report = write_parquet(report, f"{out}/metrics")
    report.coalesce(1).write.mode("errorifexists").json(f"{out}/metrics_json")
    write_parquet(M.classification_report(cells, ["_all"]).drop("_all"), f"{out}/classification_report")
    write_parquet(M.confusion_long(scored, ["_all"], LABEL, "prediction").drop("_all"), f"{out}/confusion")
    return report

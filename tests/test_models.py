"""Model jobs: quality floors, invariants of scores, closed forms and Shapley laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.ml import train as T
from creditlens.plans import models as MD
from creditlens.plans import reference_sql
from creditlens.plans import survey as SV
from tests.oracle import assert_matches_sql


def _accuracy(scored, truth):
    joined = scored.join(truth, "response_id")
    return joined.agg(F.avg((F.col("prediction") == F.col("qualified_status")).cast("double"))).first()[0]


@pytest.mark.parametrize("name,floor", [
    ("train_random_forest", 0.80),
    ("train_decision_tree", 0.80),
    ("train_gradient_boosting", 0.80),
    ("train_mlp", 0.75),
])
def test_probability_models_meet_accuracy_floor(spark, data_dir, name, floor):
    scored = getattr(MD, name)(spark, data_dir)
    bad = scored.filter((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count()
    out_of_range = scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0 and out_of_range == 0
    assert _accuracy(scored, SV.labelled_ids(spark, data_dir)) >= floor


def test_svm_scores_by_margin(spark, data_dir):
    scored = MD.train_svm(spark, data_dir)
    assert scored.filter((F.col("prediction") == 1) != (F.col("raw_score") > 0)).count() == 0
    assert _accuracy(scored, SV.labelled_ids(spark, data_dir)) >= 0.80


def test_held_out_report_equals_metrics_of_scored_rows(spark, data_dir):
    report = {r["metric"]: r["value"] for r in MD.evaluate_held_out(spark, data_dir).collect()}
    assert report["accuracy"] >= 0.80 and report["roc_auc"] >= 0.85
    scored = MD.scored_test(spark, data_dir).select("qualified_status", "prediction", "probability").toPandas()
    y, p, s = scored["qualified_status"].to_numpy(), scored["prediction"].to_numpy(), scored["probability"].to_numpy()
    assert report["n_samples"] == len(y)
    assert report["accuracy"] == pytest.approx((y == p).mean())
    pos, neg = s[y == 1], s[y == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert report["roc_auc"] == pytest.approx(auc)


def test_score_new_responses_is_consistent(spark, data_dir):
    scored = MD.score_new_responses(spark, data_dir)
    assert scored.count() == SV.distinct_survey(spark, data_dir).count()
    probs = MD.predict_proba_all_classes(spark, data_dir)
    sums = probs.groupBy("response_id").agg(F.sum("probability").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    one = probs.filter("class = 1").join(scored, "response_id").filter(
        F.abs(probs["probability"] - scored["probability"]) > 1e-12
    )
    assert one.count() == 0
    # Identical answer sets get identical scores.
    answers = [f"original_{c}" for c in MD.ORIGINAL]
    spread = scored.groupBy(*answers).agg((F.max("probability") - F.min("probability")).alias("d"))
    assert spread.filter(F.col("d") > 0).count() == 0


def test_forest_is_the_same_with_places_kept_in_memory(spark, small_dir):
    rows = T.assembler(MD.MANIFEST).transform(T.steady_rows(MD.training_frame(spark, small_dir).select(*MD.MANIFEST, MD.LABEL)))
    kept, walked = T.node_memory(300, 10), T.node_memory(10**9, 10)
    assert kept["cacheNodeIds"] and not walked["cacheNodeIds"]
    trees = [T.estimator("random_forest", MD.LABEL, numTrees=10, maxDepth=10, **p).fit(rows).toDebugString.split("\n", 1)[1] for p in (kept, walked)]
    assert trees[0] == trees[1]


def test_persisted_model_is_the_tuned_one(spark, small_dir):
    ranked = MD.grid_search_cv(spark, small_dir).orderBy("rank").toPandas()
    assert len(ranked) == 24 and ranked.mean_accuracy.is_monotonic_decreasing
    # Both rules draw 4 of 16 features, so every forest stands there twice.
    assert (ranked.groupby(["n_trees", "max_depth", "min_leaf_rows"]).mean_accuracy.nunique() == 1).all()
    forest, best = MD.tuned_bundle(spark, small_dir).model.stages[-1], ranked.iloc[0]
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getMinInstancesPerNode()) == (best.n_trees, best.max_depth, best.min_leaf_rows)
    assert forest.getCacheNodeIds()
    scored = MD.persist_model(spark, small_dir)
    assert scored.count() == MD.test_rows(spark, small_dir).count() and scored.filter(~F.col("same")).count() == 0


def test_manifest_matches_reference(spark, data_dir):
    assert_matches_sql(MD.feature_manifest(spark, data_dir), data_dir, reference_sql.load("feature_manifest"))


def test_logistic_is_the_penalised_optimum(spark, data_dir):
    coef = {r["feature"]: r["coefficient"] for r in MD.train_logistic(spark, data_dir).collect()}
    rows = MD.training_frame(spark, data_dir).select(*MD.MANIFEST, "qualified_status").toPandas()
    x = rows[MD.MANIFEST].to_numpy(dtype=float)
    s = np.where(rows["qualified_status"].to_numpy() == 1, 1.0, -1.0)
    w = np.array([coef[f] for f in MD.MANIFEST] + [coef["intercept"]])
    xa = np.hstack([x, np.ones((len(x), 1))])
    # Gradient of 0.5 |w|^2 + C * sum log(1 + exp(-s (w.x + b))), intercept unpenalised, C = 1.
    margin = s * (xa @ w)
    grad = -(xa * (s / (1 + np.exp(margin)))[:, None]).sum(axis=0)
    grad[:-1] += w[:-1]
    assert np.abs(grad).max() < 1e-3 * max(1.0, np.abs(w).max()) * len(x) ** 0.5

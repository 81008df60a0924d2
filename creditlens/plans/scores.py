"""Jobs over the score log: evaluation reports, comparisons and monitoring of logged models.

Scores are de-duplicated by ``score_id``; metrics that need a truth use the rows whose
outcome (``actual``) is known.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions.text import strip_ws
from creditlens.operators import metrics as M
from creditlens.operators.calibration import apply_curves, rising_curves
from creditlens.operators.stats import equal_width_bin
from creditlens.plans.survey import current_survey
from creditlens.session import run_dir
from creditlens.sources.sinks import write_parquet
from creditlens.sources.tables import read_distinct

VERSION = ["model_name", "model_version"]
GROUP = ["model_name", "model_version", "dataset"]


def scores(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """One row per score_id of the score log (optionally only rows matching ``where``)."""
    return read_distinct(spark, data_dir, "score_log", where)


def labelled_scores(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Distinct scores whose outcome is known."""
    known = F.col("actual").isNotNull()
    return scores(spark, data_dir, known if where is None else known & where)


def ranking_score(df: DataFrame) -> DataFrame:
    """Add ``score``: the probability, or the margin for models without one (svm)."""
    return df.withColumn(
        "score", F.when(F.col("model_name") == "svm", F.col("raw_score")).otherwise(F.col("probability"))
    ).filter(F.col("score").isNotNull())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by actual and predicted class per model version and dataset, zeros included."""
    return M.confusion_long(labelled_scores(spark, data_dir), GROUP, "actual", "predicted")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 per model version and dataset."""
    cells = M.cell_counts(labelled_scores(spark, data_dir), GROUP, "actual", "predicted")
    return M.binary_metrics(cells, GROUP)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per model version and dataset."""
    cells = M.cell_counts(labelled_scores(spark, data_dir), GROUP, "actual", "predicted")
    return M.weighted_metrics(cells, GROUP)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class, accuracy, macro and weighted rows per model version and dataset."""
    cells = M.cell_counts(labelled_scores(spark, data_dir), GROUP, "actual", "predicted")
    return M.classification_report(cells, GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of every model version on the test dataset."""
    test = ranking_score(labelled_scores(spark, data_dir, F.col("dataset") == "test"))
    return M.roc_curve(test, VERSION, "actual", "score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per model version and dataset."""
    return M.roc_auc(ranking_score(labelled_scores(spark, data_dir)), GROUP, "actual", "score")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R^2 of logged probabilities against the 0/1 outcome."""
    rows = labelled_scores(spark, data_dir, F.col("probability").isNotNull())
    return M.regression_metrics(rows, GROUP, "actual", "probability")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set accuracy, precision, recall, F1 and AUC per model version, in long form."""
    test = labelled_scores(spark, data_dir, F.col("dataset") == "test")
    bm = M.binary_metrics(M.cell_counts(test, VERSION, "actual", "predicted"), VERSION)
    auc = M.roc_auc(ranking_score(test), VERSION, "actual", "score").select(*VERSION, "auc")
    wide = bm.join(auc, VERSION, "left")
    return wide.unpivot(VERSION, ["accuracy", "precision", "recall", "f1", "auc"], "metric", "value")


def model_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each model: scores logged, their time span, test accuracy and F1."""
    all_scores = scores(spark, data_dir).withColumn(
        "_vnum", F.regexp_extract("model_version", "([0-9]+)", 1).try_cast("int")
    )
    latest = all_scores.groupBy("model_name").agg(F.max(F.struct("_vnum", "model_version")).alias("_v")).select(
        "model_name", F.col("_v.model_version").alias("model_version")
    )
    rows = all_scores.join(latest, VERSION, "left_semi")
    volume = rows.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    )
    test = rows.filter((F.col("dataset") == "test") & F.col("actual").isNotNull())
    quality = M.binary_metrics(M.cell_counts(test, VERSION, "actual", "predicted"), VERSION).select(
        *VERSION, "accuracy", "f1"
    )
    return volume.join(quality, VERSION, "left")


def monthly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and month of live traffic: volume, mean probability and positive share."""
    live = scores(spark, data_dir, F.col("dataset") == "live")
    return live.groupBy(*VERSION, F.trunc("scored_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("predicted") == 1).cast("double")).alias("positive_share"),
    )


def score_histogram(spark: SparkSession, data_dir: str, n_bins: int = 20) -> DataFrame:
    """Per model: logged class-1 probabilities in twenty equal bins over [0, 1], empty bins included."""
    rows = scores(spark, data_dir, F.col("probability").isNotNull())
    counts = rows.groupBy("model_name", equal_width_bin(F.col("probability"), n_bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = counts.select("model_name").distinct().select(
        "model_name", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin")
    )
    return grid.join(counts, ["model_name", "bin"], "left").select(
        "model_name",
        "bin",
        ((F.col("bin") - 1) / F.lit(float(n_bins))).alias("lower"),
        (F.col("bin") / F.lit(float(n_bins))).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def calibration_by_decile(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Per model and probability bin: rows, mean predicted probability and observed positive rate."""
    rows = labelled_scores(spark, data_dir, F.col("probability").isNotNull())
    return rows.groupBy("model_name", equal_width_bin(F.col("probability"), n_bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("actual").cast("double")).alias("observed_rate"),
    )


def score_stability_index(spark: SparkSession, data_dir: str, n_bins: int = 10, floor: float = 1e-4) -> DataFrame:
    """Population stability index of each model version's live scores, month by month.

    The reference distribution is the version's test-set probabilities in ten equal bins;
    each live month is binned the same way.  PSI = sum over bins of (live - test) *
    ln(live / test), with shares floored at ``floor`` so empty bins stay finite.  Values
    above about 0.25 are commonly read as a shifted population.
    """
    rows = scores(spark, data_dir, F.col("probability").isNotNull())
    binned = rows.select(
        *VERSION, "dataset", F.trunc("scored_at", "month").alias("month"), equal_width_bin(F.col("probability"), n_bins).alias("bin")
    )
    test = binned.filter(F.col("dataset") == "test").groupBy(*VERSION, "bin").agg(F.count(F.lit(1)).alias("n"))
    test = test.withColumn("p_test", F.col("n") / F.sum("n").over(Window.partitionBy(*VERSION))).drop("n")
    live = binned.filter(F.col("dataset") == "live").groupBy(*VERSION, "month", "bin").agg(F.count(F.lit(1)).alias("n"))
    months = live.groupBy(*VERSION, "month").agg(F.sum("n").alias("n_live"))
    grid = months.select(*VERSION, "month", "n_live", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    cells = (
        grid.join(live, [*VERSION, "month", "bin"], "left")
        .join(test.select(*VERSION).distinct(), VERSION)
        .join(test, [*VERSION, "bin"], "left")
        .select(
            *VERSION,
            "month",
            "n_live",
            F.greatest(F.coalesce(F.col("n"), F.lit(0)) / F.col("n_live"), F.lit(floor)).alias("p_live"),
            F.greatest(F.coalesce("p_test", F.lit(0.0)), F.lit(floor)).alias("p_test"),
        )
    )
    return cells.groupBy(*VERSION, "month").agg(
        F.first("n_live").cast("bigint").alias("n_live"),
        F.sum((F.col("p_live") - F.col("p_test")) * F.log(F.col("p_live") / F.col("p_test"))).alias("psi"),
    )



def fair_lending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval and hit rates of every model version by each categorical answer of the businesses.

    ``impact_ratio`` compares a group's approval rate with the best group's of the same answer,
    ``hit_rate`` is the share of good borrowers approved.  Live scores are counted per business
    first; then one pass gives all seven answers.  Answers that are no allowed code, and
    businesses without a survey, form the group ``unknown``.
    """
    live = read_distinct(spark, data_dir, "score_log", F.col("dataset") == "live")
    good, yes = F.col("actual") == 1, F.col("predicted") == 1
    counts = live.groupBy(*VERSION, "business_id").agg(
        F.count("*").alias("n"), F.count_if(yes).alias("approved"), F.count_if(good).alias("good"), F.count_if(good & yes).alias("hits"),
    )

    def group(answer: str) -> Column:
        value = F.lower(strip_ws(answer))
        return F.when(value.isin(*S.ALLOWED_CODES[answer]), value).otherwise("unknown")

    answers = F.array(*[F.struct(F.lit(a).alias("attribute"), group(a).alias("group_value")) for a in S.CATEGORICAL_ANSWERS])
    rows = counts.join(current_survey(spark, data_dir), "business_id", "left").select(*VERSION, "n", "approved", "good", "hits", F.inline(answers))
    rows = rows.groupBy(*VERSION, "attribute", "group_value").agg(*[F.sum(c).alias(c) for c in ("n", "approved", "good", "hits")])
    rows = rows.withColumn("approval_rate", F.col("approved") / F.col("n"))
    best = F.max(F.when(F.col("group_value") != "unknown", F.col("approval_rate"))).over(Window.partitionBy(*VERSION, "attribute"))
    return rows.withColumn("_best", best).select(
        *VERSION, "attribute", "group_value", F.col("n").alias("n_scored"), "approval_rate",
        F.when(F.col("_best") > 0, F.col("approval_rate") / F.col("_best")).alias("impact_ratio"),
        F.col("good").alias("n_good"), F.when(F.col("good") > 0, F.col("hits") / F.col("good")).alias("hit_rate"),
    )


def two_sided_normal(z: Column) -> Column:
    """The chance that a standard normal value lies at least as far from 0 as ``z``."""

    @F.pandas_udf("double")
    def chance(x: pd.Series) -> pd.Series:
        return x.map(lambda v: math.erfc(abs(v) / math.sqrt(2)), na_action="ignore")

    return chance(z)


def version_gain_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a newer version of a model ranks businesses better than an older one, or just by chance.

    One row per pair of versions with two or more test scores of each class.  ``gain`` is the
    difference of their areas under the ROC curve, ``p_value`` the chance of one at least as large
    if both ranked equally well.
    """
    test = ranking_score(labelled_scores(spark, data_dir, F.col("dataset") == "test"))
    spread = M.auc_spread(test, VERSION, "actual", "score")
    # A row per model version; written, as both sides of the join read it.
    spread = write_parquet(spread, f"{run_dir(spark, 'version_gain_test')}/versions")
    number = F.regexp_extract("model_version", r"(\d+)", 1).cast("long")
    older, newer = [
        spread.select("model_name", F.col("model_version").alias(f"{v}_version"), F.col("auc").alias(f"auc_{v}"), F.col("variance").alias(f"_{v}"), number.alias(f"_n_{v}"))
        for v in ("older", "newer")
    ]
    pairs = older.join(newer, "model_name").filter("_n_older < _n_newer").withColumn("gain", F.col("auc_newer") - F.col("auc_older"))
    pairs = pairs.withColumn("standard_error", F.sqrt(F.col("_older") + F.col("_newer")))
    ratio = F.when(F.col("standard_error") > 0, F.col("gain") / F.col("standard_error"))
    return pairs.select("model_name", "older_version", "newer_version", "auc_older", "auc_newer", "gain", "standard_error", two_sided_normal(ratio).alias("p_value"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live scores of every model version as probabilities that match how often such businesses repaid.

    The curve of a version is the non-decreasing one closest to the outcomes of its test scores;
    outcomes of live scores play no part.  A version without test outcomes gives nulls.
    """
    score = F.when(F.col("model_name") == "svm", F.col("raw_score")).otherwise(F.col("probability")).cast("double").alias("score")
    test = ranking_score(labelled_scores(spark, data_dir, F.col("dataset") == "test"))
    curves = rising_curves(test, VERSION, "score", "actual")
    live = scores(spark, data_dir, F.col("dataset") == "live").select("score_id", *VERSION, score)
    return apply_curves(live, curves, VERSION, "score", "calibrated")

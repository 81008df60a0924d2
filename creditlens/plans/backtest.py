"""How the classifier would have done month by month, had it known only what came before."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.ml import train as T
from creditlens.ml.bundle import ScoringBundle
from creditlens.operators import metrics as M
from creditlens.operators.preprocess import PreprocessState
from creditlens.plans import survey as SV
from creditlens.session import run_dir
from creditlens.sources.sinks import write_parquet

MANIFEST = list(S.MODEL_FEATURES)
LABEL = S.LABEL_COLUMN
# Months that are fitted at the same time, so that cores don't wait for the short steps of one.
MONTHS_AT_ONCE = 3


def trained_before(spark: SparkSession, rows: DataFrame, month: dt.date, path: str) -> ScoringBundle:
    """The default forest and its preprocessing, fitted on the rows received before a month alone."""
    known = rows.where(F.col("month") < F.lit(month))
    state = PreprocessState.fit(known, S.NUMERIC_ANSWERS, S.CATEGORICAL_ANSWERS)
    model = T.fit_pipeline(state.transform(known, keep=[LABEL]), MANIFEST, LABEL, "random_forest")
    ScoringBundle(state, MANIFEST, model).save(spark, path)
    return ScoringBundle.load(spark, path)


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all responses received before each month and score that month's.

    Rows ``(month, n_train, n_test, accuracy, roc_auc)``; months before which one label is
    missing are left out.  Every month's bundle and scores are saved in the run's folder.
    """
    out = run_dir(spark, "backtest_by_month")
    month = F.trunc(F.col("received_at").cast("date"), "month").alias("month")
    rows = write_parquet(SV.with_label(SV.distinct_survey(spark, data_dir)).select("response_id", month, LABEL, *S.ANSWERS), f"{out}/rows")
    # One row per month and label, so the calendar bounds this list.
    counts = {(r["month"], r[LABEL]): r["n"] for r in rows.groupBy("month", LABEL).agg(F.count("*").alias("n")).collect()}
    sizes = {}
    for m in sorted({m for m, _ in counts}):
        before = [sum(n for (k, y), n in counts.items() if k < m and y == label) for label in (0, 1)]
        if all(before):
            sizes[m] = sum(before)
    if not sizes:
        return spark.createDataFrame([], "month date, n_train bigint, n_test bigint, accuracy double, roc_auc double")

    def score_month(m: dt.date) -> str:
        bundle = trained_before(spark, rows, m, f"{out}/bundles/{m}")
        scored = bundle.score(rows.where(F.col("month") == F.lit(m)), keep=["response_id", "month", LABEL])
        write_parquet(scored.select("response_id", "month", LABEL, "prediction", "probability"), f"{out}/scores/{m}")
        return f"{out}/scores/{m}"

    # The latest months have the most to learn from, so they come first.
    with ThreadPool(MONTHS_AT_ONCE) as pool:
        paths = pool.map(inheritable_thread_target(spark)(score_month), sorted(sizes, reverse=True), chunksize=1)
    scores = spark.read.parquet(*paths)
    right = scores.groupBy("month").agg(F.count("*").alias("n_test"), F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("accuracy"))
    auc = M.roc_auc(scores, ["month"], LABEL, "probability").select("month", F.col("auc").alias("roc_auc"))
    trained = spark.createDataFrame(list(sizes.items()), "month date, n_train bigint")
    return right.join(trained, "month").join(auc, "month", "left").select("month", "n_train", "n_test", "accuracy", "roc_auc")

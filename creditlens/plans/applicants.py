"""Scores for every applicant, from a model trained on those that answered the survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.ml import train as T
from creditlens.ml.bundle import ScoringBundle
from creditlens.operators.preprocess import PreprocessState
from creditlens.operators.sampling import stratified_split
from creditlens.plans import sales
from creditlens.plans import survey as SV
from creditlens.session import run_dir
from creditlens.sources.sinks import write_parquet

# The label comes from daily sales, so they are no feature.
FEATURES = ["monthly_revenue", "weekly_hours", "turnover", "n_sales", "amount_sum"]
LABEL = S.LABEL_COLUMN


def applicant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualification probability of every business in the current survey or the registry.

    Businesses that answered are labelled by their daily sales and split into train and
    test; the others have neither label nor split and are only scored.  Means for missing
    features and the forest come from the train rows alone.  The model, with its means
    and feature order, and the scores are saved in the run's folder.
    """
    out = run_dir(spark, "applicant_scores")
    applicants = write_parquet(sales.applicant_features(spark, data_dir), f"{out}/applicants")
    labelled = SV.with_label(applicants.filter("in_survey")).select("business_id", LABEL)
    split = stratified_split(labelled, "business_id", LABEL)
    rows = write_parquet(applicants.join(split, "business_id", "left").select("business_id", "split", LABEL, *FEATURES), f"{out}/rows")

    train = rows.filter(F.col("split") == "train")
    state = PreprocessState.fit(train, FEATURES, [])
    model = T.fit_pipeline(state.transform(train, keep=[LABEL]), FEATURES, LABEL, "random_forest")
    ScoringBundle(state, FEATURES, model).save(spark, f"{out}/bundle")
    scored = ScoringBundle.load(spark, f"{out}/bundle").score(rows, keep=["business_id", "split", LABEL])
    return write_parquet(scored.select("business_id", "split", LABEL, "prediction", "probability"), f"{out}/scores")

"""Survey preprocessing jobs: imputation, scaling, codes, their saved state and inverse,
pairwise feature synthesis and feature selection against the label."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions.text import strip_ws
from creditlens.operators import stats
from creditlens.operators.metrics import auc_of_counts
from creditlens.operators.preprocess import PreprocessState
from creditlens.plans import survey as SV
from creditlens.plans import uploads as UP
from creditlens.session import committed_attempt, input_key, new_attempt, run_dir, work_dir
from creditlens.sources.sinks import write_parquet

FEATURES = list(S.ANSWERS)


def fit_survey_state(spark: SparkSession, data_dir: str) -> PreprocessState:
    """Fit imputation, population-sd scaling and codes over the distinct survey rows."""
    return PreprocessState.fit(
        SV.distinct_survey(spark, data_dir),
        S.NUMERIC_ANSWERS,
        S.CATEGORICAL_ANSWERS,
        vocabulary_source=SV.survey_table(spark, data_dir),
    )


def saved_survey_state(spark: SparkSession, data_dir: str) -> PreprocessState:
    """The state fitted on the survey, saved once per input and loaded from then on."""
    base = work_dir(spark, "survey_state", input_key(data_dir, spark, ("survey_responses",)))
    path = committed_attempt(spark, base, "state_settings/_SUCCESS")
    if path is None:
        path = new_attempt(base)
        fit_survey_state(spark, data_dir).save(spark, f"{path}/state")
    return PreprocessState.load(spark, f"{path}/state")


def prepared_survey(spark: SparkSession, data_dir: str, state: PreprocessState | None = None) -> DataFrame:
    """Model-ready distinct survey rows: key, 17 preprocessed features and the label."""
    state = state or fit_survey_state(spark, data_dir)
    rows = SV.with_label(SV.distinct_survey(spark, data_dir))
    return state.transform(rows, keep=["response_id", S.LABEL_COLUMN], on_unseen="keep").select("response_id", *FEATURES, S.LABEL_COLUMN)


def preprocess_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing on the distinct survey rows, save the state, return model-ready rows."""
    state = fit_survey_state(spark, data_dir)
    out = run_dir(spark, "preprocess_survey")
    state.save(spark, f"{out}/state")
    rows = SV.with_label(SV.distinct_survey(spark, data_dir))
    ready = state.transform(rows, keep=["response_id", S.LABEL_COLUMN], on_unseen="keep")
    return ready.select("response_id", *FEATURES, S.LABEL_COLUMN)


def fitted_preprocessing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted means, sds and code lists as a table, saved and read back."""
    state = fit_survey_state(spark, data_dir)
    path = f"{run_dir(spark, 'fitted_preprocessing_state')}/state"
    state.save(spark, path)
    return spark.read.parquet(path)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric nulls replaced by the column mean over distinct rows (means saved)."""
    state = PreprocessState.fit(SV.distinct_survey(spark, data_dir), S.NUMERIC_ANSWERS, [])
    state.save(spark, f"{run_dir(spark, 'impute_mean')}/means")
    return SV.distinct_survey(spark, data_dir).select("response_id", *[state.imputed(c).alias(c) for c in S.NUMERIC_ANSWERS])


def impute_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical nulls replaced by 'missing'; other values kept exactly as stored."""
    return SV.distinct_survey(spark, data_dir).select(
        "response_id", *[F.coalesce(F.col(c), F.lit(S.MISSING_CATEGORY)).alias(c) for c in S.CATEGORICAL_ANSWERS]
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores with the population sd over non-null values; nulls stay null (means, sds saved)."""
    rows = SV.distinct_survey(spark, data_dir)
    state = PreprocessState.fit(rows, S.NUMERIC_ANSWERS, [], impute=False)
    state.save(spark, f"{run_dir(spark, 'standard_scale')}/state")
    return rows.select("response_id", *[state.scaled(c, impute=False).alias(c) for c in S.NUMERIC_ANSWERS])


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the stored categorical values in ascending binary order; null stays null."""
    rows = SV.distinct_survey(spark, data_dir)
    # Code lists depend only on which values occur, so the stored table (repeats
    # included) gives them without a de-duplication shuffle.
    state = PreprocessState.fit(SV.survey_table(spark, data_dir), [], S.CATEGORICAL_ANSWERS, strip=False, missing=None)
    state.save(spark, f"{run_dir(spark, 'label_encode')}/codes")
    return state.transform(rows, keep=["response_id"])


def inverse_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessed rows turned back into answers: z * sd + mean, codes to text."""
    state = fit_survey_state(spark, data_dir)
    ready = prepared_survey(spark, data_dir, state)
    return state.inverse(ready, keep=["response_id"])


def upload_codes(spark: SparkSession, data_dir: str) -> PreprocessState:
    """Codes of the stripped, non-null survey values (no placeholder for missing)."""
    return PreprocessState.fit(SV.survey_table(spark, data_dir), [], S.CATEGORICAL_ANSWERS, strip=True, missing=None)


def encode_uploads(spark: SparkSession, data_dir: str, on_unseen: str = "error") -> DataFrame:
    """Survey codes applied to ingested upload rows; unseen values fail (``error``) or get k."""
    state = upload_codes(spark, data_dir)
    rows = UP.parsed_uploads(spark, data_dir).cleaned
    return state.transform(rows, keep=["upload_id", "line_no"], on_unseen=on_unseen)


def apply_saved_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey codes applied to ingested upload rows, unseen values kept as code k."""
    return encode_uploads(spark, data_dir, on_unseen="keep")


def prepare_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested upload rows turned into model features by replaying the saved survey state.

    Columns follow the training manifest; the job fails if the input lacks one of them.
    """
    replay = saved_survey_state(spark, data_dir)
    rows = UP.parsed_uploads(spark, data_dir).cleaned
    manifest = list(S.MODEL_FEATURES)
    missing = [c for c in manifest if c not in rows.columns]
    if missing:
        raise ValueError(f"input lacks manifest features: {missing}")
    ready = replay.transform(rows, keep=["upload_id", "line_no"], on_unseen="keep")
    return ready.select("upload_id", "line_no", *manifest)


# ---------------------------------------------------------------- synthesis

def pair_feature_names(features, cap: int) -> list[tuple[str, str, str]]:
    """The alphabetically first sum candidates that fit under the cap: (name, a, b), a < b."""
    cands = sorted((f"{a}_plus_{b}", a, b) for a, b in (sorted(p) for p in itertools.combinations(features, 2)))
    return cands[: max(cap - len(features), 0)]


def synthesize_pair_features(spark: SparkSession, data_dir: str, cap: int = 50) -> DataFrame:
    """The 17 preprocessed features followed by pairwise sums up to ``cap`` features in all.

    The list of definitions is cut at the cap before any column is built, so the plan
    holds one projection of exactly ``cap`` features; it is saved beside the manifest.
    """
    ready = prepared_survey(spark, data_dir)
    pairs = pair_feature_names(FEATURES, cap)
    defs = [(i, f, "input", None, None) for i, f in enumerate(FEATURES)]
    defs += [(len(FEATURES) + i, n, "add", a, b) for i, (n, a, b) in enumerate(pairs)]
    spark.createDataFrame(defs, "position int, feature string, primitive string, left string, right string").coalesce(
        1
    ).write.parquet(f"{run_dir(spark, 'synthesize_pair_features')}/definitions")
    return ready.select(
        "response_id",
        *FEATURES,
        *[(F.col(a).cast("double") + F.col(b).cast("double")).alias(n) for n, a, b in pairs],
    )


def pair_arithmetic_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, difference, product and comparisons of every pair of scaled numeric answers."""
    ready = prepared_survey(spark, data_dir)
    pairs = [tuple(sorted(p)) for p in itertools.combinations(S.NUMERIC_ANSWERS, 2)]
    structs = [
        F.struct(
            F.lit(a).alias("left_column"),
            F.lit(b).alias("right_column"),
            (F.col(a) + F.col(b)).alias("sum"),
            (F.col(a) - F.col(b)).alias("difference"),
            (F.col(a) * F.col(b)).alias("product"),
            (F.col(a) > F.col(b)).alias("greater"),
            (F.col(a) < F.col(b)).alias("less"),
        )
        for a, b in pairs
    ]
    return ready.select("response_id", F.inline(F.array(*structs)))


# ---------------------------------------------------------------- selection

def drop_target_correlated(spark: SparkSession, data_dir: str, limit: float = 0.95) -> DataFrame:
    """Pearson r of each preprocessed feature with the label; kept unless |r| > limit."""
    ready = prepared_survey(spark, data_dir)
    r = stats.correlation_with(ready, FEATURES, S.LABEL_COLUMN)
    return r.withColumn("kept", ~F.coalesce(F.abs("r") > limit, F.lit(False)))


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k features with the largest |r| against the label (null r left out)."""
    scored = drop_target_correlated(spark, data_dir).filter(F.col("r").isNotNull()).select(
        "feature", F.abs("r").alias("score")
    )
    top = scored.orderBy(F.desc("score"), "feature").limit(k).collect()
    return spark.createDataFrame(
        [(i + 1, row["feature"], row["score"]) for i, row in enumerate(top)], "rank int, feature string, score double"
    )


def select_k_best_mi(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Binned mutual information of each feature with the label; the best k are selected."""
    ready = prepared_survey(spark, data_dir)
    mi = stats.mutual_information(ready, S.NUMERIC_ANSWERS, S.CATEGORICAL_ANSWERS, S.LABEL_COLUMN).collect()
    ranked = sorted(mi, key=lambda r: (-r["mi"], r["feature"]))
    rows = [(r["feature"], float(r["mi"]), i + 1, i < k) for i, r in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, mi double, rank int, selected boolean")


def leaking_features(spark: SparkSession, data_dir: str, limit: float = 0.95) -> DataFrame:
    """Answers that give the label away almost by themselves.

    ``strength`` is how surely the answer alone tells a label-1 response from a label-0 one: the area
    under the ROC curve in its better direction.  Text counts as the share of label 1
    among its value's responses.  Responses without the answer are left out.
    """
    null_text, null_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    answers = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), null_text.alias("text")) for c in S.NUMERIC_ANSWERS]
    answers += [F.struct(F.lit(c).alias("feature"), null_number.alias("number"), F.lower(strip_ws(c)).alias("text")) for c in S.CATEGORICAL_ANSWERS]
    rows = SV.with_label(SV.distinct_survey(spark, data_dir)).select(F.col(S.LABEL_COLUMN).alias("label"), F.inline(F.array(*answers)))
    values = rows.filter("number IS NOT NULL OR text IS NOT NULL").groupBy("feature", "number", "text").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    score = F.coalesce("number", F.col("pos") / (F.col("pos") + F.col("neg")))
    # Values of one score count as equal.  Written, as the running totals read the counts several times.
    counts = values.groupBy("feature", score.alias("score")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    counts = write_parquet(counts, f"{run_dir(spark, 'leaking_features')}/counts")
    found = auc_of_counts(counts, ["feature"], "score")
    strength = F.greatest("auc", 1 - F.col("auc"))
    return spark.createDataFrame([(c,) for c in S.ANSWERS], "feature string").join(found, "feature", "left").select(
        "feature", F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("bigint").alias("n"), strength.alias("strength"),
        F.coalesce(strength > limit, F.lit(False)).alias("leaks"),
    )

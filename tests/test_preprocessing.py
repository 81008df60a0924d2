"""Preprocessing jobs against reference SQL, and the laws they promise."""

import pytest
from pyspark.sql import functions as F

from creditlens.operators import preprocess
from creditlens.operators.preprocess import PreprocessState
from creditlens.plans import preprocessing as PP

JOBS = [
    "preprocess_survey",
    "fitted_preprocessing_state",
    "impute_mean",
    "impute_category",
    "standard_scale",
    "label_encode",
    "inverse_transform",
    "synthesize_pair_features",
    "pair_arithmetic_long",
    "drop_target_correlated",
    "top_features",
]


def test_scaled_columns_have_mean_zero_and_unit_population_sd(spark, data_dir):
    out = PP.standard_scale(spark, data_dir)
    row = out.agg(*[F.avg(c).alias(f"m_{c}") for c in out.columns[1:]], *[F.stddev_pop(c).alias(f"s_{c}") for c in out.columns[1:]]).first()
    for c in out.columns[1:]:
        assert abs(row[f"m_{c}"]) < 1e-9
        assert abs(row[f"s_{c}"] - 1) < 1e-9 or row[f"s_{c}"] == 0


def test_inverse_restores_imputed_stripped_rows(spark, data_dir):
    from creditlens.plans import survey as SV
    inv = PP.inverse_transform(spark, data_dir)
    state = PP.fit_survey_state(spark, data_dir)
    base = SV.distinct_survey(spark, data_dir)
    expected = base.select(
        "response_id",
        *[state.imputed(c).alias(c) for c in state.numeric],
        *[state.category_text(c).alias(c) for c in state.categorical],
    )
    joined = inv.alias("a").join(expected.alias("b"), "response_id")
    bad = joined.filter(
        " OR ".join(f"abs(a.{c} - b.{c}) > 1e-6 * greatest(1, abs(b.{c}))" for c in state.numeric)
        + " OR "
        + " OR ".join(f"NOT (a.{c} <=> b.{c})" for c in state.categorical)
    ).count()
    assert bad == 0 and joined.count() == base.count()


def test_saved_state_reloads_to_same_transform(spark, data_dir, tmp_path):
    state = PP.fit_survey_state(spark, data_dir)
    path = str(tmp_path / "state")
    state.save(spark, path)
    again = PreprocessState.load(spark, path)
    assert again.means == state.means and again.sds == state.sds and again.sizes == state.sizes
    assert list(again.sizes) == list(state.sizes) and sorted(again.codes.collect()) == sorted(state.codes.collect())


def test_unseen_values_fail_or_get_an_extra_code(spark):
    # Made-up rows: one value the fitted codes never saw.
    fit_rows = spark.createDataFrame([(1, "a"), (2, " b"), (3, None)], "id long, c string")
    state = PreprocessState.fit(fit_rows, [], ["c"], strip=True, missing=None)
    assert sorted(map(tuple, state.codes.collect())) == [("c", "a", 0), ("c", "b", 1)]
    new = spark.createDataFrame([(1, "b"), (2, "zzz"), (3, None)], "id long, c string")
    kept = {r["id"]: r["c"] for r in state.transform(new, keep=["id"], on_unseen="keep").collect()}
    assert kept == {1: 1, 2: 2, 3: None}
    with pytest.raises(ValueError):
        state.transform(new, keep=["id"], on_unseen="error")


def test_constant_and_all_null_columns(spark):
    # Made-up rows: a constant column and an all-null column.
    df = spark.createDataFrame([(1, 5.0, None), (2, 5.0, None), (3, None, None)], "id long, k double, z double")
    state = PreprocessState.fit(df, ["k", "z"], [])
    rows = {r["id"]: (r["k"], r["z"]) for r in state.transform(df, keep=["id"]).collect()}
    assert rows == {1: (0.0, None), 2: (0.0, None), 3: (0.0, None)}


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_codes_of_free_text_answers(spark, monkeypatch, broadcast):
    monkeypatch.setattr(preprocess, "BROADCAST_CODES", broadcast)
    # Made-up answers: 300,000 different ones, and as many rows again that all give the same one.
    answer = F.when(F.col("id") < 300_000, F.hex(F.xxhash64("id"))).otherwise("same")
    df = spark.range(600_000).select("id", answer.alias("a"), F.when(F.col("id") % 2 == 0, "x").alias("b"))
    state = PreprocessState.fit(df, [], ["a", "b"])
    got = state.transform(df, keep=["id"]).toPandas().sort_values("id")
    texts = df.toPandas().sort_values("id").a
    codes = {v: i for i, v in enumerate(sorted(set(texts)))}
    assert len(codes) == 300_001 and got.a.tolist() == [codes[v] for v in texts]
    assert got.b.tolist() == [1, 0] * 300_000
    back = state.inverse(state.transform(df, keep=["id"]), keep=["id"]).toPandas().sort_values("id")
    assert back.a.tolist() == texts.tolist() and set(back.b) == {"x", "missing"}

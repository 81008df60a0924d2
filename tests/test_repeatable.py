"""Results that must survive interruptions, reloads, other partitionings and exact ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.ml import train as T
from creditlens.operators.preprocess import PreprocessState
from creditlens.operators.ranks import largest_remainder_quotas
from creditlens.plans import scores, survey
from creditlens.session import run_dir
from creditlens.sources.sinks import read_headed_csv, write_headed_csv
from creditlens.streaming.common import batch_writer, read_batches


def test_an_interrupted_batch_is_written_again(spark):
    out = run_dir(spark, "interrupted")
    # What a write leaves behind that stopped before it was committed.
    spark.range(3).write.parquet(f"{out}/batch_id=0/stopped/_temporary/0")
    write = batch_writer(out)
    write(spark.range(5), 0)
    write(spark.range(5), 0)
    write(spark.range(2), 1)
    assert read_batches(spark, out, "id long").count() == 7
    assert read_batches(spark, out, "id long", before=1).count() == 5


@pytest.mark.parametrize("counts, want", [({0: 1002, 1: 1283}, 457), ({0: 1002, 1: 1282}, 457), ({0: 3, 1: 3}, 2)])
def test_quotas_give_ties_to_the_smaller_class(counts, want):
    quotas = largest_remainder_quotas(counts, 0.2)
    assert sum(quotas.values()) == want
    if counts[0] % 5 == counts[1] % 5:
        assert quotas[0] * 5 > counts[0]


def test_csv_keeps_every_value(spark):
    rows = [(1, ""), (2, None), (3, ' a "quoted", line\nand more '), (4, '"'), (5, "null")]
    df = spark.createDataFrame(rows, "id int, note string")
    path = f"{run_dir(spark, 'csv')}/copy"
    write_headed_csv(df, path)
    assert sorted(map(tuple, read_headed_csv(spark, path, df.schema).collect())) == rows


def test_codes_survive_a_reload(spark):
    df = spark.createDataFrame([(" a",), ("a",), (None,)], "c string")
    state = PreprocessState.fit(df, [], ["c"], strip=False, missing=None)
    path = f"{run_dir(spark, 'codes')}/state"
    state.save(spark, path)
    again = PreprocessState.load(spark, path)
    assert [r.c for r in again.transform(df).collect()] == [0, 1, None]


def test_a_forest_depends_on_its_rows_alone(spark):
    df = spark.range(600).select((F.col("id") % 7).cast("double").alias("x"), (F.xxhash64("id") % 100).cast("double").alias("y"))
    df = df.withColumn("label", ((F.col("x") + F.col("y") / 50) > 3).cast("double"))
    models = [T.fit_pipeline(df.repartition(n, "y"), ["x", "y"], "label", "random_forest", numTrees=5) for n in (1, 5)]
    assert T.classifier(models[0]).toDebugString.split("\n")[1:] == T.classifier(models[1]).toDebugString.split("\n")[1:]


def test_merging_in_batches_equals_one_pass(spark, odd_dir):
    want = survey.current_survey(spark, odd_dir)
    for days in (60, 5000):
        got = survey.upsert_current_survey(spark, odd_dir, days)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_stability_index_counts_bins_without_test_scores(spark):
    at = dt.datetime(2024, 3, 5)
    scored = [("test", 0.05)] * 5 + [("test", 0.15)] * 5 + [("live", 0.15)] * 5 + [("live", 0.95)] * 5
    rows = [(i, "m", "v1", 1, d, at, p, 0.0, 1, None, None) for i, (d, p) in enumerate(scored)]
    folder = run_dir(spark, "made_up_scores")
    spark.createDataFrame(
        rows, "score_id long, model_name string, model_version string, business_id long, dataset string, scored_at timestamp_ntz,"
        "probability double, raw_score double, predicted int, actual int, outcome_at timestamp_ntz",
    ).write.parquet(f"{folder}/score_log.parquet")
    # Half of all scores moved from the first bin to the last: twice (0.5 - 0.0001) * ln(0.5 / 0.0001).
    assert scores.score_stability_index(spark, folder).first().psi == pytest.approx(8.5155, abs=1e-3)

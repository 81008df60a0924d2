"""The monthly back-test: counts from SQL, and no month learns from itself or later ones."""

import threading

import pytest
from pyspark.sql import functions as F

from creditlens.plans import backtest
from creditlens.plans.backtest import backtest_by_month
from tests.oracle import sql_rows


def test_later_responses_change_no_earlier_model(spark, small_dir, tmp_path):
    got = {r.month: r for r in backtest_by_month(spark, small_dir).collect()}
    months = dict(sql_rows(small_dir, "SELECT date_trunc('month', received_at)::date, count(*) FROM (SELECT DISTINCT * FROM survey_responses) GROUP BY 1"))
    assert len(got) >= 10 and all(r.n_test == months[m] and r.n_train == sum(n for k, n in months.items() if k < m) for m, r in got.items())
    assert all(0 <= r.accuracy <= 1 and (r.roc_auc is None or 0 <= r.roc_auc <= 1) for r in got.values())

    # From one month on, all answers but the label's source change; that month's own scores
    # change with them, those of earlier months must not.
    month = sorted(got)[3]
    rows = spark.read.parquet(f"{small_dir}/survey_responses.parquet")
    later = F.col("received_at") >= F.lit(month)
    changed = rows.withColumn("monthly_revenue", F.when(later, 7).otherwise(F.col("monthly_revenue")).cast("long")).withColumn("business_type", F.when(later, "new").otherwise(F.col("business_type")))
    changed.where(f"received_at < date '{month}' + interval 1 month").write.parquet(f"{tmp_path}/survey_responses.parquet")
    again = {r.month: r for r in backtest_by_month(spark, str(tmp_path)).collect()}
    assert max(again) == month and all(again[m] == got[m] for m in again if m < month)
    assert again[month].n_train == got[month].n_train


def test_months_are_fitted_side_by_side(spark, small_dir, monkeypatch):
    together = threading.Barrier(2, timeout=10)

    def meet(*_):
        together.wait()
        raise InterruptedError("two months have met")

    monkeypatch.setattr(backtest, "trained_before", meet)
    with pytest.raises(InterruptedError):
        backtest_by_month(spark, small_dir)

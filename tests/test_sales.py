"""Sales jobs that have no reference SQL: approximate quantiles within their rank bound."""

import math

from pyspark.sql import functions as F

from creditlens.plans import sales
from creditlens.sources.tables import read_table


def test_quantiles_within_rank_error(spark, data_dir):
    got = {r["business_id"]: r for r in sales.sales_amount_quantiles_approx(spark, data_dir).collect()}
    rows = (
        read_table(spark, data_dir, "sales_records").dropDuplicates(["record_id"]).filter(F.col("amount").isNotNull())
        .groupBy("business_id").agg(F.sort_array(F.collect_list("amount")).alias("a")).collect()
    )
    assert len(rows) == len(got)
    for r in rows:
        values, n = r["a"], len(r["a"])
        g = got[r["business_id"]]
        assert g["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == g[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r["business_id"], col)


def test_applicants_are_all_scored_and_only_surveyed_ones_labelled(spark, data_dir):
    from creditlens.plans.applicants import applicant_scores

    features = {r["business_id"]: r for r in sales.applicant_features(spark, data_dir).collect()}
    rows = applicant_scores(spark, data_dir).collect()
    assert len(rows) == len(features) and {r["business_id"] for r in rows} == set(features)
    by_features = {}
    for r in rows:
        f = features[r["business_id"]]
        assert r["qualified_status"] == (int((f["daily_sales"] or 0) >= 5000) if f["in_survey"] else None)
        assert (r["split"] in ("train", "test")) == f["in_survey"]
        assert 0 <= r["probability"] <= 1 and r["prediction"] == int(r["probability"] > 0.5)
        key = tuple(f[c] for c in ("monthly_revenue", "weekly_hours", "turnover", "n_sales", "amount_sum"))
        assert by_features.setdefault(key, r["probability"]) == r["probability"]
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * sum(f["in_survey"] for f in features.values()))
    assert len(test) < 100 or sum(r["prediction"] == r["qualified_status"] for r in test) >= 0.8 * len(test)

"""State as of a point in time: later records change nothing, and no choice of spans does either."""

import datetime as dt
import random

import pytest

from creditlens.operators.asof import totals_as_of
from creditlens.plans.history import features_as_of_score

TABLES = ("score_log", "sales_records", "survey_responses")


def test_later_arrivals_change_no_row(spark, small_dir, tmp_path):
    cut = "timestamp_ntz '2024-09-01 00:00:00'"
    arrival = dict(zip(TABLES, ("scored_at", "recorded_at", "received_at"), strict=True))
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").where(f"{arrival[name]} < {cut}").write.parquet(f"{tmp_path}/{name}.parquet")
    early = sorted(map(str, features_as_of_score(spark, str(tmp_path)).collect()))
    whole = sorted(map(str, features_as_of_score(spark, small_dir).where(f"scored_at < {cut}").collect()))
    assert early and early == whole


@pytest.mark.parametrize("span", ["hour", "day", "year"])
def test_totals_equal_a_loop(spark, span):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        key = rng.choice(["hot", "hot", "hot", "b", "c", None])
        asked = rng.random() < 0.3
        rows.append((key, start + dt.timedelta(hours=rng.randrange(200)), asked, i, None if asked else rng.choice([1, 2, None]), None if asked else rng.randrange(99)))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, asked boolean, i int, s long, m int")
    got = {r.i: (r.s, r.m) for r in totals_as_of(df, "k", "t", ["asked", "i"], "asked", ["s"], ["m"], span).collect()}
    want = {}
    for k, t, asked, i, _, _ in rows:
        if asked and k:
            known = [r for r in rows if r[0] == k and r[1] <= t and not r[2]]
            total = [r[4] for r in known if r[4] is not None]
            want[i] = (sum(total) if total else None, max((r[5] for r in known), default=None))
    assert got == want

"""Business profile features on worked examples and on edge cases."""

import pytest

from creditlens import schema as S
from creditlens.functions.dates import hour_from_time_text, parse_date_text
from creditlens.operators import features as X


@pytest.fixture(scope="module")
def profiles(spark):
    # Made-up profiles with worked results (as of 2025-03-27).
    rows = [
        (1, "1980-01-01", "2015-01-01", "08:00:00", "17:00:00", 6, 2400000, 800000, "retail"),
        (2, "1985-02-15", "2018-06-15", "09:00:00", "18:00:00", 5, 3600000, 1200000, "wholesale"),
        (3, "1990-03-30", "2010-03-30", "07:30:00", "16:30:00", 7, 2700000, 900000, "retail"),
        (4, "1975-12-25", "2020-01-01", "10:00:00", "19:00:00", 6, 4500000, 1500000, "service"),
    ]
    return spark.createDataFrame(
        rows,
        "business_id long, owner_birth_date string, business_start_date string, opening_time string, "
        "closing_time string, days_open long, monthly_sales long, inventory_value long, customer_segments string",
    )


def test_worked_examples(profiles):
    out = profiles.select(
        "business_id",
        X.age_years("owner_birth_date", S.AS_OF_DATE).alias("age"),
        X.tenure_years("business_start_date", S.AS_OF_DATE).alias("tenure"),
        X.weekly_hours("opening_time", "closing_time", "days_open").alias("hours"),
        X.turnover("monthly_sales", "inventory_value").alias("turnover"),
    ).orderBy("business_id").collect()
    assert [r["age"] for r in out] == [45, 40, 35, 50]
    assert [round(r["tenure"], 6) for r in out] == [10.234086, 6.781656, 14.992471, 5.234771]
    assert [r["hours"] for r in out] == [54, 45, 63, 54]
    assert [r["turnover"] for r in out] == [3.0, 3.0, 3.0, 3.0]
    shares = {r["segment"]: r["share"] for r in X.value_shares(profiles, "customer_segments").collect()}
    assert shares == {"retail": 0.5, "service": 0.25, "wholesale": 0.25}


def test_text_dates_and_times(spark):
    # Made-up text in every accepted and several rejected layouts.
    texts = ["2024-02-29", "2024/02/29", "29/02/2024", "2024-02-29 13:45:00", "2023-02-29", "2024-02-30", "unknown", None, " 2024-01-05 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert [str(g) if g else None for g in got] == ["2024-02-29"] * 4 + [None, None, None, None, "2024-01-05"]
    times = ["08:00:00", "8:00", "8:00 AM", "12:00 AM", "12:30 PM", "7:15 pm", "24 hours", "25:00:00", "13:00 PM", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] for r in df.select(hour_from_time_text("t")).collect()] == [8, 8, 8, 0, 12, 19, None, None, None, None]


def test_zero_inventory_and_overnight(spark):
    # Made-up edge rows: zero inventory, overnight hours and missing days.
    df = spark.createDataFrame(
        [(1, 100, 0, "22:00:00", "06:00:00", 5), (2, None, 10, "08:00", "17:00", None)],
        "id long, s long, i long, o string, c string, d long",
    )
    out = df.select(X.turnover("s", "i").alias("t"), X.weekly_hours("o", "c", "d").alias("h")).collect()
    assert out[0]["t"] is None and out[0]["h"] == -80
    assert out[1]["t"] is None and out[1]["h"] is None

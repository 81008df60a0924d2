"""Calibrated scores and comparisons of model versions, against loops over small tables."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators.calibration import apply_curves, rising_curves
from creditlens.plans import scores


def test_curve_is_the_closest_rising_one(spark):
    draw = np.random.default_rng(3)
    # Made-up outcomes at six scores, some repeated: every rising choice of hundredths is tried by its means.
    x = draw.integers(0, 6, 40) / 4
    y = (draw.random(40) < 0.3 + 0.3 * np.sin(4 * x)).astype(int)
    df = spark.createDataFrame([("m", "v", float(a), int(b)) for a, b in zip(x, y)], "name string, version string, s double, y int")
    new = spark.createDataFrame([("m", "v", s) for s in [-1.0, *np.arange(0, 1.3, 0.125).tolist(), 9.0, None]] + [("m", "w", 0.5)], "name string, version string, s double")
    curves = rising_curves(df, ["name", "version"], "s", "y")
    got = {(r.version, r.s): r.p for r in apply_curves(new, curves, ["name", "version"], "s", "p").collect()}

    # The value at a score is the greatest, over starts up to it, of the least mean of any stretch on from there.
    levels = sorted(set(x))
    mean = lambda a, b: y[(x >= a) & (x <= b)].mean()
    want = {s: max(min(mean(a, b) for b in levels if b >= s) for a in levels if a <= s) for s in levels}
    for (version, s), p in got.items():
        if version == "w" or s is None:
            assert p is None
        else:
            assert p == pytest.approx(np.interp(s, levels, [want[v] for v in levels]))
    assert np.mean([want[v] for v in x]) == pytest.approx(y.mean())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_live_scores_keep_their_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = scores.calibrate_scores(spark, data_dir).toPandas()
    assert len(got) == scores.scores(spark, data_dir, F.col("dataset") == "live").count() and got.score_id.is_unique
    for _, part in got.dropna().groupby(["model_name", "model_version"]):
        assert (np.diff(part.sort_values("score").calibrated) >= 0).all() and part.calibrated.between(0, 1).all()
    assert got.calibrated.notna().any()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_version_gains_equal_a_loop(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = scores.ranking_score(scores.labelled_scores(spark, data_dir, F.col("dataset") == "test")).toPandas()
    found = {}
    for key, part in rows.groupby(["model_name", "model_version"]):
        pos, neg = part.score[part.actual == 1].to_numpy(), part.score[part.actual == 0].to_numpy()
        if len(pos) > 1 and len(neg) > 1:
            wins = (pos[:, None] > neg) + (pos[:, None] == neg) / 2
            found[key] = wins.mean(), wins.mean(1).var(ddof=1) / len(pos) + wins.mean(0).var(ddof=1) / len(neg)
    want = {}
    for (a, b) in itertools.permutations(found, 2):
        if a[0] == b[0] and int(a[1][1:]) < int(b[1][1:]):
            gain, error = found[b][0] - found[a][0], math.sqrt(found[a][1] + found[b][1])
            want[(*a, b[1])] = [found[a][0], found[b][0], gain, error, math.erfc(abs(gain / error) / math.sqrt(2)) if error else None]
    got = {tuple(r)[:3]: list(r)[3:] for r in scores.version_gain_test(spark, data_dir).collect()}
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_a_perfect_ranking_has_no_error(spark):
    df = spark.createDataFrame([("g", s, int(s > 2)) for s in (1.0, 2.0, 3.0, 4.0)], "g string, s double, y int")
    assert tuple(scores.M.auc_spread(df, ["g"], "y", "s").first()) == ("g", 1.0, 0.0)

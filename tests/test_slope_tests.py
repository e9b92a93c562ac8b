"""Slopes with standard errors, against numpy, on made-up groups that include exact and constant ones."""

from __future__ import annotations

import numpy as np
import pytest

from airpanel.operators.regression import slope_tests


def test_slopes_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {"noisy": (x := rng.normal(size=40), 2 * x + rng.normal(size=40)), "exact": (x[:3], 0.3 * x[:3] + 0.1),
              "constant": (np.full(5, 2.0), rng.normal(size=5)), "short": (x[:2], x[:2])}
    rows = [(k, float(a), float(b)) for k, (xs, ys) in groups.items() for a, b in zip(xs, ys)]
    got = {r.k: r for r in slope_tests(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], "x", "y").collect()}
    assert set(got) == {"noisy", "exact", "constant"}
    xs, ys = groups["noisy"]
    (slope, base), n = np.polyfit(xs, ys, 1), len(xs)
    se = np.sqrt(((ys - base - slope * xs) ** 2).sum() / (n - 2) / ((xs - xs.mean()) ** 2).sum())
    assert got["noisy"].slope == pytest.approx(slope) and got["noisy"].se == pytest.approx(se)
    assert got["exact"].slope == pytest.approx(0.3) and 0 <= got["exact"].se < 1e-8 and got["exact"].r2 <= 1
    assert got["constant"].slope is None and got["constant"].se is None

"""Splits, least squares, lasso, metrics and model quality on small built inputs."""

import math

import numpy as np
import pytest

from ledgercast.ml import linear
from ledgercast.ml.design import Design
from ledgercast.operators import splits


def test_split_of_tiny_rosters(spark):
    for n in (0, 1, 4, 5, 6):
        roster = spark.createDataFrame([(f"u{i}",) for i in range(n)], "user_id string")
        rows = splits.holdout_split(roster, 1).collect()
        assert len(rows) == n and sum(r.split == "test" for r in rows) == math.floor(0.2 * n)


def test_min_norm_ols_gives_copies_equal_weight(spark):
    rng = np.random.default_rng(0)
    x1, x2 = rng.normal(size=200), rng.normal(size=200)
    rows = [(float(a), float(a), float(b), float(3 + 2 * a - b)) for a, b in zip(x1, x2)]
    df = spark.createDataFrame(rows, "x1 double, x1_copy double, x2 double, target double").repartition(5)
    model = linear.min_norm_ols(df, Design(("x1", "x1_copy", "x2"), ()))
    assert model.coefficients == pytest.approx([1.0, 1.0, -1.0], abs=1e-9)
    assert model.intercept == pytest.approx(3.0, abs=1e-9)


def test_lasso_meets_optimality_conditions(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4))
    y = 2 * x[:, 0] - x[:, 1] + 0.1 * rng.normal(size=300)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)],
                               "a double, b double, c double, d double, target double")
    alpha = 0.1
    _, model = linear.standardized_lasso(df, Design(("a", "b", "c", "d"), ()), alpha)
    z = (x - x.mean(0)) / x.std(0)
    yz = (y - y.mean()) / y.std()
    r = yz - model.intercept - z @ model.coefficients
    grad = z.T @ r / len(r)
    assert abs(r.sum()) <= 1e-6 * len(r)
    for g, w in zip(grad, model.coefficients):
        assert abs(g) <= alpha + 1e-6
        if w != 0:
            assert g == pytest.approx(alpha * np.sign(w), abs=1e-6)
    assert np.count_nonzero(model.coefficients) >= 2


def planted(spark, n=600):
    """A made-up regression problem: the label is a smooth function of two features plus noise."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, 3))
    y = 50 + 20 * x[:, 0] - 10 * x[:, 1] ** 2 + rng.normal(size=n)
    rows = [(f"u{i:04d}", *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "user_id string, a double, b double, c double, target double")
    return df, Design(("a", "b", "c"), ())


def _rmse(pred, actual):
    return float(np.sqrt(np.mean((np.asarray(pred) - np.asarray(actual)) ** 2)))

"""Model jobs from the ledger to their results, on the smallest tables and with few training rounds."""

import datetime as dt
import math

import numpy as np
import pytest
from ledgercast.ml.ranking import class_metrics
from ledgercast.plans import features, reports
from ledgercast.plans.ledger import credit_label


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def targets(spark, small):
    return {r.user_id: r.target for r in features.income_features(spark, small).select("user_id", "target").collect()}


def is_right(r):
    return math.isclose(r.rmse ** 2, r.mse, rel_tol=1e-9) and r.mae <= r.rmse * (1 + 1e-9) and math.isfinite(r.mse)


def test_class_metrics(spark):
    rng = np.random.default_rng(1)
    rows = [(int(rng.random() < p), float(p)) for p in np.round(rng.random(300), 2)] + [(1, 0.5 + 1e-9), (0, 0.5 + 2e-9), (1, 1.0)]
    got = class_metrics(spark.createDataFrame(rows, "actual int, probability double")).first()
    ones, zeros = [p for y, p in rows if y], [p for y, p in rows if not y]
    assert got.auc == pytest.approx(np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]))
    assert got.recall == pytest.approx(np.mean([p >= 0.5 for p in ones]))
    assert got.accuracy == pytest.approx(np.mean([(p >= 0.5) == y for y, p in rows]))
    one = class_metrics(spark.createDataFrame([(0, 0.1)], "actual int, probability double")).first()
    assert (one.auc, one.precision, one.recall, one.accuracy) == (None, None, None, 1.0)


def test_profile_job(spark, small, tmp_path):
    assert reports.ledger_profile_job(spark, small, str(tmp_path)).count()

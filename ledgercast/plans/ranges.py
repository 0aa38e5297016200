"""Net forecasts with a range that holds the true value as often as wanted.

The training users are dealt into folds, and each fold is forecast by a model fitted to
the others, so its errors are those of users that the model doesn't know.  An error is
measured against how much the user's past months differ, which gives users with steady
months narrower ranges.  The wanted share of these relative errors sets the width.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgercast.ml import boosting, linear
from ledgercast.operators.splits import user_hash
from ledgercast.plans.common import run_concurrently, write_table
from ledgercast.plans.training import Prepared, prepare
from ledgercast.session import run_dir
from ledgercast.window import TRAINING_WINDOW

FOLDS = 4
#: Ranks of relative errors are off by at most one in this many.
RANK_ACCURACY = 100_000


def _forecaster(p: Prepared, rows: DataFrame, model: str, settings: boosting.BoostSettings):
    """A function that adds ``prediction`` to feature rows, from a model fitted to ``rows``."""
    if model == "linear":
        fitted = linear.min_norm_ols(rows, p.design)
        return lambda df: df.withColumn("prediction", fitted.predict_column())
    if model != "boosted":
        raise ValueError(f"model must be 'linear' or 'boosted', not {model!r}")
    trees = boosting.fit(p.design.arrays(rows), settings).best
    keep = ("user_id", "spread", "target")
    return lambda df: trees.transform(p.design.arrays(df, keep=tuple(c for c in keep if c in df.columns)))


def _spread(names: list[str], least: float) -> Column:
    """How far a user's months lie from their mean on average, plus ``least``."""
    months = [F.col(n).cast("double") for n in names]
    mean = sum(months[1:], months[0]) / len(months)
    return sum((F.abs(m - mean) for m in months[1:]), F.abs(months[0] - mean)) / len(months) + least


def forecast_ranges(spark: SparkSession, tables_dir: str, model: str = "linear", coverage: float = 0.9, seed: int = 42,
                    out_dir: str | None = None, settings: boosting.BoostSettings = boosting.BoostSettings()) -> DataFrame:
    """Each test user's July net flow, its forecast and the range around it.

    Also writes ``forecast``, the August forecast and range of every user, and
    ``coverage``, the share of test users whose net flow lies in their range.
    """
    folder = out_dir or run_dir(spark, "forecast_ranges")
    p = prepare(spark, tables_dir, "net", seed)
    names = p.design.numeric[:TRAINING_WINDOW.months]
    # Users without any movement still get a range: a tenth of the usual spread is added to all.
    usual = p.rows("train").agg(F.percentile_approx(_spread(names, 0.0), 0.5, RANK_ACCURACY)).first()[0] or 0.0
    spread = _spread(names, max(0.1 * usual, 0.01))
    fold = F.pmod(user_hash(seed, "ranges"), F.lit(FOLDS))
    train = p.rows("train").withColumn("spread", spread)

    def errors(k: int) -> DataFrame:
        forecast = _forecaster(p, train.where(fold != k), model, settings)(train.where(fold == k))
        return write_table(spark, forecast.select((F.abs(F.col("target") - F.col("prediction")) / F.col("spread")).alias("error")),
                           f"errors-{k}", folder)

    *parts, forecaster = run_concurrently([lambda k=k: errors(k) for k in range(FOLDS)]
                                          + [lambda: _forecaster(p, train, model, settings)])
    relative = parts[0]
    for part in parts[1:]:
        relative = relative.unionByName(part)
    n = relative.count()
    share = min(1.0, math.ceil((n + 1) * coverage) / n) if n else 1.0
    width = F.lit(relative.agg(F.percentile_approx("error", share, RANK_ACCURACY)).first()[0] or 0.0) * F.col("spread")
    ends = [(F.col("prediction") - width).alias("lower"), (F.col("prediction") + width).alias("upper")]

    write_table(spark, forecaster(p.score.withColumn("spread", spread)).select("user_id", "prediction", *ends), "forecast", folder)
    tested = write_table(spark, forecaster(p.rows("test").withColumn("spread", spread)).select(
        "user_id", F.col("target").cast("double").alias("actual"), "prediction", *ends), "ranges", folder)
    write_table(spark, tested.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("actual").between(F.col("lower"), F.col("upper"))
                                                                    .cast("int")).alias("coverage")), "coverage", folder)
    return tested

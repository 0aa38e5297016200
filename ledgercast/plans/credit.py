"""Credit decisions learnt directly from past months, beside the comparison of two forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgercast.functions.columns import flag
from ledgercast.ml import boosting
from ledgercast.ml.boosting import BoostSettings
from ledgercast.ml.ranking import class_metrics
from ledgercast.plans.common import write_table
from ledgercast.plans.training import prepare
from ledgercast.session import run_dir
from ledgercast.sources import state

CLASSIFIER = BoostSettings(rounds=300, learning_rate=0.05, depth=4, min_leaf=10, l2=1.0, loss="logistic")


def credit_decision_model(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None,
                          settings: BoostSettings = CLASSIFIER) -> DataFrame:
    """Each test user's chance of a positive net flow in the target month, from the months before.

    Boosted trees with logistic loss are fitted to the training users, and the round with
    the lowest log loss on the validation users is kept.  If all training users are of one
    class, so is the answer.  Saves the classifier and its metrics on the test users.
    """
    folder = out_dir or run_dir(spark, "credit_decision_model")
    p = prepare(spark, tables_dir, "net", seed)
    train = p.arrays("train").withColumn("target", flag(F.col("target") > 0))
    test = p.arrays("test").select("user_id", "features", flag(F.col("target") > 0).alias("creditworthy"))
    model = boosting.fit(train, settings).best
    state.save_boosted(spark, model, folder)
    share = train.agg(F.avg("target")).first()[0]
    scored = test.withColumn("probability", F.lit(share)) if share in (0, 1) else model.transform(test, output="probability")
    scored = write_table(spark, scored.select("user_id", "creditworthy", "probability",
                                              flag(F.col("probability") >= 0.5).alias("approve")), "decisions", folder)
    write_table(spark, class_metrics(scored, "creditworthy"), "metrics", folder)
    return scored

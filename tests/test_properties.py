"""Properties: partitioning and row order change nothing; target-month edits leave features alone."""

from pyspark.sql import functions as F

from ledgercast.operators import features, profiling
from ledgercast.plans.common import load


def rows(df, key="user_id"):
    return sorted(df.collect(), key=lambda r: r[key])


def test_partitioning_and_order_change_nothing(spark, data_root):
    t, lk = load(spark, f"{data_root}/sf0.001")
    base = rows(features.income_features(t.ledger, lk))
    shuffled = t.ledger.repartition(11).orderBy(F.xxhash64("entry_id", F.lit(3)))
    assert rows(features.income_features(shuffled, lk)) == base
    assert rows(features.income_features(t.ledger.coalesce(1), lk)) == base


def test_target_month_edits_change_only_the_target(spark, data_root):
    t, lk = load(spark, f"{data_root}/sf0.001")
    july = (F.col("transaction_date") >= "2016-07-01") & (F.col("transaction_date") < "2016-08-01")
    edited = t.ledger.withColumn("amount", F.when(july, F.col("amount") * 3 + 1).otherwise(F.col("amount")))
    a = rows(features.income_features(t.ledger, lk).drop("target"))
    b = rows(features.income_features(edited, lk).drop("target"))
    assert a == b
    ta = {r.user_id: r.target for r in features.income_features(t.ledger, lk).collect()}
    tb = {r.user_id: r.target for r in features.income_features(edited, lk).collect()}
    assert any(ta[u] != tb[u] for u in ta)


def test_histogram_bins_add_up(spark, data_root):
    t, lk = load(spark, f"{data_root}/odd")
    hist = profiling.amount_histogram(profiling.amount_counts(t.ledger, lk)).groupBy("direction").agg(F.sum("rows").alias("n"))
    counts = profiling.directed_amounts(t.ledger, lk).groupBy("direction").count()
    assert sorted(tuple(r) for r in hist.collect()) == sorted(tuple(r) for r in counts.collect())

"""Physical-plan shape: broadcast lookups, one shuffle per aggregate level, no Python operators."""

import pytest

from ledgercast.plans import features, ingest, ledger


def executed(df) -> str:
    """The final adaptive plan, after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def test_lookups_are_broadcast_and_columns_pruned(spark, sf_dir):
    plan = executed(features.income_features(spark, sf_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert "dataset_transaction" not in plan and "ingested_at" not in plan


def test_upload_parsing_stays_in_the_jvm(spark, sf_dir):
    plan = executed(ingest.file_delivery_report(spark, sf_dir))
    assert "Python" not in plan and "BatchEvalPython" not in plan

"""Ledger, roster, grid and feature jobs against their reference SQL."""

import pytest
from compare import assert_same, duck

from ledgercast.plans import features, ledger
from ledgercast.plans.sql import reference_sql

JOBS = {
    "monthly_cashflow": ledger.monthly_cashflow,
    "monthly_cashflow_by_merchant_user": ledger.monthly_cashflow_by_merchant_user,
    "enriched_ledger": ledger.enriched_ledger,
    "one_hot_ledger": ledger.one_hot_ledger,
    "ledger_dedup": ledger.ledger_dedup,
    "user_roster": ledger.user_roster,
    "scaler_stats": ledger.scaler_stats,
    "scaled_amounts": ledger.scaled_amounts,
    "user_month_grid": ledger.user_month_grid,
    "credit_label": ledger.credit_label,
    "income_features": features.income_features,
    "expense_features": features.expense_features,
    "net_features": features.net_features,
    "forecast_income_features": features.forecast_income_features,
    "income_features_reference": features.income_features_reference,
    "expense_features_reference": features.expense_features_reference,
    "net_features_reference": features.net_features_reference,
}


def test_job_summary_gives_roster_and_statistics(spark, sf_dir):
    from ledgercast.plans.common import load
    from ledgercast.plans.training import amount_stats_of, ledger_summary, roster_of

    t, lk = load(spark, sf_dir)
    summary = ledger_summary(t.ledger, lk, "income")
    con = duck(sf_dir)
    assert_same(roster_of(summary), con, reference_sql("user_roster"))
    assert_same(amount_stats_of(summary), con, reference_sql("scaler_stats"))


def test_scaling_round_trip(spark, sf_dir):
    from pyspark.sql import functions as F

    from ledgercast.operators import ledger as ops
    from ledgercast.sources.tables import LedgerTables

    t = LedgerTables.load(spark, sf_dir)
    stats = ops.scaler_stats(t.ledger)
    z = ops.scaled_amounts(t.ledger, stats)
    back = z.select("entry_id", ops.inverse_scale("amount_z", stats).alias("back"))
    amounts = ops.distinct_entries(t.ledger.select("entry_id", "amount"))
    worst = back.join(amounts, "entry_id").agg(
        F.max(F.abs(F.col("back") - F.col("amount").cast("double")))).first()[0]
    assert worst < 1e-6

"""Jobs that build the per-user feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.functions.columns import EXPENSE, INCOME
from ledgercast.operators import features as ops
from ledgercast.plans.common import load
from ledgercast.window import SCORING_WINDOW, TRAINING_WINDOW, FeatureWindow


def income_features(spark: SparkSession, tables_dir: str,
                    window: FeatureWindow = TRAINING_WINDOW) -> DataFrame:
    """Per-user income features with next month's income as the target."""
    t, lk = load(spark, tables_dir)
    return ops.income_features(t.ledger, lk, window)


def expense_features(spark: SparkSession, tables_dir: str,
                     window: FeatureWindow = TRAINING_WINDOW) -> DataFrame:
    """Per-user expense features with next month's expense as the target."""
    t, lk = load(spark, tables_dir)
    return ops.expense_features(t.ledger, lk, window)


def net_features(spark: SparkSession, tables_dir: str,
                 window: FeatureWindow = TRAINING_WINDOW) -> DataFrame:
    """Per-user monthly net flow features with next month's net as the target."""
    t, lk = load(spark, tables_dir)
    return ops.net_features(t.ledger, lk, window)


def forecast_income_features(spark: SparkSession, tables_dir: str,
                             window: FeatureWindow = SCORING_WINDOW) -> DataFrame:
    """Income features recomputed one month later, for scoring next month's income."""
    t, lk = load(spark, tables_dir)
    return ops.forecast_features(t.ledger, lk, INCOME, window)


def income_features_reference(spark: SparkSession, tables_dir: str,
                              window: FeatureWindow = TRAINING_WINDOW) -> DataFrame:
    """Income features in the original analysis' semantics, for parity checks."""
    t, lk = load(spark, tables_dir)
    return ops.direction_features_reference(t.ledger, lk, INCOME, window)


def expense_features_reference(spark: SparkSession, tables_dir: str,
                               window: FeatureWindow = TRAINING_WINDOW) -> DataFrame:
    """Expense features in the original analysis' semantics, for parity checks."""
    t, lk = load(spark, tables_dir)
    return ops.direction_features_reference(t.ledger, lk, EXPENSE, window)


def net_features_reference(spark: SparkSession, tables_dir: str,
                           window: FeatureWindow = TRAINING_WINDOW) -> DataFrame:
    """Net-difference features in the original analysis' semantics, for parity checks."""
    t, lk = load(spark, tables_dir)
    return ops.net_features_reference(t.ledger, lk, window)

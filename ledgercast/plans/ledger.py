"""Jobs over the cleaned and enriched ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators import ledger as ops
from ledgercast.operators import recurring, shortfall
from ledgercast.plans.common import load, write_table
from ledgercast.sources.tables import LedgerTables


def monthly_cashflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each user received, spent and netted in each calendar month."""
    t, lk = load(spark, tables_dir)
    return ops.monthly_cashflow(t.ledger, lk)


def monthly_cashflow_by_merchant_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each user spent per month and merchant group."""
    t, lk = load(spark, tables_dir)
    return ops.merchant_cashflow(t.ledger, lk)


def enriched_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its type label, direction, agent, merchant label and month."""
    t, lk = load(spark, tables_dir)
    return ops.enriched_ledger(t.ledger, lk)


def ledger_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger with each transaction once and return the written table."""
    t = LedgerTables.load(spark, tables_dir)
    return write_table(spark, ops.distinct_entries(t.ledger), "ledger_dedup", out_dir)


def user_roster(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the roster of account holders that features and forecasts cover."""
    t = LedgerTables.load(spark, tables_dir)
    return write_table(spark, ops.user_roster(t.ledger), "user_roster", out_dir)


def one_hot_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction, its category indicators as a map of key to 1."""
    t, lk = load(spark, tables_dir)
    return ops.one_hot_ledger(t.ledger, lk)


def scaler_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and write the amount scaling statistics used to standardize and un-scale."""
    t = LedgerTables.load(spark, tables_dir)
    return write_table(spark, ops.scaler_stats(t.ledger), "scaler_stats", out_dir)


def scaled_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction amount standardized with freshly fitted statistics."""
    t = LedgerTables.load(spark, tables_dir)
    return ops.scaled_amounts(t.ledger, ops.scaler_stats(t.ledger))


def user_month_grid(spark: SparkSession, tables_dir: str,
                    first: dt.date = dt.date(2016, 2, 1), months: int = 6) -> DataFrame:
    """Gap-filled monthly cash flow: every roster user times every window month."""
    t, lk = load(spark, tables_dir)
    return ops.user_month_grid(t.ledger, lk, first, months)


def credit_label(spark: SparkSession, tables_dir: str,
                 target: dt.date = dt.date(2016, 7, 1)) -> DataFrame:
    """Label each user creditworthy when the target month's net flow is positive."""
    t, lk = load(spark, tables_dir)
    return ops.credit_label(t.ledger, lk, target)


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that recur on a fixed day of the month, such as salaries, and the months that lack one."""
    t, lk = load(spark, tables_dir)
    return recurring.recurring_payments(t.ledger, lk)


def monthly_cash_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each user's spending runs ahead of income within each month."""
    t, lk = load(spark, tables_dir)
    return shortfall.monthly_shortfall(t.ledger, lk)

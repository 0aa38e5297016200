"""Jobs for data quality, monthly reports and ledger profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators import profiling, quality, reports
from ledgercast.operators.lookups import dimension_key_check as key_check
from ledgercast.plans.common import load
from ledgercast.session import run_dir
from ledgercast.sources.tables import LedgerTables


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key checks of both lookup tables (non-null, unique keys), one row each."""
    t = LedgerTables.load(spark, tables_dir)
    return key_check(t.entry_types, t.merchant_groups)


def unknown_type_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger type codes that match no type exactly, with their volume."""
    t, lk = load(spark, tables_dir)
    return quality.unknown_type_codes(t.ledger, lk)


def unmatched_merchant_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null merchant codes missing from the merchant-group table."""
    t, lk = load(spark, tables_dir)
    return quality.unmatched_merchant_codes(t.ledger, lk)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality report of the raw ledger."""
    t, lk = load(spark, tables_dir)
    return quality.data_quality_report(t.ledger, lk)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that arrived after their month had closed, per transaction month."""
    return quality.late_arrivals(LedgerTables.load(spark, tables_dir).ledger)


def close_vs_final_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly income and expense as first closed against the final totals."""
    t, lk = load(spark, tables_dir)
    return quality.close_vs_final_totals(t.ledger, lk)


def daily_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: entries, first-seen users and amount."""
    return quality.daily_arrivals(LedgerTables.load(spark, tables_dir).ledger)


def agent_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows, users and amount per channel and direction."""
    t, lk = load(spark, tables_dir)
    return reports.agent_monthly_totals(t.ledger, lk)


def merchant_group_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly card spending per merchant group and its share of the month."""
    t, lk = load(spark, tables_dir)
    return reports.merchant_group_monthly_spend(t.ledger, lk)


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: active users, users with income or expense, users netting positive."""
    t, lk = load(spark, tables_dir)
    return reports.monthly_active_users(t.ledger, lk)


def cohort_net_by_first_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts by first active month, with later months' active members and net flow."""
    t, lk = load(spark, tables_dir)
    return reports.cohort_net_by_first_month(t.ledger, lk)


def rolling_net_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form monthly net with lag, change and trailing three-month mean per user."""
    t, lk = load(spark, tables_dir)
    return reports.rolling_net_features(t.ledger, lk)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of each income feature between the training and scoring windows."""
    t, lk = load(spark, tables_dir)
    return reports.feature_drift(t.ledger, lk)


def flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users carrying each warning flag in the income and expense tables."""
    t, lk = load(spark, tables_dir)
    return reports.flag_summary(t.ledger, lk)


def approx_distinct_users_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active users per month from mergeable sketches."""
    return reports.approx_distinct_users_by_month(LedgerTables.load(spark, tables_dir).ledger)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount percentiles per direction with bounded rank error."""
    t, lk = load(spark, tables_dir)
    return reports.approx_amount_quantiles(t.ledger, lk)


def top_users_by_volume(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The users with the most entries and their share, to track key skew."""
    return reports.top_users_by_volume(LedgerTables.load(spark, tables_dir).ledger, k)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of the raw ledger's categorical values."""
    return profiling.value_counts(LedgerTables.load(spark, tables_dir).ledger)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells per ledger column."""
    return profiling.null_counts(LedgerTables.load(spark, tables_dir).ledger)


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger columns holding a single value in every row."""
    return profiling.constant_columns(LedgerTables.load(spark, tables_dir).ledger)


def amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of amounts per direction."""
    t, lk = load(spark, tables_dir)
    return profiling.amount_summary(profiling.amount_counts(t.ledger, lk))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched-ledger row counts by type label, agent, merchant label and month."""
    t, lk = load(spark, tables_dir)
    return profiling.category_counts(t.ledger, lk)


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty equal-width amount bins per direction."""
    t, lk = load(spark, tables_dir)
    return profiling.amount_histogram(profiling.amount_counts(t.ledger, lk))


def small_amount_histogram(spark: SparkSession, tables_dir: str, max_amount: float = 100) -> DataFrame:
    """Twenty equal-width bins of the amounts up to ``max_amount`` per direction."""
    t, lk = load(spark, tables_dir)
    return profiling.amount_histogram(profiling.amount_counts(t.ledger, lk), max_amount=max_amount)


def amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of amounts per direction on a 200-point grid."""
    t, lk = load(spark, tables_dir)
    return profiling.amount_density(profiling.amount_counts(t.ledger, lk))


def ledger_profile_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every ledger profile, write each as a table, and return an index of them.

    The index has one row per profile: its name, row count and folder.
    """
    folder = out_dir or run_dir(spark, "ledger_profile")
    t, lk = load(spark, tables_dir)
    amounts = profiling.amount_counts(t.ledger, lk)
    profiles = {
        "value_counts": profiling.value_counts(t.ledger),
        "null_counts": profiling.null_counts(t.ledger),
        "constant_columns": profiling.constant_columns(t.ledger),
        "amount_summary": profiling.amount_summary(amounts),
        "category_counts": profiling.category_counts(t.ledger, lk),
        "amount_histogram": profiling.amount_histogram(amounts),
        "small_amount_histogram": profiling.amount_histogram(amounts, max_amount=100),
        "amount_density": profiling.amount_density(amounts),
    }
    index = []
    for name, profile in profiles.items():
        path = f"{folder}/{name}"
        profile.write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "profile string, rows bigint, path string")

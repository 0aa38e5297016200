"""Jobs that exchange the ledger as CSV files, the form in which banks export it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators import features, ledger as ops
from ledgercast.operators.lookups import checked_lookups
from ledgercast.plans.common import write_table
from ledgercast.session import run_dir
from ledgercast.sources.tables import LedgerTables, write_csv_table

EXPORTED = ["user_id", "transaction_date", "transaction_type", "amount", "mcc_group", "dataset_transaction", "dataset_user"]


def export_csv(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the ledger, each entry once and without its id, and both lookup tables as CSV."""
    tables = LedgerTables.load(spark, tables_dir)
    write_csv_table(ops.distinct_entries(tables.ledger.select("entry_id", *EXPORTED)).select(*EXPORTED), f"{folder}/ledger")
    write_csv_table(tables.entry_types, f"{folder}/entry_types")
    write_csv_table(tables.merchant_groups, f"{folder}/merchant_groups")


def csv_features(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Build and save the feature tables of a CSV export; returns the income features."""
    tables = LedgerTables.from_csv(spark, f"{csv_dir}/ledger", f"{csv_dir}/entry_types", f"{csv_dir}/merchant_groups",
                                   numbered=False)
    lookups = checked_lookups(tables.entry_types, tables.merchant_groups)
    income, _, _ = [write_table(spark, build(tables.ledger, lookups), name, out_dir) for name, build in (
        ("income_features", features.income_features), ("expense_features", features.expense_features),
        ("net_features", features.net_features))]
    return income


def csv_export_feature_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the ledger as CSV files without entry ids, then build the feature tables from those files alone."""
    folder = out_dir or run_dir(spark, "csv_export")
    export_csv(spark, tables_dir, f"{folder}/csv")
    return csv_features(spark, f"{folder}/csv", folder)

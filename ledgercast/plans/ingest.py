"""Jobs that ingest uploaded CSV lines and merge them into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators import ledger as ledger_ops
from ledgercast.operators import history, refresh, upsert
from ledgercast.plans.common import load, write_table
from ledgercast.session import run_dir
from ledgercast.sources import uploads as up
from ledgercast.sources.tables import LedgerTables, read_uploads


def ingest_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate the uploaded lines; write the typed increment and the quarantine tables."""
    folder = out_dir or run_dir(spark, "ledger_csv_ingest")
    classified = up.classify_lines(read_uploads(spark, tables_dir))
    classified.write.mode("overwrite").parquet(f"{folder}/classified")
    saved = spark.read.parquet(f"{folder}/classified")
    valid = write_table(spark, up.valid_lines(saved), "valid", folder)
    quarantine = write_table(spark, up.quarantined_lines(saved), "quarantine", folder)
    return valid, quarantine


def ledger_csv_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ledger rows of the valid uploaded lines (the quarantine is written alongside)."""
    return ingest_uploads(spark, tables_dir, out_dir)[0]


def upload_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Uploaded lines failing validation, unchanged, with the reason."""
    return ingest_uploads(spark, tables_dir, out_dir)[1]


def file_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: deliveries, lines and how many were valid, blank or rejected."""
    uploads = read_uploads(spark, tables_dir)
    return upsert.file_delivery_report(uploads, up.classify_lines(uploads))


def ledger_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge validated uploads into the ledger by entry_id and write the merged table."""
    folder = out_dir or run_dir(spark, "ledger_upsert")
    valid, _ = ingest_uploads(spark, tables_dir, f"{folder}/ingest")
    merged = upsert.ledger_upsert(LedgerTables.load(spark, tables_dir).ledger, valid)
    return write_table(spark, merged, "merged", folder)


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new values of every ledger entry corrected by a valid upload."""
    valid = up.valid_lines(up.classify_lines(read_uploads(spark, tables_dir)))
    return upsert.correction_audit(LedgerTables.load(spark, tables_dir).ledger, valid)


def cashflow_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         state_dir: str | None = None) -> DataFrame:
    """Merge the valid uploads, update the monthly cash flow, and report every user's month that changed.

    Writes the merged ledger, the refreshed cash flow and the report.  With the folder
    of an earlier run as ``state_dir``, the job goes on from that run's ledger and cash
    flow; the ledger is then never added up again.
    """
    folder = out_dir or run_dir(spark, "cashflow_refresh")
    tables, lookups = load(spark, tables_dir)
    valid, _ = ingest_uploads(spark, tables_dir, f"{folder}/ingest")
    if state_dir is None:
        ledger, arrived = tables.ledger, "ingested_at"
        monthly = write_table(spark, ledger_ops.monthly_cashflow(ledger, lookups), "former_cashflow", folder)
    else:
        ledger, arrived = spark.read.parquet(f"{state_dir}/merged"), "arrived_at"
        monthly = spark.read.parquet(f"{state_dir}/monthly_cashflow")
    changes = refresh.cashflow_changes(ledger, valid, lookups, arrived)
    changed = write_table(spark, refresh.changed_months(monthly, changes), "changed_months", folder)
    write_table(spark, refresh.refreshed_cashflow(monthly, changed), "monthly_cashflow", folder)
    write_table(spark, upsert.ledger_upsert(ledger, valid, arrived), "merged", folder)
    return changed


def ledger_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       state_dir: str | None = None) -> DataFrame:
    """Write every version of each ledger entry with the time it was in force.

    ``history.ledger_as_of`` rebuilds the ledger of any moment from it.  With the folder
    of an earlier run as ``state_dir``, the uploads continue that run's history; those it
    already holds change nothing.
    """
    folder = out_dir or run_dir(spark, "ledger_history")
    valid, _ = ingest_uploads(spark, tables_dir, f"{folder}/ingest")
    stored = (history.first_versions(LedgerTables.load(spark, tables_dir).ledger) if state_dir is None
              else spark.read.parquet(f"{state_dir}/history"))
    return write_table(spark, history.ledger_history(stored, valid), "history", folder)

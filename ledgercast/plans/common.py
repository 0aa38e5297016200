"""Loading and writing shared by the folder-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators.lookups import Lookups, checked_lookups
from ledgercast.session import run_dir
from ledgercast.sources.tables import LedgerTables


def load(spark: SparkSession, tables_dir: str) -> tuple[LedgerTables, Lookups]:
    """The ledger tables, with both lookups key-checked (a failed check raises)."""
    tables = LedgerTables.load(spark, tables_dir)
    return tables, checked_lookups(tables.entry_types, tables.merchant_groups)


def write_table(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None = None,
                name: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, read back.

    Reading back cuts the lineage: later stages start from the saved files.
    """
    folder = out_dir or run_dir(spark, job)
    path = f"{folder.rstrip('/')}/{name or job}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_concurrently(tasks: list):
    """Run independent jobs from driver threads and return their results in order.

    Jobs whose stages have few tasks (tree levels, small per-user tables)
    leave most task slots idle; submitting independent jobs together lets the
    scheduler fill them.  The first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]

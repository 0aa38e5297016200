"""Scan the ledger and its two lookup tables from a folder of Parquet files.

Each reader projects the declared columns only, so Parquet column pruning and
predicate pushdown apply to whatever the caller filters on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_COLUMNS = {
    "entry_id": "bigint",
    "user_id": "string",
    "transaction_date": "date",
    "transaction_type": "string",
    "amount": "decimal(18,2)",
    "mcc_group": "int",
    "dataset_transaction": "string",
    "dataset_user": "string",
    "ingested_at": "timestamp_ntz",
}
ENTRY_TYPE_COLUMNS = {"type": "string", "explanation": "string", "direction": "string",
                      "agent": "string"}
MERCHANT_GROUP_COLUMNS = {"mcc_group": "int", "explanation": "string"}
UPLOAD_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_no": "int",
                  "received_at": "timestamp_ntz", "line": "string"}


def ddl(columns: dict[str, str]) -> str:
    """A DDL schema string for declared columns."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


def read_table(spark: SparkSession, folder: str, name: str,
               columns: dict[str, str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, cast to the declared types when given."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if columns is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


# Header names of the original export that map to the declared column names.
CSV_ALIASES = {"amount_n26_currency": "amount"}
# What the reader puts where a field is empty and not quoted; any text that fields don't hold.
MISSING = "\0missing"


def read_csv_table(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read a CSV file with a header, matching columns by header name and casting to the schema.

    Quoted fields may hold commas and doubled quotes; an empty text is null unless
    it is quoted.  Columns the file lacks
    become null; a value that does not parse as its type fails the read (ANSI
    casts), so bad dates or amounts are never silently dropped.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("mode", "FAILFAST").option("nullValue", MISSING).option("emptyValue", "").csv(path))
    for old, new in CSV_ALIASES.items():
        if old in raw.columns and new not in raw.columns:
            raw = raw.withColumnRenamed(old, new)
    cols = []
    for name, kind in columns.items():
        value = F.col(f"`{name}`") if name in raw.columns else F.lit(None)
        if kind != "string":
            value = F.nullif(value.cast("string"), F.lit(""))
        cols.append(value.cast(kind).alias(name))
    return raw.select(*cols)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with headers that :func:`read_csv_table` reads back unchanged.

    White space around values stays, and empty texts are quoted, unlike nulls.  A
    text with a line break can't be read back line by line, so it ends the job.
    """
    def single_line(name: str) -> Column:
        value = F.col(f"`{name}`")
        return F.when(value.rlike(r"[\r\n]"), F.raise_error(F.lit(f"line break in {name}")).cast("string")).otherwise(value).alias(name)

    kinds = dict(df.dtypes)
    (df.select(*[single_line(c) if kinds[c] == "string" else F.col(f"`{c}`") for c in df.columns]).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


@dataclass(frozen=True)
class LedgerTables:
    """The ledger, the transaction-type lookup and the merchant-group lookup."""

    ledger: DataFrame
    entry_types: DataFrame
    merchant_groups: DataFrame

    @classmethod
    def from_csv(cls, spark: SparkSession, ledger_path: str, types_path: str,
                 groups_path: str, numbered: bool = True) -> "LedgerTables":
        """The three tables from CSV exports with headers.

        An export without ``entry_id`` lists each transaction once, so equal
        transactions all count.  Every row gets an id of its own, or, if not
        ``numbered``, the ledger has no such column and its rows are never
        shuffled to look for copies.
        """
        ledger = read_csv_table(spark, ledger_path, LEDGER_COLUMNS)
        if "entry_id" not in spark.read.option("header", True).csv(ledger_path).columns:
            ledger = ledger.withColumn("entry_id", F.monotonically_increasing_id()) if numbered else ledger.drop("entry_id")
        return cls(ledger,
                   read_csv_table(spark, types_path, ENTRY_TYPE_COLUMNS),
                   read_csv_table(spark, groups_path, MERCHANT_GROUP_COLUMNS))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LedgerTables":
        return cls(
            read_table(spark, folder, "ledger_entries", LEDGER_COLUMNS),
            read_table(spark, folder, "entry_types", ENTRY_TYPE_COLUMNS),
            read_table(spark, folder, "merchant_groups", MERCHANT_GROUP_COLUMNS),
        )


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The landing zone of raw CSV lines, one row per physical line."""
    return read_table(spark, folder, "ledger_uploads", UPLOAD_COLUMNS)

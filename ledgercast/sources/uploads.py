"""Parse uploaded CSV lines into typed ledger rows, quarantining invalid lines.

Grammar: a line is comma-separated fields; a field is either enclosed in
double quotes (a doubled quote inside stands for one quote) or holds no quote
and no comma.  Fields are named by the file's header (its line 1, identical
in every delivery), so files may order columns freely.  A data line is valid
when it has exactly six fields and each field passes its check; fields are
taken as they are, without trimming or case change.

All parsing is built-in Spark string and regex functions (JVM, codegen);
the header join is broadcast when the number of files is proven small and a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_FIELDS = ["entry_id", "user_id", "transaction_date", "transaction_type", "amount", "mcc_group"]
HEADER_BROADCAST_MAX_FILES = 200_000

# A quoted field or a bare field, matched possessively so junk lines cannot backtrack.
FIELD = '"(?:[^"]|"")*+"|[^,"]*+'
WELL_FORMED = f"^(?:{FIELD})(?:,(?:{FIELD}))*+\\z"
NEXT_FIELD = f",({FIELD})"


def split_fields(line: Column) -> Column:
    """The unquoted fields of a well-formed CSV line, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(NEXT_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    ).otherwise(f))


def headers(uploads: DataFrame) -> DataFrame:
    """One header per file: the position (1-based, 0 if absent) of each ledger field."""
    first = uploads.where(F.col("line_no") == 1).groupBy("file_name").agg(F.min("line").alias("header"))
    names = F.when(F.col("header").rlike(WELL_FORMED), split_fields(F.col("header")))
    return first.select("file_name", *[F.array_position(names, f).cast("int").alias(f"pos_{f}")
                                       for f in LEDGER_FIELDS],
                        F.size(names).alias("header_width"))


def _with_headers(lines: DataFrame, hdr: DataFrame) -> DataFrame:
    n_files = hdr.count()
    hdr = F.broadcast(hdr) if n_files <= HEADER_BROADCAST_MAX_FILES else hdr
    return lines.join(hdr, "file_name", "left")


def classify_lines(uploads: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line with its typed fields and a rejection reason (null if valid).

    Headers come from ``header_lines`` (line-1 rows) when given, else from
    ``uploads`` itself; a stream passes the headers seen so far.
    """
    data = uploads.where((F.col("line_no") != 1) & (F.col("line") != ""))
    lines = _with_headers(data, headers(uploads if header_lines is None else header_lines))
    fields = split_fields(F.col("line"))
    lines = lines.withColumn("_fields", F.when(F.col("line").rlike(WELL_FORMED), fields))

    def field(name: str) -> Column:
        pos = F.col(f"pos_{name}")
        return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))

    raw = {f: field(f) for f in LEDGER_FIELDS}
    lines = lines.select("*", *[raw[f].alias(f"_raw_{f}") for f in LEDGER_FIELDS])
    r = {f: F.col(f"_raw_{f}") for f in LEDGER_FIELDS}
    entry_id = F.when(r["entry_id"].rlike("^[0-9]+\\z"), r["entry_id"].try_cast("bigint"))
    date = F.when(r["transaction_date"].rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"),
                  F.try_to_date(r["transaction_date"], "yyyy-MM-dd"))
    date = F.when(F.date_format(date, "yyyy-MM-dd") == r["transaction_date"], date)
    amount = F.when(r["amount"].rlike("^[0-9]+(\\.[0-9]{1,2})?\\z"), r["amount"].try_cast("decimal(18,2)"))
    mcc = F.when(r["mcc_group"].rlike("^[0-9]+\\z"), r["mcc_group"].try_cast("int"))
    mcc_ok = (r["mcc_group"] == "") | mcc.isNotNull()
    all_present = None
    for f in LEDGER_FIELDS:
        term = F.col(f"pos_{f}") > 0
        all_present = term if all_present is None else all_present & term
    reason = (F.when(F.col("header_width").isNull(), "no header line for the file")
              .when(~all_present, "header lacks a ledger field")
              .when(F.col("_fields").isNull(), "bad quoting")
              .when(F.size("_fields") != 6, F.concat(F.lit("expected 6 fields, found "),
                                                     F.size("_fields").cast("string")))
              .when(entry_id.isNull(), "entry_id is not a BIGINT of digits")
              .when(r["user_id"] == "", "empty user_id")
              .when(date.isNull(), "transaction_date is not a real YYYY-MM-DD date")
              .when(r["transaction_type"] == "", "empty transaction_type")
              .when(amount.isNull(), "amount is not digits with up to two decimals fitting DECIMAL(18,2)")
              .when(~mcc_ok, "mcc_group is not empty or an INT of digits"))
    return lines.select(
        "line_id", "file_name", "line_no", "received_at", "line", reason.alias("reason"),
        entry_id.alias("entry_id"), r["user_id"].alias("user_id"), date.alias("transaction_date"),
        r["transaction_type"].alias("transaction_type"), amount.alias("amount"),
        F.when(r["mcc_group"] == "", F.lit(None).cast("int")).otherwise(mcc).alias("mcc_group"))


VALID_COLUMNS = ["line_id", "file_name", "line_no", "received_at"] + LEDGER_FIELDS


def valid_lines(classified: DataFrame) -> DataFrame:
    """Typed ledger rows of the valid lines."""
    return classified.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with the first failed check."""
    return classified.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "received_at", "line", "reason")

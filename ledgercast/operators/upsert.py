"""Merge validated uploads into the ledger by ``entry_id`` and audit the changes.

The latest valid upload of an entry (by ``received_at``, ties to the largest
``line_id``) replaces the stored version; entries only in uploads are
inserted.  Both sides are reduced to one row per ``entry_id`` and joined on
it, so the merge is one full outer join of co-partitioned inputs.  Applying
the same uploads again yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.operators.ledger import distinct_entries

VALUE_COLUMNS = ["user_id", "transaction_date", "transaction_type", "amount", "mcc_group"]


def upload_winners(valid: DataFrame) -> DataFrame:
    """Per ``entry_id``: the winning upload version and the number of valid versions."""
    latest = F.max(F.struct("received_at", "line_id", *VALUE_COLUMNS))
    return valid.groupBy("entry_id").agg(latest.alias("w"), F.count(F.lit(1)).alias("versions")).select(
        "entry_id", *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("w.received_at").alias("arrived_at"), "versions")


def stored_entries(ledger: DataFrame, arrived: str = "ingested_at") -> DataFrame:
    """One row per stored entry with its values and arrival time."""
    return distinct_entries(ledger.select("entry_id", *VALUE_COLUMNS, F.col(arrived).alias("arrived_at")))


def ledger_upsert(ledger: DataFrame, valid: DataFrame, arrived: str = "ingested_at") -> DataFrame:
    """One row per entry of either source, from the winning version, with its source."""
    old = stored_entries(ledger, arrived).alias("o")
    new = upload_winners(valid).alias("n")
    joined = old.join(new, F.col("o.entry_id") == F.col("n.entry_id"), "full")
    has_new = F.col("n.entry_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("n.entry_id"), F.col("o.entry_id")).alias("entry_id"),
        *[F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in VALUE_COLUMNS],
        F.when(has_new, F.lit("upload")).otherwise(F.lit("ledger")).alias("source"),
        F.when(has_new, F.col("n.arrived_at")).otherwise(F.col("o.arrived_at")).alias("arrived_at"))


AUDITED = ["amount", "transaction_type", "user_id"]


def correction_audit(ledger: DataFrame, valid: DataFrame) -> DataFrame:
    """Entries in both the ledger and valid uploads: old and new values and what changed."""
    old = stored_entries(ledger).alias("o")
    new = upload_winners(valid).alias("n")
    joined = old.join(new, F.col("o.entry_id") == F.col("n.entry_id"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in sorted(AUDITED)]))
    return joined.select(
        F.col("o.entry_id").alias("entry_id"),
        F.col("o.amount").alias("old_amount"), F.col("n.amount").alias("new_amount"),
        F.col("o.transaction_type").alias("old_type"), F.col("n.transaction_type").alias("new_type"),
        F.col("o.user_id").alias("old_user_id"), F.col("n.user_id").alias("new_user_id"),
        changed.alias("changed"), F.col("n.versions").alias("versions"))


def file_delivery_report(uploads: DataFrame, classified: DataFrame) -> DataFrame:
    """Per uploaded file: deliveries, lines, blank, valid and rejected lines, first and last arrival."""
    per_file = uploads.groupBy("file_name").agg(
        F.count_if(F.col("line_no") == 1).alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") != 1) & (F.col("line") == "")).alias("blank"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    verdicts = classified.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    out = per_file.join(verdicts, "file_name", "left")
    return out.select("file_name", "deliveries", "lines", "blank",
                      F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
                      F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
                      "first_received", "last_received")

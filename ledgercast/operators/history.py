"""Every version of each ledger entry, with the time it was in force.

A version applies from its arrival until the next one does.  An upload that
arrived before the entry's stored row applies from that row's arrival, since the
ledger held no such entry earlier.  Of versions that apply from the same time the
last one counts, which also makes re-delivered copies count once; a version that
changes nothing is dropped.

Plan: ledger and uploads are shuffled once, on ``entry_id``; an entry's versions
are then compared with their neighbours in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ledgercast.operators.upsert import VALUE_COLUMNS


def first_versions(ledger: DataFrame) -> DataFrame:
    """The ledger's rows as versions; they apply from their arrival."""
    return ledger.select("entry_id", *VALUE_COLUMNS, F.lit("ledger").alias("source"), F.col("ingested_at").alias("valid_from"))


def ledger_history(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """``stored`` versions (of the ledger, or an earlier history) continued by ``valid`` uploads.

    Uploads that the earlier history already holds change nothing, so a run can be repeated.
    """
    entry = Window.partitionBy("entry_id")
    versions = (stored.select("entry_id", *VALUE_COLUMNS, "source", "valid_from", F.lit(None).cast("timestamp_ntz").alias("received_at"),
                              F.lit(None).cast("long").alias("line_id"))
                .unionByName(valid.select("entry_id", *VALUE_COLUMNS, F.lit("upload").alias("source"),
                                          F.lit(None).cast("timestamp_ntz").alias("valid_from"), "received_at", "line_id"))
                .withColumn("valid_from", F.coalesce("valid_from", F.greatest("received_at", F.min("valid_from").over(entry)))))
    in_order = entry.orderBy("valid_from", F.col("received_at").asc_nulls_first(), F.col("line_id").asc_nulls_first())
    last_of_its_time = (versions.withColumn("next_from", F.lead("valid_from").over(in_order))
                        .where("next_from is null or next_from != valid_from"))
    by_time = entry.orderBy("valid_from")
    values = F.struct(*VALUE_COLUMNS)
    changes = (last_of_its_time.withColumn("former", F.lag(values).over(by_time))
               .where(F.col("former").isNull() | ~F.col("former").eqNullSafe(values)))
    return changes.select("entry_id", F.row_number().over(by_time).alias("version"), "valid_from",
                          F.lead("valid_from").over(by_time).alias("valid_to"), "source", *VALUE_COLUMNS)


def ledger_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ledger as it stood at ``moment``: the version of each entry then in force."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "entry_id", *VALUE_COLUMNS)

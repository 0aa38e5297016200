"""Bring the monthly cash flow up to date after uploads, without adding up the ledger again.

An upload that corrects an entry takes the stored version out of its user's month and
puts the new one into its own, which may be another.  Only entries with uploads are
looked at, and only the months they touch change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgercast.functions.columns import EXPENSE, INCOME, directed_amount, money, month_start, zero_money
from ledgercast.operators.lookups import Lookups
from ledgercast.operators.upsert import VALUE_COLUMNS, stored_entries, upload_winners

SUMS = ("income", "expense", "entries")


def cashflow_changes(ledger: DataFrame, valid: DataFrame, lookups: Lookups, arrived: str = "ingested_at") -> DataFrame:
    """``user_id, period, income, expense, entries``: what the uploads add to each user's month, where that isn't nothing."""
    winners = upload_winners(valid).select("entry_id", *VALUE_COLUMNS)
    replaced = stored_entries(ledger.join(winners.select("entry_id"), "entry_id", "left_semi"), arrived)
    versions = (winners.withColumn("sign", F.lit(1))
                .unionByName(replaced.select("entry_id", *VALUE_COLUMNS).withColumn("sign", F.lit(-1)))
                .where("user_id is not null and transaction_date is not null"))
    types = lookups.entry_types.select("type", "direction")
    typed = versions.join(types, F.col("transaction_type") == F.col("type"), "left")
    sums = typed.groupBy("user_id", month_start("transaction_date").alias("period")).agg(
        money(F.sum(directed_amount(INCOME) * F.col("sign"))).alias("income"),
        money(F.sum(directed_amount(EXPENSE) * F.col("sign"))).alias("expense"), F.sum("sign").alias("entries"))
    return sums.where("income != 0 or expense != 0 or entries != 0")


def changed_months(monthly: DataFrame, changes: DataFrame) -> DataFrame:
    """Each changed user month with its old and new income, expense and entries; 0 where it is missing."""
    both = changes.alias("c").join(monthly.alias("m"), ["user_id", "period"], "left")
    zero = {"income": zero_money(), "expense": zero_money(), "entries": F.lit(0).cast("long")}
    out = []
    for name in SUMS:
        old = F.coalesce(F.col(f"m.{name}"), zero[name])
        new = old + F.col(f"c.{name}")
        out += [old.alias(f"old_{name}"), (new if name == "entries" else money(new)).alias(f"new_{name}")]
    return both.select("user_id", "period", *out)


def refreshed_cashflow(monthly: DataFrame, changed: DataFrame) -> DataFrame:
    """The monthly cash flow with the changed months replaced; months without entries are left out."""
    new = changed.where("new_entries > 0").select(
        "user_id", "period", F.col("new_income").alias("income"), F.col("new_expense").alias("expense"),
        money(F.col("new_income") - F.col("new_expense")).alias("net"), F.col("new_entries").alias("entries"))
    return monthly.join(changed.select("user_id", "period"), ["user_id", "period"], "left_anti").unionByName(new)

"""Payments that recur on a fixed day of the month, and the months in which one was missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgercast.functions.columns import EXPENSE, INCOME
from ledgercast.operators.ledger import typed_entries
from ledgercast.operators.lookups import Lookups


def recurring_payments(ledger: DataFrame, lookups: Lookups, least_months: int = 3, least_share: float = 0.25) -> DataFrame:
    """``user_id, transaction_type, day, paid_months, missed_months`` of every recurring payment.

    Payments are entries of an income or expense type.  Those of one type on one day of
    the month recur if they come in ``least_months`` months or more and are at least
    ``least_share`` of the user's payments of that type.  A month is missed if its due
    date lies between the first payment and the user's last entry of any type and
    nothing was paid; months that lack the day never are.

    Entries are added up by user, type and day first.  What follows works on these few rows.
    """
    days = typed_entries(ledger, lookups).groupBy("user_id", "transaction_type", "direction", F.day("transaction_date").alias("day")).agg(
        F.count("*").alias("payments"), F.collect_set("period").alias("months"),
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    user = Window.partitionBy("user_id")
    due = "date_add(m, day - 1)"
    missed = (f"filter(sequence(trunc(first, 'month'), last_entry, interval 1 month), m -> day <= day(last_day(m)) "
              f"and {due} >= first and {due} <= last_entry and not array_contains(months, m))")
    return (days.withColumn("last_entry", F.max("last").over(user))
            .withColumn("of_type", F.sum("payments").over(Window.partitionBy("user_id", "transaction_type")))
            .where(F.col("direction").isin(INCOME, EXPENSE) & (F.size("months") >= least_months)
                   & (F.col("payments") >= F.col("of_type") * least_share))
            .select("user_id", "transaction_type", "day", F.size("months").cast("long").alias("paid_months"),
                    F.expr(missed).alias("missed_months")))

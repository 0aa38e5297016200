"""How far a user's spending runs ahead of income within a month.

Entries are first added up per user and day, so a user's month has at most 31 rows
when its days are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgercast.functions.columns import money, signed_amount
from ledgercast.operators.ledger import typed_entries
from ledgercast.operators.lookups import Lookups


def monthly_shortfall(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Per user and month: the lowest position of any day, its first day, the days below 0 and the net.

    A day's position is income minus expense since the month began, that day included.
    It stays the same on days without entries.
    """
    days = typed_entries(ledger, lookups).groupBy("user_id", "period", "transaction_date").agg(
        F.coalesce(F.sum(signed_amount()), F.lit(0)).alias("flow"))
    month = Window.partitionBy("user_id", "period").orderBy("transaction_date")
    after = F.coalesce(F.lead("transaction_date").over(month), F.add_months("period", 1))
    positions = days.select("user_id", "period", "transaction_date", "flow", F.sum("flow").over(month).alias("position"),
                            F.date_diff(after, F.col("transaction_date")).alias("days"))
    months = positions.groupBy("user_id", "period").agg(
        F.min(F.struct("position", "transaction_date")).alias("low"), money(F.sum("flow")).alias("net"),
        F.sum(F.when(F.col("position") < 0, F.col("days")).otherwise(0)).cast("int").alias("days_below"))
    below = F.col("low.position") < 0
    return months.select("user_id", "period", money(F.when(below, F.col("low.position")).otherwise(0)).alias("lowest"),
                         F.when(below, F.col("low.transaction_date")).alias("lowest_date"), "days_below", "net")

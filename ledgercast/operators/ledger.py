"""Ledger cleaning, enrichment and the per-user monthly cash-flow tables.

Rules shared by every operator here:

* a re-delivered row is an exact copy, so each ``entry_id`` counts once;
* rows without a user or a date are dropped before monthly work;
* the direction comes from an exact (byte-wise) match of the type code, and
  codes the type table lacks, as well as direction ``-``, are neither income
  nor expense;
* a null amount adds 0.

Plans: the copy removal shuffles once on ``entry_id`` (evenly spread, whatever
the user skew); lookups are broadcast; monthly sums are partially aggregated
before the shuffle on the user, so a user holding a large share of all rows
costs one pre-aggregated row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.columns import (
    EXPENSE, INCOME, NON_CARD, col, directed_amount, flag, money, month_start, row_keys, signed_amount)
from ledgercast.operators.lookups import Lookups
from ledgercast.window import add_months


def distinct_entries(ledger: DataFrame, merge: bool = True) -> DataFrame:
    """One row per ``entry_id``; re-delivered copies are identical rows.

    Because copies agree in every column, ``distinct`` over the projected
    columns equals keeping one row per ``entry_id``, and it plans as a
    code-generated hash aggregate (``first`` over strings would need a sort).
    Hashing on ``entry_id`` alone spreads rows evenly whatever the user skew,
    and the result stays partitioned by ``entry_id`` for later joins on it.

    Spark merges shuffle partitions up to a size in bytes, and millions of short rows
    fit into that.  Without ``merge`` all shuffle partitions stay apart, so that a task
    remembers few entries; use it where few columns are read.

    A ledger without ``entry_id`` lists each transaction once, so nothing is removed.
    """
    if "entry_id" not in ledger.columns:
        return ledger
    if merge:
        return ledger.repartition("entry_id").distinct()
    partitions = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ledger.repartition(partitions, "entry_id").distinct()


def dated_entries(ledger: DataFrame, columns: list[str] | None = None, merge: bool = True) -> DataFrame:
    """Each entry once, without rows lacking a user or a date.

    Copies are identical, so filtering before removing them is equivalent and
    keeps the dropped rows out of the shuffle.
    """
    rows = ledger.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    if columns:
        rows = rows.select(*columns)
    return distinct_entries(rows, merge)


def with_types(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Left lookup of type label, direction and agent on the exact type code."""
    types = lookups.types
    return rows.join(types, rows["transaction_type"] == types["type"], "left").drop("type")


def with_merchant_labels(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Left lookup of the merchant label; null and unmatched codes are ``non-card``."""
    out = rows.join(lookups.groups, "mcc_group", "left")
    return out.withColumn("mcc_label", F.coalesce(F.col("mcc_label"), F.lit(NON_CARD)))


def typed_entries(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Dated entries with their direction (null for unknown codes) and month."""
    rows = dated_entries(ledger, ["entry_id", "user_id", "transaction_date",
                                  "transaction_type", "amount"])
    types = lookups.entry_types.select("type", "direction")
    out = rows.join(types, rows["transaction_type"] == types["type"], "left").drop("type")
    return out.withColumn("period", month_start("transaction_date"))


def enriched_ledger(ledger: DataFrame, lookups: Lookups, merge: bool = True) -> DataFrame:
    """Each dated entry joined to its type and merchant group, with month and fills."""
    rows = dated_entries(ledger, ["entry_id", "user_id", "transaction_date",
                                  "transaction_type", "amount", "mcc_group"], merge)
    out = with_merchant_labels(with_types(rows, lookups), lookups)
    return out.select(
        "entry_id", "user_id", "transaction_date",
        month_start("transaction_date").alias("period"),
        "transaction_type", "type_label", "direction", "agent", "amount",
        F.coalesce(F.col("mcc_group"), F.lit(0)).alias("mcc_group"),
        "mcc_label",
    )


def monthly_cashflow(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Per user and calendar month: income, expense, net and the number of entries."""
    rows = typed_entries(ledger, lookups)
    return rows.groupBy("user_id", "period").agg(
        money(F.sum(directed_amount(INCOME))).alias("income"),
        money(F.sum(directed_amount(EXPENSE))).alias("expense"),
        money(F.sum(signed_amount())).alias("net"),
        F.count(F.lit(1)).alias("entries"),
    )


def merchant_cashflow(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Per user, month and merchant label: expense entries and their sum (null amounts add 0)."""
    rows = enriched_ledger(ledger, lookups).where(F.col("direction") == EXPENSE)
    return rows.groupBy("user_id", "period", "mcc_label").agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(money(F.sum("amount")), F.lit(0).cast("decimal(28,2)")).alias("spend"))


def user_roster(ledger: DataFrame) -> DataFrame:
    """Every distinct non-null user with the earliest date and the number of entries."""
    rows = distinct_entries(ledger.where(F.col("user_id").isNotNull())
                            .select("entry_id", "user_id", "transaction_date"))
    return rows.groupBy("user_id").agg(
        F.min("transaction_date").alias("first_date"),
        F.count(F.lit(1)).alias("entries"),
    )


def roster_entries(ledger: DataFrame, lookups: Lookups, columns: list[str]) -> DataFrame:
    """Each entry once for every roster user, dated or not, with its direction.

    Aggregating these by user gives every roster user a row, including users
    whose rows all lack a date; conditions on ``period`` leave such rows out
    of the monthly sums.
    """
    rows = distinct_entries(ledger.where(F.col("user_id").isNotNull()).select(*columns))
    types = lookups.entry_types.select("type", "direction")
    out = rows.join(types, rows["transaction_type"] == types["type"], "left").drop("type")
    return out.withColumn("period", month_start("transaction_date"))


def _month_sums(periods: list[dt.date]) -> list:
    aggs = []
    for k, p in enumerate(periods, start=1):
        in_month = F.col("period") == F.lit(p)
        aggs += [
            F.sum(F.when(in_month, directed_amount(INCOME))).alias(f"income_{k}"),
            F.sum(F.when(in_month, directed_amount(EXPENSE))).alias(f"expense_{k}"),
        ]
    return aggs


def user_month_grid(ledger: DataFrame, lookups: Lookups,
                    first: dt.date = dt.date(2016, 2, 1), months: int = 6) -> DataFrame:
    """Every roster user times every month of the window, zeros where inactive.

    One aggregate per user builds a wide row, which is then unrolled into one
    row per month; no cross join with a calendar is needed.
    """
    periods = [add_months(first, k) for k in range(months)]
    rows = roster_entries(ledger, lookups,
                          ["entry_id", "user_id", "transaction_date", "transaction_type", "amount"])
    wide = rows.groupBy("user_id").agg(*_month_sums(periods))
    zero = F.lit(0).cast("decimal(28,2)")
    cells = []
    for k, p in enumerate(periods, start=1):
        inc = F.coalesce(money(F.col(f"income_{k}")), zero)
        exp = F.coalesce(money(F.col(f"expense_{k}")), zero)
        cells.append(F.struct(F.lit(p).alias("period"), inc.alias("income"),
                              exp.alias("expense"), money(inc - exp).alias("net")))
    return wide.select("user_id", F.inline(F.array(*cells)))


def credit_label(ledger: DataFrame, lookups: Lookups,
                 target: dt.date = dt.date(2016, 7, 1)) -> DataFrame:
    """Creditworthy (1) when the user's net flow in the target month is positive."""
    rows = roster_entries(ledger, lookups,
                          ["entry_id", "user_id", "transaction_date", "transaction_type", "amount"])
    net = F.coalesce(money(F.sum(F.when(F.col("period") == F.lit(target), signed_amount()))),
                     F.lit(0).cast("decimal(28,2)"))
    out = rows.groupBy("user_id").agg(net.alias("net"))
    return out.withColumn("creditworthy", flag(F.col("net") > 0))


def one_hot_ledger(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Per entry, a map of its category keys (type, agent, merchant label) to 1.

    An unknown type code has no type or agent, so it carries only its merchant key.
    """
    rows = enriched_ledger(ledger, lookups)
    keys = row_keys()
    indicators = F.map_from_arrays(keys, F.transform(keys, lambda _: F.lit(1)))
    return rows.select("entry_id", "user_id", "period", "direction", "amount",
                       indicators.alias("indicators"))


def scaler_stats(ledger: DataFrame) -> DataFrame:
    """Mean and population standard deviation of all amounts, each entry once."""
    rows = distinct_entries(ledger.select("entry_id", "amount"), merge=False)
    x = F.col("amount").cast("double")
    return rows.agg(
        F.count("amount").alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("std"),
    ).select(F.lit("amount").alias("column_name"), "n", "mean", "std")


def scale_column(value, mean, std):
    """``(value - mean) / std``, 0 when the spread is 0 (constant column)."""
    return F.when(std == 0, F.lit(0.0)).otherwise((value - mean) / std)


def amount_statistics(stats: DataFrame) -> tuple[float | None, float | None]:
    """The fitted (mean, std) of the amount column; a one-row collect."""
    row = stats.where(F.col("column_name") == "amount").select("mean", "std").first()
    return (None, None) if row is None else (row["mean"], row["std"])


def scaled_amounts(ledger: DataFrame, stats: DataFrame) -> DataFrame:
    """Each entry's amount standardized with the fitted amount statistics.

    The statistics are one row, applied as constants, so the plan has no
    shuffle beyond the copy removal.
    """
    mean, std = amount_statistics(stats)
    rows = distinct_entries(ledger.select("entry_id", "amount"), merge=False)
    x = F.col("amount").cast("double")
    if mean is None or std is None:
        z = F.lit(None).cast("double")
    elif std == 0:
        z = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    else:
        z = (x - F.lit(mean)) / F.lit(std)
    return rows.select("entry_id", z.alias("amount_z"))


def inverse_scale(z, stats: DataFrame):
    """Un-scale a standardized column with the fitted statistics: ``z * std + mean``."""
    mean, std = amount_statistics(stats)
    if mean is None or std is None:
        return F.lit(None).cast("double")
    return col(z) * F.lit(std) + F.lit(mean)

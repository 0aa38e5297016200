"""Small column helpers that keep every expression inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_CARD = "non-card"
INCOME = "In"
EXPENSE = "Out"


def col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(col(c)), "month")


def amount_or_zero(c: str | Column = "amount") -> Column:
    """A null amount adds nothing to a sum."""
    return F.coalesce(col(c), F.lit(0).cast("decimal(18,2)"))


def signed_amount(direction: str | Column = "direction", amount: str | Column = "amount") -> Column:
    """Income counts positive, expense negative; other directions add nothing."""
    d = col(direction)
    a = amount_or_zero(amount)
    return (F.when(d == INCOME, a).when(d == EXPENSE, -a)
            .otherwise(F.lit(0).cast("decimal(18,2)")))


def directed_amount(direction_value: str, direction: str | Column = "direction",
                    amount: str | Column = "amount") -> Column:
    """The amount when the row has the given direction, else 0."""
    return (F.when(col(direction) == direction_value, amount_or_zero(amount))
            .otherwise(F.lit(0).cast("decimal(18,2)")))


def flag(condition: Column) -> Column:
    """0/1 indicator; a null condition counts as false."""
    return F.when(condition, 1).otherwise(0)


def money(c: Column) -> Column:
    """Sums of ledger amounts keep cents exactly, as DECIMAL(28,2)."""
    return c.cast("decimal(28,2)")


def sum_or_zero(c: Column) -> Column:
    """A sum that is 0 rather than null over no rows."""
    return F.coalesce(F.sum(c), F.lit(0))


def zero_money() -> Column:
    """0 as DECIMAL(28,2), the type of summed amounts."""
    return F.lit(0).cast("decimal(28,2)")


def row_keys() -> Column:
    """The category keys a labelled row carries (an unknown type code has only its mcc key)."""
    return F.array_compact(F.array(F.concat(F.lit("type="), F.col("type_label")),
                                   F.concat(F.lit("agent="), F.col("agent")),
                                   F.concat(F.lit("mcc="), F.col("mcc_label"))))

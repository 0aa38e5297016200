"""Validate the two lookup tables and prepare them for broadcast joins.

A repeated key in a lookup table would multiply ledger amounts in a join, so
every job checks both tables first and stops when a check fails.  The check
also proves the tables are small; only then are they broadcast.  A larger
table is joined with a regular shuffle join, so nothing unbounded is ever
broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.columns import NON_CARD

# Lookup tables up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


class LookupKeyError(ValueError):
    """A lookup table has null or repeated keys."""


def key_check(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: rows, distinct keys, null keys, repeated keys and whether it passed."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(k.isNotNull()).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(k.isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
    ).select(
        F.lit(table_name).alias("table_name"), "rows", "distinct_keys", "null_keys",
        "repeated_keys",
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passed"),
    )


def dimension_key_check(entry_types: DataFrame, merchant_groups: DataFrame) -> DataFrame:
    """Key checks of both lookup tables, one row each."""
    return key_check(entry_types, "entry_types", "type").unionByName(
        key_check(merchant_groups, "merchant_groups", "mcc_group"))


@dataclass
class Lookups:
    """Checked lookup tables, hinted for broadcast when they are proven small."""

    entry_types: DataFrame
    merchant_groups: DataFrame
    checks: list = field(default_factory=list)
    _vocabulary: list | None = None

    @property
    def types(self) -> DataFrame:
        """``type, type_label, direction, agent`` for the transaction-type join."""
        return self.entry_types.select(
            F.col("type"), F.col("explanation").alias("type_label"), "direction", "agent")

    @property
    def groups(self) -> DataFrame:
        """``mcc_group, mcc_label`` for the merchant-group join."""
        return self.merchant_groups.select(
            "mcc_group", F.col("explanation").alias("mcc_label"))

    def vocabulary(self) -> list[str]:
        """Every category key an entry can carry, taken from the lookup tables.

        Keys are ``type=<label>``, ``agent=<agent>`` and ``mcc=<label>`` (with
        ``mcc=non-card``); labels are kept byte for byte.  The tables are
        proven small by the key check, so collecting them is bounded.
        """
        if self._vocabulary is None:
            type_rows = self.entry_types.select("explanation", "agent").distinct().collect()
            group_rows = self.merchant_groups.select("explanation").distinct().collect()
            keys = {f"type={r.explanation}" for r in type_rows if r.explanation is not None}
            keys |= {f"agent={r.agent}" for r in type_rows if r.agent is not None}
            keys |= {f"mcc={r.explanation}" for r in group_rows if r.explanation is not None}
            keys.add(f"mcc={NON_CARD}")
            self._vocabulary = sorted(keys)
        return self._vocabulary


def checked_lookups(entry_types: DataFrame, merchant_groups: DataFrame,
                    max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> Lookups:
    """Run the key checks, fail on a bad table, and broadcast proven-small tables."""
    rows = dimension_key_check(entry_types, merchant_groups).collect()
    failed = [r.table_name for r in rows if not r.passed]
    if failed:
        detail = "; ".join(f"{r.table_name}: {r.null_keys} null, {r.repeated_keys} repeated keys"
                           for r in rows if not r.passed)
        raise LookupKeyError(f"lookup key check failed ({detail})")
    sizes = {r.table_name: r.rows for r in rows}
    et = F.broadcast(entry_types) if sizes["entry_types"] <= max_broadcast_rows else entry_types
    mg = (F.broadcast(merchant_groups) if sizes["merchant_groups"] <= max_broadcast_rows
          else merchant_groups)
    return Lookups(et, mg, rows)

"""Turn a feature table into model inputs: numeric columns plus expanded category counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIRECTION_NUMERIC = (["m1", "m2", "m3", "m4", "m5", "avg", "one_empty_month", "two_empty_month",
                      "desc_1_month", "desc_2_month"] + [f"diff_avg_{k}" for k in range(1, 6)]
                     + [f"in_out_{k}" for k in range(1, 6)]
                     + ["one_unprofit_month", "two_unprofit_month"])
NET_NUMERIC = ["d1", "d2", "d3", "d4", "d5"]


def numeric_columns(df: DataFrame) -> list[str]:
    """The numeric feature columns of an income/expense or a net feature table."""
    return DIRECTION_NUMERIC if "m1" in df.columns else NET_NUMERIC


def seen_keys(df: DataFrame) -> list[str]:
    """Category keys present in the fit rows; bounded by the lookup vocabulary."""
    rows = df.select(F.explode(F.map_keys("counts")).alias("k")).distinct().collect()
    return sorted(r.k for r in rows)


@dataclass(frozen=True)
class Design:
    """The ordered feature list: numeric columns, then one count per category key."""

    numeric: tuple
    keys: tuple

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + list(self.keys)

    def columns(self) -> list[Column]:
        cols = [F.col(c).cast("double") for c in self.numeric]
        cols += [F.coalesce(F.col("counts").getItem(k), F.lit(0)).cast("double") for k in self.keys]
        return cols

    def expand(self, df: DataFrame, keep=("user_id",)) -> DataFrame:
        """Key columns plus one plain double column ``f<i>`` per feature."""
        extra = [c for c in keep if c in df.columns]
        return df.select(*extra, *[c.alias(f"f{i}") for i, c in enumerate(self.columns())])

    def vectors(self, df: DataFrame, keep=("user_id", "target"), output: str = "features") -> DataFrame:
        wide = self.expand(df, keep)
        assembler = VectorAssembler(inputCols=[f"f{i}" for i in range(len(self.names))],
                                    outputCol=output, handleInvalid="error")
        return assembler.transform(wide).select(*[c for c in keep if c in wide.columns], output)

    def arrays(self, df: DataFrame, keep=("user_id", "target", "validation")) -> DataFrame:
        """The columns to keep that ``df`` has, and all features in one array."""
        return df.select(*[c for c in keep if c in df.columns], F.array(*self.columns()).alias("features"))

    @classmethod
    def fit(cls, df: DataFrame) -> "Design":
        return cls(tuple(numeric_columns(df)), tuple(seen_keys(df)))

    def to_rows(self) -> list[tuple]:
        return [(i, n, "numeric" if i < len(self.numeric) else "count")
                for i, n in enumerate(self.names)]

    @classmethod
    def from_rows(cls, rows) -> "Design":
        rows = sorted(rows, key=lambda r: r[0])
        return cls(tuple(r[1] for r in rows if r[2] == "numeric"),
                   tuple(r[1] for r in rows if r[2] == "count"))


# The most training rows that one task holds.
MOST_ROWS = 100_000


def spread(df: DataFrame, rows_each: int, least: int = 1) -> DataFrame:
    """Training rows in partitions set by the rows alone, whatever the cluster.

    Users go to partitions by hash and stand there in id order, so that a seeded
    fit draws the same rows on any number of task slots.  A partition takes
    ``rows_each`` rows, and more, up to ``MOST_ROWS``, where there would be over
    a hundred partitions.
    """
    n = df.count()
    each = min(MOST_ROWS, max(rows_each, n // 100))
    return _by_user(df, max(least, n // each))


def user_partitions(df: DataFrame, rows_each: int, most: int) -> DataFrame:
    """Rows in partitions of about ``rows_each`` rows, but at most ``most`` partitions, in user order."""
    return _by_user(df, min(most, 1 + df.count() // rows_each))


def _by_user(df: DataFrame, partitions: int) -> DataFrame:
    return df.repartition(partitions, "user_id").sortWithinPartitions("user_id")

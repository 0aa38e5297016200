"""Exact, seeded, partition-independent user splits.

Each user gets a 64-bit hash of ``(seed, salt, user_id)``; the ``k`` users
with the smallest hashes (ties by id) are chosen.  Finding them needs no
global sort: users are counted per hash bucket (the top 16 bits, so at most
65,536 counts reach the driver), the bucket holding the k-th user is found
from the cumulative counts, and only that one bucket (about N/65,536 users)
is ranked by a window.  The result depends only on the seed and the ids.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def user_hash(seed: int, salt: str) -> F.Column:
    """A 64-bit hash of the seed, a salt naming the split, and the user id."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col("user_id"))


def choose_smallest(users: DataFrame, k: int, seed: int, salt: str, flag: str = "chosen") -> DataFrame:
    """Add boolean ``flag``: true for the ``k`` users with the smallest hash."""
    h = user_hash(seed, salt)
    scored = users.select("user_id", h.alias("_h"),
                          F.shiftrightunsigned(h, 64 - BUCKET_BITS).alias("_b"))
    counts = sorted((r["_b"], r["count"]) for r in scored.groupBy("_b").count().collect())
    cum, boundary, need = 0, None, 0
    for b, n in counts:
        if cum + n >= k:
            boundary, need = b, k - cum
            break
        cum += n
    if k <= 0 or boundary is None:
        value = F.lit(k > 0)
        return scored.select("user_id", value.alias(flag))
    inner = scored.where(F.col("_b") == boundary)
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", "user_id"))
    inner = inner.select("user_id", (rank <= need).alias(flag))
    outer = scored.where(F.col("_b") != boundary).select(
        "user_id", (F.col("_b") < boundary).alias(flag))
    return outer.unionByName(inner)


def holdout_split(roster: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """``user_id, split``: exactly floor(test_fraction * N) users are 'test', the rest 'train'.

    ``roster`` is any table with a ``user_id`` column, such as the ledger itself.
    """
    users = roster.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    users = users.persist(StorageLevel.MEMORY_AND_DISK)
    n = users.count()
    k = int(math.floor(test_fraction * n + 1e-9))
    chosen = choose_smallest(users, k, seed, "holdout")
    return chosen.select("user_id", F.when(F.col("chosen"), "test").otherwise("train").alias("split"))


def validation_split(split: DataFrame, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """``user_id, validation`` over the train users: exactly ceil(fraction * T) are true."""
    train = split.where(F.col("split") == "train").select("user_id").persist(StorageLevel.MEMORY_AND_DISK)
    t = train.count()
    k = int(math.ceil(fraction * t - 1e-9))
    return choose_smallest(train, k, seed, "validation", "validation")

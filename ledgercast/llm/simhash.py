"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most three bits differ in at most
three of their eight bytes, so they share at least five bytes in place.  The
index lists every fingerprint under combinations of four byte positions chosen
so that any such pair meets in at least one list.  Within a list the bytes that
each pair shares are tallied, pairs below the guaranteed minimum are dropped,
and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ledgercast.llm.components import connected_components
from ledgercast.llm.names import free_name
from ledgercast.llm.sorted_groups import group_starts, whole_groups
from ledgercast.plans.common import write_table

BYTES = 8
MAX_BITS = 3
#: Four byte positions each.  Any three positions lie together in one of these
#: sets (a Steiner system on eight points), and the complement of a set is a set
#: too: whichever three bytes differ, four equal ones form a set.
POSITIONS = [s for s in combinations(range(BYTES), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
BLOCK = 1 << 16
PENDING = 1 << 20


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text as a signed 64-bit integer; 0 if it has no words.

    Words are runs of characters other than ASCII white space, with ASCII
    letters lower-cased.  Every occurrence of a shingle has one vote per bit.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())],
                          np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    on = votes * 2 > len(starts)
    return _signed(int(np.packbits(on, bitorder="little").view(np.uint64)[0]))


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with the column ``simhash`` (long); a null text counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.withColumn("simhash", simhash(F.col(text)))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the linked positions ``a`` and ``b`` share the lowest of theirs."""
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == label[b]).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]


def linked(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``max_bits`` inside lists of equal, adjacent ``key``.

    A cluster of n fingerprints gives n - 1 links to its first member, not all
    its pairs.
    """
    n = len(key)
    label = np.arange(n)
    last = np.searchsorted(key, key, side="right")
    a, step = np.arange(n), 1
    pending: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    while len(a := a[a + step < last[a]]):
        differing = prints[a] ^ prints[a + step]
        shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        near = a[shared >= BYTES - max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        near = near[label[near] != label[near + step]]
        if len(near):
            pending.append((near, near + step))
            held += len(near)
        if held > PENDING:
            label, pending, held = _merge(label, *map(np.concatenate, zip(*pending))), [], 0
        step += 1
    if pending:
        label = _merge(label, *map(np.concatenate, zip(*pending)))
    moved = np.flatnonzero(label != np.arange(n))
    return prints[moved], prints[label[moved]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links that connect all different fingerprints within ``max_bits`` bits.

    ``prints`` has one row per different fingerprint in the column ``simhash``.
    A list holds different fingerprints that agree in half their bits, so copies
    never pile up in one.  Lists are read in key order, a batch at a time.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    masks = [_signed(sum(0xFF << 8 * p for p in s)) for s in POSITIONS]
    lists = F.array(*[F.struct(F.lit(i).cast("byte").alias("positions"),
                               F.col("simhash").bitwiseAND(F.lit(m)).alias("shared"))
                      for i, m in enumerate(masks)])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["positions", "shared"]):
            group = np.zeros(len(rows), np.int64)
            group[group_starts(rows, ["positions", "shared"])] = 1
            a, b = linked(np.cumsum(group), rows["simhash"].to_numpy().view(np.uint64), max_bits)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.select("simhash", F.explode(lists).alias("list"))
            .select("list.positions", "list.shared", "simhash")
            .repartition("positions", "shared")
            .sortWithinPartitions("positions", "shared")
            .mapInArrow(verify, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``(key, fingerprint, component_id)``: each document's group of near-duplicates.

    ``fingerprint`` is 16 lower-case hex digits.  Documents are linked when their
    fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest key reachable over links.  There is one row per input row.  Texts
    without words (null and empty ones too) have fingerprint 0 and are linked
    like others.  Null keys are kept; a group of only such rows has a null id.
    """
    rows = _grouped(docs, key, text, shingle_words, max_bits)
    return rows.select(F.col("key").alias(key), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``(key, row, simhash, component_id)``, one row per row; ``row`` tells rows apart by key and text."""
    spark = docs.sparkSession
    rows = write_table(spark, with_fingerprint(docs.select(F.col(key).alias("key"), _row(key, text).alias("row"),
                                                           F.col(text).alias("text")), shingle_words=shingle_words)
                       .select("key", "row", "simhash"), "fingerprints")
    prints = rows.groupBy("simhash").agg(F.min("key").alias("first"))
    nodes = connected_components(near_links(prints, max_bits))
    grouped = write_table(spark, prints.join(nodes.withColumnRenamed("node", "simhash"), "simhash", "left")
                          .withColumn("component", F.coalesce("component", "simhash")), "groups")
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return (rows.join(grouped.join(lowest, "component").select("simhash", "component_id"), "simhash", "left")
            .select("key", "row", "simhash", "component_id"))


def _row(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"), F.col(text))


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` left when each near-duplicate group keeps one row of its smallest key.

    Rows that share a key but not their group are different documents and are
    judged each by its own text.  Rows with a null key can't be told apart from
    their group and stay.
    """
    groups = _grouped(docs, key, text, shingle_words, max_bits).where("key is not null")
    first = groups.where("key = component_id").groupBy("component_id").agg(F.min("row").alias("first"))
    removed = (groups.where("key != component_id").select("row")
               .unionByName(groups.where("key = component_id").join(first, "component_id").where("row != first").select("row")))
    name = free_name(docs, "_row")
    kept = docs.withColumn(name, _row(key, text)).join(removed.distinct().withColumnRenamed("row", name), name, "left_anti")
    return (kept.where(F.col(key).isNotNull()).dropDuplicates([name])
            .unionByName(kept.where(F.col(key).isNull())).select(docs.columns))

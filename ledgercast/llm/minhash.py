"""Near-duplicate documents by the overlap of their word shingles.

MinHash gives each set of shingles a signature of 16-bit numbers; two sets agree in a
place about as often as their Jaccard similarity says.  Similar sets are found by a
Hamming join on signatures: the first places are split into chunks, and if at most
``FEW`` of them differ, some chunk differs in one place at most.  Every signature is
therefore listed under each chunk less each one of its places, which brings together
all pairs within that distance.

Pairs that meet and whose whole signatures are close enough join a group of
candidates.  The full shingle sets of a group are then compared, and only pairs that
reach the wanted similarity are linked.  A cluster of n texts needs n - 1 links, so
texts that are already connected aren't compared with each other.  Long lists and large groups are
cut into blocks, and each pair of blocks is compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ledgercast.llm.components import connected_components
from ledgercast.llm.sorted_groups import group_starts, whole_groups
from ledgercast.plans.common import write_table

PLACES, WIDTH = 128, 2
CHUNKS, CHUNK = 10, 4
#: Pairs that differ in so many of the first 40 places, or fewer, always meet.
FEW = 2 * CHUNKS - 1
#: Each place of two sets with similarity s differs with probability 1 - s; this many
#: standard deviations more than the mean are allowed, which one pair in a million exceeds.
DEVIATIONS = 5
BLOCK_MEMBERS = 2048
BLOCK_SHINGLES = 2_000_000
AT_ONCE = 1 << 13

_random = np.random.default_rng(1)
FACTORS = _random.integers(0, 1 << 63, PLACES, np.uint64) * 2 + 1
TERMS = _random.integers(0, 1 << 63, PLACES, np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of the different word shingles of a whole text, in ascending order.

    Words are runs of characters other than ASCII white space, with ASCII letters
    lower-cased.  A text with fewer words has one shingle of all of them, or none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found))
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(joined[a:b]) for a, b in zip(starts[:len(found) - width + 1].tolist(),
                                                                   ends[width - 1:].tolist())], np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """Sixteen bits of the least value that each place's function gives to a shingle."""
    least = np.full(PLACES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), AT_ONCE):
        np.minimum(least, (hashes[at:at + AT_ONCE, None] * FACTORS + TERMS).min(axis=0), out=least)
    return (least >> np.uint64(16)).astype(np.uint16)


def most_differing(percent: int) -> int:
    """Places that signatures of sets with the given similarity may differ in."""
    p = 1 - percent / 100
    return int(np.ceil(PLACES * p + DEVIATIONS * (PLACES * p * (1 - p)) ** 0.5))


def _lists() -> Column:
    """The lists of a signature: one for each chunk and each place left out of it."""
    keys = []
    for chunk in range(CHUNKS):
        for skipped in range(CHUNK):
            places = [chunk * CHUNK + k for k in range(CHUNK) if k != skipped]
            keys.append(F.xxhash64(F.lit(chunk * CHUNK + skipped),
                                   *[F.substring("signature", p * WIDTH + 1, WIDTH) for p in places]))
    return F.explode(F.array(*keys))


def _in_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """``members`` with the block pairs ``i``, ``j`` that each one is compared in; every two members meet in one."""
    return (members.withColumn("blocks", blocks.cast("int")).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.expr("filter(sequence(0, blocks - 1), k -> blocks = 1 or k != own)")))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("blocks", "own", "other"))


def _split(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    for rows in whole_groups(batches, keys):
        ends = [*group_starts(rows, keys).tolist(), len(rows)]
        for start, end in zip([0, *ends], ends):
            if end - start > 1:
                yield rows[start:end]


def _pairs(node: np.ndarray, found: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    a = np.repeat(node[[x for x, _ in found]], [len(y) for _, y in found])
    return pa.RecordBatch.from_pydict({"a": a, "b": node[np.concatenate([y for _, y in found])]})


def close_signatures(signatures: np.ndarray, most: int) -> list[tuple[int, np.ndarray]]:
    """Links ``(row, rows)`` that connect all rows which differ in at most ``most`` places."""
    found, left = [], np.arange(len(signatures))
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = (signatures[left] != signatures[x]).sum(axis=1) <= most
            if near.any():
                found.append((x, left[near]))
                queue += left[near].tolist()
                left = left[~near]
    return found


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, np.ndarray]]:
    """Links ``(row, rows)`` that connect all sets whose Jaccard similarity is at least ``percent``."""
    sizes = np.array([len(s) for s in sets])
    _, ids, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    own = np.split(ids, np.cumsum(sizes)[:-1])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[ids] > 1
    ids, owner, marked = ids[shared], owner[shared], np.zeros(len(times), bool)
    found, left, held = [], np.ones(len(sets), bool), len(sets)
    for first in range(len(sets)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            x = queue.pop()
            marked[own[x]] = True
            both = np.bincount(owner[marked[ids]], minlength=len(sets))
            marked[own[x]] = False
            near = np.flatnonzero(left & (100 * both >= percent * (sizes + sizes[x] - both)))
            if len(near):
                found.append((x, near))
                queue += near.tolist()
                left[near] = False
            if 2 * (count := np.count_nonzero(left)) < held:
                keep, held = left[owner], count
                ids, owner = ids[keep], owner[keep]
    return found


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)`` links that connect all sets whose signatures meet and are close."""
    most = most_differing(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _split(batches, ["list", "i", "j"]):
            signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(len(rows), PLACES)
            if found := close_signatures(signatures, most):
                yield _pairs(rows["node"].to_numpy(), found)

    listed = sets.select("node", _lists().alias("list"))
    crowded = listed.groupBy("list").count().where("count > 1")
    members = _in_blocks(listed.join(crowded, "list"), F.ceil(F.col("count") / BLOCK_MEMBERS)).drop("count")
    return (members.join(sets.select("node", "signature"), "node")
            .repartition("list", "i", "j").sortWithinPartitions("list", "i", "j").mapInArrow(compare, "a long, b long"))


def near_duplicate_links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``(a, b)`` links that connect all documents whose shingle sets are similar enough.

    ``docs`` has ``node`` and ``text``; ``sets`` has ``node``, ``n`` and ``signature`` of each different set.
    """
    spark = docs.sparkSession

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _split(batches, ["component", "i", "j"]):
            if found := similar_sets([shingles(t.as_py(), words) for t in rows["text"]], percent):
                yield _pairs(rows["node"].to_numpy(), found)

    groups = write_table(spark, connected_components(write_table(spark, _candidates(sets, percent), "candidates")), "candidate-groups")
    grouped = sets.select("node", "n").join(groups, "node")
    sizes = grouped.groupBy("component").agg(F.sum("n").alias("shingles"))
    blocks = groups.join(sizes, "component").select("node", "component", F.ceil(F.col("shingles") / BLOCK_SHINGLES).alias("count"))
    members = _in_blocks(blocks, F.col("count")).drop("count")
    return (docs.join(members, "node").repartition("component", "i", "j")
            .sortWithinPartitions("component", "i", "j").select("component", "i", "j", "node", "text")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id, kept)``: each document's near-duplicate group, one row per row.

    Documents are linked when ``100 * |A ∩ B| >= percent * |A ∪ B|`` for their sets of
    different word shingles.  ``component_id`` is the smallest key reachable over
    links, and the document with that key is ``kept``.  Null, empty and blank texts
    have no shingles and are linked with nothing.  Rows with the same key are one
    document: what one of them is linked with, all are.  Rows without a key are
    linked with nothing; they are kept and have no ``component_id``.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be 50 to 100")
    spark = docs.sparkSession

    @F.arrow_udf("struct<n: long, digest: binary, signature: binary>")
    def described(texts: pa.Array) -> pa.Array:
        found = [shingles(t.as_py(), words) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in found], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found]),
             pa.array([signature(s).tobytes() for s in found])], ["n", "digest", "signature"])

    docs = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    rows = write_table(spark, docs.select("node", described("text").alias("set")).select("node", "set.*"), "shingle-sets")
    told = rows.where("n > 0 and node is not null")
    sets = write_table(spark, told.groupBy("n", "digest", "signature").agg(F.min("node").alias("node")), "different-sets")
    copies = told.join(sets.select("digest", F.col("node").alias("first")), "digest").where("node != first")
    links = near_duplicate_links(docs, sets, words, percent).unionByName(copies.select(F.col("node").alias("a"), F.col("first").alias("b")))
    groups = connected_components(write_table(spark, links, "near-duplicates"))
    component = F.coalesce("component", "node")
    return (rows.select("node", "n").join(groups, "node", "left")
            .select(F.col("node").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("node") == component, F.lit(True)).alias("kept")))

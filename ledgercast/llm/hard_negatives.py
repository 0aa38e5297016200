"""Hard negatives: vectors of another label that score nearly as high as an anchor's own.

All vectors are indexed in a tree in the manner of GNAT (Brin, "Near neighbor search in
large metric spaces", 1995).  Each node has several split points, and a vector belongs
to the nearest one.  Every split point stores the range of its distances to each of its
siblings' subtrees.  A search for scores within a window is one for distances within a
ring around the anchor; a subtree is left out when its range to any split point lies
outside of what the ring allows.  The vectors in the leaves that remain are compared
exactly.

An inner product is turned into a distance by one more component, which makes all
indexed vectors equally long.  The split points come from a sample of ``SAMPLE``
vectors; they only affect the speed.  Large leaves are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ledgercast.plans.common import write_table

SAMPLE = 2000
SPLITS = 8
#: A leaf block has at most this many vectors, and no more than twice its share of all.
BLOCK = 250_000
ANCHORS_AT_ONCE = 256
#: Distances are widened by this share of the largest, so rounding never drops a subtree.
MARGIN = 1e-6
LARGEST = 1 << 27


@dataclass
class Node:
    """Split points, and for each of them (rows) the least and the largest distance to each subtree (columns)."""
    points: np.ndarray
    least: np.ndarray
    largest: np.ndarray

    def reached(self, distances: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Whether each subtree can hold something between ``inner`` and ``outer`` from each anchor."""
        low = np.maximum(distances - outer, inner - distances)[:, :, None]
        high = (distances + outer)[:, :, None]
        return ((self.largest >= low) & (self.least <= high)).all(axis=1)


@dataclass
class Tree:
    """Two levels of split points; leaf ``i * SPLITS + j`` is subtree ``j`` of subtree ``i``."""
    length: float
    root: Node
    children: list[Node]

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Indexed vectors with the component that makes them all as long as the longest."""
        return np.column_stack([vectors, np.sqrt(np.maximum(0, self.length - (vectors ** 2).sum(axis=1)))])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        lifted = self.lifted(vectors)
        top = distances(lifted, self.root.points).argmin(axis=1)
        out = top * SPLITS
        for i, child in enumerate(self.children):
            out[top == i] += distances(lifted[top == i], child.points).argmin(axis=1)
        return out

    def visits(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each leaf can hold a vector that scores from ``low`` to ``high`` with each anchor."""
        anchors = np.column_stack([anchors, np.zeros(len(anchors))])
        most = self.length + (anchors ** 2).sum(axis=1)
        slack = MARGIN * np.sqrt(most)
        inner = (np.sqrt(np.maximum(0, most - 2 * high)) - slack)[:, None]
        outer = (np.sqrt(np.maximum(0, most - 2 * low)) + slack)[:, None]
        out = np.zeros((len(anchors), SPLITS * SPLITS), bool)
        top = self.root.reached(distances(anchors, self.root.points), inner, outer)
        for i, child in enumerate(self.children):
            below = child.reached(distances(anchors, child.points), inner, outer)
            out[:, i * SPLITS:i * SPLITS + below.shape[1]] = below & top[:, i:i + 1]
        return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T))


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def _split_points(sample: np.ndarray) -> Node:
    """Up to :data:`SPLITS` vectors far from each other, out of the first few."""
    candidates = sample[:3 * SPLITS]
    chosen, nearest = [0], distances(candidates, candidates[:1])[:, 0]
    while len(chosen) < SPLITS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(candidates, candidates[chosen[-1:]])[:, 0])
    none = np.full((len(chosen), len(chosen)), np.inf)
    return Node(candidates[chosen], none, -none)


def fit_tree(vectors: DataFrame, length: float) -> tuple[Tree, dict[int, int]]:
    """A tree over ``vectors`` (``id``, ``vector``), with the ranges of all of them, and each leaf's size."""
    sample = np.array([r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()], float)
    tree = Tree(length, Node(*[np.zeros((1, 1))] * 3), [])
    lifted = tree.lifted(sample)
    tree.root = _split_points(lifted)
    top = distances(lifted, tree.root.points).argmin(axis=1)
    tree.children = [_split_points(lifted[top == i]) for i in range(len(tree.root.points))]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each node (-1: the root), split point and subtree the range of distances; sizes for the first point."""
        for batch in batches:
            lifted, leaf = tree.lifted(matrix(batch["vector"])), tree.leaves(matrix(batch["vector"]))
            rows = []
            for node, part in [(-1, tree.root), *enumerate(tree.children)]:
                mine = leaf // SPLITS == node if node >= 0 else np.ones(len(leaf), bool)
                away, under = distances(lifted[mine], part.points), leaf[mine] % SPLITS if node >= 0 else leaf // SPLITS
                for j in np.unique(under).tolist():
                    d = away[under == j]
                    rows += [(node, i, j, a, b, len(d)) for i, (a, b) in enumerate(zip(d.min(0).tolist(), d.max(0).tolist()))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["node", "point", "subtree", "least", "largest", "n"])

    sizes = {}
    for r in (vectors.select("vector").mapInArrow(ranges, "node long, point long, subtree long, least double, largest double, n long")
              .groupBy("node", "point", "subtree").agg(F.min("least").alias("least"), F.max("largest").alias("largest"),
                                                       F.sum("n").alias("n")).collect()):
        node = tree.children[r.node] if r.node >= 0 else tree.root
        node.least[r.point, r.subtree], node.largest[r.point, r.subtree] = r.least, r.largest
        if r.node >= 0:
            sizes[r.node * SPLITS + r.subtree] = r.n
    return tree, sizes


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` allowed places by falling score, then place."""
    found = np.flatnonzero(allowed)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
    return found[np.argsort(-scores[found], kind="stable")[:k]]


class Search:
    """Searches an index of ``id``, ``label`` and ``vector`` for the best scores within windows."""

    def __init__(self, vectors: DataFrame, length: float):
        self.exact = length < 1 << 53
        self.tree, sizes = fit_tree(vectors, length)
        most = max(1000, min(BLOCK, 2 * sum(sizes.values()) // SPLITS ** 2))
        self.blocks = F.array(*[F.lit(-(-sizes.get(leaf, 0) // most)) for leaf in range(SPLITS ** 2)])
        tree = self.tree

        @F.arrow_udf("int")
        def leaf_of(vector: pa.Array) -> pa.Array:
            return pa.array(tree.leaves(matrix(vector)), pa.int32())

        self.leaf_of = leaf_of
        self.placed = vectors.withColumn("leaf", leaf_of("vector")).withColumn(
            "block", F.pmod(F.xxhash64("id"), F.get(self.blocks, F.col("leaf"))).cast("int"))

    def leaves(self, vector: str, low: str, high: str) -> F.Column:
        """The leaves that can hold scores within any of the windows."""
        tree = self.tree

        @F.arrow_udf(T.ArrayType(T.IntegerType()))
        def reached(vectors: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
            sizes = np.array([len(x) for x in lows])
            each = np.repeat(np.arange(len(sizes)), sizes)
            hit = tree.visits(matrix(vectors)[each], *(x.flatten().to_numpy().astype(float) for x in (lows, highs)))
            found = np.zeros((len(sizes), SPLITS ** 2), bool)
            np.logical_or.at(found, each, hit)
            return pa.array([np.flatnonzero(f).astype(np.int32) for f in found], pa.list_(pa.int32()))

        return reached(F.col(vector), F.col(low), F.col(high))

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """``(anchor, tag, found, score, rank)``: the ``k`` best others within each window of each anchor.

        ``anchors`` has ``id``, ``label``, ``vector``, ``leaves`` to visit, and arrays ``tags``, ``low`` and ``high``.
        """
        number = float if self.exact else np.int64

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            place, held, parts = None, None, []
            for batch in batches:
                keys = np.column_stack([batch[c].to_numpy() for c in ("leaf", "block", "asks")])
                cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
                for start, end in zip(cuts, cuts[1:]):
                    part, key = batch.slice(start, end - start), tuple(keys[start, :2]) if end > start else None
                    if key is None:
                        continue
                    if key != place:
                        place, held, parts = key, None, []
                    if not keys[start, 2]:
                        parts.append((part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"]).astype(number)))
                        continue
                    if held is None and parts:
                        held, parts = [np.concatenate(c) for c in zip(*parts)], []
                    for at in range(0, len(part) if held else 0, ANCHORS_AT_ONCE):
                        if rows := compared(part.slice(at, ANCHORS_AT_ONCE), *held):
                            yield pa.RecordBatch.from_arrays([np.concatenate(c).astype(np.int64) for c in zip(*rows)],
                                                             ["anchor", "tag", "found", "score"])

        def compared(asked: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[tuple]:
            rows = []
            scores = matrix(asked["vector"]).astype(number) @ vectors.T
            for s, r in zip(scores, asked.select(["id", "label", "tags", "low", "high"]).to_pylist()):
                allowed = (labels == r["label"]) == same_label
                allowed &= ids != r["id"]
                for tag, low, high in zip(r["tags"], r["low"], r["high"]):
                    found = _best(s, allowed & (s >= low) & (s <= high), k)
                    if len(found):
                        rows.append((np.full(len(found), r["id"]), np.full(len(found), tag), ids[found], s[found]))
            return rows

        none = F.lit(None).cast("array<long>")
        rows = self.placed.select("leaf", "block", F.lit(0).alias("asks"), "id", "label", "vector",
                                  none.alias("tags"), none.alias("low"), none.alias("high"))
        asking = (anchors.withColumn("leaf", F.explode("leaves")).withColumn("blocks", F.get(self.blocks, F.col("leaf")))
                  .where("blocks > 0").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))))
        found = (rows.unionByName(asking.select("leaf", "block", F.lit(1).alias("asks"), "id", "label", "vector", "tags", "low", "high"))
                 .repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks", "id")
                 .mapInArrow(compare, "anchor long, tag long, found long, score long"))
        rank = F.expr("row_number() OVER (PARTITION BY anchor, tag ORDER BY score DESC, found)")
        return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: F.Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the anchors among ``rows``.

    Components become ``floor(scale * x)``, and a score is the integer inner product with
    the anchor; higher ones come first, then smaller keys.  An anchor's positives are its
    first others of the same label.  The negatives of each are the first rows of another
    label that score ``low`` to ``high`` percent of it.  Positives that score less than 0
    have none.

    Rows with a null key, label or vector take no part, nor do those with a component that
    is null, not finite or 2^27 or more after scaling.  Rows with the same key count
    once, with the smallest label and vector.  Shorter vectors go on with zeros.
    """
    if not 0 <= low < high:
        raise ValueError("low must be at least 0 and below high")
    spark = rows.sparkSession
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    taken = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(fits)
    taken = taken.select(F.col(key).cast("long").alias("id"), F.struct(
        F.col(label).cast("long").alias("label"), scaled.cast("array<int>").alias("vector")).alias("row"), is_anchor.alias("asks"))
    taken = write_table(spark, taken.groupBy("id").agg(F.min("row").alias("row"), F.max("asks").alias("asks"))
                        .select("id", "row.*", "asks"), "scaled-vectors")
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    length, width = taken.agg(F.max(square), F.max(F.size("vector"))).first()
    if not width:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                         "negative_score long")
    taken = taken.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))))
    search = Search(taken.select("id", "label", "vector"), float(length))
    lowest, highest = F.array(F.lit(-(1 << 62))), F.array(F.lit(1 << 62))
    anchors = taken.where("asks").select("id", "label", "vector")
    anywhere = anchors.withColumn("tags", F.array(F.lit(0).cast("long"))).withColumn("low", lowest).withColumn("high", highest)
    # The anchor's own leaf bounds the scores of its positives, which tells what other leaves to visit.
    near = search.best(anywhere.withColumn("leaves", F.array(search.leaf_of("vector"))), positives, True)
    bound = near.where(F.col("rank") == positives).select(F.col("anchor").alias("id"), F.array("score").alias("bound"))
    bounded = write_table(spark, anywhere.join(bound, "id", "left").withColumn("low", F.coalesce("bound", "low")).drop("bound"), "bounds")
    own = write_table(spark, search.best(bounded.withColumn("leaves", search.leaves("vector", "low", "high")), positives, True), "positives")
    windows = own.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(
        "found", F.expr(f"({low} * score + 99) div 100").alias("low"), F.expr(f"{high} * score div 100").alias("high"))).alias("w"))
    asking = anchors.join(windows, "id").select("id", "label", "vector", F.col("w.found").alias("tags"), "w.low", "w.high")
    found = search.best(asking.withColumn("leaves", search.leaves("vector", "low", "high")), negatives, False)
    scores = own.select("anchor", F.col("found").alias("tag"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "tag"]).select(
        F.col("anchor").alias("anchor_id"), F.col("tag").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

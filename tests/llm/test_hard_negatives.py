"""Hard negatives against a comparison of all pairs, on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgercast.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain(rows):
    taken = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, vector) in taken.items():
        if a % 10:
            continue
        scores = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in taken.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if taken[i][0] == label][:5]:
            inside = [i for i in ranked if taken[i][0] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(inside[:5], 1)]
    return sorted(out)


def found(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()))


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, of different lengths, with ties, gaps and numbers that aren't finite."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    out = []
    for i in range(400):
        c = int(rng.integers(6))
        v = (centres[c] + 0.3 * rng.normal(size=8)) * rng.choice([0.5, 1, 2])
        out.append((i, c // 2 if i % 5 else 1, v.tolist(), "clash"))
    for i in range(100, 130):
        out[i] = (i, i % 3, out[100][2], "clash")
    out[10], out[20], out[30] = (10, None, out[10][2], ""), (20, 1, None, ""), (30, 1, [math.nan] * 8, "")
    out[31], out[40] = (31, 1, [None] + [0.1] * 7, ""), (40, 2, [0.0] * 8, "")
    return [*out, (None, 1, [0.1] * 8, "")]


def test_negatives_equal_those_of_all_pairs(spark, rows, monkeypatch):
    want = plain(rows)
    assert len(want) > 300
    assert found(spark, rows) == want
    assert found(spark, rows[:3] + rows[395:]) == plain(rows[:3] + rows[395:])


def test_repeated_rows_and_empty_tables(spark, rows):
    assert found(spark, rows[200:260] * 2) == plain(rows[200:260])
    assert found(spark, [(1, None, None, "")]) == []


def test_leaves_are_left_out_only_without_matches(spark, rows):
    vectors = np.array([v for _, _, v, _ in rows[:10] + rows[50:400]])
    length = (vectors ** 2).sum(axis=1).max()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    tree, sizes = hard_negatives.fit_tree(table, length)
    assert sum(sizes.values()) == len(vectors)
    leaf, scores = tree.leaves(vectors), vectors @ vectors.T
    low, high = np.full(len(vectors), 0.8 * length), np.full(len(vectors), length)
    visits = tree.visits(vectors, low, high)
    inside = (scores >= low) & (scores <= high)
    assert visits[np.nonzero(inside)[0], leaf[np.nonzero(inside)[1]]].all()
    assert visits[:, sorted(sizes)].mean() < 0.9

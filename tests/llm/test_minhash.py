"""Near-duplicates by shingle overlap against a comparison of all pairs, on small made-up texts."""

import itertools
import random
import re

import numpy as np
import pytest

from ledgercast.llm import minhash

SCHEMA = "doc_id long, text string, component_id string"


def sets_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain(texts):
    """The smallest id reachable over links between all pairs."""
    sets, group = {k: sets_of(t) for k, t in texts.items()}, {k: k for k in texts}
    links = [(a, b) for a, b in itertools.combinations(texts, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k], group[k] == k) for k in texts}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a family of copies with growing changes, unrelated texts, copies and odd ones."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    found = {}
    for k in range(60):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(150)] = f"x{rng.randrange(10 ** 6)}"
        found[100 - k] = " ".join(words)
    found |= {k: " ".join(f"v{rng.randrange(300)}" for _ in range(rng.randrange(1, 60))) for k in range(200, 230)}
    return found | {1: None, 2: "", 3: " \n\t", 4: "one two", 5: "ONE\ntwo", 6: "one", 7: "a a a a a a a", 8: "a a a a",
                    9: "Ünïcode — ﬁ 😀 text", 10: " ".join(map(str, range(30000))), 11: " ".join(map(str, range(29000)))}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_those_of_all_pairs(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], SCHEMA).repartition(5)
    want = plain(texts)
    assert len({c for _, c, _ in want.values()}) > 40
    assert found(minhash.near_duplicates(docs)) == want
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 7)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 1000)
    assert found(minhash.near_duplicates(docs)) == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d", ""), (1, "a b c d", ""), (2, "a b c d", ""), (2, "e f g h", ""),
                                  (3, "e f g h", ""), (None, "a b c d", ""), (None, None, "")], SCHEMA)
    rows = sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)
    assert rows == sorted([(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (3, 1, 1, False),
                           (None, 1, None, True), (None, 0, None, True)], key=str)
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 1100, np.uint64)
    differing = [(minhash.signature(part[:1000]) != minhash.signature(part[100:])).mean()
                 for part in (values * np.uint64(k) for k in range(3, 41, 2))]
    assert np.mean(differing) == pytest.approx(1 - 900 / 1100, abs=0.02)

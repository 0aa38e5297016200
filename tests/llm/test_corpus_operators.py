"""Corpus operators against plain versions, on small made-up texts with odd rows among them."""

import base64
import hashlib
import io
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from ledgercast.llm import (archives, components, decontamination, licenses, pii, quality, repeated_windows,
                            sentencepieces, simhash, token_counts, weighted_fingerprints)
from ledgercast.llm.files import tokenizer_path

SCHEMA = "doc_id long, text string, fingerprint string"


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}{'aeiou'[rng.randrange(5)]}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, empty, null and very long ones."""
    base, passage = words(1, 300), words(2, 40)
    return {1: base, 2: base, 3: base.replace("w7a", "w8e"), 4: words(3, 120), 5: None, 6: "", 7: " \n\t",
            8: words(4, 60) + " " + passage, 9: passage + "\n" + words(5, 50), 10: words(6, 20000), 11: "one", 12: "one two",
            13: "Ünïcode — ﬁ 😀  double  space ", 14: "it's 'll <|endoftext|> 12 \r\n x", 20: "The The The " * 30}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 199)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{k: 100 for k in range(100, 140)}, 199: 199, 200: 199}


def test_simhash_groups(docs, texts, empty):
    def plain(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: plain(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    for _ in texts:
        for a, b in itertools.product(texts, texts):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    found = by_id(simhash.near_duplicate_groups(docs))
    assert {k: (r.fingerprint, r.component_id) for k, r in found.items()} == {
        k: (f"{prints[k]:016x}", group[k]) for k in texts}
    kept = {r.doc_id for r in simhash.one_per_group(docs.unionByName(docs)).collect()}
    assert kept == set(group.values())
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_different_texts_under_one_key_stay(spark):
    a, b, c = (words(n, 200) for n in (91, 92, 93))
    df = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (3, b)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in simhash.one_per_group(df).collect()) == sorted([(1, a), (2, b), (3, c)])


def test_close_fingerprints_meet(spark):
    rng = random.Random(5)
    pairs = [(a := rng.getrandbits(63), a ^ sum(1 << b for b in rng.sample(range(63), k))) for k in (1, 2, 3, 4) for _ in range(40)]
    df = spark.createDataFrame([(x,) for p in pairs for x in p], "simhash long").distinct()
    groups = {r.node: r.component for r in components.connected_components(simhash.near_links(df)).collect()}
    assert [groups.get(a, a) == groups.get(b, b) for a, b in pairs] == [True] * 120 + [False] * 40


def test_token_counts_equal_the_library(docs, texts, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = by_id(token_counts.token_counts(docs, path, limit=512))
    assert {k: r.n_tokens for k, r in found.items()} == {
        k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in texts.items()}
    assert found[10].over_limit and found[5].n_bytes == 0
    rng = random.Random(1)
    odd = ["".join(rng.choice("abcdelrstmvd''   \n\t19!.,é–") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    counter = token_counts.TokenCounter(open(path, "rb").read())
    assert counter.count(odd) == [len(e.ids) for e in library.encode_batch(odd, add_special_tokens=False)]
    assert token_counts.token_counts(empty, path, 512).count() == 0


def test_pieces_and_their_places_equal_the_library(docs, texts):
    path = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(sentencepieces.encode_documents(docs, path))
    trips = by_id(sentencepieces.round_trips(docs, path))
    for key, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[key].pieces.ids == ids
        assert found[key].pieces.ends == [p.end for p in library.encode(text or "", return_type="proto").pieces]
        assert trips[key].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
def test_character_maps_normalise_as_the_library_does(texts, rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    own = sentencepieces.CharacterMap(proto.normalizer_spec)
    for text in ["Ａ ﬁ  x①　ﾊﾟ é ", *filter(None, texts.values())]:
        normalised, source = own.normalise(text)
        assert normalised.decode() == library.normalize(text)
        assert len(source) == len(normalised) + 1 and source == sorted(source)


def test_fingerprints_estimate_weighted_overlap(docs, texts, empty):
    def overlap(a, b):
        a, b = Counter(a.split()), Counter(b.split())
        return (a & b).total() / max(1, (a | b).total())

    found, keys = by_id(weighted_fingerprints.edited_fingerprints(docs)), sorted(texts)
    for key, after in zip(keys, [*keys[1:], keys[0]]):
        text, following = texts[key] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = found[key]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        if len(set(text.split())) > 50:
            assert abs(row.near_edited - overlap(text, edited)) < 0.25
    assert found[1].fingerprint == found[2].fingerprint and found[1].near_next == 1
    assert weighted_fingerprints.edited_fingerprints(empty).count() == 0


def test_fingerprints_without_near_words_are_drawn_from_all_words(spark, monkeypatch):
    texts = ["", None, "one", "one one two"] + [" ".join(f"w{i * j % 50}" for j in range(3 * i)) for i in range(1, 20)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = by_id(weighted_fingerprints._drawn(df, ["doc_id"], "text", False))
    for near in (16.0, 2.0, 0.01):
        monkeypatch.setattr(weighted_fingerprints, "NEAR", near)
        quick = weighted_fingerprints._drawn(df, ["doc_id"], "text", True)
        assert near == 16.0 or quick.where("fingerprint is null").count() > 0
        found = by_id(weighted_fingerprints.fingerprints(df, ["doc_id"]))
        assert {k: r.fingerprint for k, r in found.items()} == {k: r.fingerprint.hex() for k, r in expected.items()}


def test_fingerprints_of_texts_with_one_frequent_word(spark):
    def others(name):
        return " ".join(f"{name}{i}" for i in range(300))

    # Shared weight over combined weight: 5000 / 5600, and 300 / 5300.
    df = spark.createDataFrame([("often " * 5000 + others("a"), "often " * 5000 + others("b"), 0.89),
                                ("often " * 5000 + others("a"), others("a"), 0.06)], "a string, b string, true double")
    a, b = (weighted_fingerprints.fingerprints(df, ["true"], side).withColumnRenamed("fingerprint", side) for side in "ab")
    found = a.join(b, "true").withColumn("near", weighted_fingerprints.likeness("a", "b")).collect()
    assert len(found) == 2
    assert all(abs(r.near - r.true) < 0.15 for r in found)


def test_following_keys_across_gaps(spark):
    keys = [-5, 0, 3, 70_000, 70_001, 1 << 40, (1 << 40) + 9]
    found = weighted_fingerprints._following(spark.createDataFrame([(k,) for k in keys], "k long"))
    assert {r.k: r.following for r in found.collect()} == dict(zip(keys, [*keys[1:], None]))


def test_leaks_despite_changed_words(spark, docs, texts, empty):
    passage = texts[9].split("\n")[0].split()
    changed = [w if i % 13 != 6 else "other" for i, w in enumerate(passage)]
    benchmark = spark.createDataFrame([(1, " ".join(changed).upper()), (2, words(77, 40)), (3, None), (4, "")],
                                      "item_id long, text string")
    found = decontamination.leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(8, 1), (9, 1)}
    assert decontamination.decontaminated(docs, benchmark).count() == len(texts) - 2
    assert decontamination.leaks(empty, benchmark).count() == 0


def test_leaks_despite_any_two_changed_words(spark):
    passage = words(21, 13).split()
    rows = [(13 * a + b, " ".join("other" if i in (a, b) else w for i, w in enumerate(passage)))
            for a, b in itertools.combinations(range(13), 2)]
    df = spark.createDataFrame([(k, f"{words(k, 9)} {t} {words(k + 500, 9)}") for k, t in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.leaks(df, benchmark).collect()} == {k for k, _ in rows}


def test_leaks_of_short_items(spark):
    items = {n: words(n + 30, n).split() for n in range(1, 13)}
    rows = [(n, out) for n in items for out in itertools.combinations(range(n), n // 5)]
    df = spark.createDataFrame([(k, " ".join(["before", *("other" if i in out else w for i, w in enumerate(items[n])), "after"]))
                                for k, (n, out) in enumerate(rows)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(df, benchmark).collect()}
    assert {(k, n) for k, (n, _) in enumerate(rows)} <= found


def test_licence_lines(spark, empty):
    lines = ["Some prose here.\nReleased under the MIT license!", "licensed under CC BY-NC 4.0", "Released yesterday.", None, ""]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = licenses.license_notices(df, licenses.default_templates(spark)).collect()
    assert {(r.doc_id, r.license, r.line) for r in found} == {(0, "MIT", 1), (1, "CC-BY-NC-4.0", 0)}
    assert licenses.license_notices(empty, licenses.default_templates(spark)).count() == 0


def test_licence_texts_across_lines_and_inside_them(spark):
    # Made-up documents around real licence texts.
    def read(name):
        return (licenses.TEXTS / f"{name}.txt").read_text()

    padded = "/* Released under the MIT License.".ljust(76) + "*/"
    header = "".join(f"# {line}\n" for line in read("GPL-3.0.header").splitlines())
    texts = {0: "Copyright 2020 Someone\n\n" + read("MIT"), 1: "import os\n" + header + "x = 1", 2: "a b\nc\n" + read("BSD-2-Clause"),
             3: read("GPL-2.0"), 4: "Some words before. Licensed under the Apache\n * License, Version 2.0. And some words after it.",
             5: "x\n" + padded, 6: " ".join(read("MIT").split()), 7: read("MIT") + read("MIT"), 8: words(8, 500)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.license, r.line) for r in licenses.license_notices(df, licenses.default_templates(spark)).collect()}
    assert {(0, "MIT", 2), (1, "GPL-3.0", 1), (2, "BSD-2-Clause", 2), (4, "Apache-2.0", 0), (5, "MIT", 1), (6, "MIT", 0),
            (7, "MIT", 0), (7, "MIT", read("MIT").count("\n"))} == {f for f in found if f[0] != 3}
    assert min((f for f in found if f[0] == 3), key=lambda f: f[2])[1:] == ("GPL-2.0", 0)


def test_repeated_words_are_removed(docs, texts, empty):
    split = {k: (t or "").encode().split() for k, t in texts.items()}
    first = {}
    for k in sorted(split):
        for i in range(len(split[k]) - 12):
            first.setdefault(tuple(split[k][i:i + 13]), k)
    found = by_id(repeated_windows.without_repeats(docs))
    for k, w in split.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < k for j in range(i, i + 13)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        assert tuple(found[k])[1:] == (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert repeated_windows.without_repeats(empty).count() == 0


def test_passages_shared_by_many_documents_leave_their_bucket(spark, monkeypatch):
    monkeypatch.setattr(repeated_windows, "CROWDED_STRETCHES", 300)
    monkeypatch.setattr(repeated_windows, "SAMPLED", 2)
    passage = words(60, 20)
    texts = {k: f"{words(k, 15)} {passage} {words(k + 5000, 15)}" for k in range(1000, 1600)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = df.selectExpr("doc_id as doc", "cast(text as binary) as text")
    crowded = repeated_windows.crowded_buckets(rows, 13)
    sent = rows.mapInArrow(lambda b: repeated_windows._travelling(b, 13, 1009, crowded), "group long, stretches binary")
    largest = max(Counter(g for r in sent.collect() for g in pa.ipc.open_stream(r.stretches).read_all()["bucket"].to_pylist()).values())
    assert len(crowded) and largest < 400
    found = by_id(repeated_windows.without_repeats(df))
    seen = set()
    for k, text in texts.items():
        split = text.split()
        windows = [tuple(split[i:i + 13]) for i in range(len(split) - 12)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 13)}
        seen.update(windows)
        kept = " ".join(w for i, w in enumerate(split) if i not in gone)
        assert found[k].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_quality_on_held_out_texts(spark):
    # Made-up junk: words with symbols after them.
    rows = [(i, words(i, 60) if i % 4 else words(i, 60).replace(" ", "%% "), int(i % 4 > 0)) for i in range(800)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    found = quality.quality_scores(df.select("doc_id", "text"), df.select("doc_id", "quality").where("quality is not null"))
    held = found.join(df, "doc_id").where("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95
    assert found.where("score between 0 and 1").count() == 802


def test_archives_round_trip(spark, tmp_path):
    pages = {1: b"<p>same</p>", 2: b"other\nline\r\n\r\nWARC/1.1", 3: b"<p>same</p>", 4: b""}
    for version, numbers in (("1", (1, 2)), ("2", (3, 4))):
        about = f"{version} 0 Made-up\n{archives.VERSION_FIELDS[version]}\n".encode()
        out = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain %d\n%b\n" % (len(about), about)
        more = b" 200 - - 0 x.arc" if version == "2" else b""
        for n in numbers:
            block = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n%b" % (n, pages[n])
            out += b"http://a.example/a b 192.0.2.1 20010203040506 text/html%b %d\n%b\n" % (more, len(block), block)
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"{version}.arc").write_bytes(out)
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), "X-Number")
    found = {r.number: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    digest = {n: base64.b32encode(hashlib.sha1(p).digest()).decode() for n, p in pages.items()}
    assert {n: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for n, r in found.items()} == {
        n: (len(p), digest[n], "revisit" if n == 1 else "response", 3 if n == 1 else None) for n, p in pages.items()}
    assert (bytes(found[2].payload), found[2].date, found[2].url) == (pages[2], "2001-02-03T04:05:06Z", "http://a.example/a b")
    with pytest.raises(ValueError):
        list(archives.arc_records(io.BytesIO(b"no version block\n")))


def test_personal_data_and_revealing_words(spark, empty):
    # Made-up people and numbers.
    def prose(seed, n):
        return words(seed, n).translate(str.maketrans("0123456789", "bcdfghjklm"))

    rows = [(i, f"{prose(i, 12)} Zanzibarius wrote to boss@mail.example.com {prose(i + 50, 12)}") for i in range(6)]
    rows += [(i, prose(i, 30)) for i in range(10, 300)]
    rows += [(400, "call +1 (555) 010-9999 or 192.0.2.7, not 999.1.1.1; card 4111 1111 1111 1111"), (401, None), (402, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(pii.personal_data(df))
    text = dict(rows)[0]
    start = text.index("Zanzibarius")
    assert f"term:{start}:{start + 11}" in found[0].spans.split(",")
    assert (found[400].n_email, found[400].n_ip, found[400].n_card, found[400].n_phone) == (0, 1, 1, 1)
    assert found[401].spans == found[402].spans == found[20].spans == ""
    masked = by_id(pii.sanitised(df))
    assert "[TERM]" in masked[0].text and "[EMAIL]" in masked[0].text and masked[20].text == dict(rows)[20]
    assert masked[401].text is None and pii.personal_data(empty).count() == 0


def test_revealing_words_far_from_their_value_and_without_it(spark):
    # Made-up people and addresses.
    def prose(seed, n):
        return words(seed, n).translate(str.maketrans("0123456789", "bcdfghjklm"))

    rows = [(i, f"Zanzibarius {prose(i, 200)} boss@mail.example.com {prose(i + 50, 12)} zanzibarius") for i in range(12)]
    rows += [(i, prose(i, 30)) for i in range(100, 500)] + [(900, f"{prose(900, 9)} Zanzibarius")]
    masked = by_id(pii.sanitised(spark.createDataFrame(rows, "doc_id long, text string")))
    assert not [k for k, r in masked.items() if "zanzibarius" in r.text.lower()]
    assert masked[900].text == f"{prose(900, 9)} [TERM]" and masked[100].text == dict(rows)[100]

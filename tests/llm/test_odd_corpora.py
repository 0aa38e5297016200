"""Cases that once ended a corpus job or cost it a column, on small made-up rows."""

import re

from ledgercast.llm import decontamination, pii, quality, simhash

PLAIN = {  # The forms of personal values, as plain patterns.
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}


def test_columns_with_working_names_stay(spark):
    docs = spark.createDataFrame([(i, f"made up text number {i} of ten", "mine", "too") for i in range(10)],
                                 "doc_id long, text string, _row string, _quality_score string")
    benchmark = spark.createDataFrame([(1, "nothing like the others")], "item_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    for kept in (simhash.one_per_group(docs), decontamination.decontaminated(docs, benchmark), pii.sanitised(docs),
                 quality.accepted(docs, labels, accept=0.0)):
        assert {(r["_row"], r["_quality_score"]) for r in kept.collect()} == {("mine", "too")}


def test_quality_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(9)], "doc_id long, quality int")
    assert {r.predicted for r in quality.quality_scores(docs, labels).collect()} == {0}
    assert quality.accepted(docs, labels.where("false")).count() == 2
    assert quality.quality_scores(docs.where("false"), labels).count() == 0


def test_long_numbers_in_addresses(spark):
    texts = ["0" * 5000 + "1.2.3.4", "9" * 5000 + ".2.3.4", "1.2.3.4.5 x@y.z", "mail a@b@c.d"]
    rows = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        found = [m for m in re.finditer(PLAIN["ip"], texts[r.doc_id])
                 if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") < 256 for p in m[0].split("."))]
        assert (r.n_ip, r.n_email) == (len(found), len(re.findall(PLAIN["email"], texts[r.doc_id])))

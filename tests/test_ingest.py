"""Upload parsing against a brute-force parser, and the upsert's invariants."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ledgercast.operators import upsert
from ledgercast.plans import ingest
from ledgercast.sources import uploads as up
from ledgercast.sources.tables import LedgerTables, read_uploads

FIELDS = ["entry_id", "user_id", "transaction_date", "transaction_type", "amount", "mcc_group"]


def parse(line):
    """Split a CSV line by the upload grammar; None when the quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def typed(values):
    """Typed fields of a valid line, or None."""
    v = dict(values)
    e = v["entry_id"]
    if not (e.isascii() and e.isdigit()) or int(e) >= 2 ** 63:
        return None
    if v["user_id"] == "" or v["transaction_type"] == "":
        return None
    d = v["transaction_date"]
    try:
        day = dt.date.fromisoformat(d) if len(d) == 10 and d[4] == "-" and d[7] == "-" and d[:4].isdigit() else None
    except ValueError:
        day = None
    if day is None:
        return None
    a = v["amount"]
    whole, _, frac = a.partition(".")
    if not (whole.isascii() and whole.isdigit()) or ("." in a and not (frac.isdigit() and 1 <= len(frac) <= 2)):
        return None
    amount = decimal.Decimal(a)
    if amount >= decimal.Decimal(10) ** 16:
        return None
    m = v["mcc_group"]
    if m == "":
        mcc = None
    elif m.isascii() and m.isdigit() and int(m) < 2 ** 31:
        mcc = int(m)
    else:
        return None
    return (int(e), v["user_id"], day, v["transaction_type"], amount.quantize(decimal.Decimal("0.01")), mcc)


def brute_force(rows):
    headers = {}
    for r in rows:
        if r.line_no == 1:
            headers[r.file_name] = parse(r.line)
    valid = {}
    for r in rows:
        if r.line_no == 1 or r.line == "":
            continue
        names, values = headers.get(r.file_name), parse(r.line)
        if names is None or values is None or len(values) != 6 or any(f not in names for f in FIELDS):
            continue
        t = typed({f: values[names.index(f)] for f in FIELDS})
        if t is not None:
            valid[r.line_id] = t
    return valid


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_valid_lines_match_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = read_uploads(spark, path)
    classified = up.classify_lines(raw).cache()
    got = {r.line_id: (r.entry_id, r.user_id, r.transaction_date, r.transaction_type, r.amount, r.mcc_group)
           for r in up.valid_lines(classified).collect()}
    assert got == brute_force(raw.collect())
    rejected = {r.line_id for r in up.quarantined_lines(classified).collect()}
    others = {r.line_id for r in raw.where((F.col("line_no") != 1) & (F.col("line") != "")).collect()}
    assert rejected | set(got) == others and not rejected & set(got)


def test_quoted_fields_and_header_order(spark):
    # Made-up upload lines for the test, including quoting and a reordered header.
    lines = [
        (1, "a.csv", 1, "amount,mcc_group,user_id,transaction_date,transaction_type,entry_id"),
        (2, "a.csv", 2, '"12.50",,"u ""x""",2016-02-29,PUR,7'),
        (3, "a.csv", 3, "1.5,3,u,2016-02-30,PUR,8"),
        (4, "a.csv", 4, '"12,50",3,u,2016-02-01,PUR,9'),
        (5, "a.csv", 5, "1,2,u,2016-02-01,PUR"),
        (6, "a.csv", 6, ""),
        (7, "a.csv", 7, 'x"y,2,u,2016-02-01,PUR,10'),
    ]
    df = spark.createDataFrame([(i, f, n, dt.datetime(2016, 3, 1), s) for i, f, n, s in lines],
                               "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, line string")
    classified = up.classify_lines(df)
    valid = up.valid_lines(classified).collect()
    assert [(r.entry_id, r.user_id, str(r.amount), r.mcc_group) for r in valid] == [(7, 'u "x"', "12.50", None)]
    assert sorted(r.line_id for r in up.quarantined_lines(classified).collect()) == [3, 4, 5, 7]


def test_upsert_is_complete_and_idempotent(spark, sf_dir):
    ledger = LedgerTables.load(spark, sf_dir).ledger
    valid = up.valid_lines(up.classify_lines(read_uploads(spark, sf_dir))).cache()
    merged = upsert.ledger_upsert(ledger, valid).cache()
    ids = {r.entry_id for r in ledger.select("entry_id").distinct().collect()}
    ids |= {r.entry_id for r in valid.select("entry_id").distinct().collect()}
    rows = merged.collect()
    assert len(rows) == len(ids) == len({r.entry_id for r in rows})
    winners = {}
    for r in valid.collect():
        if r.entry_id not in winners or (r.received_at, r.line_id) > winners[r.entry_id][0]:
            winners[r.entry_id] = ((r.received_at, r.line_id), r)
    for r in rows:
        if r.entry_id in winners:
            w = winners[r.entry_id][1]
            assert (r.source, r.amount, r.transaction_type, r.arrived_at) == ("upload", w.amount, w.transaction_type, w.received_at)
        else:
            assert r.source == "ledger"
    again = upsert.ledger_upsert(merged, valid, arrived="arrived_at").drop("source")
    assert sorted(again.collect()) == sorted(merged.drop("source").collect())


def test_delivery_report_adds_up(spark, odd_dir):
    for r in ingest.file_delivery_report(spark, odd_dir).collect():
        assert r.lines == r.deliveries + r.blank + r.valid + r.rejected


def test_correction_audit_lists_changed_fields(spark, sf_dir):
    for r in ingest.correction_audit(spark, sf_dir).collect():
        expect = [name for name, old, new in (("amount", r.old_amount, r.new_amount),
                                              ("transaction_type", r.old_type, r.new_type),
                                              ("user_id", r.old_user_id, r.new_user_id)) if old != new]
        assert r.changed == expect and r.versions >= 1

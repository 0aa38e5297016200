"""CSV exports read by header name, with quoted labels, into the declared schema."""

import datetime as dt
import decimal

import pytest

from ledgercast.operators import ledger
from ledgercast.operators.lookups import checked_lookups
from ledgercast.sources.tables import LedgerTables


def write(path, text):
    path.write_text(text)
    return str(path)


def test_csv_exports_round_trip(spark, tmp_path):
    # Made-up export files for the test: reordered ledger columns, the original amount
    # header, an empty merchant code and quoted labels with commas and quotes.
    led = write(tmp_path / "ledger.csv",
                "user_id,transaction_type,transaction_date,amount_n26_currency,mcc_group,dataset_transaction,"
                "dataset_user\nu1,AF,2016-02-10,100.5,,training,training\nu1,NF,2016-02-11,20,2,training,training\n")
    types = write(tmp_path / "types.csv",
                  'type,explanation,direction,agent\nAF,"Salary, monthly",In,Bank\nNF,"Card ""tap"" purchase",Out,Card\n')
    groups = write(tmp_path / "mcc.csv", 'mcc_group,explanation\n2,"Rent, Power"\n')
    t = LedgerTables.from_csv(spark, led, types, groups)
    rows = t.ledger.collect()
    assert [(r.user_id, r.transaction_date, r.amount, r.mcc_group) for r in rows] == [
        ("u1", dt.date(2016, 2, 10), decimal.Decimal("100.50"), None),
        ("u1", dt.date(2016, 2, 11), decimal.Decimal("20.00"), 2)]
    assert None not in {r.entry_id for r in rows} and len({r.entry_id for r in rows}) == 2
    labels = {r.type: r.explanation for r in t.entry_types.collect()}
    assert labels == {"AF": "Salary, monthly", "NF": 'Card "tap" purchase'}
    assert t.merchant_groups.first().explanation == "Rent, Power"
    lk = checked_lookups(t.entry_types, t.merchant_groups)
    enriched = ledger.with_merchant_labels(ledger.with_types(t.ledger, lk), lk).collect()
    assert sorted(r.mcc_label for r in enriched) == ["Rent, Power", "non-card"]


def test_bad_dates_fail_the_read(spark, tmp_path):
    # Made-up export with an impossible date.
    led = write(tmp_path / "bad.csv", "user_id,transaction_date,transaction_type,amount\nu1,2016-02-30,AF,1\n")
    types = write(tmp_path / "t.csv", "type,explanation,direction,agent\nAF,Salary,In,Bank\n")
    groups = write(tmp_path / "g.csv", "mcc_group,explanation\n1,Cash\n")
    with pytest.raises(Exception):
        LedgerTables.from_csv(spark, led, types, groups).ledger.collect()

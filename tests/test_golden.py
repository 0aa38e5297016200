"""A 17-row ledger with worked answers, in corrected and parity semantics."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgercast.functions.columns import EXPENSE, INCOME
from ledgercast.operators import features, ledger
from ledgercast.operators.lookups import checked_lookups

# Made-up transactions for the test; users first appear out of key order.
GOLDEN = """u3,2016-02-05,AF,100,
u3,2016-06-05,AF,100,
u3,2016-06-06,NF,30,2
u3,2016-07-05,AF,120,
u1,2016-02-10,NF,10,3
u1,2016-03-01,AF,50,
u1,2016-03-10,NO,20,1
u1,2016-04-01,AF,90,
u1,2016-04-10,NF,40,7
u1,2016-05-01,AF,60,
u1,2016-05-10,AO,80,
u1,2016-06-01,RF,10,5
u1,2016-06-10,NF,25,2
u1,2016-06-30,NF,15,2
u1,2016-07-01,AO,70,
u2,2016-03-15,RJ,500,2
u4,2016-05-20,ZZ,40,"""

TYPES = [("AF", "Salary", "In", "Bank"), ("RF", "Refund", "In", "Card"), ("RO", "Cash deposit", "In", "Partner"),
         ("AO", "Standing order", "Out", "Bank"), ("NF", "Card purchase", "Out", "Card"),
         ("NO", "Cash withdrawal", "Out", "Card"), ("RJ", "Declined", "-", "Card"),
         ("XX", "Never used", "Out", "Other")]
GROUPS = [(1, "Cash"), (2, "Food"), (3, "Bars/(Cafes)"), (4, "Rent, Power"), (5, "Misc."), (6, "Fuel")]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for i, line in enumerate(GOLDEN.splitlines(), start=1):
        user, day, code, amount, mcc = line.split(",")
        rows.append((i, user, dt.date.fromisoformat(day), code, amount, int(mcc) if mcc else None,
                     "training", "training", dt.datetime(2016, 8, 1)))
    df = spark.createDataFrame(rows, "entry_id bigint, user_id string, transaction_date date, transaction_type string, "
                                     "amount string, mcc_group int, dataset_transaction string, dataset_user string, "
                                     "ingested_at timestamp_ntz")
    df = df.withColumn("amount", df["amount"].cast("decimal(18,2)"))
    types = spark.createDataFrame(TYPES, "type string, explanation string, direction string, agent string")
    groups = spark.createDataFrame(GROUPS, "mcc_group int, explanation string")
    return df, checked_lookups(types, groups)


EXPECTED = {
    ("u1", INCOME): ([0, 50, 90, 60, 10], 0, 42, (0, 0), (1, 1), (1, 1)),
    ("u1", EXPENSE): ([10, 20, 40, 80, 40], 70, 38, (0, 0), (1, 0), (1, 1)),
    ("u3", INCOME): ([100, 0, 0, 0, 100], 120, 40, (0, 0), (0, 0), (0, 0)),
    ("u3", EXPENSE): ([0, 0, 0, 0, 30], 0, 6, (0, 0), (0, 0), (0, 0)),
    ("u2", INCOME): ([0] * 5, 0, 0, (1, 1), (0, 0), (0, 0)),
    ("u4", EXPENSE): ([0] * 5, 0, 0, (1, 1), (0, 0), (0, 0)),
}


@pytest.mark.parametrize("user,direction", sorted(EXPECTED))
def test_corrected_features(golden, user, direction):
    df, lk = golden
    row = {r.user_id: r for r in features.direction_features(df, lk, direction).collect()}[user]
    months, target, avg, empty, declining, unprofit = EXPECTED[(user, direction)]
    assert [row[f"m{k}"] for k in range(1, 6)] == months
    assert (row.target, row.avg) == (target, pytest.approx(avg))
    assert (row.one_empty_month, row.two_empty_month) == empty
    assert (row.desc_1_month, row.desc_2_month) == declining
    assert (row.one_unprofit_month, row.two_unprofit_month) == unprofit


def test_counts_and_roster(golden):
    df, lk = golden
    rows = {r.user_id: r for r in features.income_features(df, lk).collect()}
    assert set(rows) == {"u1", "u2", "u3", "u4"}
    assert rows["u3"].counts == {"type=Salary": 2, "agent=Bank": 2, "mcc=non-card": 2}
    assert rows["u2"].counts == {} and rows["u4"].counts == {}
    net = {r.user_id: r for r in features.net_features(df, lk).collect()}
    assert net["u4"].counts == {"mcc=non-card": 1}
    assert net["u2"].counts == {"type=Declined": 1, "agent=Card": 1, "mcc=Food": 1}


def test_credit_label(golden):
    df, lk = golden
    got = {r.user_id: (float(r.net), r.creditworthy) for r in ledger.credit_label(df, lk).collect()}
    assert got == {"u1": (-70.0, 0), "u2": (0.0, 0), "u3": (120.0, 1), "u4": (0.0, 0)}


def test_parity_semantics(golden):
    df, lk = golden
    stats = ledger.scaler_stats(df).first()
    assert stats.mean == pytest.approx(80) and stats.std == pytest.approx(110.253718, abs=1e-6)
    exp = {r.user_id: r for r in features.direction_features_reference(df, lk, EXPENSE).collect()}
    assert exp["u1"].m5 == pytest.approx(-1.088399, abs=1e-6)
    assert exp["u1"].m5 * stats.std + stats.mean == pytest.approx(-40)
    inc = {r.user_id: r for r in features.direction_features_reference(df, lk, INCOME).collect()}
    assert inc["u3"].in_out_5 == pytest.approx(-0.634899, abs=1e-6)
    assert inc["u3"].one_unprofit_month == 1
    assert inc["u3"].counts["type=Salary"] == pytest.approx(4.062019, abs=1e-6)
    p = 6 / 17
    assert inc["u2"].counts["type=Salary"] == pytest.approx(0.0)
    assert inc["u1"].counts["type=Salary"] == pytest.approx((3 - 4 * p) / math.sqrt(p * (1 - p)))


def test_short_rows_are_brought_together_before_wide_rows_are_made(spark, data_root, capsys):
    from ledgercast.plans.common import load

    t, lk = load(spark, f"{data_root}/sf0.001")
    rows = features.labelled_entries(t.ledger, lk)
    groups = [features.CountGroup("a", "In", None), features.CountGroup("b", None, None), features.CountGroup("c", "Out", None)]
    wide = features.user_aggregate(rows, [], lk.vocabulary(), groups)
    wide.explain()
    assert "REBALANCE_PARTITIONS_BY_COL" in capsys.readouterr().out
    plain = rows.groupBy("user_id").agg(F.count_if(F.col("direction") == "In").alias("a"), F.count(F.lit(1)).alias("b"),
                                        F.count_if(F.col("direction") == "Out").alias("c")).collect()
    assert sorted(plain) == sorted(wide.select("user_id", "a__rows", "b__rows", "c__rows").collect())


def test_large_vocabulary_path_gives_the_same_counts(spark, data_root, monkeypatch):
    from ledgercast.plans.common import load

    t, lk = load(spark, f"{data_root}/sf0.001")
    inline = {r.user_id: r.counts for r in features.income_features(t.ledger, lk).collect()}
    monkeypatch.setattr(features, "MAX_INLINE_KEYS", 0)
    keyed = {r.user_id: r.counts for r in features.income_features(t.ledger, lk).collect()}
    assert keyed == inline


def test_large_vocabulary_gives_the_same_parity_counts(spark, data_root, monkeypatch):
    from ledgercast.plans.common import load

    t, lk = load(spark, f"{data_root}/sf0.001")
    inline = {r.user_id: r.counts for r in features.net_features_reference(t.ledger, lk).collect()}
    monkeypatch.setattr(features, "MAX_INLINE_KEYS", 0)
    keyed = {r.user_id: r.counts for r in features.net_features_reference(t.ledger, lk).collect()}
    assert keyed.keys() == inline.keys()
    assert all(keyed[u] == pytest.approx(inline[u]) for u in inline)

"""Degenerate inputs: an empty ledger, a constant amount, saved and reloaded models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgercast.operators import features, ledger, profiling
from ledgercast.operators.lookups import checked_lookups
from ledgercast.sources.tables import LEDGER_COLUMNS, ddl


@pytest.fixture(scope="module")
def lookups(spark):
    types = spark.createDataFrame([("SAL", "Salary", "In", "Bank"), ("PUR", "Purchase", "Out", "Card")],
                                  "type string, explanation string, direction string, agent string")
    groups = spark.createDataFrame([(1, "Cash")], "mcc_group int, explanation string")
    return checked_lookups(types, groups)


def made_up_ledger(spark, rows):
    """Made-up ledger rows for the test: (entry_id, user, date, type, amount)."""
    full = [(e, u, dt.date.fromisoformat(d), t, a, None, "x", "x", dt.datetime(2016, 8, 1)) for e, u, d, t, a in rows]
    df = spark.createDataFrame(full, ddl({**LEDGER_COLUMNS, "amount": "string"}))
    return df.withColumn("amount", F.col("amount").cast("decimal(18,2)"))


def test_empty_ledger(spark, lookups):
    empty = made_up_ledger(spark, [])
    assert ledger.monthly_cashflow(empty, lookups).count() == 0
    assert features.income_features(empty, lookups).count() == 0
    stats = ledger.scaler_stats(empty).first()
    assert (stats.n, stats.mean, stats.std) == (0, None, None)
    assert profiling.amount_histogram(profiling.amount_counts(empty, lookups)).count() == 0
    assert profiling.amount_density(profiling.amount_counts(empty, lookups)).count() == 0
    summary = {r.direction: r for r in profiling.amount_summary(profiling.amount_counts(empty, lookups)).collect()}
    assert summary["In"]["count"] == 0 and summary["In"]["mean"] is None


def test_constant_amounts(spark, lookups):
    df = made_up_ledger(spark, [(1, "a", "2016-02-01", "SAL", "5.00"), (2, "b", "2016-03-01", "SAL", "5.00")])
    hist = {r.bin: r.rows for r in profiling.amount_histogram(profiling.amount_counts(df, lookups)).collect()}
    assert len(hist) == 20 and hist[0] == 2 and sum(hist.values()) == 2
    assert profiling.amount_density(profiling.amount_counts(df, lookups)).count() == 0
    assert {r.amount_z for r in ledger.scaled_amounts(df, ledger.scaler_stats(df)).collect()} == {0.0}
    s = {r.direction: r for r in profiling.amount_summary(profiling.amount_counts(df, lookups)).collect()}["In"]
    assert (s["count"], s["std"], s["p25"], s["p50"], s["p75"]) == (2, 0.0, 5.0, 5.0, 5.0)


def test_window_across_a_year_boundary(spark, lookups):
    from ledgercast.window import FeatureWindow

    # Made-up rows from October to March with November empty for everyone.
    df = made_up_ledger(spark, [(1, "a", "2015-10-05", "SAL", "10.00"), (2, "a", "2015-12-05", "SAL", "30.00"),
                                (3, "a", "2016-01-05", "SAL", "40.00"), (4, "a", "2016-02-05", "SAL", "50.00"),
                                (5, "a", "2016-03-05", "SAL", "60.00")])
    window = FeatureWindow(dt.date(2016, 2, 1), 5)
    assert window.periods == [dt.date(2015, 10, 1), dt.date(2015, 11, 1), dt.date(2015, 12, 1),
                              dt.date(2016, 1, 1), dt.date(2016, 2, 1)]
    row = features.income_features(df, lookups, window).first()
    assert [row.m1, row.m2, row.m3, row.m4, row.m5, row.target] == [10.0, 0.0, 30.0, 40.0, 50.0, 60.0]
    assert row.avg == pytest.approx(26.0)


def test_repeated_lookup_key_stops_the_job(spark):
    from ledgercast.operators.lookups import LookupKeyError, dimension_key_check

    types = spark.createDataFrame([("SAL", "Salary", "In", "Bank"), ("SAL", "Wages", "In", "Bank"),
                                   (None, "Unknown", "-", "Bank")],
                                  "type string, explanation string, direction string, agent string")
    groups = spark.createDataFrame([(1, "Cash")], "mcc_group int, explanation string")
    check = {r.table_name: r for r in dimension_key_check(types, groups).collect()}
    assert (check["entry_types"].rows, check["entry_types"].distinct_keys, check["entry_types"].null_keys,
            check["entry_types"].repeated_keys, check["entry_types"].passed) == (3, 1, 1, 1, False)
    assert check["merchant_groups"].passed
    with pytest.raises(LookupKeyError):
        checked_lookups(types, groups)

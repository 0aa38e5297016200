"""Profiles of few short columns keep all shuffle partitions, so that no task remembers many entries."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgercast.operators import ledger as ops
from ledgercast.operators import profiling, reports
from ledgercast.operators.lookups import checked_lookups

PROFILES = {
    "scaler_stats": lambda ledger, lookups: ops.scaler_stats(ledger),
    "scaled_amounts": lambda ledger, lookups: ops.scaled_amounts(ledger, ops.scaler_stats(ledger)),
    "directed_amounts": profiling.directed_amounts,
    "approx_amount_quantiles": reports.approx_amount_quantiles,
    "category_counts": profiling.category_counts,
}


@pytest.mark.parametrize("name", PROFILES)
def test_copies_are_removed_in_all_shuffle_partitions(spark, capsys, name):
    day = dt.date(2016, 3, 1)
    rows = [(i // 2, "u", day, "A", Decimal(i // 2), 1) for i in range(40)]
    ledger = spark.createDataFrame(rows, "entry_id long, user_id string, transaction_date date, transaction_type string, "
                                         "amount decimal(18,2), mcc_group int")
    lookups = checked_lookups(
        spark.createDataFrame([("A", "a", "In", "Bank")], "type string, explanation string, direction string, agent string"),
        spark.createDataFrame([(1, "shops")], "mcc_group int, explanation string"))
    found = PROFILES[name](ledger, lookups)
    found.explain()
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert f", {partitions}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert found.count() == {"scaler_stats": 1, "approx_amount_quantiles": 7, "category_counts": 4}.get(name, 20)

"""Versions of ledger entries, and shortfalls within months."""

import datetime as dt

import pytest
from compare import assert_same, duck, rows_of_spark
from ledgercast.plans import ledger
from ledgercast.plans.sql import reference_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_shortfalls_within_months(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = ledger.monthly_cash_shortfall(spark, path)
    assert_same(found, duck(path), reference_sql("monthly_cash_shortfall"))
    net = ["user_id", "period", "net"]
    assert rows_of_spark(found, net) == rows_of_spark(ledger.monthly_cashflow(spark, path), net)

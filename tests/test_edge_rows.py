"""Rows at the edge of what jobs accept: inactive users, exports without ids, line breaks, constant amounts."""

import datetime as dt

from pyspark.sql import functions as F

from ledgercast.operators import features, ledger, reports
from ledgercast.operators.lookups import checked_lookups
from ledgercast.sources.tables import UPLOAD_COLUMNS, LedgerTables, ddl
from ledgercast.sources.uploads import classify_lines
from test_degenerate import lookups, made_up_ledger


def test_grids_keep_users_without_rows_in_the_window(spark, lookups):
    rows = made_up_ledger(spark, [(1, "early", "2016-03-02", "SAL", "5.00"), (2, "august", "2016-08-03", "PUR", "7.00")])
    for table in (ledger.user_month_grid(rows, lookups), reports.rolling_net_features(rows, lookups)):
        counts = {r.user_id: r["count"] for r in table.groupBy("user_id").count().collect()}
        assert counts == {"early": 6, "august": 6}


def test_csv_export_without_ids_counts_equal_purchases(spark, tmp_path):
    # Made-up export rows for the test.
    (tmp_path / "ledger.csv").write_text(
        "user_id,transaction_date,transaction_type,amount_n26_currency,mcc_group\n" + "u1,2016-03-02,PUR,3.50,1\n" * 2)
    (tmp_path / "types.csv").write_text("type,explanation,direction,agent\nPUR,Purchase,Out,Card\n")
    (tmp_path / "groups.csv").write_text("mcc_group,explanation\n1,Cash\n")
    tables = LedgerTables.from_csv(spark, *(str(tmp_path / f"{n}.csv") for n in ("ledger", "types", "groups")))
    lookups = checked_lookups(tables.entry_types, tables.merchant_groups)
    row = ledger.monthly_cashflow(tables.ledger, lookups).first()
    assert (float(row.expense), row.entries) == (7.0, 2)
    assert features.expense_features(tables.ledger, lookups).first().m2 == 7


def test_fields_that_end_in_a_line_break_are_rejected(spark):
    header = "entry_id,user_id,transaction_date,transaction_type,amount,mcc_group"
    lines = [header, "1,u,2016-03-02,PUR,1.50,3", "1,u,2016-03-02,PUR,1.50,3\r", '1,u,2016-03-02,PUR,1.50,"3"\r',
             '1,u,2016-03-02,PUR,"1.50\n",3']
    rows = [(i, "made-up.csv", i + 1, dt.datetime(2016, 3, 3), line) for i, line in enumerate(lines)]
    found = classify_lines(spark.createDataFrame(rows, ddl(UPLOAD_COLUMNS)))
    assert [r.line_id for r in found.where(F.col("reason").isNull()).collect()] == [1]


def test_constant_amounts_give_zero_cells(spark, lookups):
    rows = made_up_ledger(spark, [(i, "u", f"2016-0{m}-02", "SAL", "0.10") for i, m in enumerate((3, 4, 6))])
    row = features.direction_features_reference(rows, lookups, "In").first()
    assert [row[f"m{k}"] for k in range(1, 6)] == [0] * 5 and row.one_empty_month == 1

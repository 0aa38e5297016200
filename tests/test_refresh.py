"""CSV exports, refreshed cash flow and recurring payments against plain versions."""

import calendar
import datetime as dt
from collections import defaultdict

import pytest
from compare import norm, rows_of_spark
from pyspark.sql import functions as F

from ledgercast.operators.recurring import recurring_payments
from ledgercast.plans import exports, features, ingest, ledger
from ledgercast.sources.tables import LEDGER_COLUMNS, ddl, read_csv_table, write_csv_table


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_features_of_a_csv_export_equal_those_of_the_tables(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    got = exports.csv_export_feature_job(spark, path, str(tmp_path))
    want = features.income_features(spark, path)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)
    assert {p.name for p in tmp_path.iterdir()} == {"csv", "income_features", "expense_features", "net_features"}


def test_csv_files_keep_every_value(spark, tmp_path):
    # Made-up labels with all that CSV files tend to lose.
    labels = [None, "", " ", "AF ", "\tx", 'say "hi", ok', "naïve – 日本", '"', "a\\b", "\\", "NULL", "null", "#x"]
    rows = [(label, dt.date(2016, 2, 29) if i % 2 else None, i) for i, label in enumerate(labels)]
    write_csv_table(spark.createDataFrame(rows, "label string, day date, n int"), f"{tmp_path}/t")
    back = read_csv_table(spark, f"{tmp_path}/t", {"label": "string", "day": "date", "n": "int"})
    assert sorted(map(tuple, back.collect()), key=lambda r: r[2]) == rows
    with pytest.raises(Exception, match="line break"):
        write_csv_table(spark.createDataFrame([("a\nb",)], "label string"), f"{tmp_path}/u")


def test_equal_lines_of_an_export_all_count(spark, sf_dir, tmp_path):
    source = ledger.LedgerTables.load(spark, sf_dir)
    day = dt.date(2016, 6, 3)
    twice = spark.createDataFrame([(i, "u", day, "SAL", 5, None, "t", "t", None) for i in (1, 2)], ddl(LEDGER_COLUMNS).replace(
        "decimal(18,2)", "int")).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    write_csv_table(twice.drop("entry_id", "ingested_at"), f"{tmp_path}/csv/ledger")
    write_csv_table(source.entry_types, f"{tmp_path}/csv/entry_types")
    write_csv_table(source.merchant_groups, f"{tmp_path}/csv/merchant_groups")
    row = exports.csv_features(spark, f"{tmp_path}/csv", str(tmp_path)).first()
    assert (row.m5, row.counts["agent=Bank"]) == (10.0, 2)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_refreshed_cashflow_equals_a_new_sum(spark, request, folder, tmp_path):
    path, runs = request.getfixturevalue(folder), [str(tmp_path / n) for n in ("first", "second")]
    changed = {(r.user_id, r.period): tuple(r)[2:] for r in ingest.cashflow_refresh_job(spark, path, runs[0]).collect()}

    def sums(df):
        return {(r.user_id, r.period): (r.income, r.expense, r.entries) for r in df.collect()}

    old = sums(ledger.monthly_cashflow(spark, path))
    merged = spark.read.parquet(f"{runs[0]}/merged")
    tables, lookups = ledger.load(spark, path)
    new = sums(ledger.ops.monthly_cashflow(merged, lookups))
    none = (0, 0, 0)
    want = {k: tuple(x for pair in zip(old.get(k, none), new.get(k, none)) for x in pair)
            for k in old.keys() | new.keys() if old.get(k, none) != new.get(k, none)}
    assert changed == want and changed
    assert sums(spark.read.parquet(f"{runs[0]}/monthly_cashflow")) == new
    again = ingest.cashflow_refresh_job(spark, path, runs[1], state_dir=runs[0])
    assert again.count() == 0
    assert sums(spark.read.parquet(f"{runs[1]}/monthly_cashflow")) == new


def plain_recurring(rows, directions):
    paid, total, last, first = defaultdict(list), defaultdict(int), {}, {}
    for user, code, day in rows:
        last[user] = max(last.get(user, day), day)
        if directions.get(code) in ("In", "Out"):
            paid[user, code, day.day].append(day)
            total[user, code] += 1
    out = []
    for (user, code, day), dates in paid.items():
        months = {d.replace(day=1) for d in dates}
        if len(months) < 3 or 4 * len(dates) < total[user, code]:
            continue
        month, missed = min(months), []
        while month <= last[user]:
            length = calendar.monthrange(month.year, month.month)[1]
            if day <= length and month not in months and min(dates) <= month.replace(day=day) <= last[user]:
                missed.append(month)
            month = (month + dt.timedelta(days=31)).replace(day=1)
        out.append((user, code, day, len(months), tuple(map(norm, missed))))
    return sorted(out)


def test_recurring_payments(spark, sf_dir):
    # Made-up users who are paid on the last days of the month, in a leap year and the year before.
    tables, lookups = ledger.load(spark, sf_dir)
    days = [dt.date(y, m, d) for y, m, d in ((2015, 12, 31), (2016, 1, 31), (2016, 3, 31), (2016, 7, 31), (2016, 1, 29), (2016, 2, 29),
                                             (2016, 4, 29), (2015, 1, 30), (2015, 3, 30), (2015, 6, 30), (2015, 6, 30))]
    rows = [(f"u{i % 2}", code, day) for i in range(2) for code in ("SAL", "zz") for day in days]
    rows += [("u1", "SAL", dt.date(2016, 8, 30)), ("u0", "none", dt.date(2016, 8, 31))]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "entry_id long, user_id string, transaction_type string, "
                                  "transaction_date date").withColumn("amount", F.lit(None).cast("decimal(18,2)"))
    directions = {r.type: r.direction for r in tables.entry_types.collect()}
    columns = ["user_id", "transaction_type", "day", "paid_months", "missed_months"]
    got = recurring_payments(table.unionByName(table), lookups)
    assert sorted(rows_of_spark(got, columns)) == plain_recurring(rows, directions) != []
    real = ledger.ops.dated_entries(tables.ledger, ["entry_id", "user_id", "transaction_type", "transaction_date"]).drop("entry_id")
    want = plain_recurring([tuple(r) for r in real.collect()], directions)
    assert sorted(rows_of_spark(ledger.recurring_payments(spark, sf_dir), columns)) == want
    assert any(r[4] for r in want)

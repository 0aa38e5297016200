"""Quality, report and profile jobs against their reference SQL."""

import pytest
from compare import duck

from ledgercast.plans import reports

JOBS = {
    "dimension_key_check": reports.dimension_key_check,
    "unknown_type_codes": reports.unknown_type_codes,
    "unmatched_merchant_codes": reports.unmatched_merchant_codes,
    "data_quality_report": reports.data_quality_report,
    "late_arrivals": reports.late_arrivals,
    "close_vs_final_totals": reports.close_vs_final_totals,
    "daily_arrivals": reports.daily_arrivals,
    "agent_monthly_totals": reports.agent_monthly_totals,
    "merchant_group_monthly_spend": reports.merchant_group_monthly_spend,
    "monthly_active_users": reports.monthly_active_users,
    "cohort_net_by_first_month": reports.cohort_net_by_first_month,
    "rolling_net_features": reports.rolling_net_features,
    "top_users_by_volume": reports.top_users_by_volume,
    "value_counts": reports.value_counts,
    "null_counts": reports.null_counts,
    "constant_columns": reports.constant_columns,
    "amount_summary": reports.amount_summary,
    "category_counts": reports.category_counts,
    "amount_histogram": reports.amount_histogram,
    "small_amount_histogram": reports.small_amount_histogram,
    "amount_density": reports.amount_density,
    "flag_summary": reports.flag_summary,
    "feature_drift": reports.feature_drift,
}


def test_approx_distinct_users_within_bound(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(con.execute(
        "SELECT CAST(date_trunc('month', transaction_date) AS DATE), COUNT(DISTINCT user_id) "
        "FROM ledger_entries WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1").fetchall())
    got = {r.period: r.users_estimate for r in reports.approx_distinct_users_by_month(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert got[p] == n if n < 100 else abs(got[p] - n) <= 0.05 * n


def test_approx_quantiles_rank_bound(spark, sf_dir):
    con = duck(sf_dir)
    rows = reports.approx_amount_quantiles(spark, sf_dir).collect()
    assert {r.direction for r in rows} == {"In", "Out"}
    for r in rows:
        values = [float(v) for (v,) in con.execute(
            "WITH b AS (SELECT DISTINCT entry_id, transaction_type, amount FROM ledger_entries) "
            "SELECT b.amount FROM b JOIN entry_types e ON b.transaction_type = e.type "
            f"WHERE e.direction = '{r.direction}' AND b.amount IS NOT NULL ORDER BY 1").fetchall()]
        n, v = len(values), float(r.value)
        first = values.index(v) + 1
        last = n - values[::-1].index(v)
        target = r.q * n
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_flag_summary_matches_feature_tables(spark, sf_dir):
    from ledgercast.plans import features
    got = {(r.feature_table, r.flag): (r.users, r.share) for r in reports.flag_summary(spark, sf_dir).collect()}
    for name, job in (("income", features.income_features), ("expense", features.expense_features)):
        df = job(spark, sf_dir).toPandas()
        for f in ["one_empty_month", "two_empty_month", "desc_1_month", "desc_2_month",
                  "one_unprofit_month", "two_unprofit_month"]:
            users = int((df[f] == 1).sum())
            assert got[(name, f)] == (users, pytest.approx(users / len(df)))


def test_feature_drift_matches_feature_tables(spark, sf_dir):
    from ledgercast.plans import features
    tr = features.income_features(spark, sf_dir).toPandas()
    sc = features.forecast_income_features(spark, sf_dir).toPandas()
    for r in reports.feature_drift(spark, sf_dir).collect():
        assert r.train_mean == pytest.approx(tr[r.feature].mean())
        assert r.train_std == pytest.approx(tr[r.feature].std(ddof=0))
        assert r.score_mean == pytest.approx(sc[r.feature].mean())
        assert r.score_std == pytest.approx(sc[r.feature].std(ddof=0))

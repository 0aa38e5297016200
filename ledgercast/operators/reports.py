"""Monthly business reports over the cleaned ledger.

Each report is a partial-then-final aggregate; the two-level ones (active
users, cohorts) first reduce to one row per user and month, which bounds the
second shuffle by users times months whatever the row skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgercast.functions.columns import EXPENSE, INCOME, flag, money, signed_amount, zero_money
from ledgercast.operators import features as feat
from ledgercast.operators.ledger import (
    distinct_entries, enriched_ledger, roster_entries, typed_entries)
from ledgercast.operators.lookups import Lookups
from ledgercast.session import shared_dir
from ledgercast.window import FeatureWindow, add_months


def agent_monthly_totals(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Per month, channel (agent) and direction: rows, distinct users and amount, known codes only."""
    rows = enriched_ledger(ledger, lookups).where(F.col("direction").isNotNull())
    return rows.groupBy("period", "agent", "direction").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(money(F.sum("amount")), zero_money()).alias("amount"),
    )


def merchant_group_monthly_spend(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Monthly Out spending per merchant label, with its share of the month's total spend.

    The share's window runs over the aggregated table (months times labels),
    not over ledger rows.
    """
    rows = enriched_ledger(ledger, lookups).where(F.col("direction") == EXPENSE)
    out = rows.groupBy("period", "mcc_label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(money(F.sum("amount")), zero_money()).alias("spend"),
    )
    month_total = F.sum("spend").over(Window.partitionBy("period"))
    return out.withColumn("share", F.try_divide(F.col("spend").cast("double"),
                                                F.nullif(month_total.cast("double"), F.lit(0.0))))


def user_months(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """One row per user and active month: In/Out presence and net flow."""
    rows = typed_entries(ledger, lookups)
    return rows.groupBy("user_id", "period").agg(
        F.max(flag(F.col("direction") == INCOME)).alias("has_income"),
        F.max(flag(F.col("direction") == EXPENSE)).alias("has_expense"),
        money(F.sum(signed_amount())).alias("net"),
    )


def monthly_active_users(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Per month: active users, users with income, users with expense, users netting positive."""
    um = user_months(ledger, lookups)
    return um.groupBy("period").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("has_income") == 1).alias("with_income"),
        F.count_if(F.col("has_expense") == 1).alias("with_expense"),
        F.count_if(F.col("net") > 0).alias("net_positive"),
    )


def cohort_net_by_first_month(ledger: DataFrame, lookups: Lookups) -> DataFrame:
    """Users grouped by first active month, with each later month's active members and net flow.

    The first month is a window over each user's few monthly rows; a cohort's
    size is its number of users in that month.
    """
    um = user_months(ledger, lookups)
    um = um.withColumn("cohort", F.min("period").over(Window.partitionBy("user_id")))
    shared_dir(ledger.sparkSession)
    cohorts = um.groupBy("cohort", "period").agg(
        F.count(F.lit(1)).alias("users"), money(F.sum("net")).alias("net")).checkpoint()
    sizes = cohorts.where(F.col("period") == F.col("cohort")).select("cohort", F.col("users").alias("cohort_size"))
    return cohorts.join(sizes, "cohort").select("cohort", "period", "cohort_size", "users", "net")


def rolling_net_features(ledger: DataFrame, lookups: Lookups,
                         first: dt.date = dt.date(2016, 2, 1), months: int = 6) -> DataFrame:
    """Per roster user and window month: net, previous net, change and trailing three-month mean.

    Built from one wide per-user aggregate, so lags are plain column
    arithmetic and no sort is needed.
    """
    periods = [add_months(first, k) for k in range(months)]
    rows = roster_entries(ledger, lookups,
                          ["entry_id", "user_id", "transaction_date", "transaction_type", "amount"])
    wide = rows.groupBy("user_id").agg(*[
        F.sum(F.when(F.col("period") == F.lit(p), signed_amount())).alias(f"net_{k}")
        for k, p in enumerate(periods)])
    nets = [F.coalesce(money(F.col(f"net_{k}")), zero_money()) for k in range(months)]
    cells = []
    for k, p in enumerate(periods):
        prev = nets[k - 1] if k else F.lit(None).cast("decimal(28,2)")
        change = money(nets[k] - prev) if k else F.lit(None).cast("decimal(28,2)")
        trail = nets[max(0, k - 2):k + 1]
        avg3 = sum((c.cast("double") for c in trail[1:]), trail[0].cast("double")) / F.lit(float(len(trail)))
        cells.append(F.struct(F.lit(p).alias("period"), nets[k].alias("net"), prev.alias("prev_net"),
                              change.alias("change"), avg3.alias("avg_3")))
    return wide.select("user_id", F.inline(F.array(*cells)))


NUMERIC_FEATURES = (["m1", "m2", "m3", "m4", "m5", "avg"] + feat.FLAG_COLUMNS
                    + [f"diff_avg_{k}" for k in range(1, 6)] + [f"in_out_{k}" for k in range(1, 6)]
                    + feat.UNPROFIT_COLUMNS)


def _two_windows(ledger: DataFrame, lookups: Lookups, direction: str, train: FeatureWindow,
                 score: FeatureWindow) -> tuple[DataFrame, DataFrame]:
    """Training and scoring feature tables (without counts) projected from one aggregate."""
    months = train.periods + [train.target] + score.periods + [score.target]
    agg = feat.monthly_table(ledger, lookups, months)
    return (agg.select(*feat.direction_feature_columns(train, direction, None, [])),
            agg.select(*feat.direction_feature_columns(score, direction, None, [], False)))


def feature_drift(ledger: DataFrame, lookups: Lookups, train: FeatureWindow = FeatureWindow(),
                  score: FeatureWindow = FeatureWindow().shifted(1)) -> DataFrame:
    """Per income feature: mean and population deviation in the training and scoring windows, and the shift.

    Both windows come from one monthly aggregate, and each side's moments
    are one global aggregate over it.
    """
    tr, sc = _two_windows(ledger, lookups, INCOME, train, score)

    def moments(df):
        return df.agg(*[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in NUMERIC_FEATURES],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"std_{c}") for c in NUMERIC_FEATURES])

    def cells(df, side):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(f"mean_{c}").alias(f"{side}_mean"),
                     F.col(f"std_{c}").alias(f"{side}_std")) for c in NUMERIC_FEATURES])))

    out = cells(moments(tr), "train").join(cells(moments(sc), "score"), "feature")
    shift = F.when(F.col("train_std") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("score_mean") - F.col("train_mean")) / F.col("train_std"))
    return out.select("feature", "train_mean", "train_std", "score_mean", "score_std", shift.alias("shift"))


def flag_summary(ledger: DataFrame, lookups: Lookups, window: FeatureWindow = FeatureWindow()) -> DataFrame:
    """How many users carry each warning flag in the income and expense tables, and their share.

    Both tables are projected from one monthly aggregate.
    """
    flags = feat.FLAG_COLUMNS + feat.UNPROFIT_COLUMNS
    agg = feat.monthly_table(ledger, lookups, window.periods + [window.target])
    parts = []
    for name, direction in (("income", INCOME), ("expense", EXPENSE)):
        df = agg.select(*feat.direction_feature_columns(window, direction, None, []))
        one = df.agg(F.count(F.lit(1)).alias("roster"),
                     *[F.count_if(F.col(f) == 1).alias(f) for f in flags])
        cells = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("users")) for f in flags])
        parts.append(one.select(F.lit(name).alias("feature_table"), "roster", F.inline(cells)))
    out = parts[0].unionByName(parts[1])
    share = F.when(F.col("roster") == 0, F.lit(None).cast("double")).otherwise(
        F.col("users") / F.col("roster"))
    return out.select("feature_table", "flag", "users", share.alias("share"))


def approx_distinct_users_by_month(ledger: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct active users per month from mergeable HLL sketches.

    The sketch keeps exact coupons while a month is small, so counts below a
    few hundred are exact; beyond that the relative error is about
    1.04/sqrt(2**lg_config_k) (under 1% at the default).  Copies need no
    removal: a repeated user does not change a distinct count.
    """
    rows = ledger.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    rows = rows.select("user_id", F.trunc("transaction_date", "month").alias("period"))
    sk = rows.groupBy("period").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    return sk.select("period", F.hll_sketch_estimate("sketch").cast("bigint").alias("users_estimate"))


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_amount_quantiles(ledger: DataFrame, lookups: Lookups, quantiles=QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate amount percentiles per direction with rank error about 1/accuracy of n."""
    rows = distinct_entries(ledger.select("entry_id", "transaction_type", "amount"), merge=False)
    types = lookups.entry_types.select("type", "direction")
    rows = rows.join(types, rows["transaction_type"] == types["type"])
    rows = rows.where(F.col("direction").isin(INCOME, EXPENSE) & F.col("amount").isNotNull())
    q = rows.groupBy("direction").agg(
        F.percentile_approx("amount", quantiles, accuracy).alias("values"))
    cells = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("q"),
                         F.col("values").alias("value"))
    return q.select("direction", F.inline(cells)).select(
        "direction", "q", F.col("value").cast("decimal(18,2)").alias("value"))


def top_users_by_volume(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most entries, ranked, with their share of all entries.

    The top-k runs as a per-partition take-ordered and merge, and the total is
    one scalar aggregate.
    """
    rows = distinct_entries(ledger.where(F.col("user_id").isNotNull()).select("entry_id", "user_id"))
    shared_dir(ledger.sparkSession)
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("entries")).checkpoint()
    total = per_user.agg(F.sum("entries")).first()[0] or 0
    top = per_user.orderBy(F.desc("entries"), F.asc("user_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("entries"), F.asc("user_id")))
    share = F.lit(None).cast("double") if not total else F.col("entries") / F.lit(float(total))
    return top.select(rank.cast("int").alias("rank"), "user_id", "entries", share.alias("share"))

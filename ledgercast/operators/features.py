"""Per-user feature tables for training and forecasting.

All tables come from one wide per-user aggregate over the cleaned ledger:
monthly income and expense sums (exact decimals) for the months of a window,
and per-category row counts.  The category vocabulary comes from the two
lookup tables (proven small), so counting is a fixed set of conditional
counts in the same aggregate.  Short rows are brought together by user first, so
that almost every user has a single wide row when these are shuffled.  A user with
a large share of all rows is split over tasks, and costs one wide row in each.

Two semantics are offered:

* corrected (the default tables): currency sums, plain counts over the
  feature months only, ``in_out = income - expense``;
* parity (the ``*_reference`` tables): amounts and indicators scaled over
  all rows before summing, ``in_out = expense - income`` (flipped sign), and
  counts over all months including the target, for parity with the original
  analysis.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.functions.columns import EXPENSE, INCOME, NON_CARD, flag, money, month_start, row_keys
from ledgercast.operators.ledger import distinct_entries
from ledgercast.operators.lookups import Lookups
from ledgercast.session import shared_dir
from ledgercast.window import FeatureWindow

FLAG_COLUMNS = ["one_empty_month", "two_empty_month", "desc_1_month", "desc_2_month"]
UNPROFIT_COLUMNS = ["one_unprofit_month", "two_unprofit_month"]


def labelled_entries(ledger: DataFrame, lookups: Lookups, with_null_users: bool = False) -> DataFrame:
    """Each entry once with direction, type label, agent, merchant label and month.

    Rows keep a null date (``period`` is then null) so that every user of the
    roster gets a feature row; monthly conditions leave such rows out.  Rows of
    one user stand together, except that Spark splits partitions that are too large.
    """
    rows = ledger if with_null_users else ledger.where(F.col("user_id").isNotNull())
    columns = ["entry_id", "user_id", "transaction_date", "transaction_type", "amount", "mcc_group"]
    rows = distinct_entries(rows.select(*[c for c in columns if c in ledger.columns]))
    # By a hash: Spark never splits partitions that the grouping by user could use as they are.
    rows = rows.drop("entry_id").withColumn("near", F.hash("user_id")).hint("rebalance", "near").drop("near")
    types = lookups.types
    rows = rows.join(types, rows["transaction_type"] == types["type"], "left").drop("type")
    rows = rows.join(lookups.groups, "mcc_group", "left")
    return rows.select(
        "user_id", "amount", "direction", "type_label", "agent",
        F.coalesce(F.col("mcc_label"), F.lit(NON_CARD)).alias("mcc_label"),
        "transaction_date", month_start("transaction_date").alias("period"),
    )


def key_match(key: str) -> Column:
    """True where a labelled row carries the category key ``kind=label``."""
    kind, label = key.split("=", 1)
    column = {"type": "type_label", "agent": "agent", "mcc": "mcc_label"}[kind]
    return F.col(column) == F.lit(label)


def _tag(day) -> str:
    return f"{day.year:04d}{day.month:02d}"


@dataclass(frozen=True)
class CountGroup:
    """Conditional category counts: rows of ``direction`` (None: any) in ``periods``.

    ``periods=None`` counts rows of every month, undated rows included.
    """

    name: str
    direction: str | None
    periods: tuple | None


def user_aggregate(rows: DataFrame, periods: list, vocabulary: list[str],
                   groups: list[CountGroup] = (), with_summary: bool = False) -> DataFrame:
    """One wide row per user: monthly In/Out sums and category counts.

    ``in_<yyyymm>``/``out_<yyyymm>`` are exact sums (null when the user has
    no such rows).  ``<group>__<i>`` counts rows at vocabulary key ``i``.  With
    ``with_summary`` the row also carries the roster columns (``entries``,
    ``first_date``) and the user's amount moments (``amount_n``,
    ``amount_mean``, ``amount_m2``), from which global statistics combine
    exactly (Chan et al.'s parallel variance).
    """
    aggs = []
    if with_summary:
        x = F.col("amount").cast("double")
        aggs += [F.count(F.lit(1)).alias("entries"), F.min("transaction_date").alias("first_date"),
                 F.count("amount").alias("amount_n"), F.avg(x).alias("amount_mean"),
                 (F.var_pop(x) * F.count("amount")).alias("amount_m2")]
    for p in periods:
        in_month = F.col("period") == F.lit(p)
        for d, tag in ((INCOME, "in"), (EXPENSE, "out")):
            hit = in_month & (F.col("direction") == d)
            aggs.append(F.sum(F.when(hit, F.col("amount"))).alias(f"{tag}_{_tag(p)}"))
    inline = len(vocabulary) <= MAX_INLINE_KEYS
    if groups:
        keys = {"rows": F.lit(True)} | {i: key_match(key) for i, key in enumerate(vocabulary if inline else [])}
        packed, counts = _packed_counts(groups, keys)
        agg = rows.groupBy("user_id").agg(*aggs, *packed)
        agg = agg.select(*[c for c in agg.columns if not c.startswith("packed_")], *counts)
    else:
        agg = rows.groupBy("user_id").agg(*aggs)
    if not inline:
        for g in groups:
            agg = agg.join(_keyed_counts(rows, g), "user_id", "left")
    return agg


def _packed_counts(groups: list[CountGroup], keys: dict[str | int, Column]) -> tuple[list[Column], list[Column]]:
    """Sums that each count a key's rows for two groups, and the columns ``<group>__<key>`` read from them.

    Spark compiles an aggregate as a whole only up to a hundred columns, and is many
    times slower beyond.  So two counts share a long, 32 bits each.  Rows without a
    user may be more than that holds; they belong to no feature row and are left out.
    """
    sums, counts = [], []
    known = F.col("user_id").isNotNull()
    for k in range(0, len(groups), 2):
        pair = groups[k:k + 2]
        ones = [F.when(_group_condition(g), F.lit(1 << 32 * j)).otherwise(F.lit(0)).cast("long") for j, g in enumerate(pair)]
        both = sum(ones[1:], ones[0])
        for key, match in keys.items():
            name = f"packed_{k}_{key}"
            sums.append(F.sum(F.when(known & match, both).otherwise(F.lit(0).cast("long"))).alias(name))
            counts += [F.shiftright(name, 32 * j).bitwiseAND(F.lit((1 << 32) - 1)).alias(f"{g.name}__{key}")
                       for j, g in enumerate(pair)]
    return sums, counts


# Up to this many category keys are counted inline, in the single per-user aggregate;
# a larger vocabulary is counted by key instead.
MAX_INLINE_KEYS = 60


def _group_condition(g: CountGroup) -> Column:
    base = F.lit(True)
    if g.direction is not None:
        base = base & (F.col("direction") == g.direction)
    if g.periods is not None:
        base = base & F.col("period").isin(*[F.lit(p) for p in g.periods])
    return base


def _keyed_counts(rows: DataFrame, g: CountGroup) -> DataFrame:
    """``user_id, <group>__map``: per-key counts for a large vocabulary.

    Keys are counted with a partial aggregate on (user, key); each user's map
    then holds only keys that user has, bounded by the vocabulary.
    """
    keyed = rows.where(_group_condition(g) & F.col("user_id").isNotNull()).select(
        "user_id", F.explode(row_keys()).alias("k"))
    per_key = keyed.groupBy("user_id", "k").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "n"))).alias(f"{g.name}__map"))


def counts_map(group: str, vocabulary: list[str]) -> Column:
    """The non-zero counts of a group as ``map<string,bigint>``."""
    if len(vocabulary) > MAX_INLINE_KEYS:
        return F.coalesce(F.col(f"{group}__map"), F.create_map().cast("map<string,bigint>"))
    m = F.map_from_arrays(F.array(*[F.lit(k) for k in vocabulary]),
                          F.array(*[F.col(f"{group}__{i}") for i in range(len(vocabulary))]))
    return F.map_filter(m, lambda k, v: v > 0)


def _money_or_zero(c: str) -> Column:
    return F.coalesce(money(F.col(c)), F.lit(0).cast("decimal(28,2)"))


def _trend_columns(values: list[Column], nets: list[Column]) -> list[Column]:
    """avg, emptiness and decline flags, deviations from avg, net flow and unprofit flags.

    ``values`` and ``nets`` are exact decimals oldest to newest; flags compare
    them exactly, and the outputs are doubles.
    """
    n = len(values)
    m = values
    avg = sum((v.cast("double") for v in m[1:]), m[0].cast("double")) / F.lit(float(n))
    cols = [v.cast("double").alias(f"m{k}") for k, v in enumerate(m, start=1)]
    return cols, avg, [
        flag(m[-1] == 0).alias("one_empty_month"),
        flag((m[-2] == 0) & (m[-1] == 0)).alias("two_empty_month"),
        flag(m[-1] < m[-2]).alias("desc_1_month"),
        flag((m[-1] < m[-2]) & (m[-2] < m[-3])).alias("desc_2_month"),
    ], [
        flag(nets[-1] < 0).alias("one_unprofit_month"),
        flag((nets[-2] < 0) & (nets[-1] < 0)).alias("two_unprofit_month"),
    ]


def direction_feature_columns(window: FeatureWindow, direction: str, count_group: str | None,
                              vocabulary: list[str], with_target: bool = True) -> list[Column]:
    """Select list turning a :func:`user_aggregate` row into the feature row."""
    tag = "in" if direction == INCOME else "out"
    values = [_money_or_zero(f"{tag}_{_tag(p)}") for p in window.periods]
    nets = [money(_money_or_zero(f"in_{_tag(p)}") - _money_or_zero(f"out_{_tag(p)}"))
            for p in window.periods]
    month_cols, avg, flags, unprofit = _trend_columns(values, nets)
    n = window.months
    cols = [F.col("user_id")] + month_cols
    if with_target:
        cols.append(_money_or_zero(f"{tag}_{_tag(window.target)}").cast("double").alias("target"))
    cols.append(avg.alias("avg"))
    cols += flags
    cols += [(values[k - 1].cast("double") - avg).alias(f"diff_avg_{k}") for k in range(1, n + 1)]
    cols += [nets[k - 1].cast("double").alias(f"in_out_{k}") for k in range(1, n + 1)]
    cols += unprofit
    if count_group is not None:
        cols.append(counts_map(count_group, vocabulary).alias("counts"))
    return cols


def net_feature_columns(window: FeatureWindow, count_group: str | None, vocabulary: list[str],
                        with_target: bool = True) -> list[Column]:
    """Select list turning a :func:`user_aggregate` row into the net feature row."""
    nets = [money(_money_or_zero(f"in_{_tag(p)}") - _money_or_zero(f"out_{_tag(p)}"))
            for p in window.periods + [window.target]]
    cols = [F.col("user_id")] + [v.cast("double").alias(f"d{k}")
                                 for k, v in enumerate(nets[:-1], start=1)]
    if with_target:
        cols.append(nets[-1].cast("double").alias("target"))
    if count_group is not None:
        cols.append(counts_map(count_group, vocabulary).alias("counts"))
    return cols


def monthly_table(ledger: DataFrame, lookups: Lookups, months: list) -> DataFrame:
    """Per roster user: In and Out sums of the given months, without category counts."""
    return user_aggregate(labelled_entries(ledger, lookups), sorted(set(months)), [], [])


def _window_months(window: FeatureWindow, with_target: bool) -> list:
    return window.periods + ([window.target] if with_target else [])


def direction_features(ledger: DataFrame, lookups: Lookups, direction: str,
                       window: FeatureWindow = FeatureWindow(), with_target: bool = True) -> DataFrame:
    """Income (``In``) or expense (``Out``) feature table, one row per roster user."""
    vocab = lookups.vocabulary()
    rows = labelled_entries(ledger, lookups)
    group = CountGroup("c", direction, tuple(window.periods))
    agg = user_aggregate(rows, _window_months(window, True), vocab, [group])
    return agg.select(*direction_feature_columns(window, direction, "c", vocab, with_target))


def income_features(ledger, lookups, window=FeatureWindow()) -> DataFrame:
    """Five monthly incomes, trend flags, net-flow flags, In-row counts and next month's income."""
    return direction_features(ledger, lookups, INCOME, window)


def expense_features(ledger, lookups, window=FeatureWindow()) -> DataFrame:
    """Five monthly expenses, trend flags, net-flow flags, Out-row counts and next month's expense."""
    return direction_features(ledger, lookups, EXPENSE, window)


def forecast_features(ledger, lookups, direction: str,
                      window: FeatureWindow = FeatureWindow().shifted(1)) -> DataFrame:
    """The feature table recomputed one month later, for scoring (no target)."""
    return direction_features(ledger, lookups, direction, window, with_target=False)


def net_features(ledger: DataFrame, lookups: Lookups, window: FeatureWindow = FeatureWindow(),
                 with_target: bool = True) -> DataFrame:
    """Monthly net flow for the window, counts over rows of any direction, next month's net."""
    vocab = lookups.vocabulary()
    rows = labelled_entries(ledger, lookups)
    group = CountGroup("c", None, tuple(window.periods))
    agg = user_aggregate(rows, _window_months(window, True), vocab, [group])
    return agg.select(*net_feature_columns(window, "c", vocab, with_target))


# ---------------------------------------------------------------- parity semantics of the original analysis

def _ref_cell(total: Column, n: Column, mu: float, sigma: float) -> Column:
    """Scaled-then-summed cell ``(sum - n*mu)/sigma``; 0 when empty or sigma is 0."""
    if not sigma:
        return F.lit(0.0)
    value = (F.coalesce(total.cast("double"), F.lit(0.0)) - n.cast("double") * F.lit(mu)) / F.lit(sigma)
    return F.when(n > 0, value).otherwise(F.lit(0.0))


def parity_aggregate(ledger: DataFrame, lookups: Lookups, window: FeatureWindow,
                        direction: str | None) -> tuple[DataFrame, dict]:
    """Per-user aggregate plus the global statistics of the scale-before-sum parity tables.

    One pass over the ledger (null users included, as their own group) yields
    both the per-user cells and, summed over users, the amount mean and
    population deviation and each category's share of all rows.  A user's
    category counts use all of the user's rows of the given direction (of any
    direction when it is None), undated ones too.  The aggregate is checkpointed so the global step does not rescan the ledger.
    """
    vocab = lookups.vocabulary()
    inline = vocab if len(vocab) <= MAX_INLINE_KEYS else []
    rows = labelled_entries(ledger, lookups, with_null_users=True)
    rows = rows.withColumn("month_no", F.month("period")).drop("transaction_date")
    x = F.col("amount").cast("double")
    aggs = [F.count(F.lit(1)).alias("all__rows"), F.count("amount").alias("amount_n"),
            F.avg(x).alias("amount_mean"), (F.var_pop(x) * F.count("amount")).alias("amount_m2"),
            F.min("amount").alias("amount_min"), F.max("amount").alias("amount_max")]
    aggs += [F.count_if(key_match(k)).alias(f"all__{i}") for i, k in enumerate(inline)]
    months = [p.month for p in window.periods + [window.target]]
    for mo in months:
        for d, tag in ((INCOME, "in"), (EXPENSE, "out")):
            hit = (F.col("month_no") == mo) & (F.col("direction") == d) & F.col("user_id").isNotNull()
            aggs.append(F.sum(F.when(hit, F.col("amount"))).alias(f"{tag}_m{mo}"))
            aggs.append(F.count(F.when(hit, F.col("amount"))).alias(f"n_{tag}_m{mo}"))
    base = F.lit(True) if direction is None else F.col("direction") == direction
    aggs.append(F.count_if(base).alias("dir__rows"))
    aggs += [F.count_if(base & key_match(k)).alias(f"dir__{i}") for i, k in enumerate(inline)]
    shared_dir(ledger.sparkSession)
    agg = rows.groupBy("user_id").agg(*aggs)
    if not inline:
        agg = agg.join(_keyed_counts(rows.where(base), CountGroup("dir", None, None)), "user_id", "left")
    agg = agg.checkpoint(eager=True)
    totals = agg.agg(
        F.sum("all__rows").alias("rows"), F.min("amount_min").alias("low"), F.max("amount_max").alias("high"),
        *[F.sum(f"all__{i}").alias(f"k{i}") for i in range(len(inline))]).first()
    rows_total = totals["rows"] or 0
    if inline:
        with_key = {k: totals[f"k{i}"] for i, k in enumerate(vocab)}
    else:
        with_key = {r["k"]: r["count"] for r in rows.select(F.explode(row_keys()).alias("k")).groupBy("k").count().collect()}
    moments = amount_moments(agg)
    constant = totals["low"] == totals["high"]
    shares = {k: with_key[k] / rows_total for k in vocab if rows_total and with_key.get(k)}
    stats = {"mu": moments["mean"], "sigma": 0.0 if constant and moments["n"] else moments["std"],
             "shares": shares, "vocabulary": vocab}
    return agg.where(F.col("user_id").isNotNull()), stats


def _ref_counts(prefix: str, stats: dict) -> Column:
    """``(c - r*p)/sqrt(p(1-p))`` for every key seen in the base (0 when p is 1)."""
    keys, values = [], []
    inline = len(stats["vocabulary"]) <= MAX_INLINE_KEYS
    for i, k in enumerate(stats["vocabulary"]):
        p = stats["shares"].get(k)
        if p is None:
            continue
        keys.append(F.lit(k))
        if p >= 1.0:
            values.append(F.lit(0.0))
        else:
            c = F.col(f"{prefix}__{i}") if inline else F.coalesce(F.col(f"{prefix}__map")[k], F.lit(0))
            r = F.col(f"{prefix}__rows").cast("double")
            values.append((c - r * F.lit(p)) / F.lit(math.sqrt(p * (1.0 - p))))
    if not keys:
        return F.create_map().cast("map<string,double>")
    return F.map_from_arrays(F.array(*keys), F.array(*values))


def direction_features_reference(ledger: DataFrame, lookups: Lookups, direction: str,
                                 window: FeatureWindow = FeatureWindow()) -> DataFrame:
    """Income or expense features with the original analysis' scaling, sign and leakage."""
    agg, st = parity_aggregate(ledger, lookups, window, direction)
    mu, sigma = st["mu"], st["sigma"]
    tag = "in" if direction == INCOME else "out"

    def cell(t, mo):
        return _ref_cell(F.col(f"{t}_m{mo}"), F.col(f"n_{t}_m{mo}"), mu, sigma)

    months = [p.month for p in window.periods]
    m = [cell(tag, mo) for mo in months]
    nets = [cell("out", mo) - cell("in", mo) for mo in months]
    n = len(m)
    agg = agg.select("*", *[c.alias(f"_m{k}") for k, c in enumerate(m, 1)],
                     *[c.alias(f"_io{k}") for k, c in enumerate(nets, 1)],
                     cell(tag, window.target.month).alias("_target"))
    mc = [F.col(f"_m{k}") for k in range(1, n + 1)]
    io = [F.col(f"_io{k}") for k in range(1, n + 1)]
    avg = sum(mc[1:], mc[0]) / F.lit(float(n))
    cols = [F.col("user_id")] + [c.alias(f"m{k}") for k, c in enumerate(mc, 1)]
    cols += [F.col("_target").alias("target"), avg.alias("avg"),
             flag(mc[-1] == 0).alias("one_empty_month"),
             flag((mc[-2] == 0) & (mc[-1] == 0)).alias("two_empty_month"),
             flag(mc[-1] < mc[-2]).alias("desc_1_month"),
             flag((mc[-1] < mc[-2]) & (mc[-2] < mc[-3])).alias("desc_2_month")]
    cols += [(mc[k - 1] - avg).alias(f"diff_avg_{k}") for k in range(1, n + 1)]
    cols += [io[k - 1].alias(f"in_out_{k}") for k in range(1, n + 1)]
    cols += [flag(io[-1] < 0).alias("one_unprofit_month"),
             flag((io[-2] < 0) & (io[-1] < 0)).alias("two_unprofit_month"),
             _ref_counts("dir", st).alias("counts")]
    return agg.select(*cols)


def net_features_reference(ledger: DataFrame, lookups: Lookups,
                           window: FeatureWindow = FeatureWindow()) -> DataFrame:
    """Net-difference features with the original analysis' scaling: scaled In minus scaled Out."""
    agg, st = parity_aggregate(ledger, lookups, window, None)
    mu, sigma = st["mu"], st["sigma"]

    def cell(t, mo):
        return _ref_cell(F.col(f"{t}_m{mo}"), F.col(f"n_{t}_m{mo}"), mu, sigma)

    months = [p.month for p in window.periods + [window.target]]
    d = [cell("in", mo) - cell("out", mo) for mo in months]
    cols = [F.col("user_id")] + [c.alias(f"d{k}") for k, c in enumerate(d[:-1], 1)]
    cols += [d[-1].alias("target"), _ref_counts("dir", st).alias("counts")]
    return agg.select(*cols)


def amount_moments(summary: DataFrame) -> dict:
    """Global count, mean and population deviation of amounts from per-user moments."""
    tot = summary.agg(F.sum("amount_n").alias("n"),
                      F.sum(F.col("amount_n") * F.col("amount_mean")).alias("s")).first()
    n = tot["n"] or 0
    if not n:
        return {"n": 0, "mean": None, "std": None}
    mean = tot["s"] / n
    dev = F.col("amount_mean") - F.lit(mean)
    m2 = summary.where(F.col("amount_n") > 0).agg(
        F.sum(F.col("amount_m2") + F.col("amount_n") * dev * dev)).first()[0]
    return {"n": n, "mean": mean, "std": math.sqrt(max(m2 / n, 0.0))}

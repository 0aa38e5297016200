"""Shared preparation for model jobs: features, user split and design, checkpointed once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.columns import EXPENSE, INCOME
from ledgercast.ml.design import Design
from ledgercast.operators import features as feat
from ledgercast.operators import splits
from ledgercast.operators.lookups import Lookups
from ledgercast.plans.common import load
from ledgercast.session import shared_dir
from ledgercast.sources.tables import LedgerTables
from ledgercast.window import SCORING_WINDOW, TRAINING_WINDOW, FeatureWindow

TARGETS = ("income", "expense", "net")


def ledger_summary(ledger: DataFrame, lookups: Lookups, target: str,
                   train: FeatureWindow = TRAINING_WINDOW,
                   score: FeatureWindow = SCORING_WINDOW) -> DataFrame:
    """One pass over the ledger: the per-user aggregate behind every table a job needs.

    Null users form their own row (they count in the amount statistics only).
    The result is checkpointed to the shared folder, so later steps (roster,
    statistics, split, both feature windows) never rescan the ledger.
    """
    vocab = lookups.vocabulary()
    rows = feat.labelled_entries(ledger, lookups, with_null_users=True)
    months = sorted(set(train.periods + [train.target] + score.periods))
    direction = DIRECTIONS[target]
    groups = [feat.CountGroup("c", direction, tuple(train.periods)),
              feat.CountGroup("s", direction, tuple(score.periods))]
    shared_dir(ledger.sparkSession)
    return feat.user_aggregate(rows, months, vocab, groups, with_summary=True).checkpoint(eager=True)


DIRECTIONS = {"income": INCOME, "expense": EXPENSE, "net": None}


def windows_of(summary: DataFrame, lookups: Lookups, target: str,
               train: FeatureWindow = TRAINING_WINDOW,
               score: FeatureWindow = SCORING_WINDOW) -> tuple[DataFrame, DataFrame]:
    """Training (with target) and scoring (no target) feature tables of the roster users."""
    vocab = lookups.vocabulary()
    users = summary.where(F.col("user_id").isNotNull())
    direction = DIRECTIONS[target]
    if direction is None:
        return (users.select(*feat.net_feature_columns(train, "c", vocab)),
                users.select(*feat.net_feature_columns(score, "s", vocab, False)))
    return (users.select(*feat.direction_feature_columns(train, direction, "c", vocab)),
            users.select(*feat.direction_feature_columns(score, direction, "s", vocab, False)))


def feature_tables(ledger: DataFrame, lookups: Lookups, target: str,
                   train: FeatureWindow = TRAINING_WINDOW,
                   score: FeatureWindow = SCORING_WINDOW) -> tuple[DataFrame, DataFrame]:
    """Training and scoring feature tables from one shared, checkpointed aggregate."""
    return windows_of(ledger_summary(ledger, lookups, target, train, score), lookups, target, train, score)


def roster_of(summary: DataFrame) -> DataFrame:
    """``user_id, first_date, entries`` of every non-null user."""
    return summary.where(F.col("user_id").isNotNull()).select("user_id", "first_date", "entries")


def amount_stats_of(summary: DataFrame) -> DataFrame:
    """The amount scaling statistics (``column_name, n, mean, std``) as one row."""
    m = feat.amount_moments(summary)
    return summary.sparkSession.createDataFrame(
        [("amount", int(m["n"]), m["mean"], m["std"])], "column_name string, n bigint, mean double, std double")


def user_split(roster: DataFrame, seed: int = 42) -> DataFrame:
    """``user_id, split, validation`` for every roster user (validation false for test users)."""
    holdout = splits.holdout_split(roster, seed)
    valid = splits.validation_split(holdout, seed)
    out = holdout.join(valid, "user_id", "left")
    return out.select("user_id", "split", F.coalesce("validation", F.lit(False)).alias("validation"))


@dataclass
class Prepared:
    """Training features joined with the split, the scoring features and the design."""

    tables: LedgerTables
    lookups: Lookups
    target: str
    train: DataFrame
    score: DataFrame
    roster: DataFrame
    design: Design
    summary: DataFrame | None = None

    def rows(self, which: str) -> DataFrame:
        """'all', 'train', 'fit' (train minus validation), 'validation' or 'test' rows."""
        df = self.train
        cond = {"all": F.lit(True), "train": F.col("split") == "train",
                "fit": (F.col("split") == "train") & ~F.col("validation"),
                "validation": F.col("validation"), "test": F.col("split") == "test"}[which]
        return df.where(cond)

    def vectors(self, which: str) -> DataFrame:
        return self.design.vectors(self.rows(which))

    def arrays(self, which: str) -> DataFrame:
        """The rows with all features in one array."""
        return self.design.arrays(self.rows(which))


def prepare(spark: SparkSession, tables_dir: str, target: str = "income", seed: int = 42,
            design_rows: str = "train", window: FeatureWindow = TRAINING_WINDOW) -> Prepared:
    """Load, check lookups, summarize the ledger once, split users and fix the design.

    Training rows have the features of ``window`` and the month after it as target;
    the rows to score have the features of the window one month later.
    """
    t, lk = load(spark, tables_dir)
    summary = ledger_summary(t.ledger, lk, target, window, window.shifted())
    train, score = windows_of(summary, lk, target, window, window.shifted())
    roster = roster_of(summary)
    split = user_split(roster, seed)
    train = train.join(split, "user_id").checkpoint(eager=True)
    p = Prepared(t, lk, target, train, score, roster, Design((), ()), summary)
    p.design = Design.fit(p.rows(design_rows))
    return p

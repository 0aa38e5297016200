"""The monthly window that features, targets and forecasts are built on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after the month of ``day``."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class FeatureWindow:
    """``months`` feature months ending at ``as_of``; the target is the month after.

    Features are named by position (``m1`` oldest .. ``mN`` newest), so the
    training window (as_of June) and the scoring window (as_of July) share
    one schema.
    """

    as_of: dt.date = dt.date(2016, 6, 1)
    months: int = 5

    def __post_init__(self):
        if self.months < 2:
            raise ValueError("a feature window needs at least two months")
        object.__setattr__(self, "as_of", dt.date(self.as_of.year, self.as_of.month, 1))

    @property
    def periods(self) -> list[dt.date]:
        return [add_months(self.as_of, k - self.months + 1) for k in range(self.months)]

    @property
    def target(self) -> dt.date:
        return add_months(self.as_of, 1)

    @property
    def first(self) -> dt.date:
        return self.periods[0]

    def shifted(self, months: int = 1) -> "FeatureWindow":
        return FeatureWindow(add_months(self.as_of, months), self.months)


TRAINING_WINDOW = FeatureWindow(dt.date(2016, 6, 1), 5)
SCORING_WINDOW = FeatureWindow(dt.date(2016, 7, 1), 5)

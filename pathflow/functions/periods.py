"""Reporting periods.

A period is given by two dates, ``lower`` and ``upper``.  An event dated ``d`` is
inside it when ``lower < d < upper``, or when ``lower = d = upper``.  Equal bounds
select that one day; bounds one day apart, or reversed bounds, select nothing;
further apart, the days strictly between them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    lower: dt.date
    upper: dt.date

    def __init__(self, lower, upper):
        object.__setattr__(self, "lower", _as_date(lower))
        object.__setattr__(self, "upper", _as_date(upper))

    @property
    def first_day(self) -> dt.date | None:
        """First date inside the period, or None when the period is empty."""
        if self.lower == self.upper:
            return self.lower
        first = self.lower + dt.timedelta(days=1)
        return first if first < self.upper else None

    @property
    def last_day(self) -> dt.date | None:
        """Last date inside the period, or None when the period is empty."""
        if self.lower == self.upper:
            return self.upper
        last = self.upper - dt.timedelta(days=1)
        return last if last > self.lower else None

    @property
    def is_empty(self) -> bool:
        return self.first_day is None

    def contains(self, date_col: Column | str) -> Column:
        """Boolean column: the date lies inside the period."""
        d = F.col(date_col) if isinstance(date_col, str) else date_col
        if self.is_empty:
            return F.lit(False)
        return d.between(F.lit(self.first_day), F.lit(self.last_day))

"""Calendar months: the unit in which feeds are delivered, stored and processed."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

# A month's file is published about this many months after the month itself.
PUBLICATION_LAG = 2

_MONTH_PARTITION_PATTERN = re.compile(r".*/year=(-?[0-9]+)/month=([0-9]+)(?:/|$)")


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month. Months sort chronologically and are formatted as ``YYYY-MM``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be between 1 and 12, not {self.month}")

    def __str__(self) -> str:
        return f"{self.year:04}-{self.month:02}"

    def __iter__(self) -> Iterator[int]:
        return iter((self.year, self.month))

    @classmethod
    def parse(cls, text: str) -> Month:
        year, _, month = text.rpartition("-")
        return cls(int(year), int(month))

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year, day.month)

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def days(self) -> int:
        return calendar.monthrange(self.year, self.month)[1]

    def shift(self, months: int) -> Month:
        """Return this month shifted forward by ``months``, or backward if negative."""
        year, month_index = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month_index + 1)

    def through(self, end: Month) -> list[Month]:
        """Return every month from this one to ``end``, inclusive."""
        month_diff = (end.year - self.year) * 12 + end.month - self.month
        return [self.shift(offset) for offset in range(month_diff + 1)]


def month_due(run_date: date, lag: int = PUBLICATION_LAG) -> Month:
    """Return the month that a run on ``run_date`` should process."""
    return Month.of(run_date).shift(-lag)


def monthly_run_dates(start_date: date, end_date: date) -> list[date]:
    """Return every first-of-month date between ``start_date`` and ``end_date``, inclusive."""
    month_starts = (
        month.first_day for month in Month.of(start_date).through(Month.of(end_date))
    )
    return [month_start for month_start in month_starts if month_start >= start_date]


def parse_partition_month(path: str) -> Month | None:
    """Parse the month from a partition path. Return None if absent, as in the null partition."""
    match = _MONTH_PARTITION_PATTERN.match(path)
    return Month(int(match[1]), int(match[2])) if match else None


def format_months(months: Iterable[Month | str]) -> str:
    """Format months as a sorted, comma-separated string for use in messages."""
    return ", ".join(sorted(map(str, months)))

"""Exceptions raised when reading or writing a table's month partitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from curbline.months import Month, format_months


class MonthMissing(LookupError):
    """A required month is missing from the table."""


class MonthUnusable(MonthMissing):
    """A month exists but is unreadable or can't be read in the expected form."""


class InvalidMonths(MonthUnusable):
    """Some months of the table at ``root`` are unusable; ``reasons`` maps each to its cause."""

    def __init__(self, root: str, reasons: Mapping[Month | str, str]):
        months_by_reason = defaultdict(list)
        for month, reason in reasons.items():
            months_by_reason[reason].append(month)
        messages = (
            f"{format_months(months)} in {root}: {reason}"
            for reason, months in months_by_reason.items()
        )
        super().__init__("; ".join(sorted(messages)))
        self.reasons = dict(reasons)


class MonthWriteIncomplete(MonthUnusable):
    """A month's overwrite is still in progress or was interrupted."""


class WriteConflict(RuntimeError):
    """Two writers tried to overwrite the same month concurrently."""


class WriteRolledBack(Exception):
    """A write failed and the previous rows were restored. ``__cause__`` is the original error."""

"""Calendar arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` are deliberately avoided. They convert their arguments to the
session time zone first, which shifts timestamps that fall in a daylight saving time gap.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    dayofweek,
    explode,
    expr,
    floor,
    hour,
    isnotnull,
    last_day,
    lit,
    make_date,
    pmod,
    sequence,
    when,
    window,
)

from curbline.months import Month


def epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract ``year``, ``month``, ``day``, ``hour`` and ``dow`` (1 = Sunday, 7 = Saturday)."""
    return {
        **month_parts(timestamp),
        "day": dayofmonth(timestamp),
        "hour": hour(timestamp),
        "dow": dayofweek(timestamp),
    }


def month_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the ``year`` and ``month`` partition columns from a date or timestamp."""
    return {"year": F.year(timestamp), "month": F.month(timestamp)}


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add wall-clock hours to ``timestamp``. A date is treated as midnight."""
    return timestamp.cast("timestamp_ntz") + hours * expr("INTERVAL 1 HOUR")


def period_start(timestamp: Column | str, length: str = "1 hour") -> Column:
    """Truncate ``timestamp`` to the start of its window of ``length`` (at most one day).

    A tumbling window uses plain integer arithmetic, making it the cheapest way to group trips by
    time. Spark allows one per ``select`` or ``groupBy``. Null timestamps are coalesced and then
    restored, because Spark would otherwise drop those rows.
    """
    start = window(coalesce(timestamp, epoch()), length).start
    return when(isnotnull(timestamp), start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def month_number(year: Column | str, month: Column | str) -> Column:
    """Return a month index counted from year 0, so consecutive months differ by one."""
    year, month = (
        col(part) if isinstance(part, str) else part for part in (year, month)
    )
    return year.cast("bigint") * 12 + month - 1


def month_start(month_index: Column) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    year = floor(month_index / 12).cast("int")
    month = pmod(month_index, 12).cast("int") + 1
    return make_date(year, month, lit(1))


def in_months(
    months: Iterable[Month], year_col: str = "year", month_col: str = "month"
) -> Column:
    """Build a predicate matching ``months`` that supports partition and row group pruning."""
    months_by_year = defaultdict(list)
    for month in sorted(months):
        months_by_year[month.year].append(month.month)
    predicates = [
        (col(year_col) == y) & col(month_col).isin(values)
        for y, values in months_by_year.items()
    ]
    return reduce(or_, predicates, lit(False))


def explode_months(months: Iterable[Month]) -> Column:
    """Explode into one row per month, containing the month's first day."""
    return explode(lit([month.first_day for month in months]).cast("array<date>"))


def explode_days(first_day: Column) -> Column:
    """Explode into one row per day of the month that starts on ``first_day``."""
    return explode(sequence(first_day, last_day(first_day)))


def explode_hours() -> Column:
    """Explode into one row per hour of the day (0-23)."""
    return explode(sequence(lit(0), lit(23)))


def explode_weekdays() -> Column:
    """Explode into one row per day of the week (``dow`` 1-7)."""
    return explode(sequence(lit(1), lit(7)))

"""Counting rows per month while they pass to a writer, so that no second job has to."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import call_function, lit, when

from curbline.functions.clock import month_number
from curbline.months import Month

# The frequent-items sketch is a plain, exact table of counts until it holds more items than this.
_MAX_MONTHS = 1_000_000


class MonthCounter:
    """Counts the rows of each ``year`` and ``month`` during the one job that consumes them.

    A row costs one hash look-up however many months there are, and a task reports one number per
    month that it saw. Only a task's successful attempt counts, if no shuffle follows the counter.
    """

    def __init__(self) -> None:
        self._seen = Observation()

    def watch(self, rows: DataFrame, counted: Column | None = None) -> DataFrame:
        """The same rows, of which all are counted, or those for which ``counted`` holds."""
        number = month_number("year", "month")
        most = lit(_MAX_MONTHS)
        item = number if counted is None else when(counted, number)
        counts = call_function("approx_top_k", item, most, most)
        return rows.observe(self._seen, counts.alias("counts"))

    def counts(self) -> Counter[Month]:
        """The counts in time order, once the job has ended. Rows without a month are left out."""
        found = {
            number: n
            for number, n in self._seen.get.get("counts", ())
            if number is not None
        }
        return Counter(
            {Month(0, 1).shift(number): found[number] for number in sorted(found)}
        )

"""Map months to a table's partition directories.

Partition values are compared numerically, so ``month=3`` and ``month=03`` are the same month.
Reads and overwrites use the month's existing directory, whichever format its name has.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

from curbline.functions.clock import month_number
from curbline.months import Month, parse_partition_month
from curbline.sources.errors import MonthUnusable
from curbline.sources.files import FileSystemClient

MONTH_KEYS = ("year", "month")
DAY_KEYS = (*MONTH_KEYS, "day")

# The signature of each non-empty month partition, keyed by its path relative to the table root.
Listing = dict[str, str]


def slice_folder(values: Iterable[int | str]) -> str:
    return "/".join(
        f"{key}={value}" for key, value in zip(DAY_KEYS, values, strict=False)
    )


def month_named(partition_dir: str) -> Month | None:
    """Parse the month from a partition path relative to the table root."""
    return parse_partition_month(f"/{partition_dir}")


def match_partition_names(
    df: DataFrame, partition_dirs: Mapping[Month, str]
) -> DataFrame:
    """Format ``year`` and ``month`` so that a partitioned write targets the given directories."""
    nonstandard_dirs = {
        month: name
        for month, name in partition_dirs.items()
        if name != slice_folder(month)
    }
    if not nonstandard_dirs:
        return df
    map_entries = []
    for month, name in nonstandard_dirs.items():
        values = [part.partition("=")[2] for part in name.split("/")]
        map_entries += [month_number(*map(lit, month)), lit(values)]
    stored_values = try_element_at(create_map(*map_entries), month_number(*MONTH_KEYS))
    default_values = {key: col(key).cast("string") for key in MONTH_KEYS}
    return df.withColumns(
        {
            key: coalesce(stored_values[i], default_values[key])
            for i, key in enumerate(MONTH_KEYS)
        }
    )


class MonthPartitions:
    """Discovers the month partition directories under a table root."""

    def __init__(self, files: FileSystemClient, root: str):
        self._files, self.root = files, root

    def outlines(self, partition_dirs: Iterable[str]) -> dict[str, str | None]:
        """Return the signature of each directory, given relative to the table root.

        See :meth:`~curbline.sources.files.FileSystemClient.outlines`.
        """
        paths = {name: f"{self.root}/{name}" for name in partition_dirs}
        signatures = self._files.outlines(paths.values())
        return {name: signatures[path] for name, path in paths.items()}

    def listing(self, months: Iterable[Month] | None = None) -> Listing:
        """List the non-empty partitions. If ``months`` is given, no other month is listed."""
        signatures = self.outlines(self._names(months))
        return {name: signature for name, signature in signatures.items() if signature}

    def by_month(self, listing: Iterable[str]) -> dict[Month, str]:
        """Map each listed month to its directory.

        Raises :class:`MonthUnusable` if a month has two directories, since neither can be trusted.
        """
        dirs_by_month = {}
        for name in listing:
            month = month_named(name)
            if month and dirs_by_month.setdefault(month, name) != name:
                raise MonthUnusable(
                    f"{month} is stored twice in {self.root}, as {dirs_by_month[month]} and as {name}"
                )
        return dirs_by_month

    def homes(self, months: Iterable[Month]) -> dict[Month, str]:
        """Return each month's existing partition directory, or the default if it has none."""
        default_dirs = {month: slice_folder(month) for month in months}
        existing_dirs = self._names(default_dirs)
        nonstandard_dirs = {
            month_named(name): name
            for name in set(existing_dirs) - set(default_dirs.values())
        }
        return (
            default_dirs
            | nonstandard_dirs
            | self.by_month(self.listing(nonstandard_dirs))
        )

    def _names(self, months: Iterable[Month] | None) -> list[str]:
        requested = None if months is None else set(months)
        if requested is None:
            year_glob = "*"
        elif requested:
            year_glob = (
                f"*{{{','.join(sorted({str(month.year) for month in requested}))}}}"
            )
        else:
            return []
        paths = self._files.glob(f"{self.root}/year={year_glob}/month=*")
        names = ("/".join(path.split("/")[-2:]) for path in paths)
        return [
            name
            for name in names
            if requested is None or month_named(name) in requested
        ]

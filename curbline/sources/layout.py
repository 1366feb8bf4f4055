"""Table paths under a common data lake root."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """The directory layout of one deployment."""

    root: str

    @property
    def raw_tables(self) -> str:
        return f"{self.root}/dataset"

    def raw(self, dataset: str) -> str:
        """Return the path to raw deliveries, partitioned by delivery year and month."""
        return f"{self.raw_tables}/{dataset}"

    def analytical(self, dataset: str) -> str:
        """Return the path to hourly origin-destination metrics, by pickup year and month."""
        return f"{self.root}/analytical/{dataset}"

    def predictions(self, dataset: str) -> str:
        """Return the path to actual and predicted hourly counts, by pickup year and month."""
        return f"{self.root}/predictions/{dataset}"

    def screened(self, dataset: str) -> str:
        """Return the path to accepted and quarantined trips, by delivery year and month."""
        return f"{self.root}/screened/{dataset}"

    def distinct_records(self, dataset: str) -> str:
        """Return the path to deduplicated records, partitioned by pickup year and month."""
        return f"{self.root}/distinct/{dataset}"

    @property
    def unified(self) -> str:
        """The path to all feeds' trips in a common schema, by dataset, delivery year and month."""
        return f"{self.root}/unified"

    def missed_trips(self, dataset: str) -> str:
        """Return the quarantine path for trips excluded from closed hourly windows.

        Partitioned by delivery year and month.
        """
        return f"{self.root}/quarantine/{dataset}_trips"

    def broken_lines(self, dataset: str) -> str:
        """Return the quarantine path for malformed CSV lines, by delivery year and month."""
        return f"{self.root}/quarantine/{dataset}_lines"

    def held_editions(self, dataset: str) -> str:
        """Return the quarantine path for delivery revisions too incomplete to ingest.

        Partitioned by delivery year, month and revision.
        """
        return f"{self.root}/quarantine/{dataset}_editions"

    def state(self, job: str) -> str:
        """Return the path where an incremental job persists its state between runs."""
        return f"{self.root}/state/{job}"

    @property
    def artifacts(self) -> str:
        """The path to saved models."""
        return f"{self.root}/artifacts"

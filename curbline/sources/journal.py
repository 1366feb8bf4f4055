"""Track a monthly table's commit metadata and in-progress writes outside its data directories.

Before modifying a month, a write records an intent, ``_journal/YYYY-MM.intent``, with the current
signatures of the month's directories and the metadata to commit. It removes the intent on
completion. A remaining intent whose directory signatures no longer match therefore marks an
incomplete month. A table without a journal, such as one written by another tool, is treated as
having no incomplete months.

Each month has at most one intent, named after the month, so writers of different months share no
files and need no lock. A write replaces any intent left by an interrupted write, so stale intents
are cleaned up when their months are rewritten.

A write that can't determine its months in advance records a single table-level intent instead.
No other write to the table may run concurrently with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from curbline.concurrency import map_io_concurrently
from curbline.months import Month, format_months
from curbline.sources.errors import WriteConflict, WriteRolledBack
from curbline.sources.files import FileSystemClient
from curbline.sources.folders import MonthPartitions, month_named

CommitMetadata = dict[str, Any]

_INTENT, _ENTRY = ".intent", ".json"
_TABLE_SCOPE = "table"


@dataclass(frozen=True)
class _WriteIntent:
    """A write-ahead record of a pending write.

    Holds the write ID, the directory signatures before the write, its commit metadata, and the
    metadata inherited from interrupted writes.
    """

    write: str
    before: dict[str, str | None]
    note: CommitMetadata = field(default_factory=dict)
    inherited: list[CommitMetadata] = field(default_factory=list)


class Journal:
    """Manages a table's ``_journal`` directory, which readers of the table ignore."""

    def __init__(self, files: FileSystemClient, partitions: MonthPartitions):
        self._files, self._folders = files, partitions
        self._folder = f"{partitions.root}/_journal"

    def notes(self, months: Iterable[Month]) -> dict[Month, CommitMetadata]:
        """Return the latest commit metadata for each given month that has a journal entry."""
        return {
            month: entry["note"]
            for month, entry in self._read(_ENTRY, set(months)).items()
        }

    def unfinished(
        self, months: Iterable[Month] | None = None
    ) -> dict[Month, list[CommitMetadata]]:
        """Return the months modified by uncommitted writes, with those writes' pending metadata."""
        requested = None if months is None else set(months)
        intents = self._intents(
            None if requested is None else {*requested, _TABLE_SCOPE}
        )
        table_intent = intents.pop(_TABLE_SCOPE, None)
        pending = {month: list(intent.inherited) for month, intent in intents.items()}
        for month in self._changed(intents):
            pending[month].append(intents[month].note)
        for month in self._left_by(table_intent, requested) if table_intent else ():
            pending.setdefault(month, []).append({})
        return {month: metadata for month, metadata in pending.items() if metadata}

    @contextmanager
    def writing(
        self,
        partition_dirs: Mapping[Month, Sequence[str]],
        notes: Mapping[Month, CommitMetadata],
    ) -> Iterator[None]:
        """Journal a write that overwrites the given directories, relative to the table root.

        If the write fails, the months it modified stay marked as incomplete, unless it raises
        :class:`WriteRolledBack`.
        """
        intents = self._begin(uuid.uuid4().hex, partition_dirs, notes)
        try:
            yield
        except BaseException as exc:
            changed_months = (
                [] if isinstance(exc, WriteRolledBack) else self._changed(intents)
            )
            incomplete_months = {
                *changed_months,
                *(month for month, intent in intents.items() if intent.inherited),
            }
            self._take_back(self._still_own(intents) - incomplete_months)
            raise
        self._finish(intents, intents.keys())

    @contextmanager
    def writing_anywhere(self) -> Iterator[None]:
        """Journal a table-level write that may overwrite or add any month."""
        interrupted_months = {*self.unfinished(), *self._present(_INTENT, None)} - {
            _TABLE_SCOPE
        }
        write_id = uuid.uuid4().hex
        dirs_by_month = self._folders.homes(interrupted_months)
        recovery_intents = self._begin(
            write_id, {month: [name] for month, name in dirs_by_month.items()}, {}
        )
        table_intent = _WriteIntent(write_id, self._folders.listing())
        self._leave({_TABLE_SCOPE: table_intent})
        try:
            yield
        except BaseException:
            if not self._left_by(table_intent):
                self._take_back([_TABLE_SCOPE])
            raise
        written = self._left_by(table_intent)
        resolved_intents = {
            month: i
            for month, i in recovery_intents.items()
            if month in written or not i.inherited
        }
        self._finish({**resolved_intents, _TABLE_SCOPE: table_intent}, written)

    def _begin(
        self,
        write_id: str,
        partition_dirs: Mapping[Month, Sequence[str]],
        notes: Mapping[Month, CommitMetadata],
    ) -> dict[Month, _WriteIntent]:
        inherited_metadata = self.unfinished(partition_dirs)
        signatures = self._folders.outlines(
            name for names in partition_dirs.values() for name in names
        )
        intents = {
            month: _WriteIntent(
                write_id,
                {name: signatures[name] for name in names},
                notes.get(month, {}),
                inherited_metadata.get(month, []),
            )
            for month, names in partition_dirs.items()
        }
        self._leave(intents)
        return intents

    def _finish(
        self, intents: Mapping[Month | str, _WriteIntent], months: Collection[Month]
    ) -> None:
        """Commit a write, raising :class:`WriteConflict` if another write took over an intent.

        A journal entry is written only to store metadata, replace an earlier entry, or mark a
        month as recovered from an interrupted table-level write.
        """
        stored_intents = self._intents({*intents, _TABLE_SCOPE})
        conflicts = {
            key
            for key, intent in intents.items()
            if not _is_same_write(stored_intents.get(key), intent)
        }
        stale_table_intent = (
            None if _TABLE_SCOPE in intents else stored_intents.get(_TABLE_SCOPE)
        )
        months_with_entries = self._present(_ENTRY, set(months))

        def write_entry(month: Month) -> None:
            metadata = intents[month].note if month in intents else {}
            if metadata or stale_table_intent or month in months_with_entries:
                entry = {
                    "note": metadata,
                    "settles": stale_table_intent and stale_table_intent.write,
                }
                self._files.write_note(self._path(month, _ENTRY), entry)

        map_io_concurrently(write_entry, set(months) - conflicts)
        self._take_back(intents.keys() - conflicts)
        if stale_table_intent and not self._left_by(stale_table_intent):
            self._files.write_note(self._path(_TABLE_SCOPE, _INTENT), {})
        if conflicts:
            # If the conflicting write has ended, the month could hold either write's rows, so
            # mark it as incomplete.
            orphaned_intents = {
                key: intents[key]
                for key in conflicts - stored_intents.keys() - {_TABLE_SCOPE}
            }
            self._leave(
                {
                    m: _WriteIntent(i.write, {}, inherited=[i.note])
                    for m, i in orphaned_intents.items()
                }
            )
            raise WriteConflict(
                f"another write took over {format_months(conflicts)} in {self._folder}"
            )

    def _changed(self, intents: Mapping[Month, _WriteIntent]) -> list[Month]:
        """Return the months with a directory whose signature no longer matches their intent."""
        signatures = self._folders.outlines(
            name for intent in intents.values() for name in intent.before
        )
        return [
            month
            for month, intent in intents.items()
            if not intent.before.items() <= signatures.items()
        ]

    def _left_by(
        self, table_intent: _WriteIntent, requested: set[Month] | None = None
    ) -> set[Month]:
        """Return the months modified since a table-level intent that no write has committed."""
        changed_dirs = (
            self._folders.listing(requested).items() ^ table_intent.before.items()
        )
        months = {month_named(name) for name, _ in changed_dirs} - {None}
        months = months if requested is None else months & requested
        entries = self._read(_ENTRY, months)
        return {
            m for m in months if entries.get(m, {}).get("settles") != table_intent.write
        }

    def _still_own(self, intents: Mapping[Month, _WriteIntent]) -> set[Month]:
        stored_intents = self._intents(set(intents))
        return {
            month
            for month, intent in intents.items()
            if _is_same_write(stored_intents.get(month), intent)
        }

    def _intents(
        self, keys: set[Month | str] | None
    ) -> dict[Month | str, _WriteIntent]:
        return {
            key: _WriteIntent(**fields)
            for key, fields in self._read(_INTENT, keys).items()
        }

    def _leave(self, intents: Mapping[Month | str, _WriteIntent]) -> None:
        def write_intent(key: Month | str) -> None:
            self._files.write_note(self._path(key, _INTENT), asdict(intents[key]))

        map_io_concurrently(write_intent, intents)

    def _take_back(self, keys: Iterable[Month | str]) -> None:
        map_io_concurrently(
            lambda key: self._files.take_back(self._path(key, _INTENT)), keys
        )

    def _read(
        self, suffix: str, keys: set[Month | str] | None
    ) -> dict[Month | str, CommitMetadata]:
        """Read journal files, skipping any deleted after listing, as their writes have ended."""
        existing_keys = self._present(suffix, keys)
        contents = map_io_concurrently(
            lambda key: self._files.read_note(self._path(key, suffix)), existing_keys
        )
        return {key: content for key, content in contents.items() if content}

    def _present(self, suffix: str, keys: set[Month | str] | None) -> set[Month | str]:
        if keys is not None and not keys:
            return set()
        paths = self._files.glob(
            f"{self._folder}/{{*-[01][0-9],{_TABLE_SCOPE}}}{suffix}"
        )
        names = (path.rpartition("/")[2].removesuffix(suffix) for path in paths)
        existing_keys = {
            name if name == _TABLE_SCOPE else Month.parse(name) for name in names
        }
        return existing_keys if keys is None else existing_keys & keys

    def _path(self, key: Month | str, suffix: str) -> str:
        return f"{self._folder}/{key}{suffix}"


def _is_same_write(stored: _WriteIntent | None, expected: _WriteIntent) -> bool:
    return stored is not None and stored.write == expected.write

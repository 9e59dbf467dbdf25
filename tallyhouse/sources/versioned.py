"""Versioned Parquet tables with atomic commits. Every write creates a new folder, and folders are never deleted.

::

    master/00000000-adopted/                     references existing Parquet files
    master/00000001-full-snapshot-2024-03-01/    replaces all earlier versions
    master/00000002-append/                      appends to earlier versions

A folder is visible only once it has its ``_SUCCESS`` marker, so partial writes are never read. Concurrency control is
optimistic: before writing the marker, a writer claims the successor of its base version, which only one writer can do.
"""

import re
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import by_name, empty_dataframe
from tallyhouse.sources import folders

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_FOLDER_PATTERN = re.compile(
    rf"(\d{{8}})-(empty|adopted|full|append)(?:-({_LABEL_PATTERN.pattern}))?"
)
_FOLDER_GLOB = "[0-9]*-{empty,adopted,full,append}*"
_SUCCESS_MARKER = "_SUCCESS"
_ADOPTED_FROM_MARKER = "_ADOPTED_FROM"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to the table first. The failed write is not visible and is safe to retry."""


@dataclass(frozen=True)
class Version:
    """A committed write."""

    folder: str
    kind: str
    label: str | None


def read_rows(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read a Parquet file, a folder of Parquet files or a versioned table. Mixed layouts raise an error."""
    table = VersionedTable(spark, path, schema)
    return table.read() if table.is_versioned() else _scan_parquet(spark, schema, path)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table with a fixed schema, stored under ``path``.

    A write may have a label that identifies the load. Until the table is next truncated, further writes with
    that label are skipped, which makes job retries and micro-batch replays idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType
    _pinned_versions: list[Version] | None = field(
        default=None, repr=False, compare=False
    )

    def pinned(self) -> Self:
        """Return the table pinned to its current version, for read-modify-write jobs.

        It sees only its own later writes, which raise :class:`ConcurrentWriteError` if another writer has committed.
        """
        if self._pinned_versions is not None:
            return self
        versions = self.versions()
        # A writer that failed between its claim and its success marker still owns the commit, so complete it.
        while successor := folders.get_claim_owner(
            self.spark, self._succession(versions)
        ):
            versions.append(self._finish(successor))
        return replace(self, _pinned_versions=versions)

    def is_versioned(self) -> bool:
        """Return whether the path contains version folders. Mixing them with plain files raises an error."""
        return bool(self._matching(_FOLDER_GLOB)) and bool(self._numbers_taken())

    def create_if_absent(self, adopt: str | None = None) -> Self:
        """Create the table if it does not exist, either empty or referencing the Parquet data or table at ``adopt``.

        Adopted files are never copied or modified.
        """
        table = self.pinned()
        if self._numbers_taken() and table.versions():
            return self
        if adopt is None:
            table._write(empty_dataframe(self.spark, self.schema), "empty")
        elif folders.glob_paths(self.spark, adopt):
            folder_name = self._next_name("adopted")
            source_table = VersionedTable(self.spark, adopt, self.schema)
            paths = [folders.qualify_path(self.spark, adopt)]
            if source_table.is_versioned():
                paths = self._data_paths(source_table.current_versions())
            folders.write_text_file(
                self.spark,
                f"{self.path}/{folder_name}/{_ADOPTED_FROM_MARKER}",
                "\n".join(paths),
            )
            table._commit(folder_name)
        else:
            raise FileNotFoundError(adopt)
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.rows_of(*self.current_versions())

    def rows_of(self, *versions: Version) -> DataFrame:
        """Read the rows written in the given versions."""
        if not (paths := self._data_paths(versions)):
            return empty_dataframe(self.spark, self.schema)
        # The oldest path may be adopted data with partition folders, so it needs a separate scan.
        oldest_path, *later_paths = paths
        df = _scan_parquet(self.spark, self.schema, oldest_path)
        return (
            df.union(_scan_parquet(self.spark, self.schema, *later_paths))
            if later_paths
            else df
        )

    def last_written(self) -> DataFrame:
        """Read the rows written in the latest version."""
        return self.rows_of(*self.versions()[-1:])

    def written_as(self, label: str) -> DataFrame:
        """Read the rows written in the latest version with this label."""
        return self.rows_of(
            *[version for version in self.versions() if version.label == label][-1:]
        )

    def append(
        self, df: DataFrame, label: str | None = None, once: bool = True
    ) -> None:
        """Append rows, matching columns by name. With ``once=False``, write even if the label is already committed."""
        self.pinned()._write(df, "append", label, once)

    def replace(
        self, df: DataFrame, label: str | None = None, once: bool = True
    ) -> None:
        """Like :meth:`append`, but atomically overwrite the table. ``df`` may be derived from the table itself."""
        self.pinned()._write(df, "full", label, once)

    def truncate(self) -> None:
        """Remove all rows, keeping the schema and resetting the labels."""
        if (table := self.pinned()).is_loaded():
            table._write(empty_dataframe(self.spark, self.schema), "empty")

    def is_loaded(self) -> bool:
        """Return whether any load, even an empty one, was committed since the table was created or truncated."""
        return any(version.kind != "empty" for version in self.current_versions())

    def only_grew(self) -> bool:
        """Return whether the history is append-only, i.e. no load was ever overwritten or truncated."""
        versions = self.versions()
        return all(
            version.kind == "empty"
            for version in versions[
                : len(versions) - len(_get_active_versions(versions))
            ]
        )

    def has(self, label: str | None) -> bool:
        """Return whether a load with this label has been committed."""
        return label is not None and label in self.labels()

    def labels(self) -> list[str]:
        """Return the labels committed since the table was created or truncated, oldest first."""
        return [
            version.label
            for version in _get_versions_from_last(self.versions(), {"empty"})
            if version.label
        ]

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        if self._pinned_versions is not None:
            return list(self._pinned_versions)
        committed = [
            path.rpartition("/")[0]
            for path in self._matching(f"[0-9]*/{_SUCCESS_MARKER}")
        ]
        return [
            Version(folder, match[2], match[3])
            for folder in committed
            if (match := _parse_folder_name(folder))
        ]

    def current_versions(self) -> list[Version]:
        """Return the versions in the current snapshot. The data files of earlier versions can be deleted."""
        return _get_active_versions(self.versions())

    def locations_of_finished_writes(self) -> list[str]:
        """Return the adopted paths and one glob pattern for all later versions, for use as a streaming source.

        The pattern lists only the folders committed so far, so later commits are picked up by the next run.
        """
        versions = self.versions()
        folder_names = ",".join(
            _parse_folder_name(version.folder)[0]
            for version in _get_active_versions(versions)
        )
        adopted_paths = self._data_paths(
            [version for version in versions if version.kind == "adopted"]
        )
        return [*adopted_paths, f"{self.path}/{{{folder_names or 'none'}}}"]

    def _data_paths(self, versions: Sequence[Version]) -> list[str]:
        paths = []
        for version in versions:
            if version.kind == "adopted":
                paths += folders.read_text_file(
                    self.spark, f"{version.folder}/{_ADOPTED_FROM_MARKER}"
                ).splitlines()
            else:
                paths.append(version.folder)
        return paths

    def _write(
        self, df: DataFrame, kind: str, label: str | None = None, once: bool = True
    ) -> None:
        if label is not None and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if once and self.has(label):
            return
        folder_name = self._next_name(f"{kind}-{label}" if label else kind)
        writer = by_name(df, self.schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(f"{self.path}/{folder_name}")
        self._commit(folder_name)

    def _commit(self, folder_name: str) -> None:
        if not folders.try_claim(
            self.spark, self._succession(self._pinned_versions), folder_name
        ):
            raise ConcurrentWriteError(
                f"{self.path} has changed since this job read it"
            )
        self._pinned_versions.append(self._finish(folder_name))

    def _finish(self, folder_name: str) -> Version:
        folder = folders.qualify_path(self.spark, f"{self.path}/{folder_name}")
        with suppress(FileExistsError):
            folders.write_text_file(self.spark, f"{folder}/{_SUCCESS_MARKER}", "")
        return Version(folder, *_parse_folder_name(folder_name).group(2, 3))

    def _succession(self, versions: Sequence[Version]) -> str:
        return f"{self.path}/_claims/after-{_parse_folder_name(versions[-1].folder)[1] if versions else 'nothing'}"

    def _next_name(self, suffix: str) -> str:
        """Reserve a version number that is unique even among concurrent writers, and return its folder name."""
        version_number = max(self._numbers_taken(), default=-1) + 1
        while not folders.try_claim(
            self.spark, f"{self.path}/_claims/number-{version_number:08d}"
        ):
            version_number += 1
        return f"{version_number:08d}-{suffix}"

    def _numbers_taken(self) -> list[int]:
        entries = {
            entry: _parse_folder_name(entry) for entry in self._matching("[!._]*")
        }
        if unexpected := [entry for entry, match in entries.items() if not match]:
            raise ValueError(
                f"{self.path} is no versioned table, as it holds {unexpected[0]}; adopt it into a new one"
            )
        return [int(match[1]) for match in entries.values()]

    def _matching(self, pattern: str) -> list[str]:
        return folders.glob_paths(self.spark, f"{self.path}/{pattern}")


def _scan_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read plain Parquet files with ``schema``, preserving its column order even for partition columns."""
    return by_name(spark.read.schema(schema).parquet(*paths), schema)


def _parse_folder_name(folder: str) -> re.Match[str] | None:
    return _FOLDER_PATTERN.fullmatch(folder.rpartition("/")[2])


def _get_active_versions(versions: list[Version]) -> list[Version]:
    return _get_versions_from_last(versions, {"empty", "adopted", "full"})


def _get_versions_from_last(versions: list[Version], kinds: set[str]) -> list[Version]:
    start = max(
        (i for i, version in enumerate(versions) if version.kind in kinds), default=0
    )
    return versions[start:]

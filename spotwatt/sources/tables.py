"""Versioned Parquet tables that can overwrite multiple partitions atomically.

Spark's overwrite modes delete data before committing. Here, each write goes to a new folder and is
then committed by a small manifest file that lists the folders in each partition::

    <table>/write-<id>/part=2022-05-01/part-*.parquet
    <table>/_versions/0000000007-<id>.json

An interrupted write commits nothing, and a DataFrame read from an earlier snapshot stays valid for
the retention period. After that, a running job deletes the superseded files that it wrote itself.
"""

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spotwatt.sources.files import Location
from spotwatt.sources.layout import TableLayout
from spotwatt.sources.scratch import cached

RETENTION = timedelta(hours=1)


class InputProgress(NamedTuple):
    """The position a write has reached in one input source, such as a stream's batch ID."""

    source: str
    position: int

    def __str__(self) -> str:
        return f"{self.source}-{self.position}"


@dataclass
class _TableVersion:
    number: int = 0
    layout: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    positions: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned, single-writer Parquet table. Reads return no rows until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        retention: timedelta = RETENTION,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.layout = layout
        self.retention = retention
        self._root = Location(spark, path)
        self._made: set[str] = set()
        self._replaced: deque[tuple[float, str]] = deque()

    def read(
        self, partition_filter: Callable[[str], bool] = lambda partition: True
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned by ``partition_filter``."""
        folders = (
            folder
            for folder in self._current().folders
            if partition_filter(_get_partition_value(folder))
        )
        return self.layout.scan(
            self.spark, [f"{self.path}/{folder}" for folder in folders]
        )

    def read_days(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read the date partitions in ``[start, end)`` without scanning any others."""
        return self.read(lambda partition: str(start) <= partition < str(end))

    def position(self, source: str) -> int | None:
        """Return the last committed :class:`InputProgress` position for a source."""
        return self._current().positions.get(source)

    def covers(self, progress: InputProgress) -> bool:
        """Return whether ``progress`` is already committed, meaning a write would be a retry."""
        position = self.position(progress.source)
        return position is not None and position >= progress.position

    def append(self, df: DataFrame) -> None:
        """Append the rows atomically."""
        self.append_arranged(self.layout.arrange(df))

    def append_arranged(self, df: DataFrame) -> list[str]:
        """Append the output of :meth:`TableLayout.arrange` and return the new folder paths."""
        new_folders = self._commit(self._current(), df, lambda partition: False, ())
        return [f"{self.path}/{folder}" for folder in new_folders]

    def replace(self, df: DataFrame, *progress: InputProgress) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(
            self._current(), self.layout.arrange(df), lambda partition: True, progress
        )

    def replace_parts(
        self, df: DataFrame, partitions: Iterable[object], *progress: InputProgress
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        is_target = set(map(str, partitions)).__contains__
        self._commit(
            self._current(), self.layout.arrange(df), is_target, progress, strict=True
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *progress: InputProgress,
    ) -> None:
        """Overwrite affected partitions with ``merge_fn(existing_df, updates_df)``.

        Does nothing if any ``progress`` is already committed, so retries are skipped.
        """
        if any(map(self.covers, progress)):
            return
        base_version = self._current()
        arrange = self.layout.arrange
        if not base_version.folders:
            self._commit(
                base_version,
                arrange(merge_fn(self.read(), updates_df)),
                lambda partition: True,
                progress,
            )
            return
        with cached(updates_df):
            is_affected = set(self.layout.parts_of(updates_df)).__contains__
            self._commit(
                base_version,
                arrange(merge_fn(self.read(is_affected), updates_df)),
                is_affected,
                progress,
            )

    def _current(self) -> _TableVersion:
        version = _read_latest_version(self._root)
        if version.number and _serialise_layout(version.layout) != _serialise_layout(
            asdict(self.layout)
        ):
            raise ValueError(
                f"{self.path} has other columns or parts: {version.layout}"
            )
        return version

    def _commit(
        self,
        base_version: _TableVersion,
        partitioned_df: DataFrame,
        should_overwrite: Callable[[str], bool],
        progress: Iterable[InputProgress],
        strict: bool = False,
    ) -> list[str]:
        write_folder = f"write-{uuid.uuid4().hex}"
        partitioned_df.write.partitionBy("part").parquet(str(self._root / write_folder))
        new_folders = _list_partition_folders(self._root, write_folder)
        if strict and (
            unexpected := [
                value
                for value in map(_get_partition_value, new_folders)
                if not should_overwrite(value)
            ]
        ):
            raise ValueError(
                f"Rows fall outside the parts to replace: {', '.join(unexpected)}"
            )
        folders = [
            folder
            for folder in base_version.folders
            if not should_overwrite(_get_partition_value(folder))
        ] + new_folders
        version = _TableVersion(
            base_version.number + 1,
            asdict(self.layout),
            folders,
            base_version.positions,
        )
        version.positions.update(progress)
        manifest_path = self._publish(version, write_folder)

        referenced = {
            manifest_path,
            *folders,
            *(folder.partition("/")[0] for folder in folders),
        }
        self._made |= {manifest_path, write_folder, *new_folders}
        self._replaced.extend(
            (time.monotonic(), name) for name in self._made - referenced
        )
        self._made &= referenced
        retention_cutoff = time.monotonic() - self.retention.total_seconds()
        while self._replaced and self._replaced[0][0] <= retention_cutoff:
            (self._root / self._replaced.popleft()[1]).remove()
        return new_folders

    def _publish(self, version: _TableVersion, write_folder: str) -> str:
        """Write the version's manifest using optimistic concurrency control and return its path.

        If two writers race, the last to list the versions detects the conflict and rolls back.
        """
        version_prefix = f"{version.number:010d}"
        manifest_path = f"_versions/{version_prefix}-{write_folder}.json"
        if not any(name >= version_prefix for name in _list_version_files(self._root)):
            (self._root / manifest_path).create_text(json.dumps(asdict(version)))
            if (
                sum(name >= version_prefix for name in _list_version_files(self._root))
                == 1
            ):
                return manifest_path
            (self._root / manifest_path).remove()
        raise FileExistsError(f"Another job has written to {self.path} meanwhile")


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a committed :class:`Table`."""
    return bool(_list_version_files(Location(spark, path)))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a :class:`Table` with its stored layout, falling back to plain Parquet."""
    layout = _read_latest_version(Location(spark, path)).layout
    return (
        Table(spark, path, TableLayout(**layout)).read()
        if layout
        else spark.read.parquet(path)
    )


def list_unreferenced_folders(spark: SparkSession, path: str) -> list[str]:
    """List the partition folders that the latest version does not reference.

    These may be orphans from earlier jobs, or belong to a write that is still in progress.
    """
    root = Location(spark, path)
    write_folders = (name for name in root.names() if name.startswith("write-"))
    all_folders = {
        folder
        for name in write_folders
        for folder in _list_partition_folders(root, name)
    }
    return [
        f"{root}/{folder}"
        for folder in sorted(all_folders - set(_read_latest_version(root).folders))
    ]


def _list_partition_folders(root: Location, write_folder: str) -> list[str]:
    return [
        f"{write_folder}/{name}"
        for name in (root / write_folder).names()
        if "=" in name
    ]


def _get_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _serialise_layout(layout: dict) -> str:
    return json.dumps(layout | {"schema": layout["schema"].split()})


def _list_version_files(root: Location) -> list[str]:
    return [name for name in (root / "_versions").names() if name.endswith(".json")]


def _read_latest_version(root: Location) -> _TableVersion:
    if version_files := _list_version_files(root):
        return _TableVersion(
            **json.loads((root / "_versions" / max(version_files)).read_text())
        )
    return _TableVersion()

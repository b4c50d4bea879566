"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder deletes the old data before the new data exists. Here each write goes
to a new folder instead, and then commits a small JSON manifest that lists the active folders. Readers
use the latest manifest, so they never see a failed write and no earlier data is ever deleted.
A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.reshape import align_to_schema
from reelmart.schema import TableSpec
from reelmart.sources.folders import Folder

log = logging.getLogger(__name__)

SMALL_FOLDER_BYTES = 2**30
ROW_LOCATION_COLUMN = "_place"
_ROW_LOCATION_SQL = "struct(_metadata.file_path AS file, _metadata.row_index AS row)"

Check = Callable[[DataFrame], None]


class Delivery(NamedTuple):
    """An idempotency key that identifies one immutable batch of input.

    A sequential source, such as a stream, increments ``number``; ``counter`` identifies the owner of that sequence.
    """

    source: str
    number: int = 0
    counter: str | None = None


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: str = ""
    adopted: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    deliveries: dict[str, int] = field(default_factory=dict)
    counters: dict[str, str] = field(default_factory=dict)
    last_source: str | None = None

    def holds(self, delivery: Delivery | None) -> bool:
        if delivery is None:
            return False
        if self.counters.get(delivery.source, delivery.counter) != delivery.counter:
            raise ValueError(
                f"{delivery.source} has lost its checkpoint, so what this table holds of it is unknown"
            )
        return self.deliveries.get(delivery.source, -1) >= delivery.number

    def written_by(self, delivery: Delivery | None, **changes: list[str]) -> _Version:
        if delivery is None:
            return replace(self, last_source=None, **changes)
        source, number, counter = delivery
        counters = self.counters | ({source: counter} if counter else {})
        deliveries = self.deliveries | {source: number}
        return replace(
            self,
            deliveries=deliveries,
            counters=counters,
            last_source=source,
            **changes,
        )


class Table:
    """A versioned table stored at ``path``.

    A write may pass a ``delivery`` as its idempotency key. The key is committed together with the rows,
    and a later write with the same key is skipped, which gives retries exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._last_seen = _Version()
        self._last_read: tuple[_Version | None, DataFrame | None] = (None, None)

    @property
    def version(self) -> int:
        """The number of committed writes; 0 if the table doesn't exist."""
        return self._current().number

    @property
    def last_source(self) -> str | None:
        """The delivery source of the last write that changed the rows, if that write specified one."""
        return self._current().last_source

    def create(self) -> None:
        """Create the table and record its schema, unless it already exists."""
        if not self.version:
            self._publish(_Version())

    def adopt(self, path: str) -> None:
        """Initialize the table as a shallow clone of existing Parquet data. The source is never modified."""
        self._publish(_Version(adopted=[Folder(self.spark, path).absolute_path]))

    def holds(self, delivery: Delivery | None) -> bool:
        return self._current().holds(delivery)

    def read(self, audit: bool = False) -> DataFrame:
        """Read the current version; later writes are not visible in the returned DataFrame."""
        current, (cached_version, df) = self._current(), self._last_read
        # Opening a large table means listing all its files, so it is done once per version.
        if cached_version != current:
            df = self._scan(current.folders, current.adopted)
            self._last_read = (current, df)
        return df if audit else self._plain(df)

    def located(self) -> DataFrame:
        """Return the rows with their audit columns and ``ROW_LOCATION_COLUMN``, which ``swap`` uses to identify them."""
        location_sql = (
            _ROW_LOCATION_SQL if self.paths() else "struct('' AS file, 0L AS row)"
        )
        return self.read(audit=True).withColumn(
            ROW_LOCATION_COLUMN, F.expr(location_sql)
        )

    def read_partitions(self, partitions: list[int]) -> DataFrame:
        """Read the given partitions, pruning the folders of all others."""
        current = self._current()
        df = self._plain(
            self._scan(self._within(current.folders, partitions), current.adopted)
        )
        return df.where(F.expr(self.spec.partitioning.expression).isin(partitions))

    def appended_since(self, version: int) -> DataFrame:
        """Return the rows appended after ``version``. Assumes that every write since then was an append."""
        previous_folders = set(self._load(version).folders)
        return self._plain(
            self._scan(
                [
                    folder
                    for folder in self._current().folders
                    if folder not in previous_folders
                ]
            )
        )

    def paths(self) -> list[str]:
        """List active Parquet paths for any reader: folders, or single files where ``swap`` rewrote part of a folder."""
        current = self._current()
        return current.adopted + [f"{self.path}/{folder}" for folder in current.folders]

    def unused_paths(self) -> list[str]:
        """List folders left by superseded or failed writes, for a retention job to delete while no load is running."""
        in_use = {folder.split("/")[0] for folder in self._current().folders}
        write_folders = (
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("write-")
        )
        return [f"{self.path}/{name}" for name in write_folders if name not in in_use]

    def append(
        self,
        rows: DataFrame,
        delivery: Delivery | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Append rows and return them as stored. ``check`` validates them first and may raise to abort the commit."""
        current = self._current()
        if current.holds(delivery):
            return self.spec.empty(self.spark)
        folders = self._write(rows)
        appended = self._plain(self._scan(folders))
        # An empty partitioned write already yields no folders.
        if not self.spec.partitioning and appended.isEmpty():
            folders = []
        if folders and check:
            check(appended)
        if folders or delivery:
            self._publish(
                current.written_by(delivery, folders=current.folders + folders)
            )
        return appended

    def replace(
        self,
        rows: DataFrame,
        delivery: Delivery | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return its contents. This clears the record of earlier deliveries."""
        current = self._current()
        if not current.holds(delivery):
            folders = self._write(rows)
            if check:
                check(self._plain(self._scan(folders)))
            self._publish(
                _Version(current.number).written_by(delivery, folders=folders)
            )
        return self.read()

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: list[int] | None = None,
        delivery: Delivery | None = None,
    ) -> None:
        """Rewrite rows with ``transform``: the whole table, or only the folders that may contain ``partitions``."""
        current = self._current()
        if current.holds(delivery):
            return
        affected_folders = (
            current.folders
            if partitions is None
            else self._within(current.folders, partitions)
        )
        new_folders = self._write(
            transform(self._scan(affected_folders, current.adopted))
        )
        unaffected_folders = sorted(set(current.folders) - set(affected_folders))
        self._publish(
            current.written_by(
                delivery, adopted=[], folders=unaffected_folders + new_folders
            )
        )

    def swap(
        self,
        deletes: DataFrame,
        inserts: DataFrame,
        delivery: Delivery | None = None,
        chosen_by: Column | None = None,
    ) -> None:
        """Atomically delete rows read via ``located`` and insert new ones. Only files with deleted rows are rewritten.

        If ``deletes`` is exactly the rows that match a predicate, pass the predicate as ``chosen_by``. A filter
        then selects the retained rows, avoiding an anti join that would shuffle the affected files in full.
        """
        current = self._current()
        if current.holds(delivery):
            return
        files = {
            _uri_to_path(file)
            for (file,) in deletes.select(f"{ROW_LOCATION_COLUMN}.file")
            .distinct()
            .collect()
        }
        folders, affected = self._split(current.folders, f"{self.path}/", files)
        adopted, affected_adopted = self._split(current.adopted, "", files)
        if len(affected) + len(affected_adopted) != len(files):
            raise ValueError(
                f"{self.path} has changed since the rows to remove were located"
            )
        if not files:
            self.append(inserts, delivery)
            return
        df = self._scan(affected, affected_adopted)
        if chosen_by is None:
            with_location = df.withColumn(
                ROW_LOCATION_COLUMN, F.expr(_ROW_LOCATION_SQL)
            )
            retained = with_location.join(
                deletes.select(ROW_LOCATION_COLUMN), ROW_LOCATION_COLUMN, "left_anti"
            ).drop(ROW_LOCATION_COLUMN)
        else:
            retained = df.where(~chosen_by.eqNullSafe(True))
        new_folders = self._write(
            retained.unionByName(align_to_schema(inserts, self.spec.stored.columns))
        )
        self._publish(
            current.written_by(delivery, adopted=adopted, folders=folders + new_folders)
        )

    def compact(self, small_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact the folders left by many small appends. Large and shallow-cloned folders are not rewritten."""
        current = self._current()
        sizes = {
            folder: Folder(self.spark, f"{self.path}/{folder}").total_bytes()
            for folder in current.folders
        }
        small_folders = [folder for folder, size in sizes.items() if size < small_bytes]
        if len({folder.split("/")[0] for folder in small_folders}) > 1:
            compacted_folders = self._write(self._scan(small_folders).hint("rebalance"))
            self._publish(
                replace(
                    current,
                    folders=sorted(sizes.keys() - set(small_folders))
                    + compacted_folders,
                )
            )

    def _within(self, folders: list[str], partitions: list[int]) -> list[str]:
        partition_dirs = {
            f"{self.spec.partitioning.name}={value}" for value in partitions
        }
        return [folder for folder in folders if folder.split("/")[1] in partition_dirs]

    def _split(
        self, entries: list[str], base_path: str, files: set[str]
    ) -> tuple[list[str], list[str]]:
        """Split manifest entries into (unaffected, affected) by ``files``, expanding affected folders file by file."""
        containing_paths = {
            file.rsplit("/", levels)[0]
            for file in files
            for levels in range(file.count("/"))
        }
        unaffected, affected = [], []
        for entry in entries:
            if (
                not files
                or (path := Folder(self.spark, base_path + entry).bare_path)
                not in containing_paths
            ):
                unaffected.append(entry)
                continue
            for file in map(
                _uri_to_path, self._scan([], [base_path + entry]).inputFiles()
            ):
                (affected if file in files else unaffected).append(
                    entry + file.removeprefix(path)
                )
        return unaffected, affected

    def _scan(self, folders: list[str], adopted: Iterable[str] = ()) -> DataFrame:
        paths = [*adopted, *(f"{self.path}/{folder}" for folder in folders)]
        stored_spec = self.spec.stored
        return (
            self.spark.read.schema(stored_spec.ddl).parquet(*paths)
            if paths
            else stored_spec.empty(self.spark)
        )

    def _plain(self, rows: DataFrame) -> DataFrame:
        return rows.drop(*self.spec.audit) if self.spec.audit else rows

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"write-{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        rows = align_to_schema(rows, self.spec.stored.columns)
        partitioning = self.spec.partitioning
        if partitioning is None:
            rows.write.parquet(path)
            return [folder]
        # Rebalancing gives small partitions one file each and splits large ones over many tasks.
        rows = rows.withColumn(partitioning.name, F.expr(partitioning.expression)).hint(
            "rebalance", partitioning.name
        )
        rows.write.partitionBy(partitioning.name).parquet(path)
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, path).names()
            if name.startswith(partitioning.name)
        ]

    def _current(self) -> _Version:
        latest = self._last_seen
        if not latest.number or self._versions.has(
            _version_file_name(latest.number + 1)
        ):
            stems = (name.removesuffix(".json") for name in self._versions.names())
            latest = self._last_seen = self._load(
                max((int(stem) for stem in stems if stem.isdigit()), default=0)
            )
        return latest

    def _load(self, number: int) -> _Version:
        if not number:
            return _Version()
        version = _Version(
            **json.loads(self._versions.read_text(_version_file_name(number)))
        )
        if version.schema != self.spec.ddl:
            raise ValueError(
                f"{self.path} holds ({version.schema}), not ({self.spec.ddl})"
            )
        return version

    def _publish(self, pending: _Version) -> None:
        version = replace(pending, number=pending.number + 1, schema=self.spec.ddl)
        self._versions.publish_text(
            _version_file_name(version.number), json.dumps(asdict(version), indent=1)
        )
        self._last_seen = version
        log.info("published version %d of %s", version.number, self.path)


def _version_file_name(number: int) -> str:
    return f"{number:010}.json"


def _uri_to_path(uri: str) -> str:
    return unquote(urlparse(uri).path)

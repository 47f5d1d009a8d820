"""Versioned Parquet tables with atomic multi-table commits.

Spark can neither update a Parquet table nor overwrite one that it is reading. A job therefore
writes new directories alongside the old ones, then publishes a small, versioned JSON manifest that
lists every table's current directories. Readers see all of a job's writes or none. Nothing is
deleted.

    ROOT/_versions/0000000007.json
    ROOT/f_order/<write>/month=2024-07/part-00000.parquet
"""

import json
import logging
import re
from collections.abc import Collection, Mapping
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any, Self
from urllib.parse import unquote, urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.constraints import TableWrite, enforce_constraints
from starloom.session import configure_session
from starloom.storage.catalog import replace_view
from starloom.storage.files import SharedPath
from starloom.storage.scratch import HIGH_COMPRESSION_CODEC, ScratchDir
from starloom.table import Table

logger = logging.getLogger(__name__)

# Placeholder partition name for a table that is stored unpartitioned.
UNPARTITIONED = "*"

_CATALOG_NAMES = "catalog_names"
_WRITE_FOLDER_PATTERN = re.compile(r"(?P<version>\d+)-[0-9a-f]{32}")


class ConcurrentWriteError(RuntimeError):
    """Raised when another job published a version after this job read its snapshot."""


@dataclass
class StoredTable:
    """A table's manifest entry: its schema, directories per partition and highest used ID."""

    schema: dict[str, Any]
    partitions: dict[str, list[str]] = field(default_factory=dict)
    last_id: int = 0


@dataclass
class Manifest:
    """The contents of a version file. Jobs record their progress in ``notes``."""

    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def read(cls, file: SharedPath) -> Self:
        payload = json.loads(file.read_text())
        tables = {
            name: StoredTable(**entry) for name, entry in payload["tables"].items()
        }
        return cls(tables, payload["notes"])

    def write(self, file: SharedPath) -> None:
        file.create_file(json.dumps(asdict(self), indent=1).encode())


class TableStore:
    """The published tables under one root directory. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty store in scratch space, for dry runs."""
        return cls(spark, ScratchDir(spark).path("store"))

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return the latest snapshot, or the snapshot as of an earlier ``version``."""
        if version is None:
            latest_file = SharedPath(self.spark, f"{self.root}/_versions").last_name(
                "*.json"
            )
            version = int(latest_file.removesuffix(".json")) if latest_file else 0
        manifest = Manifest.read(self.version_file(version)) if version else Manifest()
        return Snapshot(self, version, manifest)

    def draft(self) -> "Draft":
        """Start a transaction on top of the latest snapshot."""
        latest = self.snapshot()
        return Draft(self, latest.version, latest.contents)

    def name_in_catalog(self, views: Mapping[str, Table]) -> None:
        """Register tables as persistent catalog views that are refreshed on every publish."""
        draft = self.draft()
        draft.create(*views.values())
        view_to_table = {view: table.name for view, table in views.items()}
        draft.notes.setdefault(_CATALOG_NAMES, {}).update(view_to_table)
        # A view name that the catalog rejects must fail here, before it is committed.
        draft.update_catalog()
        draft.publish()

    def obsolete_folders(self, keep_versions: int) -> list[str]:
        """List data directories not needed by the last ``keep_versions`` or by a running job."""
        latest_version = self.snapshot().version
        referenced_dirs = {
            "/".join(folder.split("/")[:2])
            for version in range(
                latest_version, max(latest_version - max(keep_versions, 1), 0), -1
            )
            for entry in self.snapshot(version).contents.tables.values()
            for folders in entry.partitions.values()
            for folder in folders
        }
        return sorted(
            f"{self.root}/{table_dir}/{write_dir}"
            for table_dir in SharedPath(self.spark, self.root).names()
            if not table_dir.startswith("_")
            for write_dir in SharedPath(self.spark, f"{self.root}/{table_dir}").names()
            if (match := _WRITE_FOLDER_PATTERN.fullmatch(write_dir))
            and int(match["version"]) <= latest_version
            and f"{table_dir}/{write_dir}" not in referenced_dirs
        )

    def version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{version:010}.json")


class Snapshot:
    """One version of a store, isolated from later writes."""

    def __init__(self, store: TableStore, version: int, manifest: Manifest):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.contents = manifest

    @property
    def notes(self) -> dict[str, Any]:
        return self.contents.notes

    def has(self, table: Table) -> bool:
        return table.name in self.contents.tables

    def table(self, name: str) -> Table:
        """Build a table definition from the stored schema, for callers that only know the name."""
        return Table(name, tuple(StructType.fromJson(self._stored(name).schema)))

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name, for use in ``spark.sql``."""
        for name in self.contents.tables:
            self.read(self.table(name)).createOrReplaceTempView(name)

    def update_catalog(self) -> None:
        """Point the registered catalog views at this version's directories."""
        for view, table_name in self.notes.get(_CATALOG_NAMES, {}).items():
            if table_name in self.contents.tables:
                table = self.table(table_name)
                replace_view(self.spark, view, table, self.folders(table))

    def last_id(self, table: Table) -> int:
        """Return the table's ID high-water mark, which prevents reuse of deleted rows' IDs."""
        return self._stored(table.name).last_id

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's Parquet directories, optionally limited to ``partitions``."""
        return [
            folder if urlparse(folder).scheme else f"{self.store.root}/{folder}"
            for partition, folders in sorted(
                self._stored(table.name).partitions.items()
            )
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions``."""
        return self._scan(table, self.folders(table, partitions))

    def is_partitioned(self, table: Table) -> bool:
        """Return whether the table is non-empty and all its data is stored by partition."""
        partitions = self._stored(table.name).partitions
        return bool(partitions) and UNPARTITIONED not in partitions

    def partitions_for(self, table: Table, df: DataFrame) -> list[str] | None:
        """Return the partitions to read and rewrite for the rows in ``df``, or None for all."""
        if not self.is_partitioned(table):
            return None
        partitions_df = df.select(F.expr(table.partitioning.expression)).distinct()
        return [str(value) for (value,) in partitions_df.collect()]

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(*folders)

    def _stored(self, name: str) -> StoredTable:
        if name not in self.contents.tables:
            raise LookupError(f"There is no table {name} in {self.store.root}")
        return self.contents.tables[name]


class Draft(Snapshot):
    """A transaction on a snapshot. It reads its own writes; others see them after ``publish``."""

    def __init__(self, store: TableStore, version: int, manifest: Manifest):
        super().__init__(store, version, manifest)
        self._checked = self.copy()
        self._unchecked: dict[str, Table] = {}

    def copy(self) -> Snapshot:
        """Return a snapshot of the draft's current state, isolated from its later writes."""
        return Snapshot(self.store, self.version, deepcopy(self.contents))

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not already exist."""
        for table in tables:
            self.contents.tables.setdefault(
                table.name, StoredTable(table.schema.jsonValue())
            )

    def drop(self, *tables: Table) -> None:
        """Drop tables if they exist. Their files remain available to earlier versions."""
        for table in tables:
            self.contents.tables.pop(table.name, None)
            self._unchecked.pop(table.name, None)

    def adopt(self, table: Table, location: str) -> None:
        """Register external Parquet files as the table, without copying or modifying them."""
        partitions = {UNPARTITIONED: [str(SharedPath(self.spark, location))]}
        self.contents.tables[table.name] = StoredTable(
            table.schema.jsonValue(), partitions
        )
        self._unchecked[table.name] = table

    def reserve_ids(self, table: Table, last_id: int) -> None:
        """Reserve all IDs up to ``last_id`` so they are not assigned to new rows."""
        entry = self._stored(table.name)
        entry.last_id = max(entry.last_id, last_id)

    def write(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table, or only the given ``partitions``, with ``df``."""
        written = self.append(table, df, replacing=partitions, rebalance=rebalance)
        if partitions is not None and (
            unexpected := set(written).difference(partitions)
        ):
            raise ValueError(
                f"Rows of {table.name} lie outside the replaced partitions: {unexpected}"
            )

    def append(
        self,
        table: Table,
        df: DataFrame,
        replacing: Collection[str] | None = (),
        rebalance: bool = True,
    ) -> list[str]:
        """Append ``df`` without rewriting existing data, and return the partitions written to.

        Partitions listed in ``replacing`` are overwritten; None overwrites all of them.
        ``rebalance`` is passed to ``Partitioning.arrange``.
        """
        new_folders = self._write_folders(table, df, rebalance)
        partitions = self._stored(table.name).partitions
        for partition in list(partitions) if replacing is None else replacing:
            partitions.pop(partition, None)
        for partition, folder in new_folders.items():
            partitions.setdefault(partition, []).append(folder)
        return list(new_folders)

    def compact(self, table: Table, max_folders: int) -> list[str]:
        """Compact partitions with more than ``max_folders`` directories and return their names."""
        partitions = self._stored(table.name).partitions
        fragmented = [
            name for name, folders in partitions.items() if len(folders) > max_folders
        ]
        for name in fragmented:
            folder = self._new_folder(table)
            df = self.read(table, [name]).hint("rebalance")
            df.write.parquet(
                f"{self.store.root}/{folder}", compression=HIGH_COMPRESSION_CODEC
            )
            partitions[name] = [folder]
        return fragmented

    def save(self, label: str) -> None:
        """Validate pending writes and record an unpublished savepoint for ``resume`` on restart."""
        self._check()
        self.contents.write(self._saved_file(label))

    def resume(self, label: str) -> bool:
        """Restore the savepoint ``label`` for this base version, and return whether it exists."""
        savepoint = self._saved_file(label)
        exists = savepoint.exists()
        if exists:
            self.contents = Manifest.read(savepoint)
            self._checked = self.copy()
        return exists

    def publish(self) -> Snapshot:
        """Enforce constraints on all pending writes, then commit them atomically."""
        self._check()
        version = self.version + 1
        try:
            self.contents.write(self.store.version_file(version))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job published {error} first"
            ) from error
        logger.info("Published version %d of %s", version, self.store.root)
        published = Snapshot(self.store, version, deepcopy(self.contents))
        published.update_catalog()
        return published

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/{self.version + 1}-{uuid4().hex}"

    def _write_folders(
        self, table: Table, df: DataFrame, rebalance: bool
    ) -> dict[str, str]:
        self.create(table)
        folder = self._new_folder(table)
        path = f"{self.store.root}/{folder}"
        logger.info("Writing %s", path)
        df = table.conform(df)
        if table.partitioning is None:
            df.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)
            new_folders = {UNPARTITIONED: folder}
        else:
            partition_col = table.partitioning.name
            output_df = table.partitioning.arrange(df, rebalance)
            output_df.write.partitionBy(partition_col).parquet(
                path, compression=HIGH_COMPRESSION_CODEC
            )
            new_folders = {
                unquote(name.removeprefix(f"{partition_col}=")): f"{folder}/{name}"
                for name in SharedPath(self.spark, path).names()
                if name.startswith(f"{partition_col}=")
            }
        self._unchecked[table.name] = table
        return new_folders

    def _check(self) -> None:
        tables = [table for table in self._unchecked.values() if table.required]
        writes = {table: self._since_last_check(table) for table in tables}
        for table, max_id in enforce_constraints(writes).items():
            self.reserve_ids(table, max_id)
        self._unchecked.clear()
        self._checked = self.copy()

    def _since_last_check(self, table: Table) -> TableWrite:
        current = set(self.folders(table))
        previous = set(self._checked.folders(table) if self._checked.has(table) else ())
        return TableWrite(
            written=self._scan(table, current - previous),
            replaced=self._scan(
                table, previous - current if current & previous else ()
            ),
            kept=self._scan(table, current & previous) if current & previous else None,
            last_id=self.last_id(table),
        )

    def _saved_file(self, label: str) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.store.root}/_drafts/{self.version:010}-{label}.json"
        )

"""Readers for declared tables in a table store, a Parquet directory or a catalog."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import configure_session, run_concurrently
from starloom.storage.columns import (
    SchemaError,
    find_schema_mismatches,
    find_file_schema_mismatches,
)
from starloom.storage.files import SharedPath
from starloom.storage.store import Snapshot, TableStore
from starloom.table import Table

CATALOG_PREFIX = "catalog:"


class ExternalTables(ABC):
    """Tables written by another system, whose schemas must be validated before reading."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure_session(spark)
        self.location = location.rstrip("/")
        self._checked: set[Table] = set()

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists."""

    def check(self, tables: Iterable[Table]) -> None:
        """Raise ``SchemaError`` if any part of a table has a missing or mistyped column."""
        unchecked = [table for table in tables if table not in self._checked]
        mismatches = run_concurrently(
            self.spark, (partial(self._misfits, table) for table in unchecked)
        )
        if any(mismatches):
            raise SchemaError(f"In {self.location}: {'; '.join(chain(*mismatches))}")
        self._checked.update(unchecked)

    def read(self, table: Table) -> DataFrame:
        """Validate the table with ``check``, then read it with its declared schema."""
        self.check([table])
        return self._rows(table)

    @abstractmethod
    def _rows(self, table: Table) -> DataFrame: ...

    @abstractmethod
    def _misfits(self, table: Table) -> list[str]: ...


class ParquetFolder(ExternalTables):
    """A directory that stores each table as a Parquet file or directory named ``NAME.parquet``."""

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return SharedPath(self.spark, self.path(table)).exists()

    def _rows(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def _misfits(self, table: Table) -> list[str]:
        return find_file_schema_mismatches(self.spark, table, self.path(table))


class CatalogSchema(ExternalTables):
    """The tables or views of one schema in the Spark catalog, addressed as ``catalog:SCHEMA``."""

    def has(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def _rows(self, table: Table) -> DataFrame:
        df = self.spark.table(self._name(table))
        missing_columns = set(table.columns).difference(df.columns)
        return table.conform(
            df.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
        )

    def _misfits(self, table: Table) -> list[str]:
        return find_schema_mismatches(
            table, dict(self.spark.table(self._name(table)).dtypes)
        )

    def _name(self, table: Table) -> str:
        return f"{self.location.removeprefix(CATALOG_PREFIX)}.{table.name}"


Tables = Snapshot | ExternalTables


def open_external(spark: SparkSession, location: str) -> ExternalTables:
    """Open the catalog schema or Parquet directory at ``location``."""
    reader_cls = CatalogSchema if location.startswith(CATALOG_PREFIX) else ParquetFolder
    return reader_cls(spark, location)


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the latest snapshot of the store at ``location``, falling back to external tables."""
    if not location.startswith(CATALOG_PREFIX):
        snapshot = TableStore(spark, location).snapshot()
        if snapshot.version:
            return snapshot
    return open_external(spark, location)


def read_all(reader: Tables, *tables: Table) -> list[DataFrame]:
    """Read several tables, validating the schemas of external tables concurrently."""
    if isinstance(reader, ExternalTables):
        reader.check(tables)
    return [reader.read(table) for table in tables]


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from ``location``. Tables in a store all come from the same snapshot."""
    return read_all(open_tables(spark, location), *tables)

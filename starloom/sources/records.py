"""Conform the four source schemas to a common order record schema.

Each source has one order table and up to two lookup tables, combined with inner joins. An order
with a null or unmatched join key is dropped, and a key with several versions in a lookup table
produces one record per version.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import model
from starloom.model import D_CUSTOMER, ORDER_RECORDS
from starloom.operators.combine import union_all
from starloom.operators.prefilter import (
    find_duplicate_hashes,
    split_by_duplicate_hashes,
)
from starloom.storage.locations import read_tables
from starloom.storage.scratch import ScratchDir
from starloom.storage.store import Draft
from starloom.table import Partitioning, Table

Extracts = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class Lookup:
    """A lookup table that enriches a source's orders, joined on the ``ids`` columns."""

    name: str
    table: Table
    ids: tuple[str, ...]


@dataclass(frozen=True)
class Source:
    """A source order system. ``customers`` is the table that holds its customer attributes."""

    name: str
    orders: Table
    customers: Table
    lookups: tuple[Lookup, ...] = ()

    @property
    def tables(self) -> list[Table]:
        return [self.orders, *(lookup.table for lookup in self.lookups)]


LISTING_LOOKUP = Lookup("listing", model.SRC2_LISTINGS, ("craftsman_id", "product_id"))

WIDE_SOURCE = Source("src1", model.SRC1_ORDERS, customers=model.SRC1_ORDERS)
TWO_TABLE_SOURCE = Source(
    "src2", model.SRC2_ORDERS, customers=model.SRC2_ORDERS, lookups=(LISTING_LOOKUP,)
)
NORMALIZED_SOURCE = Source(
    "src3",
    model.SRC3_ORDERS,
    customers=model.SRC3_CUSTOMERS,
    lookups=(
        Lookup("craftsman", model.SRC3_CRAFTSMEN, ("craftsman_id",)),
        Lookup("customer", model.SRC3_CUSTOMERS, ("customer_id",)),
    ),
)
EXTERNAL_SOURCE = Source(
    "ext",
    model.EXT_ORDERS,
    customers=model.EXT_CUSTOMERS,
    lookups=(Lookup("customer", model.EXT_CUSTOMERS, ("customer_id",)),),
)
SOURCES = (WIDE_SOURCE, TWO_TABLE_SOURCE, NORMALIZED_SOURCE, EXTERNAL_SOURCE)

ORDER_TABLES = tuple(source.orders for source in SOURCES)
LOOKUP_TABLES = tuple(lookup.table for source in SOURCES for lookup in source.lookups)
CUSTOMER_TABLES = tuple(source.customers for source in SOURCES)
SOURCE_TABLES = (*ORDER_TABLES, *LOOKUP_TABLES)

# Record columns that are present in every order table without a lookup join.
_ORDER_ROW_COLUMNS = (*(column.name for column in model.ORDER), *model.MEMBER_IDS)


@dataclass(frozen=True)
class SourceLocation:
    """The location of a source's tables. ``names`` maps our table names to source overrides."""

    location: str
    names: Mapping[str, str] = field(default_factory=dict)


# Either one location for all tables, or a mapping from source name to location. A location holds
# external tables, or is a table store into which CSV deliveries were ingested.
Sources = str | Mapping[str, SourceLocation]


def describe_sources(sources: Sources) -> str:
    """Serialize ``sources`` to the canonical string that a load records as its input."""
    if isinstance(sources, str):
        return sources
    return json.dumps(
        {name: asdict(config) for name, config in sources.items()}, sort_keys=True
    )


def read_extracts(
    spark: SparkSession, sources: Sources, tables: Collection[Table] = SOURCE_TABLES
) -> Extracts:
    """Read source tables with their declared schemas, failing on a missing or mistyped column."""
    tables_by_location: dict[str, dict[Table, Table]] = {}
    for source in SOURCES:
        for table in (table for table in source.tables if table in tables):
            config = (
                SourceLocation(sources)
                if isinstance(sources, str)
                else sources[source.name]
            )
            physical_table = replace(
                table, name=config.names.get(table.name, table.name)
            )
            tables_by_location.setdefault(config.location, {})[table] = physical_table
    return {
        table: df
        for location, table_mapping in tables_by_location.items()
        for table, df in zip(
            table_mapping, read_tables(spark, location, *table_mapping.values())
        )
    }


def source_records(source: Source, extracts: Extracts) -> DataFrame:
    """Join a source's orders to its lookup tables. The orders may be a streaming DataFrame.

    Duplicate order rows are kept. Lookup rows are deduplicated before the join, since duplicates
    on both sides would cause join fan-out.
    """
    records_df = extracts[source.orders]
    for lookup in source.lookups:
        records_df = records_df.join(
            extracts[lookup.table].distinct(), list(lookup.ids)
        )
    return records_df.select(*ORDER_RECORDS.columns)


def records_by_source(extracts: Extracts) -> DataFrame:
    """Union the order records of all sources, keeping duplicates and adding a ``source`` column."""
    return union_all(
        source_records(source, extracts).withColumn("source", F.lit(source.name))
        for source in SOURCES
    )


def distinct_records(extracts: Extracts) -> DataFrame:
    """Return the order records deduplicated on all 19 columns, using null-safe equality."""
    return records_by_source(extracts).drop("source").distinct()


def stage_records(
    draft: Draft, extracts: Extracts, partitioning: Partitioning | None = None
) -> DataFrame:
    """Overwrite the staging table with the deduplicated order records and read them back.

    Duplicates can only come from order rows with the same ids, dates and status, so only those
    candidates are shuffled for deduplication and all other records are written directly. The
    output is partitioned by ``partitioning``, if given.
    """
    orders_df = union_all(
        extracts[table].select(*_ORDER_ROW_COLUMNS) for table in ORDER_TABLES
    )
    unique_extracts = dict(extracts)
    candidate_extracts = dict(extracts)
    with ScratchDir(draft.spark) as scratch:
        duplicate_hashes_df = scratch.materialize(
            find_duplicate_hashes(orders_df, _ORDER_ROW_COLUMNS)
        )
        for table in ORDER_TABLES:
            unique_extracts[table], candidate_extracts[table] = (
                split_by_duplicate_hashes(
                    extracts[table], duplicate_hashes_df, _ORDER_ROW_COLUMNS
                )
            )
        records_df = (
            records_by_source(unique_extracts)
            .drop("source")
            .unionByName(distinct_records(candidate_extracts))
        )
        draft.write(
            replace(ORDER_RECORDS, partitioning=partitioning),
            records_df,
            rebalance=False,
        )
    return draft.read(ORDER_RECORDS)


def customers_by_source(extracts: Extracts) -> DataFrame:
    """Return all customer rows with their ``source``, including customers without orders."""
    customer_cols = (*D_CUSTOMER.natural_key, *D_CUSTOMER.attributes)
    return union_all(
        extracts[source.customers].select(
            F.lit(source.name).alias("source"), *customer_cols
        )
        for source in SOURCES
    )

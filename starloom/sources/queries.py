"""Queries for each source's order records, and dry runs of staging and validation.

A dry run writes to scratch storage and returns the written rows.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import ORDER_RECORDS
from starloom.sources.records import (
    EXTERNAL_SOURCE,
    NORMALIZED_SOURCE,
    TWO_TABLE_SOURCE,
    WIDE_SOURCE,
    Source,
    read_extracts,
    source_records,
    stage_records,
)
from starloom.sources.screening import QUARANTINED_RECORDS, validate_staged_records
from starloom.storage.store import TableStore


def wide_source_records(spark: SparkSession, location: str) -> DataFrame:
    """Return distinct records from the source with a single denormalized table."""
    return _read_source_records(spark, location, WIDE_SOURCE)


def two_table_source_records(spark: SparkSession, location: str) -> DataFrame:
    """Return distinct records from the source with separate order and listing tables."""
    return _read_source_records(spark, location, TWO_TABLE_SOURCE)


def normalized_source_records(spark: SparkSession, location: str) -> DataFrame:
    """Return distinct records from the source with order, craftsman and customer tables."""
    return _read_source_records(spark, location, NORMALIZED_SOURCE)


def external_source_records(spark: SparkSession, location: str) -> DataFrame:
    """Return distinct records from the external source, which has order and customer tables."""
    return _read_source_records(spark, location, EXTERNAL_SOURCE)


def stage_order_records(spark: SparkSession, location: str) -> DataFrame:
    """Stage and return the deduplicated order records from all four sources."""
    draft = TableStore.temporary(spark).draft()
    stage_records(draft, read_extracts(spark, location))
    return draft.publish().read(ORDER_RECORDS)


def validate_order_records(spark: SparkSession, location: str) -> DataFrame:
    """Validate the order records and return the quarantined ones, with the rules they violate."""
    draft = TableStore.temporary(spark).draft()
    stage_records(draft, read_extracts(spark, location))
    validate_staged_records(draft)
    return draft.publish().read(QUARANTINED_RECORDS)


def _read_source_records(
    spark: SparkSession, location: str, source: Source
) -> DataFrame:
    return source_records(
        source, read_extracts(spark, location, source.tables)
    ).distinct()

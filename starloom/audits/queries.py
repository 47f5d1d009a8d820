"""Audit entry points that read their input tables from a storage location.

``location`` holds the source extracts or the warehouse. Audits that need both read them from
``location``, unless ``warehouse`` specifies a separate warehouse location.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from starloom.audits import deliveries
from starloom.audits.feed import audit_deliveries
from starloom.audits.marts import compare_legacy_report, compute_report_coverage
from starloom.audits.warehouse import (
    audit_keys,
    find_repriced_orders,
    find_status_regressions,
    find_nonstandard_labels,
    find_unmatched_ids,
)
from starloom.marts.customer_report import CUSTOMER_MART, accepted_rows, compute_report
from starloom.marts.legacy_report import compute_legacy_new_customer_rows
from starloom.model import D_PRODUCT, DIMENSIONS, F_ORDER, ORDER_FEED, WAREHOUSE_TABLES
from starloom.sources.records import (
    LOOKUP_TABLES,
    SOURCES,
    read_extracts,
    records_by_source,
)
from starloom.storage.locations import open_tables, read_tables
from starloom.storage.store import TableStore
from starloom.table import Table
from starloom.warehouse.merging import (
    LoadRules,
    resolve_keys,
    deduplicate_by_natural_key,
)
from starloom.warehouse.star import StarSchema


def source_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every column of the eight source tables."""
    return deliveries.profile_columns(read_extracts(spark, location))


def source_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Find the source orders that the load's inner joins drop."""
    order_tables = [source.orders for source in SOURCES if source.lookups]
    return deliveries.find_orphaned_orders(
        read_extracts(spark, location, [*order_tables, *LOOKUP_TABLES])
    )


def load_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Count each source's dropped, fanned-out, duplicate, null-key and merged order rows."""
    return deliveries.reconcile_sources(read_extracts(spark, location))


def source_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Report which sources deliver the same orders, and how often their states conflict."""
    return deliveries.compute_source_overlap(
        records_by_source(read_extracts(spark, location))
    )


def collapsed_repeat_orders(spark: SparkSession, location: str) -> DataFrame:
    """Find same-day repeat purchases that the load deduplicates into one fact."""
    return deliveries.find_repeat_purchases(
        records_by_source(read_extracts(spark, location))
    )


def merge_conflicts(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Find dimension members that have conflicting versions in the sources."""
    records = records_by_source(read_extracts(spark, location))
    dimensions = _read_tables_as_dict(spark, warehouse or location, DIMENSIONS.values())
    return deliveries.find_member_conflicts(records, dimensions)


def source_id_crosswalk(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Map each source's member ids to warehouse ids, for tracing row lineage."""
    records = records_by_source(read_extracts(spark, location)).distinct()
    dimensions = _read_tables_as_dict(spark, warehouse or location, DIMENSIONS.values())
    return deliveries.map_source_ids(records, dimensions)


def delivery_audit(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each source's feed deliveries, including missing deliveries and late rows."""
    return audit_deliveries(*read_tables(spark, location, ORDER_FEED))


def key_audit(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Count null and duplicate keys in all source and warehouse tables."""
    warehouse_tables = _read_tables_as_dict(
        spark, warehouse or location, WAREHOUSE_TABLES
    )
    return audit_keys({**read_extracts(spark, location), **warehouse_tables})


def warehouse_integrity(spark: SparkSession, location: str) -> DataFrame:
    """Find dangling foreign keys in the fact table and unreferenced dimension members."""
    tables = _read_tables_as_dict(spark, location, WAREHOUSE_TABLES)
    return find_unmatched_ids(tables.pop(F_ORDER), tables)


def repriced_order_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Find orders stored more than once because their price changed."""
    return find_repriced_orders(*read_tables(spark, location, F_ORDER, D_PRODUCT))


def nonstandard_labels(spark: SparkSession, location: str) -> DataFrame:
    """Find nonstandard statuses and product type spellings, with order counts and amounts."""
    return find_nonstandard_labels(*read_tables(spark, location, F_ORDER, D_PRODUCT))


def report_variant_gap(spark: SparkSession, location: str) -> DataFrame:
    """Compare the legacy and current reports' rows, customers and amounts per month."""
    star = StarSchema.at(spark, location)
    return compare_legacy_report(
        accepted_rows(compute_report(star)), compute_legacy_new_customer_rows(star)
    )


def order_setbacks(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Find stored orders whose state would regress if these extracts were loaded."""
    store = open_tables(spark, warehouse or location)
    candidates = resolve_keys(records_by_source(read_extracts(spark, location)), store)
    return find_status_regressions(
        store.read(F_ORDER),
        deduplicate_by_natural_key(candidates, F_ORDER, LoadRules()),
    )


def _read_tables_as_dict(
    spark: SparkSession, location: str, tables: Collection[Table]
) -> dict[Table, DataFrame]:
    return dict(zip(tables, read_tables(spark, location, *tables)))

"""CLI commands for the jobs. Each takes locations as strings; parameters map to CLI options."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.audits.marts import detect_mart_drift
from starloom.functions.dates import utc_now
from starloom.marts import craftsman_mart, customer_mart, legacy_mart, preview
from starloom.marts.customer_report import CUSTOMER_MART
from starloom.marts.export import REPORT_EXPORT, export_report
from starloom.model import (
    F_ORDER,
    ORDER_FEED,
    ORDER_RECORDS,
    SRC2_LISTINGS,
    SRC2_ORDERS,
)
from starloom.operators.constraints import ConstraintError
from starloom.plans import catch_up as backlog
from starloom.plans.nightly import run_nightly
from starloom.sources import records
from starloom.sources.delimited import ingest_delivery, malformed_rows_table
from starloom.storage.locations import read_tables
from starloom.storage.store import TableStore
from starloom.streaming import orders, reports
from starloom.streaming.feeds import read_feed, run_stream
from starloom.streaming.warehouse import warehouse_stream
from starloom.warehouse.history import load_customer_history
from starloom.warehouse.load import import_warehouse, load_warehouse, open_warehouse
from starloom.warehouse.merging import LoadRules
from starloom.warehouse.repair import (
    PURGED_MEMBERS,
    purge_keyless_members,
    repair_duplicates,
)
from starloom.warehouse.star import StarSchema
from starloom.warehouse.versioned import load_versioned


def ingest(
    spark: SparkSession, delivery: str, table: str, sources: str, crlf: bool = False
) -> DataFrame:
    """Ingest a directory of CSV files into a source table and show the malformed rows."""
    tables_by_name = {table.name: table for table in records.SOURCE_TABLES}
    if table not in tables_by_name:
        raise ValueError(
            f"{table} is not one of the source tables: {', '.join(tables_by_name)}"
        )
    store = TableStore(spark, sources)
    snapshot = ingest_delivery(
        store, tables_by_name[table], delivery, "\r\n" if crlf else "\n"
    )
    return snapshot.read(malformed_rows_table(tables_by_name[table]))


def adopt(spark: SparkSession, exported: str, warehouse: str) -> None:
    """Initialize a warehouse from a Parquet export of an existing warehouse's four tables."""
    import_warehouse(TableStore(spark, warehouse), exported)


def load(
    spark: SparkSession,
    sources: Sequence[str],
    warehouse: str,
    at: datetime | None = None,
    changed_only: bool = False,
    strict: bool = False,
    screen: bool = False,
) -> DataFrame:
    """Load the source extracts into the warehouse. Pass --at to make a failed run resumable.

    --sources accepts a default location, SOURCE=LOCATION to override one source's location, and
    TABLE=NAME for a table that has a different name in its source.
    """
    rules = LoadRules(changed_only, strict, screen)
    return load_warehouse(
        spark, _parse_sources(sources), warehouse, at or utc_now(), rules
    ).summary()


def nightly(
    spark: SparkSession,
    sources: Sequence[str],
    warehouse: str,
    marts: str,
    at: datetime | None = None,
    changed_only: bool = False,
    strict: bool = False,
    screen: bool = False,
) -> DataFrame:
    """Load the warehouse, then refresh both marts. Takes the same options as load."""
    rules = LoadRules(changed_only, strict, screen)
    load_result, _ = run_nightly(
        spark, _parse_sources(sources), warehouse, marts, at or utc_now(), rules
    )
    return load_result.summary()


def catch_up(spark: SparkSession, feed: str, warehouse: str, marts: str) -> DataFrame:
    """Load each new order feed delivery and show the resulting customer mart restatements."""
    (messages,) = read_tables(spark, feed, ORDER_FEED)
    return backlog.catch_up(
        messages, open_warehouse(spark, warehouse), TableStore(spark, marts)
    )


def load_versions(spark: SparkSession, feed: str, warehouse: str) -> None:
    """Upsert each new order feed delivery into a warehouse, keeping the latest record version."""
    load_versioned(*read_tables(spark, feed, ORDER_FEED), TableStore(spark, warehouse))


def track_addresses(spark: SparkSession, feed: str, warehouse: str) -> None:
    """Load the customers from each new delivery and maintain their address history."""
    load_customer_history(
        *read_tables(spark, feed, ORDER_FEED), open_warehouse(spark, warehouse)
    )


def repair(spark: SparkSession, warehouse: str, at: datetime | None = None) -> None:
    """Deduplicate dimension members and facts. The next refresh picks up the changes."""
    repair_duplicates(open_warehouse(spark, warehouse), at)


def purge(spark: SparkSession, warehouse: str) -> DataFrame:
    """Delete and show the dimension members that have a null key column and no orders."""
    return purge_keyless_members(open_warehouse(spark, warehouse)).read(PURGED_MEMBERS)


def build_mart(
    spark: SparkSession, warehouse: str, marts: str, strict: bool = False
) -> None:
    """Build the customer mart from scratch. With --strict, any invalid row fails the build."""
    star = StarSchema.at(spark, warehouse)
    store = TableStore(spark, marts)
    if not strict:
        customer_mart.build_mart(star, store)
        return
    violations = customer_mart.build_mart_if_clean(star, store)
    failures = violations.filter(
        "required AND null_rows > 0 OR overflow_rows > 0"
    ).collect()
    if failures:
        raise ConstraintError(
            f"Bad values in {', '.join(row.column_name for row in failures)}"
        )


def refresh_mart(spark: SparkSession, warehouse: str, marts: str) -> None:
    """Incrementally refresh the customer mart with the changes since its last logged load."""
    customer_mart.refresh_mart(
        StarSchema.at(spark, warehouse), TableStore(spark, marts)
    )


def preview_refresh(spark: SparkSession, warehouse: str, marts: str) -> DataFrame:
    """Show which customers the next customer mart refresh would recompute and what would change."""
    return preview.preview_refresh(
        StarSchema.at(spark, warehouse), TableStore(spark, marts)
    )


def refresh_legacy_mart(
    spark: SparkSession, warehouse: str, marts: str, on: date | None = None
) -> None:
    """Build or refresh the mart that uses the legacy calculation, along with its load date log."""
    star = StarSchema.at(spark, warehouse)
    store = TableStore(spark, marts)
    legacy_mart.refresh_legacy_mart(star, store, on or utc_now().date())


def name_table(spark: SparkSession, store: str, table: str, view: str) -> None:
    """Register a Spark catalog view that tracks the latest published version of a table."""
    table_store = TableStore(spark, store)
    table_store.name_in_catalog({view: table_store.snapshot().table(table)})


def rebuild_months(
    spark: SparkSession, warehouse: str, marts: str, first: date, last: date
) -> None:
    """Recompute the customer mart for the months spanned by two dates, inclusive."""
    customer_mart.rebuild_periods(
        StarSchema.at(spark, warehouse), TableStore(spark, marts), first, last
    )


def update_details(spark: SparkSession, sources: Sequence[str], marts: str) -> None:
    """Copy addresses and birthdays from the source extracts into existing customer mart rows."""
    extracts = records.read_extracts(
        spark, _parse_sources(sources), records.CUSTOMER_TABLES
    )
    customers = records.customers_by_source(extracts)
    customer_mart.update_customer_details(TableStore(spark, marts), customers)


def build_craftsman_mart(spark: SparkSession, warehouse: str, marts: str) -> None:
    """Build the craftsman mart from scratch."""
    craftsman_mart.build_craftsman_mart(
        StarSchema.at(spark, warehouse), TableStore(spark, marts)
    )


def refresh_craftsman_mart(spark: SparkSession, warehouse: str, marts: str) -> None:
    """Incrementally refresh the craftsman mart with the changes since its last logged load."""
    craftsman_mart.refresh_craftsman_mart(
        StarSchema.at(spark, warehouse), TableStore(spark, marts)
    )


def audit_mart(spark: SparkSession, warehouse: str, marts: str) -> DataFrame:
    """List the rows where the stored customer mart differs from a full rebuild."""
    stored_mart = TableStore(spark, marts).snapshot().read(CUSTOMER_MART)
    return detect_mart_drift(stored_mart, StarSchema.at(spark, warehouse))


def export(spark: SparkSession, marts: str, exports: str) -> list[str]:
    """Export the customer mart in sorted order and print each month's output directory."""
    report = TableStore(spark, marts).snapshot().read(CUSTOMER_MART)
    return export_report(report, TableStore(spark, exports)).folders(REPORT_EXPORT)


def stream_conform(
    spark: SparkSession, feeds: str, sources: Sequence[str], every: str | None = None
) -> None:
    """Join the four order feeds to the lookup tables in --sources to produce order records."""
    streams = {table: read_feed(spark, feeds, table) for table in records.ORDER_TABLES}
    lookups = records.read_extracts(
        spark, _parse_sources(sources), records.LOOKUP_TABLES
    )
    run_stream(orders.conform_stream({**streams, **lookups}, feeds), every)


def stream_staging(
    spark: SparkSession, feeds: str, store: str, every: str | None = None
) -> None:
    """Append new records from the order records feed to a staging table."""
    stream = read_feed(spark, feeds, ORDER_RECORDS)
    run_stream(orders.stage_stream(stream, TableStore(spark, store)), every)


def stream_load(
    spark: SparkSession, feeds: str, warehouse: str, every: str | None = None
) -> None:
    """Load the order records feed into the warehouse in micro-batches."""
    stream = read_feed(spark, feeds, ORDER_RECORDS)
    run_stream(warehouse_stream(stream, open_warehouse(spark, warehouse)), every)


def stream_listings(
    spark: SparkSession, feeds: str, store: str, every: str | None = None
) -> None:
    """Join the second source's orders feed to its listings feed."""
    streams = (read_feed(spark, feeds, table) for table in (SRC2_ORDERS, SRC2_LISTINGS))
    run_stream(orders.listing_stream(*streams, TableStore(spark, store)), every)


def stream_progress(
    spark: SparkSession, feeds: str, store: str, every: str | None = None
) -> None:
    """Track the furthest stage reached by each order in the four order feeds."""
    streams = {table: read_feed(spark, feeds, table) for table in records.ORDER_TABLES}
    run_stream(orders.progress_stream(streams, TableStore(spark, store)), every)


def stream_mart(
    spark: SparkSession,
    feeds: str,
    warehouse: str,
    store: str,
    every: str | None = None,
) -> None:
    """Maintain a customer mart from a stream of order facts."""
    star = StarSchema.at(spark, warehouse).with_facts(read_feed(spark, feeds, F_ORDER))
    run_stream(reports.customer_report_stream(star, TableStore(spark, store)), every)


def stream_fees(
    spark: SparkSession,
    feeds: str,
    warehouse: str,
    store: str,
    every: str | None = None,
) -> None:
    """Maintain seven-day totals per category from a stream of order facts."""
    facts = read_feed(spark, feeds, F_ORDER)
    products = StarSchema.at(spark, warehouse).products
    run_stream(
        reports.weekly_fees_stream(facts, products, TableStore(spark, store)), every
    )


def show(
    spark: SparkSession, store: str, table: str, version: int | None = None
) -> DataFrame:
    """Read a published table at its latest version or as of an earlier one."""
    snapshot = TableStore(spark, store).snapshot(version)
    return snapshot.read(snapshot.table(table))


def sql(spark: SparkSession, stores: Sequence[str], statement: str) -> DataFrame:
    """Register the published tables of one or more stores as views and run a Spark SQL query."""
    for store in stores:
        TableStore(spark, store).snapshot().create_views()
    return spark.sql(statement)


def describe(spark: SparkSession, store: str) -> list[str]:
    """Print the type and description of every column of every published table."""
    snapshot = TableStore(spark, store).snapshot()
    return [
        f"{name}.{field.name}\t{field.dataType.simpleString()}\t{field.metadata.get('comment', '')}"
        for name in snapshot.contents.tables
        for field in snapshot.table(name).fields
    ]


def compact(spark: SparkSession, store: str, max_folders: int = 32) -> None:
    """Compact the small files appended by streams and logs. Not safe with concurrent writers."""
    draft = TableStore(spark, store).draft()
    tables = map(draft.table, draft.contents.tables)
    rewritten = [draft.compact(table, max(max_folders, 1)) for table in tables]
    if any(rewritten):
        draft.publish()


def obsolete(spark: SparkSession, store: str, keep_versions: int = 7) -> list[str]:
    """Print the data directories not referenced by the latest versions, for a retention job."""
    return TableStore(spark, store).obsolete_folders(keep_versions)


def _parse_sources(entries: Sequence[str]) -> records.Sources:
    """Parse the --sources values: LOCATION, SOURCE=LOCATION or TABLE=NAME."""
    known_names = [item.name for item in (*records.SOURCES, *records.SOURCE_TABLES)]
    overrides, defaults = {}, []
    for entry in [entries] if isinstance(entries, str) else entries:
        name, _, value = entry.partition("=")
        if value and name in known_names:
            overrides[name] = value
        else:
            defaults.append(entry)
    if len(defaults) > 1 or not (
        defaults or all(source.name in overrides for source in records.SOURCES)
    ):
        raise ValueError(
            "Give one location for all sources, or SOURCE=LOCATION for each"
        )
    if not overrides:
        return defaults[0]
    return {
        source.name: records.SourceLocation(
            overrides.get(source.name) or defaults[0],
            {
                table.name: overrides[table.name]
                for table in source.tables
                if table.name in overrides
            },
        )
        for source in records.SOURCES
    }

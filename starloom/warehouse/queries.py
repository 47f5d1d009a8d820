"""Dry runs of the warehouse load and its individual steps.

Each function takes a directory containing the source extracts and an exported warehouse. It writes
to temporary storage, leaves the input directory unchanged, and returns the resulting rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    F_ORDER,
    ORDER_FEED,
    ORDER_RECORDS,
)
from starloom.sources.records import (
    CUSTOMER_TABLES,
    customers_by_source,
    distinct_records,
    read_extracts,
    records_by_source,
)
from starloom.storage.locations import open_tables, read_tables
from starloom.storage.store import Snapshot, TableStore
from starloom.table import Table
from starloom.warehouse.history import ADDRESS_HISTORY, load_customer_history
from starloom.warehouse.load import load_warehouse, create_scratch_warehouse
from starloom.warehouse.merging import (
    Load,
    LoadRules,
    merge_dimension,
    merge_facts,
    assign_new_member_ids,
    resolve_keys,
)
from starloom.warehouse.repair import (
    MERGED_FACTS,
    PURGED_MEMBERS,
    purge_keyless_members,
    repair_duplicates,
)
from starloom.warehouse.star import StarSchema
from starloom.warehouse.versioned import read_denormalized_orders, load_versioned

# A fixed load timestamp keeps dry runs reproducible.
DEFAULT_LOAD_TIMESTAMP = datetime(2025, 1, 1, 2)


def warehouse_load(
    spark: SparkSession, location: str, stamp: datetime = DEFAULT_LOAD_TIMESTAMP
) -> DataFrame:
    """Run all load steps and return each fact with its natural keys and upsert action."""
    return load_warehouse(
        spark, location, create_scratch_warehouse(spark, location).root, stamp
    ).facts()


def warehouse_first_load(
    spark: SparkSession, location: str, stamp: datetime = DEFAULT_LOAD_TIMESTAMP
) -> DataFrame:
    """Load the sources into an empty warehouse and return the facts joined to their dimensions."""
    result = load_warehouse(spark, location, TableStore.temporary(spark).root, stamp)
    return (
        StarSchema.of(result.warehouse)
        .described_facts()
        .select(*ORDER_RECORDS.columns, "load_dttm")
    )


def warehouse_load_changed_only(
    spark: SparkSession, location: str, stamp: datetime = DEFAULT_LOAD_TIMESTAMP
) -> DataFrame:
    """Run a load that updates only changed rows and return its change log."""
    warehouse = create_scratch_warehouse(spark, location).root
    return load_warehouse(
        spark, location, warehouse, stamp, LoadRules(changed_only=True)
    ).changes()


def warehouse_load_screened(
    spark: SparkSession, location: str, stamp: datetime = DEFAULT_LOAD_TIMESTAMP
) -> DataFrame:
    """Run a load that quarantines invalid records and return its row counts per table."""
    warehouse = create_scratch_warehouse(spark, location).root
    return load_warehouse(
        spark, location, warehouse, stamp, LoadRules(screen=True)
    ).summary()


def merge_dim_craftsman(
    spark: SparkSession, location: str, stamp: datetime = DEFAULT_LOAD_TIMESTAMP
) -> DataFrame:
    """Return the craftsman dimension after an upsert on name and email."""
    return _run_dimension_merge(spark, location, D_CRAFTSMAN, stamp)


def merge_dim_customer(
    spark: SparkSession, location: str, stamp: datetime = DEFAULT_LOAD_TIMESTAMP
) -> DataFrame:
    """Return the customer dimension after an upsert on name and email."""
    return _run_dimension_merge(spark, location, D_CUSTOMER, stamp)


def merge_dim_product(
    spark: SparkSession, location: str, stamp: datetime = DEFAULT_LOAD_TIMESTAMP
) -> DataFrame:
    """Return the product dimension after an upsert on name, description and price."""
    return _run_dimension_merge(spark, location, D_PRODUCT, stamp)


def resolve_order_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the order records that match all dimensions, with their surrogate keys resolved."""
    records_df = distinct_records(read_extracts(spark, location))
    return resolve_keys(records_df, open_tables(spark, location))


def merge_fact_order(
    spark: SparkSession, location: str, stamp: datetime = DEFAULT_LOAD_TIMESTAMP
) -> DataFrame:
    """Return the fact table after upserting the orders whose dimension rows already exist."""
    draft = create_scratch_warehouse(spark, location).draft()
    load = Load.begin(draft, stamp, location, LoadRules())
    merge_facts(
        draft,
        resolve_keys(distinct_records(read_extracts(spark, location)), draft),
        load,
    )
    return _upsert_actions(draft.publish(), F_ORDER, load)


def assign_surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the customers not yet in the warehouse, with new consecutive surrogate keys."""
    customers_df = customers_by_source(read_extracts(spark, location, CUSTOMER_TABLES))
    return assign_new_member_ids(
        D_CUSTOMER, open_tables(spark, location).read(D_CUSTOMER), customers_df
    )


def dimension_duplicate_repair(spark: SparkSession, location: str) -> DataFrame:
    """Return the facts left after deduplication, with the number of rows merged into each."""
    snapshot = repair_duplicates(create_scratch_warehouse(spark, location))
    return (
        snapshot.read(F_ORDER)
        .drop("load_id")
        .join(snapshot.read(MERGED_FACTS), "order_id", "left")
        .fillna({"merged_facts": 1})
    )


def keyless_member_purge(spark: SparkSession, location: str) -> DataFrame:
    """Purge unreferenced dimension rows with a null in their natural key and list those removed."""
    return purge_keyless_members(create_scratch_warehouse(spark, location)).read(
        PURGED_MEMBERS
    )


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Load the feed's deliveries and return each customer's addresses with validity intervals."""
    store = create_scratch_warehouse(spark, location, [D_CUSTOMER])
    is_existing = F.col("customer_id") <= store.snapshot().last_id(D_CUSTOMER)
    snapshot = load_customer_history(*read_tables(spark, location, ORDER_FEED), store)
    stored_id = F.when(is_existing, F.col("customer_id")).alias("stored_id")
    id_column, *other_columns = ADDRESS_HISTORY.columns
    return snapshot.read(ADDRESS_HISTORY).select(id_column, stored_id, *other_columns)


def versioned_order_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the feed into an empty warehouse and return the latest version of each order."""
    (feed_df,) = read_tables(spark, location, ORDER_FEED)
    return read_denormalized_orders(
        load_versioned(feed_df, TableStore.temporary(spark))
    )


def _run_dimension_merge(
    spark: SparkSession, location: str, dimension: Table, stamp: datetime
) -> DataFrame:
    draft = create_scratch_warehouse(spark, location, [dimension]).draft()
    load = Load.begin(draft, stamp, location, LoadRules())
    merge_dimension(
        draft, dimension, records_by_source(read_extracts(spark, location)), load
    )
    return _upsert_actions(draft.publish(), dimension, load)


def _upsert_actions(warehouse: Snapshot, table: Table, load: Load) -> DataFrame:
    id_column, *other_columns = (
        F.col(name) for name in table.columns if name != "load_id"
    )
    return warehouse.read(table).select(
        id_column,
        load.stored_id(table).alias("stored_id"),
        *other_columns,
        load.action(table).alias("action"),
    )

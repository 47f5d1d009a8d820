"""Track the history of customer addresses that loads overwrite (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from starloom.functions.dates import timestamp_literal
from starloom.functions.rows import all_not_null
from starloom.model import BIGINT, D_CUSTOMER, TEXT, TIMESTAMP
from starloom.operators.merge import diff_column_values
from starloom.operators.prefilter import likely_matches
from starloom.sources.backlog import pending_deliveries
from starloom.storage.store import Snapshot, TableStore
from starloom.table import Table, column
from starloom.warehouse.merging import (
    Load,
    LoadRules,
    merge_dimension,
    next_load_timestamp,
)

CUSTOMER_CHANGES = Table(
    "customer_changes",
    (
        column("delivered_at", TIMESTAMP, "The delivery whose load made the change"),
        column("row_id", BIGINT, "The customer's warehouse id"),
        column(
            "column_name",
            TEXT,
            "The column that changed; null if the customer was inserted",
        ),
        column("old_value", TEXT),
        column("new_value", TEXT),
    ),
)
ADDRESS_HISTORY = Table(
    "customer_address_history",
    (
        column("customer_id", BIGINT, "The customer's warehouse id"),
        column("customer_name", TEXT),
        column("customer_email", TEXT),
        column("version", IntegerType(), "Counts the customer's addresses from 1"),
        column("customer_address", TEXT),
        column(
            "valid_from",
            TIMESTAMP,
            "The delivery that brought it; null if before all of them",
        ),
        column(
            "valid_to",
            TIMESTAMP,
            "The delivery that replaced it; null for the current one",
        ),
    ),
)


def load_customer_history(feed_df: DataFrame, store: TableStore) -> Snapshot:
    """Upsert customers from each pending delivery, log the changes, and rebuild the history.

    Messages without a customer name or email are skipped.
    """
    columns = (*D_CUSTOMER.natural_key, *D_CUSTOMER.attributes, "delivered_at")
    customers_df = feed_df.filter(all_not_null(D_CUSTOMER.natural_key)).select(*columns)
    for delivered_at, batch_df, draft in pending_deliveries(
        customers_df, store, ADDRESS_HISTORY.name
    ):
        draft.create(D_CUSTOMER)
        stamp = next_load_timestamp(draft, delivered_at)
        before_df = draft.read(D_CUSTOMER)
        load = Load.begin(
            draft, stamp, ADDRESS_HISTORY.name, LoadRules(changed_only=True)
        )
        merge_dimension(draft, D_CUSTOMER, batch_df, load)
        changes_df = _build_change_rows(
            before_df, draft.read(D_CUSTOMER).filter(load.wrote_row()), load
        )
        draft.append(
            CUSTOMER_CHANGES,
            changes_df.withColumn("delivered_at", timestamp_literal(delivered_at)),
        )
        draft.publish()

    draft = store.draft()
    draft.create(D_CUSTOMER, CUSTOMER_CHANGES)
    history_df = address_history(draft.read(D_CUSTOMER), draft.read(CUSTOMER_CHANGES))
    draft.write(ADDRESS_HISTORY, history_df)
    return draft.publish()


def address_history(customers_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return each customer's address versions with their validity intervals.

    A load adds at most one version per customer.
    """
    changes_df = changes_df.withColumnsRenamed(
        {"row_id": "customer_id", "delivered_at": "valid_to"}
    )
    inserts_df = changes_df.filter(F.isnull("column_name")).select(
        "customer_id", F.col("valid_to").alias("inserted_at")
    )
    past_addresses_df = (
        changes_df.filter(F.col("column_name") == "customer_address")
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("old_value", "valid_to")).alias("replaced"))
    )
    null_valid_to = F.lit(None).cast(TIMESTAMP).alias("valid_to")
    current_address = F.struct(
        F.col("customer_address").alias("old_value"), null_valid_to
    )
    version_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("valid_to")
    )
    return (
        customers_df.join(inserts_df, "customer_id", "left")
        .join(past_addresses_df, "customer_id", "left")
        .select(
            "*",
            F.inline(
                F.array_append(F.coalesce("replaced", F.array()), current_address)
            ),
        )
        .select(
            "customer_id",
            *D_CUSTOMER.natural_key,
            F.row_number().over(version_window).alias("version"),
            F.col("old_value").alias("customer_address"),
            F.coalesce(F.lag("valid_to").over(version_window), "inserted_at").alias(
                "valid_from"
            ),
            "valid_to",
        )
    )


def _build_change_rows(
    before_df: DataFrame, written_df: DataFrame, load: Load
) -> DataFrame:
    previous_df = likely_matches(before_df, written_df, ["customer_id"])
    inserted_df = written_df.filter(load.stored_id(D_CUSTOMER).isNull())
    return diff_column_values(
        previous_df, written_df, "customer_id", D_CUSTOMER.attributes
    ).unionByName(
        inserted_df.select(F.col("customer_id").alias("row_id")),
        allowMissingColumns=True,
    )

"""A warehouse that keys orders by source and source order id and keeps each row's latest version.

A repriced order remains a single fact, same-day repeat purchases remain separate, and late-arriving
messages never overwrite newer data. Apart from ids, the result is independent of delivery order.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.rows import concat_true_flags
from starloom.model import (
    BIGINT,
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    F_ORDER,
    MEMBER_IDS,
    MEMBER_KEYS,
    ORDER,
    ORDER_FEED,
    ORDER_RECORDS,
    TEXT,
    UPDATED_AT,
)
from starloom.operators.merge import greatest_per_key
from starloom.operators.prefilter import likely_matches
from starloom.session import run_concurrently
from starloom.sources.backlog import pending_deliveries
from starloom.storage.store import Draft, Snapshot, TableStore
from starloom.table import Partitioning, Table, column
from starloom.warehouse.merging import Load, LoadRules, merge_rows, next_load_timestamp

_ORDER_STATE_COLUMNS = tuple(field.name for field in ORDER[1:])

VERSIONED_DIMENSIONS = tuple(
    replace(
        dimension,
        name=f"versioned_{dimension.name}",
        fields=(*dimension.fields, UPDATED_AT),
        attributes=("updated_at", *dimension.attributes),
    )
    for dimension in (D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT)
)
VERSIONED_FACTS = Table(
    "versioned_f_order",
    (
        *F_ORDER.fields,
        column(
            "source", TEXT, "The system that the order was placed in", required=True
        ),
        column("source_order_id", BIGINT, "The order's id there", required=True),
        UPDATED_AT,
        column(
            "record",
            StructType(ORDER_RECORDS.fields),
            "The version as sent; decides ties",
        ),
    ),
    id_column="order_id",
    natural_key=("source", "source_order_id"),
    attributes=("updated_at", "record", *MEMBER_IDS, *_ORDER_STATE_COLUMNS),
    # Even the created date can change, so partition by blocks of about a million source ids.
    partitioning=Partitioning("block", "pmod(shiftright(source_order_id, 20), 128)"),
)
QUARANTINED_MESSAGES = Table(
    "quarantined_messages",
    (
        *ORDER_FEED.fields,
        column("reasons", TEXT, "The missing key columns, joined by commas"),
    ),
)

_TABLES = (*VERSIONED_DIMENSIONS, VERSIONED_FACTS, QUARANTINED_MESSAGES)


def load_versioned(feed: DataFrame, store: TableStore) -> Snapshot:
    """Load and publish each pending delivery of the feed in order.

    Keeps the version with the latest ``updated_at``, breaking ties by the greatest attribute values.
    Messages with a null order id or a null in a dimension's natural key are quarantined.
    """
    null_checks = {
        f"null:{name}": F.isnull(name) for name in ("order_id", *MEMBER_KEYS)
    }
    for delivered_at, messages, draft in pending_deliveries(
        feed, store, VERSIONED_FACTS.name
    ):
        draft.create(*_TABLES)
        load = Load.begin(
            draft,
            next_load_timestamp(draft, delivered_at),
            VERSIONED_FACTS.name,
            LoadRules(),
        )
        flagged_df = messages.withColumn("reasons", concat_true_flags(null_checks))
        valid_df, invalid_df = (
            flagged_df.filter(predicate("reasons"))
            for predicate in (F.isnull, F.isnotnull)
        )
        run_concurrently(
            store.spark,
            [
                partial(draft.append, QUARANTINED_MESSAGES, invalid_df),
                *(
                    partial(_merge, draft, table, valid_df, load)
                    for table in VERSIONED_DIMENSIONS
                ),
            ],
        )
        _merge(draft, VERSIONED_FACTS, _with_member_ids(valid_df, draft), load)
        draft.publish()

    latest = store.draft()
    latest.create(*_TABLES)
    return latest.copy()


def read_denormalized_orders(warehouse: Snapshot) -> DataFrame:
    """Read all facts joined to their stored dimension columns."""
    orders = warehouse.read(VERSIONED_FACTS)
    member_columns = ORDER_RECORDS.columns[len(ORDER) :]
    for dimension in VERSIONED_DIMENSIONS:
        columns = [name for name in dimension.columns if name in member_columns]
        orders = orders.join(
            warehouse.read(dimension).select(*columns), dimension.id_column
        )
    return orders.select(
        "order_id",
        *VERSIONED_FACTS.natural_key,
        *_ORDER_STATE_COLUMNS,
        "updated_at",
        *member_columns,
    ).drop(*MEMBER_IDS)


def _is_newer(stored: Column, incoming: Column) -> Column:
    return incoming > stored


def _merge(draft: Draft, table: Table, versions: DataFrame, load: Load) -> None:
    latest_df = greatest_per_key(versions, table.natural_key, table.attributes)
    merge_rows(draft, table, latest_df, load, _is_newer)


def _with_member_ids(messages: DataFrame, warehouse: Snapshot) -> DataFrame:
    resolved_df = (
        messages.withColumn("record", F.struct(*ORDER_RECORDS.columns))
        .withColumnRenamed("order_id", "source_order_id")
        .drop(*MEMBER_IDS)
    )
    for dimension in VERSIONED_DIMENSIONS:
        join_key = list(dimension.natural_key)
        members = likely_matches(warehouse.read(dimension), messages, join_key)
        resolved_df = resolved_df.join(
            members.select(dimension.id_column, *join_key), join_key
        )
    return resolved_df

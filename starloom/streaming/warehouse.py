"""Streaming load of order records into the warehouse."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import utc_now
from starloom.functions.rows import all_not_null
from starloom.model import DIMENSIONS, ORDER_RECORDS, WAREHOUSE_TABLES
from starloom.operators.merge import anti_join_keys
from starloom.session import run_concurrently
from starloom.storage.scratch import ScratchDir
from starloom.storage.store import Draft, TableStore
from starloom.streaming.feeds import deduplicate_stream, publish_batches
from starloom.table import Table
from starloom.warehouse.merging import (
    Load,
    merge_facts,
    merge_rows,
    next_load_timestamp,
    resolve_keys,
    deduplicate_by_natural_key,
)

_STREAM_NAME = "warehouse_load"


def warehouse_stream(
    records: DataFrame, store: TableStore, stamp: datetime | None = None
) -> DataStreamWriter:
    """Upsert each micro-batch of order ``records`` into the dimensions and then the facts.

    All batches belong to one logical load, in which conflicts resolve to the greatest values. The
    result is therefore independent of batch boundaries and arrival order. Each batch uses the
    current time as its load timestamp, so marts can be refreshed while the stream runs. With a
    fixed ``stamp``, refresh them only after the stream has stopped.

    A redelivered record with a creation date matches its existing fact. One with a null date would
    be inserted twice, so only those records are deduplicated in streaming state.
    """
    records = records.select(*ORDER_RECORDS.columns)
    has_date = F.isnotnull("order_created_date")
    input_df = records.filter(has_date).union(
        deduplicate_stream(records.filter(~has_date))
    )
    return publish_batches(
        input_df, store, _STREAM_NAME, partial(_load_batch, stamp=stamp)
    )


def _load_batch(draft: Draft, batch: DataFrame, stamp: datetime | None) -> None:
    draft.create(*WAREHOUSE_TABLES)
    load = Load.carry_on(
        draft, stamp or next_load_timestamp(draft, utc_now()), _STREAM_NAME
    )
    with ScratchDir(draft.spark) as scratch:
        records = scratch.materialize(batch)
        run_concurrently(
            draft.spark,
            (
                partial(_merge_members, draft, table, records, load)
                for table in DIMENSIONS.values()
            ),
        )
        merge_facts(
            draft, resolve_keys(records, draft, load.may_have_met(), merged=True), load
        )


def _merge_members(
    draft: Draft, dimension: Table, records: DataFrame, load: Load
) -> None:
    # A dimension row with a null in its natural key never matches, so each batch would reinsert it.
    null_key_df = draft.read(dimension).filter(
        load.wrote_row() & ~all_not_null(dimension.natural_key)
    )
    incoming_df = deduplicate_by_natural_key(records, dimension, load.rules)
    merge_rows(
        draft,
        dimension,
        anti_join_keys(incoming_df, null_key_df.select(*incoming_df.columns)),
        load,
    )

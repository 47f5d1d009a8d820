"""Streaming jobs on the source feeds: staging, joining orders to listings and tracking progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType

from starloom.functions.statuses import STAGES, stage_number
from starloom.model import (
    CRAFTSMAN_ID,
    CUSTOMER_ID,
    MONEY,
    ORDER,
    ORDER_RECORDS,
    PRODUCT_ID,
    TEXT,
)
from starloom.operators.combine import union_all
from starloom.sources.records import (
    LISTING_LOOKUP,
    SOURCES,
    Extracts,
    records_by_source,
)
from starloom.storage.scratch import ScratchDir
from starloom.storage.store import Draft, TableStore
from starloom.streaming.feeds import (
    append_batches,
    deduplicate_stream,
    publish_batches,
    forward_to_feed,
)
from starloom.table import Partitioning, Table, column

_LISTING_FIELDS = (
    column("craftsman_name", TEXT),
    column("product_name", TEXT),
    column("product_type", TEXT),
    column("product_price", MONEY),
)
LISTED_ORDERS = Table(
    "listed_orders", (*ORDER, CUSTOMER_ID, CRAFTSMAN_ID, PRODUCT_ID, *_LISTING_FIELDS)
)

ORDER_PROGRESS = Table(
    "order_progress",
    (
        column("source", TEXT),
        *ORDER,
        column(
            "stages_seen", IntegerType(), "How many of the four stages were reported"
        ),
    ),
    natural_key=("source", "order_id"),
    # Source order IDs are sequential, so open orders cluster in a few blocks of a million IDs.
    partitioning=Partitioning("block", "pmod(shiftright(order_id, 20), 128)"),
)

# Number of salt buckets used to spread one listing's orders across state partitions.
LISTING_SALTS = 4096


def conform_stream(extracts: Extracts, feeds_dir: str) -> DataStreamWriter:
    """Join the four order feeds to their static lookup tables and write a feed of order records.

    This runs as a separate, stateless query because only then can Spark split skewed join keys or
    broadcast based on runtime size. Staging and the warehouse load both read the output feed, and
    both tolerate duplicate records.
    """
    return forward_to_feed(records_by_source(extracts), feeds_dir, ORDER_RECORDS)


def stage_stream(records: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append each distinct order record to the staging table when it first arrives."""
    return append_batches(deduplicate_stream(records), store, ORDER_RECORDS)


def listing_stream(
    orders: DataFrame,
    listings: DataFrame,
    store: TableStore,
    num_salts: int = LISTING_SALTS,
) -> DataStreamWriter:
    """Join the order and listing streams and append each match, whichever side arrives first.

    Spark does not handle key skew in stateful joins, so each order gets one of ``num_salts`` salts
    based on its position in the feed. A listing is replicated only to the salts its orders use:
    all of them for a best seller, a few for most. ``num_salts`` may change between runs.
    """
    join_keys = list(LISTING_LOOKUP.ids)
    salt = F.pmod(
        F.hash("_metadata.file_name", "_metadata.row_index"), F.lit(num_salts)
    )
    orders = orders.select(
        *(f.name for f in ORDER), "customer_id", *join_keys, salt.alias("salt")
    )
    listings = listings.select(*join_keys, *(field.name for field in _LISTING_FIELDS))
    salted_listings = (
        orders.select(*join_keys, "salt").distinct().join(listings, join_keys)
    )
    return append_batches(
        orders.join(salted_listings, [*join_keys, "salt"]), store, LISTED_ORDERS
    )


def progress_stream(feeds: Extracts, store: TableStore) -> DataStreamWriter:
    """Track the furthest stage that each source order has reached.

    An order's state is a bitmask of the stages seen plus two dates. The merge is idempotent and
    commutative, so duplicate or out-of-order events cannot move an order to an earlier stage.
    """
    events_df = union_all(
        feeds[source.orders].select(
            F.lit(source.name).alias("source"), *(f.name for f in ORDER)
        )
        for source in SOURCES
    )
    stage_mask = F.col("seen")
    stage_bit = F.zeroifnull(F.call_function("shiftleft", F.lit(1), stage_number() - 1))
    reached_stages = [
        F.when(stage_mask >= 1 << bit, stage) for bit, stage in enumerate(STAGES)
    ]
    furthest_stage = F.coalesce(*reversed(reached_stages))
    progress_df = (
        events_df.filter(F.isnotnull("order_id"))
        .groupBy(*ORDER_PROGRESS.natural_key)
        .agg(
            F.min("order_created_date").alias("order_created_date"),
            F.max("order_completion_date").alias("order_completion_date"),
            F.bit_or(stage_bit).alias("seen"),
        )
        .withColumns(
            {"order_status": furthest_stage, "stages_seen": F.bit_count(stage_mask)}
        )
        .drop("seen")
    )
    return publish_batches(
        progress_df, store, ORDER_PROGRESS.name, _upsert_progress, "update"
    )


def _upsert_progress(draft: Draft, batch: DataFrame) -> None:
    draft.create(ORDER_PROGRESS)
    with ScratchDir(draft.spark) as scratch:
        updates_df = scratch.materialize(batch)
        partitions = draft.partitions_for(ORDER_PROGRESS, updates_df)
        existing_df = draft.read(ORDER_PROGRESS, partitions)
        unchanged_df = existing_df.join(
            updates_df, list(ORDER_PROGRESS.natural_key), "left_anti"
        )
        draft.write(ORDER_PROGRESS, unchanged_df.unionByName(updates_df), partitions)

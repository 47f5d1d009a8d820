"""Reports updated incrementally from a stream of order facts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import period_label
from starloom.functions.money import platform_fee, total_money
from starloom.marts.customer_mart import (
    CUSTOMER_MART_LOG,
    REJECTED_ROWS,
    replace_rows,
    stage_report,
)
from starloom.marts.customer_report import CUSTOMER_MART
from starloom.marts.measures import filter_star_by_keys
from starloom.model import BIGINT, DATE, F_ORDER, MONEY_SHARE, MONEY_TOTAL, TEXT
from starloom.operators.keysets import KeySet
from starloom.storage.scratch import ScratchDir
from starloom.storage.store import Draft, Snapshot, TableStore
from starloom.streaming.feeds import publish_batches
from starloom.table import Table, column
from starloom.warehouse.star import StarSchema

RECEIVED_FACTS = Table(
    "received_facts",
    tuple(column(field.name, field.dataType) for field in F_ORDER.fields),
    partitioning=F_ORDER.partitioning,
)

WINDOW_DAYS = 7
WEEKLY_FEES = Table(
    "weekly_fees",
    (
        column("window_start", DATE, "The first of the window's seven days"),
        column("product_type", TEXT),
        column("count_order", BIGINT, "Orders created in the window, in any status"),
        column("customer_money", MONEY_TOTAL, "The sum of their prices"),
        column("platform_money", MONEY_SHARE, "The platform's 10% of it"),
    ),
)


def customer_report_stream(star: StarSchema, store: TableStore) -> DataStreamWriter:
    """Keep the customer mart in sync with the report over all facts received so far.

    The facts in ``star`` are streaming and its dimensions are static. Exact medians and modes need
    all of a month's orders, so facts are stored in a table partitioned by month rather than in the
    state store. Each batch recomputes the customer-months it affects, regardless of their age.

    The stream only has the facts it received, so it rejects a mart built from a warehouse.
    """
    _reject_batch_built_mart(store.snapshot())
    return publish_batches(
        star.facts, store, CUSTOMER_MART.name, partial(_update_mart, star=star)
    )


def _reject_batch_built_mart(snapshot: Snapshot) -> None:
    if snapshot.has(CUSTOMER_MART_LOG):
        raise ValueError(
            f"The mart in {snapshot.store.root} was not built by this stream"
        )


def _update_mart(draft: Draft, batch: DataFrame, star: StarSchema) -> None:
    _reject_batch_built_mart(draft)
    draft.create(RECEIVED_FACTS, CUSTOMER_MART, REJECTED_ROWS)
    period = period_label("order_created_date").alias("report_period")
    months = draft.append(RECEIVED_FACTS, batch, rebalance=False)
    received_star = star.with_facts(draft.read(RECEIVED_FACTS, months)).without_stamps()
    with ScratchDir(draft.spark) as scratch:
        keys_df = scratch.materialize(batch.select("customer_id", period).distinct())
        affected_keys = KeySet.of(keys_df, scratch)
        stale_df = affected_keys.inside(draft.read(CUSTOMER_MART, months))
        report = stage_report(
            filter_star_by_keys(received_star, affected_keys, scratch),
            scratch,
            stale_df,
        )
        replace_rows(draft, report, months, keep=affected_keys.outside)


def weekly_fees_stream(
    facts: DataFrame, products: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain order counts, revenue and fees per product type in 7-day windows that slide daily.

    The stored totals are the only state, and each batch is added to them exactly once. A batch is
    pre-aggregated by product and day, so a best seller contributes only one row per day to the
    product join. It is then aggregated by type and day before being exploded into seven windows.
    """
    return publish_batches(
        facts, store, WEEKLY_FEES.name, partial(_accumulate_fees, products=products)
    )


def _accumulate_fees(draft: Draft, batch: DataFrame, products: DataFrame) -> None:
    draft.create(WEEKLY_FEES)
    day = F.col("order_created_date")
    increments_df = (
        batch.filter(day.isNotNull())
        .groupBy("product_id", day)
        .count()
        .join(products, "product_id")
        .groupBy("product_type", day)
        .agg(
            F.sum("count").alias("count_order"),
            total_money(F.col("product_price") * F.col("count")).alias(
                "customer_money"
            ),
        )
        .withColumn(
            "window_start", F.explode(F.sequence(F.date_sub(day, WINDOW_DAYS - 1), day))
        )
    )
    totals_df = (
        draft.read(WEEKLY_FEES)
        .unionByName(increments_df, allowMissingColumns=True)
        .groupBy("window_start", "product_type")
        .agg(
            F.sum("count_order").alias("count_order"),
            total_money("customer_money").alias("customer_money"),
        )
        .withColumn("platform_money", platform_fee(F.col("customer_money")))
    )
    draft.write(WEEKLY_FEES, totals_df)

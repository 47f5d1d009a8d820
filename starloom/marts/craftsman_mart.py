"""Monthly craftsman report: sales and earnings per seller and month."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starloom.functions.dates import period_label
from starloom.functions.money import craftsman_payout, round_to_type
from starloom.marts.changes import confirmed_changes, touched_orders
from starloom.marts.customer_report import PERIOD_PARTITIONING
from starloom.marts.load_log import load_log_table, log_load, read_watermark
from starloom.marts.measures import (
    filter_star_by_keys,
    summarize_months,
    with_watermark_candidates,
)
from starloom.model import BIGINT, MEMBER_IDS, MONEY, MONEY_TOTAL, TEXT
from starloom.operators.keysets import KeySet
from starloom.session import run_concurrently
from starloom.storage.scratch import HIGH_COMPRESSION_CODEC, ScratchDir
from starloom.storage.store import Snapshot, TableStore
from starloom.table import Table, column
from starloom.warehouse.star import StarSchema

CRAFTSMAN_MART = Table(
    "craftsman_report",
    (
        column("craftsman_id", BIGINT, "The craftsman's warehouse id", required=True),
        column("craftsman_name", TEXT, "The craftsman's full name"),
        column("craftsman_email", TEXT, "The craftsman's email address"),
        column(
            "craftsman_money", MONEY_TOTAL, "The craftsman's 90% of the month's prices"
        ),
        column("platform_money", BIGINT, "The platform's 10% of them, in whole units"),
        column("count_order", BIGINT, "Orders created in the month, in any status"),
        column("count_customer", BIGINT, "Different customers among them"),
        column("avg_price_order", MONEY, "Mean price of those orders"),
        column(
            "median_time_order_completed",
            DecimalType(10, 1),
            "Median days to complete one",
        ),
        column(
            "top_product_category",
            TEXT,
            "Most ordered product type; the lowest on a tie",
        ),
        column("count_order_done", BIGINT, "Orders that are done"),
        column(
            "count_order_not_done", BIGINT, "Orders that have a status other than done"
        ),
        column("count_order_created", BIGINT, "Orders that are not yet started"),
        column("count_order_in_progress", BIGINT, "Orders that are being made"),
        column("count_order_delivery", BIGINT, "Orders that are on their way"),
        column(
            "report_period", TEXT, "The month of creation, as yyyy-MM", required=True
        ),
    ),
    natural_key=("craftsman_id", "report_period"),
    partitioning=PERIOD_PARTITIONING,
)
CRAFTSMAN_MART_LOG = load_log_table(CRAFTSMAN_MART)

_ROUNDED_COLUMNS = (
    "craftsman_money",
    "platform_money",
    "avg_price_order",
    "median_time_order_completed",
)


def compute_craftsman_report(star: StarSchema) -> DataFrame:
    """Aggregate orders by craftsman and month, excluding those without a creation date.

    ``last_written`` is the latest load timestamp across a row's facts and their dimension members.
    """
    schema = CRAFTSMAN_MART.schema
    return (
        summarize_months(_filter_dated_orders(star), "craftsman_id", "customer_id")
        .withColumnRenamed("partners", "count_customer")
        .withColumn("craftsman_money", craftsman_payout(F.col("turnover")))
        .withColumns(
            {
                name: round_to_type(F.col(name), schema[name].dataType)
                for name in _ROUNDED_COLUMNS
            }
        )
        .select(*CRAFTSMAN_MART.columns, "last_written")
    )


def build_craftsman_mart(
    star: StarSchema, store: TableStore, watermark: datetime | None = None
) -> Snapshot:
    """Drop and rebuild the craftsman mart and its load log.

    Logs ``watermark`` if given, otherwise the latest load timestamp processed.
    """
    draft = store.draft()
    draft.drop(CRAFTSMAN_MART, CRAFTSMAN_MART_LOG)
    draft.create(CRAFTSMAN_MART, CRAFTSMAN_MART_LOG)
    star = with_watermark_candidates(_filter_dated_orders(star), watermark)
    with ScratchDir(store.spark) as scratch:
        report = _stage_report(star, scratch)
        run_concurrently(
            store.spark,
            [
                partial(draft.write, CRAFTSMAN_MART, report, rebalance=False),
                partial(log_load, draft, CRAFTSMAN_MART_LOG, report, watermark),
            ],
        )
    return draft.publish()


def refresh_craftsman_mart(star: StarSchema, store: TableStore) -> Snapshot:
    """Recompute each (craftsman, month) with an order that changed since the logged watermark.

    High-volume sellers change every night, so only affected months are recomputed rather than their
    full history. After one scan of the facts to detect changes, only those partitions are read.
    """
    draft = store.draft()
    draft.create(CRAFTSMAN_MART, CRAFTSMAN_MART_LOG)
    watermark = read_watermark(draft, CRAFTSMAN_MART_LOG)
    period = period_label("order_created_date").alias("report_period")
    with ScratchDir(store.spark) as scratch:
        candidate_orders = touched_orders(star, watermark, MEMBER_IDS, scratch)
        craftsman_months = scratch.materialize(
            candidate_orders.select("craftsman_id", period).dropna().distinct()
        )
        periods = [
            month
            for (month,) in craftsman_months.select("report_period")
            .distinct()
            .collect()
        ]
        if not periods:
            return draft.copy()
        affected_keys = KeySet.of(craftsman_months, scratch)
        affected_star = filter_star_by_keys(
            star.in_months(periods).with_stamps_since(watermark), affected_keys, scratch
        )
        report = _stage_report(affected_star, scratch)
        changed_rows = confirmed_changes(star, report, watermark, "craftsman_id")
        if changed_rows.isEmpty():
            return draft.copy()

        unaffected_rows = affected_keys.outside(draft.read(CRAFTSMAN_MART, periods))
        mart = unaffected_rows.unionByName(report.drop("last_written"))
        draft.write(CRAFTSMAN_MART, mart, periods, rebalance=False)
        log_load(draft, CRAFTSMAN_MART_LOG, changed_rows)
    return draft.publish()


def _filter_dated_orders(star: StarSchema) -> StarSchema:
    return star.with_facts(star.facts.filter(F.isnotnull("order_created_date")))


def _stage_report(star: StarSchema, scratch: ScratchDir) -> DataFrame:
    report = compute_craftsman_report(star.matched_to("customer_id", scratch))
    return scratch.materialize(report, HIGH_COMPRESSION_CODEC)

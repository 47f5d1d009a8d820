"""Dry runs of the mart jobs and previews of a refresh.

Each query takes a warehouse location. Any output is written to scratch storage and read back from
there.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.marts.craftsman_mart import CRAFTSMAN_MART, build_craftsman_mart
from starloom.marts.customer_report import CUSTOMER_MART, accepted_rows, compute_report
from starloom.marts.daily_log import (
    DAILY_LOG,
    append_daily_log,
    count_orders_by_member_timestamp,
)
from starloom.marts.delta import extract_delta, known_customers, compute_refresh_scope
from starloom.marts.export import REPORT_EXPORT, export_report
from starloom.marts.legacy_report import (
    compute_legacy_known_customer_rows,
    compute_legacy_new_customer_rows,
)
from starloom.marts.load_log import INITIAL_WATERMARK
from starloom.model import CUSTOMER, D_CUSTOMER
from starloom.sources.records import CUSTOMER_TABLES, customers_by_source, read_extracts
from starloom.storage.scratch import materialize
from starloom.storage.store import TableStore
from starloom.warehouse.star import StarSchema

# Fixed dates keep dry runs reproducible.
DEFAULT_WATERMARK = datetime(2024, 10, 1)
DEFAULT_RUN_DATES = (
    date(2023, 1, 15),
    date(2024, 1, 15),
    date(2025, 1, 15),
    date(2025, 1, 16),
)


def craftsman_report(spark: SparkSession, location: str) -> DataFrame:
    """Build the full craftsman mart, with one row per craftsman and month."""
    snapshot = build_craftsman_mart(
        StarSchema.at(spark, location), TableStore.temporary(spark)
    )
    return snapshot.read(CRAFTSMAN_MART)


def legacy_customer_report(
    spark: SparkSession, location: str, watermark: datetime = INITIAL_WATERMARK
) -> DataFrame:
    """Compute the customer report with the legacy logic, assuming an empty mart."""
    return compute_legacy_new_customer_rows(StarSchema.at(spark, location), watermark)


def legacy_known_customer_report(
    spark: SparkSession, location: str, watermark: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Return the rows the legacy logic recomputes for customers already in the mart."""
    star = StarSchema.at(spark, location)
    return compute_legacy_known_customer_rows(
        star, watermark, known_customers(star.facts, watermark)
    )


def legacy_new_customer_report(
    spark: SparkSession, location: str, watermark: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Return the rows the legacy logic inserts for customers not yet in the mart."""
    star = StarSchema.at(spark, location)
    return compute_legacy_new_customer_rows(
        star, watermark, known_customers(star.facts, watermark)
    )


def delta_extract(
    spark: SparkSession, location: str, watermark: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Return the orders that reference a dimension row written after the watermark."""
    star = StarSchema.at(spark, location)
    return extract_delta(star, watermark, known_customers(star.facts, watermark))


def refresh_scope(
    spark: SparkSession, location: str, watermark: datetime = DEFAULT_WATERMARK
) -> DataFrame:
    """Return the customers a refresh from the watermark would recompute, and the cost of each."""
    star = StarSchema.at(spark, location)
    return compute_refresh_scope(
        star, watermark, known_customers(star.facts, watermark)
    )


def watermark_advance(
    spark: SparkSession, location: str, run_dates: Sequence[date] = DEFAULT_RUN_DATES
) -> DataFrame:
    """Return the daily load log after a run on each of ``run_dates``, starting from an empty log."""
    order_counts = materialize(
        count_orders_by_member_timestamp(StarSchema.at(spark, location))
    )
    store = TableStore.temporary(spark)
    for run_date in run_dates:
        append_daily_log(store, order_counts, run_date)
    return store.snapshot().read(DAILY_LOG)


def report_export_sorted(spark: SparkSession, location: str) -> DataFrame:
    """Return the position of each report row in the sorted export."""
    report = accepted_rows(materialize(compute_report(StarSchema.at(spark, location))))
    exported = export_report(report, TableStore.temporary(spark)).read(REPORT_EXPORT)
    output_columns = ("report_period", "customer_id", "count_order", "customer_money")
    return exported.select("position", "period_position", *output_columns)

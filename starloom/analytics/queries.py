"""Entry points that run the analytical reports against a warehouse location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import customers, estimates, identity, operations, products
from starloom.model import D_CUSTOMER, D_PRODUCT, F_ORDER, ORDER_FEED
from starloom.sources.records import CUSTOMER_TABLES, customers_by_source, read_extracts
from starloom.storage.locations import read_tables
from starloom.storage.store import TableStore
from starloom.warehouse.star import read_priced_orders


def customer_lifetime_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's lifetime order count, spend, active months and favourite craftsman."""
    return customers.build_lifetime_summary(
        *read_tables(spark, location, D_CUSTOMER, F_ORDER, D_PRODUCT)
    )


def customer_spend_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly spend per customer, with month-over-month change, rolling and running totals."""
    return customers.compute_spend_trend(read_priced_orders(spark, location))


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly retention for each cohort of new customers."""
    return customers.compute_cohort_retention(*read_tables(spark, location, F_ORDER))


def top_categories_with_ties(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's top categories per month, keeping ties the customer report breaks."""
    return products.get_top_categories(read_priced_orders(spark, location))


def craftsman_category_ranks(spark: SparkSession, location: str) -> DataFrame:
    """Rank each craftsman's categories by order count."""
    return products.rank_craftsman_categories(
        *read_tables(spark, location, F_ORDER, D_PRODUCT)
    )


def top_products_by_month(
    spark: SparkSession, location: str, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue for each category and month."""
    return products.get_top_products(
        *read_tables(spark, location, F_ORDER, D_PRODUCT), limit
    )


def product_price_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each article's price history, derived from the product rows created by repricing."""
    return products.build_price_history(
        *read_tables(spark, location, F_ORDER, D_PRODUCT)
    )


def platform_revenue_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue, platform fee and payout by year, month and category, with subtotals."""
    return operations.build_revenue_rollup(read_priced_orders(spark, location))


def open_order_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily backlog of open orders per category."""
    return operations.compute_daily_backlog(
        *read_tables(spark, location, F_ORDER, D_PRODUCT)
    )


def overdue_open_orders(
    spark: SparkSession, location: str, as_of: date = date(2024, 11, 1)
) -> DataFrame:
    """Return open orders older than the 90th percentile of completion time for their category."""
    return operations.find_overdue_orders(
        *read_tables(spark, location, F_ORDER, D_PRODUCT), as_of
    )


def late_change_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Count orders by creation month and update lag, to show when a month's data is final."""
    return operations.count_late_updates(
        *read_tables(spark, location, F_ORDER, D_PRODUCT)
    )


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the time that each order in the feed spent in each status."""
    return operations.build_status_history(*read_tables(spark, location, ORDER_FEED))


def customer_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Assign each customer record to an identity cluster (a person or household)."""
    return identity.build_identity_clusters(*read_tables(spark, location, D_CUSTOMER))


def customer_fuzzy_matches(spark: SparkSession, location: str) -> DataFrame:
    """Return likely duplicate customers caused by a typo in the name."""
    return identity.find_fuzzy_matches(*read_tables(spark, location, D_CUSTOMER))


def approx_completion_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median and 90th percentile of completion time, per craftsman and overall."""
    return estimates.estimate_completion_quantiles(
        *read_tables(spark, location, F_ORDER)
    )


def approx_distinct_customers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct customers per category by month, year and overall from stored sketches."""
    orders = read_priced_orders(spark, location)
    snapshot = estimates.write_customer_sketches(orders, TableStore.temporary(spark))
    return estimates.estimate_distinct_customers(
        snapshot.read(estimates.CUSTOMER_SKETCHES)
    )


def approx_hot_keys(
    spark: SparkSession, location: str, share: float = 0.01
) -> DataFrame:
    """Return craftsman, product and customer ids that appear in at least ``share`` of fact rows."""
    return estimates.find_hot_keys(*read_tables(spark, location, F_ORDER), share)


def approx_source_customer_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate customer overlap for each source pair. ``location`` holds the source extracts."""
    extracts = read_extracts(spark, location, CUSTOMER_TABLES)
    return estimates.estimate_customer_overlap(customers_by_source(extracts))

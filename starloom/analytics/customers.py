"""Customer analytics: lifetime summary, spend trend and cohort retention.

Per-customer window functions run on monthly aggregates, so even the largest customer's window
partition has only a few dozen rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import (
    calendar_months_between,
    created_month,
    period_label,
)
from starloom.functions.money import money_or_zero, total_money
from starloom.model import MONEY_TOTAL
from starloom.operators.frequencies import most_frequent


def build_lifetime_summary(
    customers: DataFrame, facts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row of lifetime metrics per customer, including customers with no orders."""
    orders = facts.join(
        products.select("product_id", "product_price"), "product_id", "left"
    )
    customer_stats = (
        orders.groupBy("customer_id", "craftsman_id")
        .agg(
            F.count("*").alias("count"),
            F.sum("product_price").alias("money"),
            F.min("order_created_date").alias("first_date"),
            F.max("order_created_date").alias("last_date"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("orders"),
            F.sum("money").alias("money"),
            F.min("first_date").alias("first_order_date"),
            F.max("last_date").alias("last_order_date"),
            F.count("*").alias("craftsmen"),
            most_frequent("craftsman_id").alias("popular_craftsman_id"),
            F.max("count").alias("most_orders"),
        )
    )
    month_counts = facts.groupBy("customer_id").agg(
        F.count_distinct(created_month()).alias("months")
    )
    return (
        customers.join(customer_stats, "customer_id", "left")
        .join(month_counts, "customer_id", "left")
        .select(
            "customer_id",
            F.zeroifnull("orders").alias("count_order"),
            money_or_zero("money").alias("customer_money"),
            "first_order_date",
            "last_order_date",
            F.zeroifnull("months").alias("active_months"),
            F.zeroifnull("craftsmen").alias("count_craftsman"),
            "popular_craftsman_id",
            F.zeroifnull("most_orders").alias("popular_craftsman_orders"),
        )
    )


def compute_spend_trend(orders: DataFrame) -> DataFrame:
    """Compute each customer's monthly spend from first to last order, filling gaps with zero."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    spend = F.col("customer_money")
    months_to_next = F.coalesce(
        calendar_months_between("month", "next_month"), F.lit(1)
    )
    gap_filled_spend = (
        orders.filter(F.isnotnull("order_created_date"))
        .groupBy("customer_id", created_month().alias("month"))
        .agg(total_money("product_price").alias("customer_money"))
        .withColumn("next_month", F.lead("month").over(customer_window))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), months_to_next - 1)))
        .select(
            "customer_id",
            F.add_months("month", "offset").alias("month"),
            money_or_zero(F.when(F.col("offset") == 0, spend)).alias("customer_money"),
        )
    )
    trend_exprs = {
        "money_change": spend - F.lag(spend).over(customer_window),
        "money_3_months": F.sum(spend).over(customer_window.rowsBetween(-2, 0)),
        "money_to_date": F.sum(spend).over(
            customer_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return gap_filled_spend.select(
        "customer_id",
        period_label("month").alias("report_period"),
        spend,
        *(expr.cast(MONEY_TOTAL).alias(name) for name, expr in trend_exprs.items()),
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        facts.filter(F.isnotnull("order_created_date"))
        .groupBy("customer_id", created_month().alias("month"))
        .count()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"), F.sum("count").alias("count_order")
        )
        .select(
            period_label("cohort").alias("cohort_period"),
            calendar_months_between("cohort", "month").alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            "count_order",
            (F.col("active_customers") / cohort_size).alias("retention"),
        )
    )

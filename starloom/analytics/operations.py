"""Operational reports: revenue, backlog, overdue orders and late updates.

``orders`` is the fact table joined to the product dimension. Reports that do not need individual
orders pre-aggregate the facts before that join to limit skew from best-selling products. Window
functions run on aggregated days, months or durations, so the date range bounds their size.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import (
    calendar_months_between,
    created_month,
    days_to_complete,
    period_label,
    seconds_between,
)
from starloom.functions.money import (
    craftsman_payout,
    money_or_zero,
    platform_fee,
    total_money,
)
from starloom.functions.statuses import DONE, OPEN_STAGES, stage_number
from starloom.model import MONEY_SHARE
from starloom.operators.combine import join_aggregated
from starloom.storage.scratch import materialize


def build_revenue_rollup(orders: DataFrame) -> DataFrame:
    """Roll up revenue, fee and payout by month and category, with monthly, yearly and grand totals.

    Each customer is counted on their first row per month, per year and overall. This gives exact
    distinct counts with a single shuffle by customer instead of one per rollup level.
    """
    month = F.col("month")
    revenue = F.col("customer_money")
    previous_month = F.lag(month).over(Window.partitionBy("customer_id").orderBy(month))

    def select_by_level(*level_exprs: Column) -> Column:
        return F.array(*level_exprs)[F.bit_count(F.grouping_id())]

    return (
        orders.filter(F.isnotnull("order_created_date"))
        .groupBy("customer_id", created_month().alias("month"), "product_type")
        .agg(F.count("*").alias("orders"), F.sum("product_price").alias("money"))
        .withColumns({"report_year": F.year(month), "previous": previous_month})
        .rollup("report_year", "month", "product_type")
        .agg(
            select_by_level(*map(F.lit, ("category", "month", "year", "total"))).alias(
                "level"
            ),
            F.sum("orders").alias("count_order"),
            select_by_level(
                F.count("*"),
                F.count_if(~month.eqNullSafe(F.col("previous"))),
                F.count_if(~F.year(month).eqNullSafe(F.year("previous"))),
                F.count_if(F.isnull("previous")),
            ).alias("count_customer"),
            total_money("money").alias("customer_money"),
        )
        .select(
            "level",
            "report_year",
            period_label(month).alias("report_period"),
            "product_type",
            "count_order",
            "count_customer",
            revenue,
            platform_fee(revenue).cast(MONEY_SHARE).alias("platform_money"),
            craftsman_payout(revenue).cast(MONEY_SHARE).alias("craftsman_money"),
        )
    )


def compute_daily_backlog(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Count opened, closed and still-open orders per product type and day, up to the last order.

    Each order emits an open and a close event rather than one row per day it is open. An order
    whose completion date precedes its creation date is treated as closed on its creation date.
    """
    created_date = F.col("order_created_date")
    completion_date = F.col("order_completion_date")
    day = F.col("day")
    events = F.array(
        F.struct(created_date.alias("day"), F.lit(1).alias("change")),
        F.struct(
            F.when(completion_date < created_date, created_date)
            .otherwise(completion_date)
            .alias("day"),
            F.lit(-1).alias("change"),
        ),
    )
    daily_changes = materialize(
        facts.filter(created_date.isNotNull())
        .select("product_id", F.inline(events))
        .groupBy("product_id", "day")
        .agg(
            F.count_if(F.col("change") > 0).alias("opened"),
            F.count_if(F.col("change") < 0).alias("closed"),
        )
        .join(products, "product_id")
        .groupBy("product_type", "day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            F.sum(F.col("product_price") * (F.col("opened") - F.col("closed"))).alias(
                "money"
            ),
        )
    )
    last_day = daily_changes.filter(F.col("opened") > 0).agg(F.max(day)).scalar()
    type_window = Window.partitionBy("product_type").orderBy(day)
    is_event_day = F.col("backlog_date") == day
    return (
        daily_changes.filter(day <= last_day)
        .withColumns(
            {
                "open_orders": F.sum(F.col("opened") - F.col("closed")).over(
                    type_window
                ),
                "open_money": money_or_zero(F.sum("money").over(type_window)),
                "holds_until": F.coalesce(
                    F.date_sub(F.lead(day).over(type_window), 1), last_day
                ),
            }
        )
        .withColumn("backlog_date", F.explode(F.sequence(day, "holds_until")))
        .select(
            "product_type",
            "backlog_date",
            F.when(is_event_day, F.col("opened")).otherwise(0).alias("opened"),
            F.when(is_event_day, F.col("closed")).otherwise(0).alias("closed"),
            "open_orders",
            "open_money",
        )
    )


def find_overdue_orders(
    facts: DataFrame, products: DataFrame, as_of: date, percentile: int = 90
) -> DataFrame:
    """Find open orders older than the given completion time percentile for their product type."""
    products = products.select("product_id", "product_type").dropna()
    type_window = Window.partitionBy("product_type")
    thresholds = materialize(
        facts.filter((F.col("order_status") == DONE) & (days_to_complete() >= 0))
        .groupBy("product_id", days_to_complete().alias("days"))
        .count()
        .join(products, "product_id")
        .groupBy("product_type", "days")
        .agg(F.sum("count").alias("count"))
        .withColumn("done_by_then", F.sum("count").over(type_window.orderBy("days")))
        .withColumn("done", F.sum("count").over(type_window))
        .filter(F.col("done_by_then") * 100 >= F.col("done") * percentile)
        .groupBy("product_type")
        .agg(F.min("days").alias("limit_days"))
    )
    open_orders = facts.filter(F.col("order_status").isin(*OPEN_STAGES)).withColumn(
        "age_days", F.datediff(F.lit(as_of), "order_created_date")
    )
    # Check each (product, age) pair once, then join back on both to reduce skew from best sellers.
    join_keys = ["product_id", "age_days"]
    overdue_keys = (
        open_orders.select(*join_keys)
        .distinct()
        .join(products.join(thresholds, "product_type"), "product_id")
        .filter(F.col("age_days") > F.col("limit_days"))
    )
    return join_aggregated(open_orders, overdue_keys, join_keys).select(
        "order_id",
        "craftsman_id",
        "customer_id",
        "product_type",
        "order_status",
        "age_days",
        "limit_days",
    )


def count_late_updates(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Count orders by creation month and the number of months until they were last loaded."""
    month_window = Window.partitionBy("month")
    cumulative_orders = F.sum("count_order").over(month_window.orderBy("months_late"))
    return (
        facts.filter(F.isnotnull("order_created_date"))
        .groupBy(
            "product_id",
            created_month().alias("month"),
            calendar_months_between("order_created_date", "load_dttm").alias(
                "months_late"
            ),
        )
        .count()
        .join(products, "product_id")
        .groupBy("month", "months_late")
        .agg(
            F.sum("count").alias("count_order"),
            total_money(F.col("product_price") * F.col("count")).alias(
                "customer_money"
            ),
        )
        .select(
            period_label("month").alias("report_period"),
            "months_late",
            "count_order",
            "customer_money",
            (cumulative_orders / F.sum("count_order").over(month_window)).alias(
                "settled_share"
            ),
        )
    )


def build_status_history(feed: DataFrame) -> DataFrame:
    """Build one row per continuous status interval of each source order from the feed messages.

    Messages are ordered by update time, regardless of arrival time. Ties are broken by stage, with
    unknown statuses last. Messages are deduplicated before they are partitioned by order.
    """
    order_keys = ["source", "order_id"]
    event_time_window = Window.partitionBy(*order_keys).orderBy(
        "entered_at", stage_number().asc_nulls_last(), "order_status"
    )
    return (
        feed.select(
            *order_keys, "order_status", F.col("updated_at").alias("entered_at")
        )
        .dropna()
        .distinct()
        .withColumn("previous", F.lag("order_status").over(event_time_window))
        .filter(~F.col("order_status").eqNullSafe(F.col("previous")))
        .select(
            *order_keys,
            F.row_number().over(event_time_window).alias("stay"),
            "order_status",
            "entered_at",
            F.lead("entered_at").over(event_time_window).alias("left_at"),
        )
        .withColumn("stay_seconds", seconds_between("entered_at", "left_at"))
    )

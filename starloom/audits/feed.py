"""Pre-load audit of the order feed's deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.rows import all_not_null
from starloom.storage.scratch import materialize


def audit_deliveries(feed: DataFrame) -> DataFrame:
    """Compute row and order counts for every source and delivery time.

    A row is unusable without an order id or update time, and late if it was updated before the
    feed's previous delivery. An order is classified as new, newer, repeated or outdated by
    comparing its latest update with the latest across all earlier deliveries. A source that
    delivered nothing has zero counts.
    """
    delivery_key = ["source", "delivered_at"]
    updated_at = F.col("updated_at")
    is_usable = all_not_null(["order_id", "updated_at"])
    row_counts = materialize(
        feed.groupBy(*delivery_key).agg(
            F.count("*").alias("delivered_rows"),
            F.count_if(~is_usable).alias("unusable_rows"),
        )
    )
    # One element per delivery, so the array grows with the schedule, not with the data volume.
    schedule = row_counts.agg(F.sort_array(F.collect_set("delivered_at"))).scalar()
    prev_delivery = F.get(
        schedule, F.array_position(schedule, F.col("delivered_at")).cast("int") - 2
    )

    order_window = Window.partitionBy("source", "order_id").orderBy("delivered_at")
    prior_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_update = F.col("earlier")
    count_exprs = {
        "new_orders": F.count_if(prior_update.isNull()),
        "newer_orders": F.count_if(updated_at > prior_update),
        "repeated_orders": F.count_if(updated_at == prior_update),
        "outdated_orders": F.count_if(updated_at < prior_update),
    }
    order_stats = (
        feed.filter(is_usable)
        .withColumn("late", updated_at < prev_delivery)
        .groupBy(*delivery_key, "order_id")
        .agg(
            F.max(updated_at).alias("updated_at"), F.count_if("late").alias("late_rows")
        )
        .withColumn("earlier", F.max(updated_at).over(prior_window))
        .groupBy(*delivery_key)
        .agg(
            F.sum("late_rows").alias("late_rows"),
            F.max(updated_at).alias("newest_update"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    return (
        row_counts.select("source")
        .distinct()
        .withColumn("schedule", schedule)
        .select("source", F.explode("schedule").alias("delivered_at"))
        .join(row_counts, delivery_key, "left")
        .join(order_stats, delivery_key, "left")
        .fillna(0)
    )

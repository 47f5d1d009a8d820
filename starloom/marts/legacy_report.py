"""Legacy customer report logic, for reconciling against the figures it produced.

The columns match the customer report, but the semantics differ:

* The grain is customer, month and craftsman, and ``customer_money`` is the seller's 90% share.
* ``top_product_category`` is the craftsman's best-selling type across all customers' changed orders.
* For each customer, only rows for the craftsmen with the highest top-category order count are kept.
  Other months are dropped, and a tie between product types duplicates the row.
* No rows are rejected; a value that overflows its column type becomes null.

Orders are aggregated first; customer filtering and top-craftsman selection run on the aggregates.
"""

from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import craftsman_payout
from starloom.marts.customer_report import REPORT_COLUMNS, rounded_measures
from starloom.marts.delta import changed_orders, latest_member_timestamp
from starloom.marts.load_log import INITIAL_WATERMARK
from starloom.marts.measures import monthly_measures
from starloom.model import F_ORDER
from starloom.operators.combine import join_aggregated
from starloom.operators.prefilter import likely_matches
from starloom.storage.scratch import HIGH_COMPRESSION_CODEC, ScratchDir, materialize
from starloom.warehouse.star import StarSchema

_CUSTOMER_CRAFTSMAN_KEY = ["customer_id", "craftsman_id"]
_MEASURE_INPUT_COLUMNS = [
    "order_created_date",
    *F_ORDER.attributes,
    "product_type",
    "product_price",
]


class LegacyDelta(NamedTuple):
    """Changed ``orders``, their ``customers``, and each craftsman's top product types among them."""

    star: StarSchema
    orders: DataFrame
    customers: DataFrame
    leading_types: DataFrame

    @classmethod
    def since(cls, star: StarSchema, watermark: datetime, scratch: ScratchDir) -> Self:
        """Materialize the changed orders and count them by customer and by (craftsman, product type)."""
        delta_orders = changed_orders(star, watermark).withColumn(
            "stamp", latest_member_timestamp()
        )
        orders = scratch.materialize(
            delta_orders.select(
                *_CUSTOMER_CRAFTSMAN_KEY, *_MEASURE_INPUT_COLUMNS, "stamp"
            ),
            HIGH_COMPRESSION_CODEC,
        )
        craftsman_type_key = ["craftsman_id", "product_type"]
        counts = scratch.materialize(
            orders.groupingSets(
                [craftsman_type_key, ["customer_id"]],
                *craftsman_type_key,
                "customer_id"
            ).agg(F.count("*").alias("count"), F.max("stamp").alias("stamp"))
        )
        # Only a craftsman's top types can rank first for a customer, so drop the rest before the join.
        rank = F.rank().over(
            Window.partitionBy("craftsman_id").orderBy(F.desc("count"))
        )
        leading_types = (
            counts.filter(F.isnull("customer_id"))
            .withColumn("rank", rank)
            .filter(F.col("rank") == 1)
            .select(
                "craftsman_id",
                F.col("product_type").alias("top_product_category"),
                "count",
            )
        )
        customers = counts.filter(F.isnotnull("customer_id")).drop(*craftsman_type_key)
        return cls(star, orders, customers, scratch.materialize(leading_types))

    def groups_of_new(self, known_ids: DataFrame | None) -> DataFrame:
        """Aggregate only the changed orders of customers who are not in ``known_ids``."""
        aggregates = monthly_measures(self.orders, _CUSTOMER_CRAFTSMAN_KEY)
        if known_ids is None:
            return aggregates
        return join_aggregated(aggregates, known_ids, ["customer_id"], "left_anti")

    def groups_of_known(self, known_ids: DataFrame) -> DataFrame:
        """Aggregate the full history of customers in ``known_ids`` who have a changed order."""
        history = likely_matches(self.star.facts, self.customers, ["customer_id"])
        aggregates = monthly_measures(
            history.join(self.star.products, "product_id"), _CUSTOMER_CRAFTSMAN_KEY
        )
        affected_customers = self.customers.join(known_ids, "customer_id", "left_semi")
        return join_aggregated(
            aggregates, affected_customers, ["customer_id"], "left_semi"
        )

    def report(self, aggregates: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Build report rows from the ``aggregates`` with each customer's highest top-category count."""
        candidates = scratch.materialize(
            aggregates.join(self.leading_types, "craftsman_id")
            .withColumn("customer_money", craftsman_payout(F.col("turnover")))
            .withColumns(rounded_measures())
            .drop("turnover", "month")
        )
        max_counts = candidates.groupBy("customer_id").agg(
            F.max("count").alias("count")
        )
        return (
            join_aggregated(
                candidates, max_counts, ["customer_id", "count"], "left_semi"
            )
            .withColumnRenamed("craftsman_id", "popular_craftsman_id")
            .join(self.star.customers, "customer_id")
            .select(*REPORT_COLUMNS)
        )


def compute_legacy_new_customer_rows(
    star: StarSchema,
    watermark: datetime = INITIAL_WATERMARK,
    known_ids: DataFrame | None = None,
) -> DataFrame:
    """Compute report rows for customers not in ``known_ids``, using only their changed orders.

    The defaults correspond to an empty mart and produce the full legacy report.
    """
    with ScratchDir(star.facts.sparkSession) as scratch:
        delta = LegacyDelta.since(star, watermark, scratch)
        return materialize(delta.report(delta.groups_of_new(known_ids), scratch))


def compute_legacy_known_customer_rows(
    star: StarSchema, watermark: datetime, known_ids: DataFrame
) -> DataFrame:
    """Compute report rows from the full history of customers in ``known_ids`` with a changed order.

    Product types are counted over changed orders only, so craftsmen without one are excluded.
    """
    with ScratchDir(star.facts.sparkSession) as scratch:
        delta = LegacyDelta.since(star, watermark, scratch)
        return materialize(delta.report(delta.groups_of_known(known_ids), scratch))

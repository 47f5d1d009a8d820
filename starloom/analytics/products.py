"""Product analytics: category and product rankings, and price history.

``orders`` is the fact table joined to the product dimension. Window functions over categories run
on pre-aggregated counts, with one row per category.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import created_month, period_label
from starloom.model import D_PRODUCT, MONEY_TOTAL
from starloom.operators.combine import join_aggregated
from starloom.operators.numbering import (
    top_n_per_group,
    with_group_row_number,
    with_global_row_number,
)
from starloom.storage.scratch import ScratchDir


def get_top_categories(orders: DataFrame) -> DataFrame:
    """Return each customer's most ordered product types per month, including ties."""
    customer_month_window = Window.partitionBy("customer_id", "month")
    return (
        orders.dropna(subset=["order_created_date", "product_type"])
        .groupBy("customer_id", created_month().alias("month"), "product_type")
        .agg(F.count("*").alias("count_product"))
        .withColumn("count_order", F.sum("count_product").over(customer_month_window))
        .withColumn("highest", F.max("count_product").over(customer_month_window))
        .filter(F.col("count_product") == F.col("highest"))
        .select(
            "customer_id",
            period_label("month").alias("report_period"),
            "product_type",
            "count_product",
            "count_order",
            F.count("*").over(customer_month_window).alias("tied"),
        )
    )


def rank_craftsman_categories(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each craftsman's product types by order count. Ties share a rank."""
    window = Window.partitionBy("craftsman_id")
    order_count = F.col("count_product")
    return (
        facts.groupBy("craftsman_id", "product_id")
        .count()
        .join(products, "product_id")
        .groupBy("craftsman_id", "product_type")
        .agg(F.sum("count").alias("count_product"))
        .select(
            "*",
            F.rank()
            .over(window.orderBy(order_count.desc()))
            .cast("long")
            .alias("rank_count_product"),
            (order_count / F.sum(order_count).over(window)).alias("share"),
        )
    )


def get_top_products(facts: DataFrame, products: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` products by revenue for each month and product type."""
    revenue = (F.col("product_price") * F.col("count_order")).cast(MONEY_TOTAL)
    monthly_sales = (
        facts.filter(F.isnotnull("order_created_date"))
        .groupBy("product_id", created_month().alias("month"))
        .agg(F.count("*").alias("count_order"))
        .join(products.dropna(subset=["product_type", "product_price"]), "product_id")
        .withColumn("customer_money", revenue)
    )
    sort_cols = [F.desc("customer_money"), F.desc("count_order"), "product_id"]
    return top_n_per_group(
        monthly_sales, ["month", "product_type"], sort_cols, limit
    ).select(
        period_label("month").alias("report_period"),
        "product_type",
        "position",
        "product_id",
        "product_name",
        "count_order",
        "customer_money",
    )


def build_price_history(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Build the chronological history of order prices for each article (name and description).

    A custom-made article can have a different price for every order, so versions are numbered with
    a range-partitioned sort rather than a window partitioned by article, which could be skewed.
    """
    article_keys = ["product_name", "product_description"]
    prices = (
        facts.filter(F.isnotnull("order_created_date"))
        .groupBy("product_id")
        .agg(
            F.min("order_created_date").alias("first_date"),
            F.max("order_created_date").alias("last_date"),
            F.count("*").alias("orders"),
        )
        .join(products.dropna(subset=D_PRODUCT.natural_key), "product_id")
        .groupBy(*article_keys, "product_price")
        .agg(
            F.min("product_id").alias("product_id"),
            F.min("first_date").alias("first_order_date"),
            F.max("last_date").alias("last_order_date"),
            F.sum("orders").alias("count_order"),
        )
    )
    with ScratchDir(facts.sparkSession) as scratch:
        prices = scratch.materialize(prices)
        article_ids = prices.groupBy(*article_keys).agg(
            F.min("product_id").alias("article_id")
        )
        # Spark collects a sample of the sort keys on the driver, so exclude the long descriptions.
        keyed_prices = join_aggregated(prices, article_ids, article_keys).drop(
            "product_description"
        )
        prices = with_global_row_number(
            keyed_prices, ["article_id", "first_order_date", "product_price"], "place"
        )
    previous_prices = prices.select(F.col("place") + 1, "product_price").toDF(
        "place", "old"
    )
    version = F.col("version")
    return (
        with_group_row_number(prices, ["article_id"], "place", "version")
        .join(previous_prices, "place", "left")
        .select(
            "product_id",
            "article_id",
            "product_name",
            "product_price",
            version.cast("int").alias("version"),
            "first_order_date",
            "last_order_date",
            "count_order",
            F.when(version > 1, F.col("product_price") - F.col("old")).alias(
                "price_change"
            ),
        )
    )

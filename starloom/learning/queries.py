"""Model backtests: train on warehouse data up to a cutoff, then predict alongside the actuals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.learning.completion import (
    actual_days,
    fit_completion_model,
    predict_completion,
)
from starloom.learning.convergence import MAX_ITERATIONS
from starloom.learning.demand import forecast_demand
from starloom.learning.product_types import fit_type_model, predict_types
from starloom.learning.recommendations import recommend
from starloom.learning.repeat_purchase import predict_repeat_probabilities
from starloom.learning.segments import segment_customers
from starloom.model import D_PRODUCT, F_ORDER
from starloom.storage.locations import read_tables
from starloom.storage.scratch import ScratchDir
from starloom.warehouse.star import read_priced_orders


def predict_completion_days(
    spark: SparkSession, location: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return predicted and actual completion days for orders created on or after ``cutoff``.

    Predicts 0 if there is no training data.
    """
    orders = read_priced_orders(spark, location).withColumn(
        "actual_days", actual_days()
    )
    before_cutoff = F.col("order_created_date") < cutoff
    train_df = orders.filter(before_cutoff & F.isnotnull("actual_days"))
    test_df = orders.filter(~before_cutoff)
    model_dir = ScratchDir(spark).path("completion_model")
    if fit_completion_model(train_df, model_dir):
        predictions = predict_completion(test_df, model_dir)
    else:
        predictions = test_df.withColumn("predicted_days", F.lit(0.0))
    return predictions.select("order_id", "actual_days", "predicted_days")


def predict_product_type(
    spark: SparkSession, location: str, cutoff: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Predict the type of each product that has no type or was loaded after ``cutoff``."""
    (products,) = read_tables(spark, location, D_PRODUCT)
    is_train = F.isnotnull("product_type") & (
        F.col("load_dttm") <= timestamp_literal(cutoff)
    )
    predictions = predict_types(
        fit_type_model(products.filter(is_train)), products.filter(~is_train)
    )
    return predictions.select(
        "product_id", "product_type", "predicted_type", "confidence"
    )


def predict_repeat_purchase(
    spark: SparkSession,
    location: str,
    cutoff: date = date(2024, 8, 1),
    horizon_days: int = 90,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each customer's reorder probability and outcome for the horizon from ``cutoff``."""
    orders = read_priced_orders(spark, location, how="left")
    return predict_repeat_probabilities(orders, cutoff, horizon_days, max_iterations)


def recommend_craftsmen(
    spark: SparkSession, location: str, cutoff: date = date(2024, 7, 1), count: int = 5
) -> DataFrame:
    """Recommend craftsmen that each customer had not bought from before ``cutoff``."""
    return recommend(*read_tables(spark, location, F_ORDER), cutoff, count)


def customer_segments(
    spark: SparkSession,
    location: str,
    segments: int = 6,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        read_priced_orders(spark, location), segments, max_iterations
    )


def forecast_category_demand(
    spark: SparkSession, location: str, start: date = date(2024, 9, 2), weeks: int = 8
) -> DataFrame:
    """Return forecast and actual weekly orders per category, beginning at ``start``."""
    return forecast_demand(
        *read_tables(spark, location, F_ORDER, D_PRODUCT), start, weeks
    )

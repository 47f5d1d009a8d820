"""Order completion time prediction.

Durations are long-tailed and their effects are multiplicative, so the model predicts log duration:
a linear regression on product type, season and price, plus a per-craftsman offset. The offsets are
stored in a table rather than fitted as coefficients, because their number grows with the
marketplace.

Orders with the same type, season and price bucket are aggregated into a cell. The regression is
fitted and scored on these few thousand cells, never on individual orders.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import days_to_complete
from starloom.functions.statuses import DONE
from starloom.operators.combine import join_aggregated
from starloom.storage.scratch import ScratchDir

# Pseudo-count of zero-residual orders that shrinks each craftsman's offset towards 0.
PRIOR_ORDERS = 3


def actual_days() -> Column:
    """Return a done order's duration in days; null for other statuses or invalid dates."""
    return F.when(
        (F.col("order_status") == DONE) & (days_to_complete() >= 0), days_to_complete()
    )


def fit_completion_model(train_df: DataFrame, model_dir: str) -> bool:
    """Train on orders with product columns and ``actual_days``, and save to a new directory.

    Returns False if there is no training data, otherwise True.
    """
    order_count = F.sum("orders")
    log_days_sum = F.sum("log_days")
    with ScratchDir(train_df.sparkSession) as scratch:
        totals = scratch.materialize(
            train_df.groupBy("craftsman_id", _feature_struct()).agg(
                F.count("*").alias("orders"),
                F.sum(F.log1p("actual_days")).alias("log_days"),
            )
        )
        if totals.isEmpty():
            return False
        means = totals.groupBy("cell").agg(
            order_count.alias("size"), (log_days_sum / order_count).alias("label")
        )
        cells = _with_hashed_features(scratch.materialize(means))
        regression = LinearRegression(
            solver="normal", regParam=1e-3, weightCol="size"
        ).fit(cells)
        regression.save(f"{model_dir}/regression")

        residual_sum = log_days_sum - F.sum(F.col("prediction") * F.col("orders"))
        offsets = (
            totals.join(regression.transform(cells), "cell")
            .groupBy("craftsman_id")
            .agg((residual_sum / (order_count + PRIOR_ORDERS)).alias("offset"))
        )
        offsets.write.parquet(f"{model_dir}/craftsman_offsets")
    return True


def predict_completion(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_days`` using the model saved in ``model_dir``.

    ``orders`` must have a creation date and product columns.
    """
    regression = LinearRegressionModel.load(f"{model_dir}/regression")
    offsets = orders.sparkSession.read.parquet(f"{model_dir}/craftsman_offsets")
    cells = regression.transform(
        _with_hashed_features(orders.select(_feature_struct()).distinct())
    )
    days = F.expm1(F.col("prediction") + F.zeroifnull("offset"))
    return (
        join_aggregated(
            orders.select("*", _feature_struct()),
            cells.select("cell", "prediction"),
            ["cell"],
        )
        .join(offsets, "craftsman_id", "left")
        .select(*orders.columns, F.greatest(days, F.lit(0.0)).alias("predicted_days"))
    )


def _feature_struct() -> Column:
    price = F.col("product_price")
    return F.struct(
        "product_type",
        F.month("order_created_date").alias("season"),
        F.when(price > 0, F.rint(F.log1p(price) * 4) / 4).alias("log_price"),
    ).alias("cell")


def _with_hashed_features(cells: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=["product_type", "season", "log_price", "unpriced"],
        categoricalCols=["season"],
        outputCol="features",
        numFeatures=512,
    )
    is_price_missing = F.isnull("cell.log_price").alias("unpriced")
    return hasher.transform(cells.select("*", "cell.*", is_price_missing))

"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.learning.convergence import MAX_ITERATIONS, check_convergence
from starloom.storage.scratch import materialize

# Time constants, in days, for the exponentially decayed order count features.
LOOKBACK_DAYS = (30, 120, 365)


def predict_repeat_probabilities(
    orders: DataFrame,
    cutoff: date,
    horizon_days: int,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability that each customer seen before ``cutoff`` reorders in the horizon.

    The model is a logistic regression trained on features and labels from one horizon earlier, so
    all training labels precede the cutoff. ``ordered_again`` is the outcome observed in ``orders``
    for the prediction window and does not affect the prediction. Raises ``ConvergenceError`` if
    training does not converge within ``max_iterations``.
    """
    horizon = timedelta(days=horizon_days)
    histories = materialize(
        orders.filter(F.col("order_created_date") < cutoff + horizon)
        .groupBy("customer_id")
        .agg(
            _aggregate_history(cutoff - horizon, horizon_days).alias("earlier"),
            _aggregate_history(cutoff, horizon_days).alias("latest"),
        )
    )
    train_df, test_df = (
        histories.select("customer_id", f"{history_col}.*")
        .filter(F.col("past_orders") > 0)
        .withColumn("features", array_to_vector(F.col("features")))
        for history_col in ("earlier", "latest")
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("probability", F.lit(0.5))
    else:
        labeled_df = train_df.withColumn("label", F.col("ordered_again").cast("double"))
        model = LogisticRegression(regParam=1e-3, maxIter=max_iterations, tol=1e-4).fit(
            labeled_df
        )
        check_convergence(
            "The regression", model.summary.totalIterations, max_iterations
        )
        probability = vector_to_array(F.col("probability"))[1]
        predictions = model.transform(test_df).withColumn("probability", probability)
    return predictions.select(
        "customer_id", "past_orders", "probability", "ordered_again"
    )


def _aggregate_history(cutoff: date, horizon_days: int) -> Column:
    """Aggregate: compute a customer's features as of ``cutoff`` and the ``ordered_again`` label."""
    days_after_cutoff = F.datediff("order_created_date", F.lit(cutoff))
    age_days = F.when(days_after_cutoff < 0, -days_after_cutoff)
    total_spend = F.sum(F.when(days_after_cutoff < 0, F.col("product_price")))
    features = [
        F.min(age_days),
        F.max(age_days),
        F.count(age_days),
        F.greatest(total_spend, F.lit(0)),
        *(F.sum(F.exp(-age_days / decay_days)) for decay_days in LOOKBACK_DAYS),
    ]
    return F.struct(
        F.count(age_days).alias("past_orders"),
        F.array(*map(F.log1p, features)).alias("features"),
        F.bool_or(days_after_cutoff.between(0, horizon_days - 1)).alias(
            "ordered_again"
        ),
    )

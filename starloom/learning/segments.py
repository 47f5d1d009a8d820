"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import total_money
from starloom.learning.convergence import MAX_ITERATIONS, check_convergence
from starloom.storage.scratch import materialize

_RFM_COLUMNS = ("recency_days", "count_order", "customer_money")


def segment_customers(
    orders: DataFrame,
    num_segments: int,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers with k-means, using the creation dates and prices in ``orders``.

    The three RFM features are long-tailed, so they are log-transformed and standardized. Raises
    ``ConvergenceError`` if the centroids do not converge within ``max_iterations``.
    """
    totals = materialize(
        orders.filter(F.isnotnull("order_created_date"))
        .groupBy("customer_id")
        .agg(
            F.max("order_created_date").alias("last_order"),
            F.count("*").alias("count_order"),
            total_money("product_price").alias("customer_money"),
        )
    )
    as_of_date = totals.agg(F.max("last_order")).first()[0]
    log_features = F.array(
        *(F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS)
    )
    points = totals.withColumn(
        "recency_days", F.datediff(F.lit(as_of_date), "last_order")
    ).withColumn("point", array_to_vector(log_features))
    clustered = _run_kmeans(points, num_segments, max_iterations, seed)
    return clustered.select("customer_id", *_RFM_COLUMNS, "segment")


def _run_kmeans(
    points: DataFrame, num_segments: int, max_iterations: int, seed: int
) -> DataFrame:
    single_segment = points.withColumn("segment", F.lit(0))
    if points.isEmpty():
        return single_segment
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features").fit(
        points
    )
    if not any(scaler.std):
        return single_segment
    scaled = scaler.transform(points)
    kmeans = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment")
    model = kmeans.setMaxIter(max_iterations).fit(scaled)
    check_convergence("k-means", model.summary.numIter, max_iterations)
    return model.transform(scaled)

"""Craftsman recommendations for customers.

Seller popularity changes over time, so the strongest signal is a craftsman's trend: a time-decayed
count of their new customers. The trend sets a base score for all customers. The score is boosted
when a customer's peers (customers with the same favourite craftsman) already buy from that seller.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.combine import join_salted, repartition_for_fanout
from starloom.operators.numbering import (
    top_n_per_group,
    with_group_row_number,
    with_global_row_number,
)
from starloom.storage.scratch import materialize

# Time constant, in days, for the exponential decay of a new customer's weight in the trend.
TREND_DAYS = 45
# Weight of the base trend score, expressed as an equivalent number of peer purchases.
PRIOR_PURCHASES = 300
# Smoothing term that stops a craftsman with very few customers from scoring high on a single peer.
PRIOR_CUSTOMERS = 30

_RANKS_PER_ROW = 1000


def recommend(facts: DataFrame, cutoff: date, top_n: int) -> DataFrame:
    """Return the ``top_n`` craftsmen new to each customer, based on orders before ``cutoff``.

    Avoids a cross join of customers and craftsmen. For a customer who has bought from n craftsmen,
    the best new ones are within the first ``n + top_n`` entries of a ranking, so reading only that
    prefix of the global and peer rankings gives the same result.
    """
    age_days = F.datediff(F.lit(cutoff), F.min("order_created_date"))
    # Decimal sums are order-independent, so rankings are stable across reruns and task retries.
    recency_weight = F.exp(-age_days / TREND_DAYS).cast("decimal(13, 12)")
    purchases = materialize(
        facts.filter(F.col("order_created_date") < cutoff)
        .groupBy("customer_id", "craftsman_id")
        .agg(F.count("*").alias("orders"), recency_weight.alias("freshness"))
    )
    trend = F.sum("freshness").cast("double")
    trends = purchases.groupBy("craftsman_id").agg(
        F.count("*").alias("customers"),
        trend.alias("trend"),
        F.try_divide(trend * PRIOR_PURCHASES, F.lit(purchases.count())).alias("score"),
    )
    craftsmen = with_global_row_number(
        trends, [F.desc("score"), "craftsman_id"], "rank"
    )
    # Break order count ties by fewest customers: a niche craftsman is a stronger preference signal.
    preference = F.struct(-F.col("orders"), "customers", "craftsman_id")
    customers = materialize(
        purchases.join(craftsmen, "craftsman_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("known"),
            F.min_by("craftsman_id", preference).alias("favourite"),
        )
    )

    ranks = _explode_ranks(customers.withColumn("depth", F.col("known") + top_n))
    columns = ("customer_id", "craftsman_id", "score")
    # Salt the skewed joins: every customer matches the top ranks, and many share a favourite.
    global_candidates = join_salted(
        ranks, craftsmen, ["rank"], by="customer_id"
    ).select(*columns)
    peer_rankings = _build_peer_rankings(purchases, customers, craftsmen)
    peer_candidates = join_salted(
        ranks, peer_rankings, ["favourite", "rank"], by="customer_id"
    )
    new_candidates = (
        global_candidates.unionByName(peer_candidates.select(*columns))
        .groupBy("customer_id", "craftsman_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "craftsman_id"], "left_anti")
    )
    recommendations = top_n_per_group(
        new_candidates, ["customer_id"], [F.desc("score"), "craftsman_id"], top_n
    )
    return recommendations.select("customer_id", "position", "craftsman_id", "score")


def _build_peer_rankings(
    purchases: DataFrame, customers: DataFrame, craftsmen: DataFrame
) -> DataFrame:
    peer_boost = (
        F.col("count") * F.col("trend") / (F.col("customers") + PRIOR_CUSTOMERS)
    )
    scores = (
        purchases.join(customers, "customer_id")
        .groupBy("favourite", "craftsman_id")
        .count()
        .join(craftsmen, "craftsman_id")
        .select(
            "favourite", "craftsman_id", (F.col("score") + peer_boost).alias("score")
        )
    )
    ordered = with_global_row_number(
        scores, ["favourite", F.desc("score"), "craftsman_id"], "place"
    )
    return with_group_row_number(ordered, ["favourite"], "place", "rank")


def _explode_ranks(customers: DataFrame) -> DataFrame:
    """Explode to one row per ``rank`` from 1 to ``depth``, repartitioning long ranges in chunks."""
    chunk_start = F.col("first")
    depth = F.col("depth")
    chunk_starts = F.sequence(F.lit(1).cast("long"), depth, F.lit(_RANKS_PER_ROW))
    chunk_ranks = F.sequence(
        chunk_start, F.least(chunk_start + _RANKS_PER_ROW - 1, depth)
    )
    chunks = repartition_for_fanout(
        customers.withColumn("first", F.explode(chunk_starts)), "customer_id", "first"
    )
    return chunks.withColumn("rank", F.explode(chunk_ranks))

"""PageRank on a weighted bipartite graph, with a guaranteed error bound."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.combine import join_aggregated
from starloom.storage.scratch import ScratchDir, materialize


def bipartite_pagerank(
    edges_df: DataFrame,
    ranked_col: str,
    other_col: str,
    damping: float = 0.85,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute the PageRank ``score`` of each node in ``ranked_col``.

    Scores average 1 across both node sets. ``edges_df`` must have one row per (``ranked_col``,
    ``other_col``) pair, with a positive ``weight``, and is scanned several times.

    Each iteration propagates scores to the other node set and back, so only one set's scores are
    stored. Momentum (Polyak's heavy ball) reduces the error to a third per iteration, compared
    with 72% for plain power iteration. The loop stops once no node's residual exceeds
    ``tolerance`` times its base score, which is its score without any inflow from its own node
    set. This bounds the relative error of every score by ``tolerance``.
    """
    with ScratchDir(edges_df.sparkSession) as scratch:
        return materialize(
            _run_power_iteration(
                edges_df, ranked_col, other_col, damping, tolerance, scratch
            )
        )


def _run_power_iteration(
    edges_df: DataFrame,
    ranked_col: str,
    other_col: str,
    damping: float,
    tolerance: float,
    scratch: ScratchDir,
) -> DataFrame:
    weight = F.col("weight")
    score = F.col("score")
    residual = F.col("residual")
    other_totals_df = edges_df.groupBy(other_col).agg(F.sum(weight).alias("total"))
    edges_df = scratch.materialize(
        join_aggregated(edges_df, other_totals_df, [other_col]).select(
            ranked_col, other_col, weight, (weight / F.col("total")).alias("share_back")
        )
    )
    # Initialize each score to its fixed point, assuming a node's outflow all returns to that node.
    base_score = (1 - damping) * (1 + damping * F.sum("share_back"))
    nodes_df = scratch.materialize(
        edges_df.groupBy(ranked_col).agg(
            F.sum(weight).alias("total"),
            base_score.alias("floor"),
            (base_score / (1 - damping**2)).alias("score"),
            F.lit(0.0).alias("step"),
        )
    )

    # Optimal step size and momentum for a linear system with eigenvalues in [1 - damping**2, 1].
    sqrt_min_eig = math.sqrt(1 - damping**2)
    step = 4 / (1 + sqrt_min_eig) ** 2 * residual + (
        (1 - sqrt_min_eig) / (1 + sqrt_min_eig)
    ) ** 2 * F.col("step")
    while True:
        outflow_df = edges_df.join(
            nodes_df.select(ranked_col, (score / F.col("total")).alias("flow")),
            ranked_col,
        )
        other_inflow_df = outflow_df.groupBy(other_col).agg(
            F.sum(F.col("flow") * weight).alias("flow")
        )
        ranked_inflow_df = (
            join_aggregated(edges_df, other_inflow_df, [other_col])
            .groupBy(ranked_col)
            .agg(F.sum(F.col("flow") * F.col("share_back")).alias("flow"))
        )
        nodes_df = scratch.materialize(
            nodes_df.join(ranked_inflow_df, ranked_col)
            .withColumn("residual", F.col("floor") + damping**2 * F.col("flow") - score)
            .drop("flow")
        )
        if nodes_df.filter(F.abs(residual) > tolerance * F.col("floor")).isEmpty():
            return nodes_df.select(ranked_col, "score")
        nodes_df = nodes_df.withColumns({"score": score + step, "step": step})

"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.combine import join_aggregated
from starloom.storage.scratch import ScratchDir

# Most edges link a node to the minimum node of its group. These star graphs contract immediately if
# the first passes rank nodes by value instead of by hash.
_ORDERED_PASSES = 2


def edges_from_shared_values(
    df: DataFrame, node_column: str, values: Sequence[Column]
) -> DataFrame:
    """Build edges ``(a, b)`` connecting rows that match on any of the non-null ``values``.

    Each row is linked to the minimum node with the same value, so n rows produce n - 1 edges rather
    than all pairs. All ``values`` must have the same data type.
    """
    node_values = df.select(
        F.col(node_column).alias("a"),
        F.posexplode(F.array(*values)).alias("kind", "value"),
    ).filter(F.isnotnull("value"))
    min_nodes = (
        node_values.groupBy("kind", "value")
        .agg(F.min("a").alias("b"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    edges = join_aggregated(node_values, min_nodes, ["kind", "value"]).select("a", "b")
    return edges.filter(F.col("a") != F.col("b"))


def connected_components(
    edges: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    The label is one of the component's nodes. Each pass merges every node into the neighbour with
    the lowest hash, which shrinks any graph by a constant factor on average. The number of passes
    is therefore logarithmic even for a long chain, and fully contracted components drop out
    immediately. The result is materialized in ``scratch``; intermediate tables are deleted.
    """
    spark = edges.sparkSession
    with ScratchDir(spark) as temp_scratch:
        edges = temp_scratch.materialize(edges)
        mappings = []
        while True:
            mappings.append(
                temp_scratch.materialize(
                    _choose_representatives(edges, seed=len(mappings))
                )
            )
            edges = temp_scratch.materialize(_contract_edges(edges, mappings[-1]))
            if edges.isEmpty():
                break

        labels = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = labels.toDF("component", "final")
            labels = mapping.join(final_labels, "component", "left").select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return (scratch or ScratchDir(spark)).materialize(labels)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_column: str) -> Column:
        return (
            F.col(node_column)
            if seed < _ORDERED_PASSES
            else F.xxhash64(F.lit(seed), node_column)
        )

    candidate = F.when(priority("a") < priority("b"), F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), candidate.alias("choice")
        )
        .groupBy("node")
        .agg(F.min_by("choice", priority("choice")).alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )

"""Near-duplicate detection and removal using a Jaccard similarity self-join on word shingles.

1. Documents with identical shingle sets collapse into one node, so duplicates add no further work.
2. Chosen-path search generates buckets of candidate nodes, using only compact sketches.
3. Candidates are verified exactly on their texts. This yields link counts and roots without
   materializing the pairs.
4. Connected components over the roots form the clusters.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import make_struct_array
from starloom.llm.chosen_path import ChosenPathSearch, embed_sets
from starloom.llm.documents import (
    KEY_COLUMNS,
    join_by_key,
    key_columns,
    text_or_empty,
    with_arrow_columns,
)
from starloom.llm.hashing import shingle_hashes
from starloom.llm.runtime import Workspace
from starloom.llm.verification import Verifier
from starloom.operators.combine import join_aggregated
from starloom.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
BUCKET_SIZE = 256


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Links are verified on the full texts. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. ``n_links`` counts the other rows
    that a row is linked to, including exact duplicates. Each cluster is a connected component, and
    its ``class_id`` is its smallest non-null id.

    Case and punctuation are ignored. A text shorter than one shingle is linked to texts with the
    same words, and a text without words to its exact duplicates. Null text is treated as empty.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        search = ChosenPathSearch(threshold, recall, bucket_size)
        doc_nodes, nodes, clusters = _build_clusters(
            docs, search, shingle_words, workspace, count_links=True
        )
        clustered_docs = doc_nodes.join(
            join_aggregated(nodes, clusters, ["component"]), "node"
        )
        class_id = F.when(~F.col("keeper.anonymous"), F.col("keeper.doc")).alias(
            "class_id"
        )
        return Workspace(spark).materialize(
            clustered_docs.select("doc_id", class_id, "class_size", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each ``cluster_near_duplicates`` cluster.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        search = ChosenPathSearch(threshold, recall, bucket_size)
        _, _, clusters = _build_clusters(
            docs, search, shingle_words, workspace, count_links=False
        )
        representative_keys = Workspace(spark).materialize(
            clusters.select("keeper.doc", "keeper.version")
        )
    return join_by_key(docs, representative_keys, "left_semi", once=True)


def _build_clusters(
    docs: DataFrame,
    search: ChosenPathSearch,
    shingle_words: int,
    workspace: Workspace,
    count_links: bool,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the similarity graph and return its document, node and cluster DataFrames.

    These hold each row's node, each node's component and link count, and each component's
    representative (``keeper``) and size.
    """
    texts = docs.select("doc_id", *key_columns(), text_or_empty().alias("text"))

    def compute_sketches(batch: pa.Array) -> pa.Array:
        shingle_sets = shingle_hashes(batch, shingle_words)
        tokens, signs = embed_sets(shingle_sets)
        node_ids = np.add.reduceat(shingle_sets.values, shingle_sets.bounds[:-1]).view(
            np.int64
        )
        return make_struct_array(node=node_ids, tokens=tokens, signs=signs)

    sketched_docs = with_arrow_columns(
        texts, compute_sketches, "node long, tokens binary, signs int", "text"
    )
    doc_nodes = workspace.materialize(sketched_docs.drop("text"))
    sort_key = F.struct(F.isnull("doc_id").alias("anonymous"), *KEY_COLUMNS)
    distinct_sets = workspace.materialize(
        doc_nodes.groupBy("node", "signs", "tokens").agg(
            F.count("*").alias("copies"), F.min(sort_key).alias("first")
        )
    )

    buckets = search.candidates(distinct_sets, workspace)
    verifier = Verifier(
        search.threshold, shingle_words, search.bucket_size, count_links
    )
    verified_links = verifier.links(
        buckets, distinct_sets.select("node", "copies", "first.*"), texts, workspace
    )

    edges = (
        verified_links.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = connected_components(edges, workspace).join(link_counts, "node")
    nodes = distinct_sets.join(linked_nodes, "node", "left").select(
        "node",
        "copies",
        "first",
        F.coalesce("component", "node").alias("component"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    clusters = nodes.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    return doc_nodes, nodes, clusters

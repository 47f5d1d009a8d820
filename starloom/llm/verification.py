"""Verify buckets of near-duplicate candidates exactly, without materializing candidate pairs.

Each node is assigned to the group (the ``party`` column) of the best-connected node it shares a
bucket with. Groups are split into blocks, and each tile compares a block with itself or one other
block. Similar nodes almost always end up in the same group, so a text is usually shuffled to only
one tile, regardless of how many buckets it is in.

A group with many blocks would need many tiles, so its members are first compared with its centroid:
the shingles present in the majority of a small sample. The centroid shingles that two sets both
contain give a lower bound on their intersection. This bound verifies all links among the members
near the centroid (the core), so core members need no pairwise comparison with each other. A million
variants of one template therefore cost a million comparisons rather than a quadratic number.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    changes,
    merge_components,
    make_struct_array,
    rebatch_by_key,
)
from starloom.llm.documents import KEY_COLUMNS, with_arrow_columns
from starloom.llm.hashing import shingle_hashes
from starloom.llm.runtime import Workspace
from starloom.operators.combine import join_aggregated, repartition_for_fanout
from starloom.operators.numbering import top_n_per_group
from starloom.operators.prefilter import likely_matches

# A block holds about ``block_size`` texts, or fewer if they exceed this many bytes.
_BLOCK_BYTES = 2 << 20
_MATRIX_COLUMNS = 4096
# Members sampled per centroid. A poor centroid shrinks the core but never causes a false positive.
_VOTE_SAMPLE_SIZE = 9
_FLOAT_TOLERANCE = 1e-6

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Verifier:
    """Verifies candidate links using exact Jaccard similarity.

    If ``count_links`` is false, only enough links are verified to find the connected components.
    """

    threshold: float
    shingle_words: int
    block_size: int
    count_links: bool

    def links(
        self,
        buckets: DataFrame,
        nodes: DataFrame,
        texts: DataFrame,
        output_workspace: Workspace,
    ) -> DataFrame:
        """Return rows of a ``node``, a ``root`` it is connected to, and a partial ``links`` count.

        ``buckets`` has the columns ``bucket``, ``size`` and ``node``. ``nodes`` provides each node's
        ``copies``, used to weight links, and its join key into ``texts``.
        """
        with Workspace(buckets.sparkSession) as scratch:
            candidates = scratch.materialize(
                _assign_node_groups(buckets).join(nodes, "node")
            )
            members = scratch.materialize(
                likely_matches(texts, candidates, KEY_COLUMNS)
                .join(candidates, KEY_COLUMNS)
                .dropDuplicates(KEY_COLUMNS)
                .select(
                    "node",
                    "party",
                    "copies",
                    "text",
                    F.octet_length("text").alias("bytes"),
                )
            )
            regrouped = self._set_cores_apart(members, scratch)
            assignments = scratch.materialize(
                join_aggregated(regrouped, self._blocks(regrouped), ["party"])
            )
            tile_links = (
                repartition_for_fanout(
                    _assign_tiles(buckets, assignments, members.select("node", "text")),
                    "tile",
                )
                .sortWithinPartitions("tile", "node")
                .mapInArrow(self._compare, "node long, root long, links long")
            )
            core_links = assignments.filter(F.isnotnull("root")).select(
                *tile_links.columns
            )
            return output_workspace.materialize(tile_links.union(core_links))

    def _blocks(self, members: DataFrame) -> DataFrame:
        min_bytes = F.lit(_BLOCK_BYTES // self.block_size)
        clamped_bytes = F.least(F.greatest("bytes", min_bytes), F.lit(_BLOCK_BYTES))
        return members.groupBy("party").agg(
            F.ceil(F.sum(clamped_bytes) / _BLOCK_BYTES).alias("blocks")
        )

    def _set_cores_apart(self, members: DataFrame, scratch: Workspace) -> DataFrame:
        """Move each core into its own group and set ``root`` and ``links`` for its members."""
        large_groups = scratch.materialize(
            self._blocks(members).filter(F.col("blocks") > 1)
        )
        large_group_members = members.join(large_groups, "party", "left_semi")
        sampled_members = top_n_per_group(
            large_group_members, ["party"], ["node"], _VOTE_SAMPLE_SIZE
        )
        samples = sampled_members.groupBy("party").agg(
            F.collect_list("text").alias("texts")
        )
        centroids = with_arrow_columns(
            samples, self._centres, "centre array<long>", "texts"
        ).drop("texts")
        scored = members.join(scratch.materialize(centroids), "party")
        scored = with_arrow_columns(
            scored, self._margins, "margin double", "text", "centre"
        )
        margins = scratch.materialize(
            scored.select("node", "party", "copies", "margin")
        )

        margin = F.col("margin")
        copies = F.col("copies")
        group_id = F.col("party")
        core_roots = scratch.materialize(
            margins.filter(margin > 0)
            .groupBy("party")
            .agg(
                F.max(F.struct("margin", "node")).alias("hub"),
                F.sum(copies).alias("inside"),
            )
        )
        core_members = (
            margins.join(core_roots, "party")
            .filter(margin > (0 if self.count_links else -F.col("hub.margin")))
            .select("node", "hub.node", F.col("inside") - copies)
            .toDF("node", "root", "links")
        )
        return (
            members.drop("text")
            .join(core_members, "node", "left")
            .withColumn(
                "party",
                F.when(F.isnull("root"), group_id).otherwise(F.xxhash64(group_id)),
            )
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingles = shingle_hashes(texts, self.shingle_words)
        sorted_hashes = (
            np.sort(shingles.row(index).view(np.int64)) for index in range(len(texts))
        )
        return [hashes[changes(hashes)] for hashes in sorted_hashes]

    def _centres(self, samples: pa.Array) -> pa.Array:
        def compute_centroid(texts: pa.Array) -> np.ndarray:
            shingles, counts = np.unique(
                np.concatenate(self._sets(texts)), return_counts=True
            )
            return shingles[2 * counts > len(texts)]

        centroids = [compute_centroid(texts.values) for texts in samples]
        return make_struct_array(centre=pa.array(centroids, pa.list_(pa.int64())))

    def _margins(self, texts: pa.Array, centroids: pa.Array) -> pa.Array:
        """Compute margins: two sets with the same centroid are linked if their margins sum to > 0."""

        def compute_margin(shingles: np.ndarray, centroid: pa.ListScalar) -> float:
            overlap = np.isin(shingles, centroid.values, assume_unique=True).sum()
            return (1 + self.threshold) * (
                overlap - len(centroid) / 2
            ) - self.threshold * len(shingles)

        margins = np.fromiter(map(compute_margin, self._sets(texts), centroids), float)
        return make_struct_array(margin=margins - _FLOAT_TOLERANCE)

    def _compare(self, batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            shingle_sets = self._sets(batch["text"])
            tiles, nodes, copies, is_left, is_right = (
                np.asarray(batch[name])
                for name in ("tile", "node", "copies", "left", "right")
            )
            roots = nodes.copy()
            link_counts = np.zeros(len(batch), np.int64)
            for start, stop in pairwise([*np.flatnonzero(changes(tiles)), len(batch)]):
                tile, size = slice(start, stop), stop - start
                left = np.flatnonzero(is_left[tile])
                right = np.flatnonzero(is_right[tile])
                adjacency = np.zeros((size, size), bool)
                adjacency[np.ix_(left, right)] = (
                    _jaccard_matrix(shingle_sets[tile], left, right) >= self.threshold
                )
                adjacency |= adjacency.T
                np.fill_diagonal(adjacency, False)
                link_counts[tile] = adjacency @ copies[tile]
                roots[tile] = nodes[tile][
                    merge_components(np.arange(size), *np.nonzero(adjacency))
                ]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "links": link_counts}
            ).filter(link_counts > 0)


def _assign_node_groups(buckets: DataFrame) -> DataFrame:
    leaders = (
        buckets.groupBy("node")
        .agg(F.sum("size").alias("company"), F.collect_list("bucket").alias("buckets"))
        .select("company", "node", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node")).alias("leader"))
    )
    buckets_with_leaders = join_aggregated(buckets, leaders, ["bucket"])
    return buckets_with_leaders.groupBy("node").agg(
        F.max("leader")["node"].alias("party")
    )


def _assign_tiles(
    buckets: DataFrame, assignments: DataFrame, texts: DataFrame
) -> DataFrame:
    """Assign texts to tiles so that any two nodes in a bucket share exactly one tile or a core."""
    group = F.struct("party", "blocks").alias("other")
    bucket_groups = buckets.join(assignments, "node").select("bucket", group).distinct()
    block_key = F.xxhash64("party", F.pmod("node", "blocks"))
    other_block_key = F.xxhash64("other.party", "other_block")
    return (
        buckets.join(bucket_groups, "bucket")
        .groupBy("node")
        .agg(F.collect_set("other").alias("others"))
        .join(assignments, "node")
        .join(texts, "node")
        .withColumn("other", F.explode("others"))
        .filter(F.isnull("root") | (F.col("other.party") != F.col("party")))
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1))
        )
        .select(
            F.xxhash64(
                F.least(block_key, other_block_key),
                F.greatest(block_key, other_block_key),
            ).alias("tile"),
            (block_key <= other_block_key).alias("left"),
            (block_key >= other_block_key).alias("right"),
            "node",
            "copies",
            "text",
        )
    )


def _jaccard_matrix(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each ``left``/``right`` pair's Jaccard similarity by multiplying incidence matrices."""
    sizes = np.array([len(members) for members in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    is_first = changes(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    chunk_ids, columns = np.divmod(np.cumsum(is_first[is_shared]) - 1, _MATRIX_COLUMNS)

    intersection_sizes = np.zeros((len(left), len(right)))
    for start, stop in pairwise([*np.flatnonzero(changes(chunk_ids)), len(chunk_ids)]):
        incidence = np.zeros((len(sets), columns[stop - 1] + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop]] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)

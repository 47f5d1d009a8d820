"""Chosen Path candidate generation for set similarity joins.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each
set is embedded as 128 MinHash tokens. A run starts with all sets in one bucket and splits buckets
recursively: each bucket samples ``1 / threshold`` tokens on average, and sets that share a sampled
token form a child bucket. A similar pair is therefore expected to share at least one child, while
dissimilar pairs separate quickly. Small buckets and dense (mostly similar) buckets are compared by
brute force. Runs repeat until a pair at the threshold is found with the required probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import RaggedArray, changes, merge_components, rebatch_by_key
from starloom.llm.hashing import mix64, odd_multipliers
from starloom.llm.runtime import Workspace
from starloom.operators.combine import (
    join_aggregated,
    repartition_for_fanout,
    union_all,
)

EMBEDDING_SIZE = 128
# Number of tree levels expanded between shuffles.
_STRIDE = 3
_SIGN_BITS = 32

_PATHS_SCHEMA = "bucket long, node long, signs int"
_MEMBERS_SCHEMA = "bucket long, node long, size long"

Batches = Iterator[pa.RecordBatch]


def embed_sets(sets: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Return each hash set's 16-bit MinHash tokens and a sketch of their first 32 low bits."""
    elements = sets.values.astype(np.uint32)
    tokens = np.empty((len(sets.lengths), EMBEDDING_SIZE), np.uint16)
    for index, multiplier in enumerate(
        odd_multipliers(EMBEDDING_SIZE).astype(np.uint32)
    ):
        min_hashes = np.minimum.reduceat(elements * multiplier, sets.bounds[:-1])
        tokens[:, index] = mix64(min_hashes.astype(np.uint64)).astype(np.uint16)
    signs = (tokens[:, :_SIGN_BITS] & 1).astype(np.int64) @ (1 << np.arange(_SIGN_BITS))
    return pa.array([row.tobytes() for row in tokens], pa.binary()), signs.astype(
        np.int32
    )


def _tokens(batch: pa.RecordBatch) -> np.ndarray:
    return (
        RaggedArray.of_bytes(batch["tokens"])
        .values.view(np.uint16)
        .reshape(-1, EMBEDDING_SIZE)
    )


def _estimate_mean_similarity() -> Column:
    """Estimate a bucket's mean pairwise similarity using sums that allow partial aggregation.

    The sign bits of two sets match wherever their tokens match, and are independent otherwise.
    """
    biases = [F.avg(F.getbit("signs", F.lit(bit))) * 2 - 1 for bit in range(_SIGN_BITS)]
    return sum(bias * bias for bias in biases) / _SIGN_BITS


@dataclass(frozen=True)
class ChosenPathSearch:
    """A search that finds a pair of similarity ``threshold`` with probability ``recall``."""

    threshold: float
    recall: float
    bucket_size: int

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_size > 1
        ):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < recall < 1 and bucket_size > 1"
            )

    def candidates(self, sets: DataFrame, output_workspace: Workspace) -> DataFrame:
        """Return ``bucket``, ``node`` and bucket ``size`` rows in which similar sets share a bucket.

        ``sets`` must have a unique ``node`` column, plus ``tokens`` and ``signs`` from ``embed_sets``.
        """
        with Workspace(sets.sparkSession) as workspace:
            small_dfs, dense_dfs = [], []
            miss_probs, runs, depth = np.ones(EMBEDDING_SIZE + 1), range(0), 2 * _STRIDE
            while self._odds @ miss_probs > 1 - self.recall:
                # Batch the estimated number of runs. More follow if these go deeper than assumed.
                runs = range(
                    runs.stop, runs.stop + self._runs_needed(miss_probs, depth)
                )
                roots = F.array(*(F.xxhash64(F.lit(run)) for run in runs))
                depth = self._descend(
                    sets.withColumn("paths", roots),
                    sets,
                    small_dfs,
                    dense_dfs,
                    workspace,
                )
                miss_probs *= self._miss_rates(depth) ** len(runs)

            components = (
                repartition_for_fanout(
                    union_all(small_dfs).join(sets.select("node", "tokens"), "node"),
                    "bucket",
                )
                .sortWithinPartitions("bucket")
                .mapInArrow(self._sift, _MEMBERS_SCHEMA)
            )
            return output_workspace.materialize(
                union_all([components.distinct(), *dense_dfs])
            )

    def _descend(
        self,
        frontier: DataFrame,
        sets: DataFrame,
        small_dfs: list[DataFrame],
        dense_dfs: list[DataFrame],
        workspace: Workspace,
    ) -> int:
        """Split until every bucket is appended to ``small_dfs`` or ``dense_dfs``; return the depth."""
        size = F.col("size")
        is_dense = _estimate_mean_similarity() >= self._least_agreement / EMBEDDING_SIZE
        for depth in count(_STRIDE, _STRIDE):
            with Workspace(sets.sparkSession) as split_workspace:
                parents = frontier.select("node", "signs", "tokens", "paths")
                paths = split_workspace.materialize(
                    parents.mapInArrow(self._split, _PATHS_SCHEMA)
                )
                bucket_sizes = (
                    paths.groupBy("bucket")
                    .agg(F.count("*").alias("size"))
                    .filter(size > 1)
                )
                members = workspace.materialize(
                    join_aggregated(paths, bucket_sizes, ["bucket"])
                )
            small_dfs.append(
                members.filter(size <= self.bucket_size).select("bucket", "node")
            )

            large_buckets = members.filter(size > self.bucket_size)
            dense_flags = workspace.materialize(
                large_buckets.groupBy("bucket").agg(is_dense.alias("alike"))
            )
            flagged_members = large_buckets.drop("signs").join(dense_flags, "bucket")
            dense_dfs.append(flagged_members.filter("alike").drop("alike"))
            if dense_flags.filter(~F.col("alike")).isEmpty():
                return depth
            to_split = flagged_members.filter(~F.col("alike")).select(
                "node", F.array("bucket").alias("paths")
            )
            frontier = workspace.materialize(to_split).join(sets, "node")

    def _split(self, batches: Batches) -> Batches:
        min_samples, extra_prob = divmod(1 / self.threshold, 1)
        for batch in batches:
            tokens = _tokens(batch)
            path_lists = batch["paths"]
            paths = path_lists.flatten().to_numpy().view(np.uint64)
            rows = np.repeat(np.arange(len(batch)), path_lists.value_lengths())
            for _ in range(_STRIDE):
                # A bucket's path hash determines how many tokens it samples, and which ones.
                num_samples = int(min_samples) + (mix64(paths) / 2.0**64 < extra_prob)
                parents, sample_index = np.nonzero(
                    num_samples[:, None] > np.arange(min_samples + 1)
                )
                rows, branches = rows[parents], mix64(
                    paths[parents] + sample_index.astype(np.uint64) + 1
                )
                paths = mix64(branches ^ tokens[rows, branches % EMBEDDING_SIZE])
            node_columns = {name: batch[name].take(rows) for name in ("node", "signs")}
            yield pa.record_batch({"bucket": paths.view(np.int64)} | node_columns)

    def _sift(self, batches: Batches) -> Batches:
        """Compare tokens pairwise in small buckets and yield connected components of similar sets.

        A component's id is a hash of its members, so repeats across runs can be deduplicated.
        """
        for batch in rebatch_by_key(batches, "bucket"):
            tokens = _tokens(batch)
            nodes = batch["node"].to_numpy()
            bucket_ids = np.append(np.cumsum(changes(batch["bucket"].to_numpy())), 0)
            labels = rows = np.arange(len(batch))
            for offset in count(1):
                rows = rows[bucket_ids[rows] == bucket_ids[rows + offset]]
                if not len(rows):
                    break
                unmerged = rows[labels[rows] != labels[rows + offset]]
                num_matches = (tokens[unmerged] == tokens[unmerged + offset]).sum(
                    axis=1, dtype=np.uint8
                )
                if len(similar := unmerged[num_matches >= self._least_agreement]):
                    labels = merge_components(labels, similar, similar + offset)
            component_ids = np.zeros(len(batch), np.int64)
            np.add.at(
                component_ids, labels, mix64(nodes.view(np.uint64)).view(np.int64)
            )
            sizes = np.bincount(labels)[labels]
            components = pa.record_batch(
                {"bucket": component_ids[labels], "node": nodes, "size": sizes}
            )
            yield components.filter(sizes > 1)

    @cached_property
    def _odds(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        num_matches = np.arange(EMBEDDING_SIZE + 1)
        coeffs = np.array(
            [comb(EMBEDDING_SIZE, n) for n in range(EMBEDDING_SIZE + 1)], float
        )
        return (
            coeffs
            * self.threshold**num_matches
            * (1 - self.threshold) ** (EMBEDDING_SIZE - num_matches)
        )

    @cached_property
    def _least_agreement(self) -> int:
        """Minimum matching tokens to keep a pair. Uses up to 10% of the false negative budget."""
        return int(np.searchsorted(np.cumsum(self._odds), (1 - self.recall) / 10))

    def _miss_rates(self, depth: int) -> np.ndarray:
        """Return the probability that one run of ``depth`` levels misses a pair, by match count."""
        similarity = np.arange(EMBEDDING_SIZE + 1) / EMBEDDING_SIZE
        miss_rates = np.zeros(EMBEDDING_SIZE + 1)
        min_samples, extra_prob = divmod(1 / self.threshold, 1)
        for _ in range(depth):
            child_miss_rates = 1 - similarity * (1 - miss_rates)
            miss_rates = child_miss_rates**min_samples * (
                1 - extra_prob + extra_prob * child_miss_rates
            )
        miss_rates[: self._least_agreement] = 1
        return miss_rates

    def _runs_needed(self, miss_probs: np.ndarray, depth: int) -> int:
        miss_rates = self._miss_rates(depth)
        return next(
            n
            for n in count(1)
            if self._odds @ (miss_probs * miss_rates**n) <= 1 - self.recall
        )

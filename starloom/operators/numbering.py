"""Surrogate keys and row numbers for tables too large for a single ``row_number`` window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.combine import join_aggregated
from starloom.storage.scratch import HIGH_COMPRESSION_CODEC, ScratchDir

# Number of independent id sequences, which also caps the parallelism of key generation.
ID_BUCKETS = 1 << 16

# Number of low bits in which ``monotonically_increasing_id`` stores the partition-local row index.
_INDEX_BITS = 33


def with_surrogate_keys(
    df: DataFrame, output_col: str, max_id: int, identity: Sequence[str]
) -> DataFrame:
    """Add unique, non-consecutive ids greater than ``max_id``, using one shuffle.

    Rows are bucketed by a hash of the ``identity`` columns, and the n-th row of a bucket gets
    ``max_id + 1 + bucket + (n - 1) * ID_BUCKETS``, so each bucket is numbered independently.
    The ids depend only on the data, so they are deterministic across task retries and clusters.
    """
    bucket = F.col("_lane")
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*identity)).cast("long")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*identity), F.lit(ID_BUCKETS)))
        .withColumn(output_col, row_index * ID_BUCKETS + bucket + max_id + 1)
        .drop("_lane")
    )


def with_unique_ids(df: DataFrame, output_col: str, scratch: ScratchDir) -> DataFrame:
    """Materialize ``df`` in ``scratch`` and add unique positive ids.

    Ids are interleaved across partitions, so no shuffle is needed. They are not consecutive and
    may differ between runs.
    """
    indexed_df = scratch.materialize(
        _with_partition_offsets(df), HIGH_COMPRESSION_CODEC
    )
    num_partitions = indexed_df.agg(F.max("_partition") + 1).scalar()
    unique_id = F.col("_index") * num_partitions + F.col("_partition") + 1
    return indexed_df.select(*df.columns, unique_id.alias(output_col))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number following the total ordering ``order_by``.

    Range partitions are sorted and numbered in parallel, then offset by the row counts of the
    preceding partitions. Spark picks the range bounds by sampling, so the partitions are
    materialized before they are counted.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = ScratchDir(df.sparkSession).materialize(
        _with_partition_offsets(sorted_df), HIGH_COMPRESSION_CODEC
    )

    # Collects only one count per shuffle partition, regardless of the input size.
    row_counts = dict(indexed_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=1
    )
    row_number = F.lit(list(offsets))[F.col("_partition")] + F.col("_index")
    return indexed_df.select(*df.columns, row_number.alias(output_col))


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    output_col: str,
    few_groups: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group, derived from a global row number.

    ``position_col`` must be ordered by ``group_cols`` first, and the group keys must not be null.
    Unlike a window function, this never moves a whole group into one task. Set ``few_groups`` for
    low-cardinality keys, such as calendar months, to use a broadcast join and avoid a shuffle.
    """
    offsets_df = df.groupBy(*group_cols).agg(F.min(position_col).alias("_start"))
    row_number = F.col(position_col) - F.col("_start") + 1
    joined_df = join_aggregated(
        df, F.broadcast(offsets_df) if few_groups else offsets_df, group_cols
    )
    return joined_df.select(*df.columns, row_number.alias(output_col))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    For limits up to 1,000, Spark applies the per-group limit in each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def _with_partition_offsets(df: DataFrame) -> DataFrame:
    """Add each row's partition id and its index within that partition.

    A retried task may reorder its rows, so the values are stable only once materialized.
    """
    index = F.monotonically_increasing_id().bitwiseAND((1 << _INDEX_BITS) - 1)
    return df.withColumns({"_partition": F.spark_partition_id(), "_index": index})

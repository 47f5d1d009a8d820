"""Checks for NOT NULL and key constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.bits import bit_mask, mask_up_to, max_id_in_word, word_index
from starloom.functions.rows import all_not_null
from starloom.operators.combine import union_all
from starloom.table import Table


class ConstraintError(ValueError):
    """Raised when rows violate a table constraint."""


class TableWrite(NamedTuple):
    """A write's ``written`` rows, the rows it ``replaced``, and the valid rows ``kept`` unchanged.

    ``kept`` is None for a full overwrite. ``last_id`` is an upper bound on all pre-existing ids.
    """

    written: DataFrame
    replaced: DataFrame
    kept: DataFrame | None
    last_id: int


def enforce_constraints(writes: Mapping[Table, TableWrite]) -> dict[Table, int]:
    """Validate required columns and primary keys of several tables, normally in one Spark action.

    An id that comes from a replaced row or exceeds ``last_id`` cannot collide with the unchanged
    rows, so those are scanned only if some other id was written. Raises ``ConstraintError`` listing
    every violation. Otherwise returns the maximum id written to each table, or 0 if there is none.
    """
    if not writes:
        return {}
    stats_df = union_all(
        _compute_constraint_stats(table, write) for table, write in writes.items()
    )
    stats_by_table = {row.table_name: row for row in stats_df.collect()}
    violations = []
    for table, write in writes.items():
        stats = stats_by_table[table.name]
        violations += [
            f"{table.name}.{name} holds nulls"
            for bit, name in enumerate(table.required)
            if stats.null_columns >> bit & 1
        ]
        duplicate_count = stats.repeated_ids
        if stats.unexplained_ids and write.kept is not None:
            duplicate_count += write.kept.join(
                write.written, table.id_column, "left_semi"
            ).count()
        if duplicate_count:
            violations.append(
                f"{table.name}.{table.id_column} has {duplicate_count} repeats"
            )
    if violations:
        raise ConstraintError("; ".join(violations))
    return {table: stats_by_table[table.name].greatest_id for table in writes}


def _compute_constraint_stats(table: Table, write: TableWrite) -> DataFrame:
    # Pack null flags into one bit per required column to keep the id check's shuffle rows narrow.
    null_flags = [
        F.isnull(name).cast("long") * (1 << bit)
        for bit, name in enumerate(table.required)
    ]
    row_id = F.col(table.id_column) if table.id_column else F.lit(None).cast("long")
    columns = ("word", "written", "freed", "nulls", "copies")
    word, written_bits, replaced_bits, null_bits, id_count = map(F.col, columns)
    id_word = word_index(row_id)
    id_mask = bit_mask(row_id)
    zero = F.lit(0).cast("long")
    has_id = F.isnotnull(row_id).cast("long")
    bitmaps = write.written.select(
        id_word, id_mask, zero, sum(null_flags, zero), has_id
    ).toDF(*columns)
    if table.id_column:
        if write.kept is not None:
            bitmaps = bitmaps.union(
                write.replaced.select(id_word, zero, id_mask, zero, zero)
            )
        aggs = (
            *map(F.bit_or, (written_bits, replaced_bits, null_bits)),
            F.sum(id_count),
        )
        bitmaps = bitmaps.groupBy(word).agg(*aggs).toDF(*columns)
    old_id_bits = written_bits.bitwiseAND(mask_up_to(word, write.last_id))
    possible_collisions = old_id_bits.bitwiseAND(F.bitwise_not(replaced_bits))
    return bitmaps.agg(
        F.lit(table.name).alias("table_name"),
        F.zeroifnull(F.bit_or(null_bits)).alias("null_columns"),
        F.zeroifnull(F.sum(id_count - F.bit_count(written_bits))).alias("repeated_ids"),
        F.zeroifnull(F.sum(F.bit_count(possible_collisions))).alias("unexplained_ids"),
        F.zeroifnull(
            F.max(max_id_in_word(word, written_bits.bitwiseOR(replaced_bits)))
        ).alias("greatest_id"),
    )


def count_distinct_ids(df: DataFrame, id_column: str) -> Column:
    """Return a scalar subquery for the exact number of distinct non-null ids in ``df``."""
    row_id = F.col(id_column)
    bitmaps = df.groupBy(word_index(row_id)).agg(
        F.bit_or(bit_mask(row_id)).alias("bits")
    )
    return bitmaps.agg(F.zeroifnull(F.sum(F.bit_count("bits")))).scalar()


def key_statistics(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of null and duplicate counts for ``key`` as a candidate primary key."""
    key_not_null = all_not_null(key)
    row_count = F.col("count")
    return (
        df.groupBy(*key)
        .count()
        .agg(
            F.zeroifnull(F.sum(row_count)).alias("total_rows"),
            F.zeroifnull(F.sum(F.when(~key_not_null, row_count))).alias(
                "null_key_rows"
            ),
            F.count_if(key_not_null).alias("distinct_keys"),
            F.count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
            F.zeroifnull(F.max(F.when(key_not_null, row_count))).alias(
                "max_rows_per_key"
            ),
        )
        .withColumn(
            "passed", (F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0)
        )
    )

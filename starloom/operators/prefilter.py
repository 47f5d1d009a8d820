"""Bloom filter pruning that drops most non-matching rows before a join shuffles them.

Join keys are hashed into a bitmap of 2 ** 26 bits. It takes at most 2 ** 20 rows of two longs,
regardless of the number of keys, so it is always safe to broadcast. The false positive rate is 1.5%
for one million keys and 14% for ten million. There are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_INDEX_BITS = 20


def likely_matches(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows that match ``keys`` on the ``on`` columns, plus some false positives.

    The ``on`` columns must have the same types in both DataFrames.
    """
    return _probe(rows, keys, on, "left_semi")


def certain_misses(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that definitely have no match: the complement of ``likely_matches``."""
    return _probe(rows, keys, on, "left_anti")


def find_duplicate_hashes(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hashes of the ``on`` columns that occur more than once, shuffling only hashes."""
    counts_df = rows.groupBy(F.xxhash64(*on).alias("_hash")).count()
    return counts_df.filter(F.col("count") > 1).select("_hash")


def split_by_duplicate_hashes(
    rows: DataFrame, duplicate_hashes_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those known to be unique on the ``on`` columns and possible duplicates.

    ``duplicate_hashes_df`` is the result of ``find_duplicate_hashes``.
    """
    hashed_df = rows.withColumn("_hash", F.xxhash64(*on))
    unique_df, candidates_df = (
        fn(hashed_df, duplicate_hashes_df, ["_hash"])
        for fn in (certain_misses, likely_matches)
    )
    return unique_df.drop("_hash"), candidates_df.drop("_hash")


def with_likely_match(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for the rows ``likely_matches`` would return."""
    probed_df = _probe(rows, keys, on, "left")
    return probed_df.select(*rows.columns, F.isnotnull("_word").alias(flag_col))


def _probe(rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    word_index, bit_mask = _bloom_position(on)
    bitmap_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap_df), is_set, how)


def _bloom_position(on: Sequence[str]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*on)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return F.shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS), bit_mask

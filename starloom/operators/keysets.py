"""Exact key sets for filtering tables without a shuffle. The first key column is an integer id.

Ids are packed into bitmaps that each cover 512 consecutive values. Generated ids are dense, so a
set of millions takes a few megabytes and can be broadcast. Sets that are too sparse fall back to a
shuffle join with the same result.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.combine import join_null_safe
from starloom.operators.merge import semi_join_keys, anti_join_keys
from starloom.operators.prefilter import certain_misses, likely_matches
from starloom.storage.scratch import ScratchDir

# Maximum number of bitmaps to broadcast (16 MB of bitmap data).
MAX_BITMAPS = 1 << 18

_WORDS_PER_BITMAP = 8


class KeySet(NamedTuple):
    """A null-safe set of ``keys``, with ``bitmaps`` if it is duplicate-free and small enough."""

    keys: DataFrame
    bitmaps: DataFrame | None

    @classmethod
    def of(
        cls, keys: DataFrame, scratch: ScratchDir, max_bitmaps: int = MAX_BITMAPS
    ) -> Self:
        """Build a set from ``keys``, whose first column is the id. Valid while ``scratch`` exists."""
        block_key, word_index, mask = _bitmap_position(keys)
        words = [
            F.bit_or(F.when(word_index == n, mask).otherwise(0))
            for n in range(_WORDS_PER_BITMAP)
        ]
        duplicate_flag = (F.count("*") > sum(map(F.bit_count, words))).alias("_repeats")
        blocks = keys.groupBy(*(value.alias(name) for name, value in block_key.items()))
        bitmaps = scratch.materialize(
            blocks.agg(F.array(*words).alias("_words"), duplicate_flag)
        )
        num_bitmaps, has_duplicates = bitmaps.agg(
            F.count("*"), F.bool_or("_repeats")
        ).first()
        return cls(
            keys,
            (
                None
                if has_duplicates or num_bitmaps > max_bitmaps
                else bitmaps.drop("_repeats")
            ),
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        if self.bitmaps is None:
            return semi_join_keys(
                likely_matches(df, self.keys, self.keys.columns), self.keys
            )
        return self._probe(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        if self.bitmaps is None:
            return anti_join_keys(df, self.keys)
        return self._probe(df, "left_anti")

    def marked(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean set membership column. As in a join, duplicate keys duplicate rows."""
        output_columns = [*df.columns, F.isnotnull("_words").alias(flag_column)]
        if self.bitmaps is not None:
            return self._probe(df, "left").select(*output_columns)
        on = self.keys.columns
        keys = self.keys.withColumn("_words", F.lit(True))
        candidates = join_null_safe(likely_matches(df, self.keys, on), keys, on, "left")
        unmatched = certain_misses(df, self.keys, on).withColumn(
            flag_column, F.lit(False)
        )
        return candidates.select(*output_columns).unionByName(unmatched)

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        block_key, word_index, mask = _bitmap_position(self.keys)
        block_conditions = [
            value.eqNullSafe(F.col(name)) for name, value in block_key.items()
        ]
        is_set = F.col("_words")[word_index].bitwiseAND(mask) != 0
        return df.join(F.broadcast(self.bitmaps), [*block_conditions, is_set], how)


def _bitmap_position(keys: DataFrame) -> tuple[dict[str, Column], Column, Column]:
    """Return the columns that identify a key's bitmap, its word index, and its bit mask."""
    id_column, *other_columns = keys.columns
    row_id = F.col(id_column).cast("long")
    # Block indexes are never negative, so -1 is reserved for null ids.
    block_index = F.coalesce(F.shiftrightunsigned(row_id, 9), F.lit(-1))
    offset = F.zeroifnull(row_id).bitwiseAND(64 * _WORDS_PER_BITMAP - 1).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), offset.bitwiseAND(63))
    block_key = {"_block": block_index} | {
        f"_{name}": F.col(name) for name in other_columns
    }
    return block_key, F.shiftright(offset, 6), mask

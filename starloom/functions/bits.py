"""Bitmap encoding of ids in 64-bit words, so up to 64 consecutive ids shuffle as one row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(row_id: Column) -> Column:
    """Return the index of the bitmap word that contains an id."""
    return F.shiftright(row_id.cast("long"), 6)


def bit_mask(row_id: Column) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), row_id.bitwiseAND(63).cast("int")
    )


def max_id_in_word(word_idx: Column, bits: Column) -> Column:
    """Return the highest id set in a word's ``bits``, or null if no bit is set."""
    return F.when(bits != 0, word_idx * 64 + (F.length(F.bin(bits)) - 1))


def mask_up_to(word_idx: Column, last_id: int) -> Column:
    """Return a mask selecting a word's bits for ids up to and including ``last_id``."""
    last_word_idx, offset = divmod(last_id, 64)
    all_bits = F.lit(-1).cast("long")
    low_bits = F.shiftrightunsigned(all_bits, 63 - offset)
    return (
        F.when(word_idx < last_word_idx, all_bits)
        .when(word_idx == last_word_idx, low_bits)
        .otherwise(0)
    )

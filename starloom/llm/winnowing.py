"""Document fingerprinting with the winnowing algorithm.

The minimum of every ``window_size`` consecutive k-gram hashes is selected, taking the rightmost on
a tie. Two texts with a common substring of ``kgram_size + window_size - 1`` bytes therefore share a
selected hash within it, while matches shorter than ``kgram_size`` bytes are ignored (Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003).
"""

from base64 import b64encode
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starloom.llm.arrays import RaggedArray, make_struct_array
from starloom.llm.documents import with_arrow_columns
from starloom.llm.hashing import find_minimizers

KGRAM_SIZE = 16
WINDOW_SIZE = 32

_FINGERPRINT_SCHEMA = "struct<hashes array<long>, positions array<int>, encoded string>"


def with_fingerprints(
    df: DataFrame,
    text_columns: Sequence[str] = ("text",),
    kgram_size: int = KGRAM_SIZE,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Add a ``<name>_fingerprint`` struct for each column of complete texts, without a shuffle.

    The struct holds the selected ``hashes`` in text order, their ``positions`` as UTF-8 byte
    offsets, and the hashes ``encoded`` as one Base64 string. A text shorter than one window gets a
    single hash of the entire text at position 0. A null or empty text has no hashes.
    """
    output_columns = [f"{name}_fingerprint" for name in text_columns]

    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        return make_struct_array(
            **{
                name: winnow(texts, kgram_size, window_size)
                for name, texts in zip(output_columns, columns)
            }
        )

    output_schema = ", ".join(
        f"`{name}` {_FINGERPRINT_SCHEMA}" for name in output_columns
    )
    return with_arrow_columns(df, compute_fingerprints, output_schema, *text_columns)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(left: Column, right: Column) -> Column:
    """Return the first byte offset of each shared hash in the ``left`` and ``right`` texts."""

    def lookup_positions(shared_hash: Column) -> Column:
        return F.struct(
            F.get(left["positions"], _hash_index(left, shared_hash)).alias("left"),
            F.get(right["positions"], _hash_index(right, shared_hash)).alias("right"),
        )

    return F.transform(
        F.array_intersect(left["hashes"], right["hashes"]), lookup_positions
    )


def _hash_index(fingerprint: Column, hash_value: Column) -> Column:
    return F.array_position(fingerprint["hashes"], hash_value).cast("int") - 1


def winnow(texts: pa.Array, kgram_size: int, window_size: int) -> pa.StructArray:
    """Compute the fingerprints of a batch of texts."""
    data = RaggedArray.of_bytes(texts)
    window_bytes = kgram_size + window_size - 1
    hashes, positions, _ = find_minimizers(data, kgram_size, window_bytes)

    short_rows = np.flatnonzero((data.lengths > 0) & (data.lengths < window_bytes))
    full_text_hashes = np.array(
        [xxh3_64_intdigest(data.row(index)) for index in short_rows], np.uint64
    )
    insert_indices = np.searchsorted(positions, data.bounds[short_rows])
    positions = np.insert(positions, insert_indices, data.bounds[short_rows])
    bounds = np.searchsorted(positions, data.bounds)
    selected_hashes = RaggedArray(
        np.insert(hashes, insert_indices, full_text_hashes).astype("<i8"), bounds
    )

    relative_positions = positions - np.repeat(
        data.bounds[:-1], selected_hashes.lengths
    )
    return make_struct_array(
        hashes=selected_hashes.to_arrow(),
        positions=RaggedArray(relative_positions.astype(np.int32), bounds).to_arrow(),
        encoded=pa.array(
            [b64encode(selected_hashes.row(index)) for index in range(len(texts))],
            pa.string(),
        ),
    )

"""Moving between Arrow batches and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Rows of different lengths: row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """The bytes of strings or binary values. A null has none."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """The row in which each of some positions of ``values`` lies."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def fits(self, span: int) -> np.ndarray:
        """For every position, whether ``span`` values from there on lie within one row."""
        fitting = np.maximum(self.lengths - span + 1, 0)
        runs = np.column_stack([fitting, self.lengths - fitting]).ravel()
        return np.repeat(np.tile([True, False], len(fitting)), runs)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Rows of bytes as binary values, without copying them."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


def make_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value begins a run of equal ones."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return begins


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that no group straddles two.

    The caller must have bounded the size of the groups.
    """
    held, held_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        if last_group or (held and held_key != keys[-1]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
        held_key = keys[-1]
    if held:
        yield pa.concat_batches(held)


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to components in which every index is labelled with its component's lowest."""
    labels = labels.copy()
    while (apart := labels[left] != labels[right]).any():
        left, right = left[apart], right[apart]
        ends = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*ends), np.minimum(*ends))
        while not np.array_equal(onward := labels[labels], labels):
            labels = onward
    return labels

"""Vectorized hashing of byte k-grams, words and word shingles over batches of texts."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starloom.llm.arrays import RaggedArray, changes

# SplitMix64 constants: the increment and the two finalizer multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

# Bytes are hashed in blocks that fit in the CPU cache. A window must not be longer than a block.
_BLOCK_SIZE = 1 << 15
# Pack the position into a hash's low bits so that one comparison finds both the min and the argmin.
POSITION_BITS = 16
_POSITION_MASK = np.uint64((1 << POSITION_BITS) - 1)

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values + np.uint64(_GOLDEN)
    values ^= values >> 30
    values *= np.uint64(_FIRST_MIX)
    values ^= values >> 27
    values *= np.uint64(_SECOND_MIX)
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers, each of which permutes fixed-width integers."""
    return mix64(np.arange(count, dtype=np.uint64)) | np.uint64(1)


@cache
def _powers(exponent: int) -> np.ndarray:
    return np.cumprod(
        np.full(2 * _BLOCK_SIZE, pow(_GOLDEN, exponent, 1 << 64), np.uint64)
    )


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the polynomial hash of every ``length``-byte window, computed from prefix sums."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(1)[1 : len(data) + 1], out=prefix_sums[1:])
    hashes = prefix_sums[length:] - prefix_sums[:-length]
    hashes *= _powers(-1)[: len(hashes)]
    return hashes


class Minimizers(NamedTuple):
    """The selected k-grams in text order. Positions are offsets into a batch's concatenated texts."""

    hash: np.ndarray
    position: np.ndarray
    first_window: np.ndarray


def find_minimizers(texts: RaggedArray, k: int, window_size: int) -> Minimizers:
    """Select the minimum-hash k-gram in every window of ``window_size`` bytes, rightmost on ties.

    The selection depends only on the window's bytes. Adjacent windows usually share a minimizer, so
    each one is returned once, along with the first window that selected it.
    """
    if not 0 < k <= window_size <= _BLOCK_SIZE:
        raise ValueError(
            f"Need 0 < k-gram length <= window length <= {_BLOCK_SIZE} bytes"
        )
    is_valid_start = texts.fits(window_size)
    block_results = [
        Minimizers(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ]
    position_tags = _POSITION_MASK - np.arange(2 * _BLOCK_SIZE, dtype=np.uint64)
    for start in range(0, len(is_valid_start) - window_size + 1, _BLOCK_SIZE):
        hashes = rolling_hashes(
            texts.values[start : start + _BLOCK_SIZE + window_size - 1], k
        )
        minima = _sliding_minimum(
            hashes & ~_POSITION_MASK | position_tags[: len(hashes)], window_size - k + 1
        )
        in_bounds = is_valid_start[start : start + len(minima)]
        windows = np.flatnonzero(in_bounds & (changes(minima) | changes(in_bounds)))
        positions = (~minima[windows] & _POSITION_MASK).astype(np.int64)
        block_results.append(
            Minimizers(hashes[positions], start + positions, start + windows)
        )
    minimizers = Minimizers(*map(np.concatenate, zip(*block_results)))
    is_first = changes(minimizers.position)
    return Minimizers(*(column[is_first] for column in minimizers))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the hash of each lowercased word in each text.

    Words are delimited by non-alphanumeric ASCII characters, and by the whitespace and
    punctuation in U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
    """
    lowercased = RaggedArray.of_bytes(pc.utf8_lower(texts))
    # Zero-terminate each text to end its last word, and pad so that 8-byte reads stay in bounds.
    data = np.pad(np.insert(lowercased.values, lowercased.bounds[1:], 0), (0, 8))
    boundaries = np.flatnonzero(np.diff(_word_byte_mask(data), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[long_words] - offset
        chunk = (
            uint64_view[starts[long_words] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_words] = mix64(hashes[long_words] ^ chunk)
        long_words = long_words[remaining > 8]
    for index in long_words:
        hashes[index] = xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return RaggedArray(
        hashes, np.searchsorted(starts, lowercased.bounds + np.arange(len(texts) + 1))
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    is_word_byte = _IS_WORD_BYTE[data]
    lead_positions = np.flatnonzero(data >= 0xC2)
    first = data[lead_positions]
    second = data[lead_positions + 1]
    is_3byte_delimiter = (first == 0xE2) & (second <= 0x81) | (first == 0xE3) & (
        second == 0x80
    )
    for is_delimiter, num_bytes in ((first == 0xC2, 2), (is_3byte_delimiter, 3)):
        is_word_byte[lead_positions[is_delimiter, None] + np.arange(num_bytes)] = False
    return is_word_byte


def shingle_hashes(texts: pa.Array, size: int) -> RaggedArray:
    """Return the hash of every ``size``-word shingle in each text, including duplicates.

    A text with fewer words gets a single hash of all its words, or of its bytes if it has no words.
    """
    words = word_hashes(texts)
    weights = odd_multipliers(size)
    padded = np.pad(words.values, (0, size))
    sums = sum(padded[pos : pos - size] * weight for pos, weight in enumerate(weights))
    shingles = RaggedArray.of_lengths(
        sums[words.fits(size)], np.maximum(words.lengths - size + 1, 0)
    )

    def hash_short_text(index: int) -> int:
        row_words = words.row(index)
        if len(row_words):
            return int(row_words @ weights[: len(row_words)])
        return xxh3_64_intdigest((texts[index].as_py() or "").encode())

    short_rows = np.flatnonzero(words.lengths < size)
    hashes = np.insert(
        shingles.values,
        shingles.bounds[short_rows],
        np.fromiter(map(hash_short_text, short_rows), np.uint64),
    )
    return RaggedArray.of_lengths(mix64(hashes), np.maximum(shingles.lengths, 1))

"""Byte-level BPE: encode texts to token ids and decode them without a shuffle.

A regex splits each text into pre-tokens. Their bytes form a linked list, and adjacent pairs that
form a vocabulary token are queued in a ``RankQueue``. Merging takes near-constant time per byte,
so a multi-megabyte pre-token, such as a run of one letter, is no more expensive than normal text.
Each worker caches its results, so a distinct word is encoded only once while it stays in the cache.
"""

from array import array
from base64 import b64decode
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from starloom.llm.arrays import RaggedArray, changes, make_struct_array
from starloom.llm.documents import with_arrow_columns
from starloom.llm.rank_queue import RankQueue

# Pre-tokenizer for the 50k byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
_BYTES = np.arange(256)
_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_ASCII_SPACE = np.array([bytes([byte]).isspace() for byte in _BYTES])
_ASCII_OTHER = (_BYTES < 0x80) & ~_ASCII_LETTER
# In UTF-8, every non-ASCII whitespace character starts with one of these four lead bytes.
_NEVER_SPACE = ~_ASCII_SPACE & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

# Per-worker cache limits: the maximum number of words, and the maximum word length in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 300_000, 48
_WORDS_AT_ONCE = 1 << 14
_NO_PAIR = (1 << 30) - 1
_ID_BYTES = 4


class _TokenLinkedList(NamedTuple):
    """A doubly linked list of tokens, indexed by the offset of their first byte in ``data``.

    ``is_bound`` marks pre-token boundaries, and ``waiting`` holds the merge rank of the pair that
    each token currently forms with the next one.
    """

    data: bytes
    is_bound: bytes
    following: memoryview
    preceding: memoryview
    waiting: memoryview


class ByteBpe:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte"
            )
        self._ranks = ranks
        self._size = max(ranks.values()) + 1
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a local ``.tiktoken`` file, which has one Base64 token and its rank per line."""
        fields = Path(path).read_bytes().split()
        return cls(dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]))))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids. Nulls yield empty lists; special tokens are treated as text."""
        text_bytes = RaggedArray.of_bytes(texts)
        words = _split_words(text_bytes)
        dict_encoded = words.to_binary().dictionary_encode()
        packed_ids = self._recall(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = RaggedArray.of_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        offsets = (
            ids.bounds[np.searchsorted(words.bounds, text_bytes.bounds)] // _ID_BYTES
        )
        return RaggedArray(ids.values.view(np.int32), offsets).to_arrow()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists yield null; unknown ids raise an error."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("An id is null or not in the vocabulary")
        token_lists = RaggedArray.of_lengths(
            tokens, ids.value_lengths().fill_null(0).to_numpy()
        ).to_arrow()
        return pc.if_else(ids.is_null(), None, pc.binary_join(token_lists, b""))

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(id_to_token.get, range(self._size)), pa.binary())

    @cached_property
    def _byte_pairs(self) -> np.ndarray:
        ranks = [self._ranks.get(pair.to_bytes(2), _NO_PAIR) for pair in range(1 << 16)]
        return np.array(ranks, np.int32).reshape(256, 256)

    @cached_property
    def _queue(self) -> RankQueue:
        return RankQueue(self._size)

    def _recall(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of distinct words, encoding only the cache misses."""
        cache = self._known
        packed_ids = list(map(cache.get, words))
        misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for offset in range(0, len(misses), _WORDS_AT_ONCE):
            chunk = misses[offset : offset + _WORDS_AT_ONCE]
            for index, ids in zip(
                chunk, self._encode_words([words[index] for index in chunk])
            ):
                packed_ids[index] = ids
                if len(words[index]) <= _REMEMBERED_BYTES:
                    cache[words[index]] = ids
        if len(cache) > _REMEMBERED:
            # Frequent words tend to be cached first, so evict the newest entries.
            for _ in range(len(cache) - _REMEMBERED * 3 // 4):
                cache.popitem()
        return packed_ids

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words to packed ids. Pre-tokens share a list and queue but never merge together."""
        linked_list = self._link(words)
        self._merge(linked_list, self._size)
        data = linked_list.data
        next_pos = linked_list.following
        ranks = self._ranks
        packed_ids, start = [], 0
        for word in words:
            ids, stop = array("i"), start + len(word)
            while start < stop:
                ids.append(ranks[data[start : next_pos[start]]])
                start = next_pos[start]
            packed_ids.append(ids.tobytes())
        return packed_ids

    def _link(self, words: Sequence[bytes]) -> _TokenLinkedList:
        """Build a linked list of bytes and enqueue their pairs. In-vocabulary pre-tokens stay whole."""
        pieces = [
            piece.encode()
            for word in words
            for piece in _PRE_TOKEN.findall(word.decode())
        ]
        data = b"".join(pieces)
        in_vocab = np.array([piece in self._ranks for piece in pieces], bool)
        values, offsets = RaggedArray.of_bytes(pa.array(pieces, pa.large_binary()))

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        next_pos = np.arange(1, len(data) + 2, dtype=np.int32)
        prev_pos = next_pos - 2
        next_pos[offsets[:-1][in_vocab]] = offsets[1:][in_vocab]
        pair_ranks = self._byte_pairs[values, np.roll(values, -1)]
        pair_ranks[is_boundary[1:] | np.repeat(in_vocab, np.diff(offsets))] = _NO_PAIR

        positions = np.argsort(pair_ranks, kind="stable")[
            : np.count_nonzero(pair_ranks != _NO_PAIR)
        ]
        for start, stop in pairwise(
            [*np.flatnonzero(changes(pair_ranks[positions])), len(positions)]
        ):
            self._queue.extend(
                int(pair_ranks[positions[start]]), positions[start:stop].tolist()
            )
        return _TokenLinkedList(
            data,
            is_boundary.tobytes(),
            *map(memoryview, (next_pos, prev_pos, pair_ranks)),
        )

    def _merge(self, linked_list: _TokenLinkedList, rank_limit: int) -> None:
        """Apply all merges ranked below ``rank_limit``, skipping stale queue entries."""
        data, is_boundary, next_pos, prev_pos, pair_ranks = linked_list
        get_rank, push = self._ranks.get, self._queue.push
        for rank, positions in self._queue.drain(rank_limit):
            for left in positions:
                if pair_ranks[left] != rank:
                    continue
                right = next_pos[left]
                stop = next_pos[left] = next_pos[right]
                prev_rank = next_rank = pair_ranks[left] = pair_ranks[right] = _NO_PAIR
                if not is_boundary[stop]:
                    prev_pos[stop] = left
                    next_rank = pair_ranks[left] = get_rank(
                        data[left : next_pos[stop]], _NO_PAIR
                    )
                    if next_rank != _NO_PAIR:
                        push(next_rank, left)
                if not is_boundary[left]:
                    left = prev_pos[left]
                    prev_rank = pair_ranks[left] = get_rank(data[left:stop], _NO_PAIR)
                    if prev_rank != _NO_PAIR:
                        push(prev_rank, left)
                if prev_rank < rank or next_rank < rank:
                    # Apply lower ranks first. They produce longer tokens, so recursion stays shallow.
                    self._merge(linked_list, rank)


def _split_words(texts: RaggedArray) -> RaggedArray:
    """Split texts into words that can be pre-tokenized independently with the same result.

    A word ends after a run of letters, or before the last whitespace preceding non-whitespace. Only
    boundaries that are unambiguous from single bytes are used, so a word may hold many pre-tokens.
    """
    data = texts.values
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[1:-1] = _ASCII_LETTER[data[:-1]] & _ASCII_OTHER[data[1:]]
    is_boundary[:-2] |= _ASCII_SPACE[data[:-1]] & _NEVER_SPACE[data[1:]]
    # The lookahead is invalid at the last byte of a text, because it reads from the next text.
    is_boundary[texts.bounds[1:] - 1] = False
    is_boundary[texts.bounds] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))


def with_token_ids(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``token_ids`` column encoding the full text. Null or empty texts get an empty list."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        return make_struct_array(token_ids=broadcast_tokenizer.value.encode(texts))

    return with_arrow_columns(docs, encode, "token_ids array<int>", "text")


def with_decoded_bytes(
    df: DataFrame, tokenizer: ByteBpe, output_col: str = "decoded"
) -> DataFrame:
    """Add a binary column decoded from ``token_ids``. Null lists yield null."""
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(ids: pa.Array) -> pa.Array:
        return make_struct_array(**{output_col: broadcast_tokenizer.value.decode(ids)})

    return with_arrow_columns(df, decode, f"`{output_col}` binary", "token_ids")


def with_round_trip(
    docs: DataFrame, tokenizer: ByteBpe, output_col: str = "decoded"
) -> DataFrame:
    """Apply ``with_token_ids`` then ``with_decoded_bytes``, using one Python worker per task."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        return make_struct_array(
            token_ids=ids, **{output_col: broadcast_tokenizer.value.decode(ids)}
        )

    return with_arrow_columns(
        docs, round_trip, f"token_ids array<int>, `{output_col}` binary", "text"
    )

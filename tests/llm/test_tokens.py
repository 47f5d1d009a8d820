"""Test byte-level BPE against tiktoken, and chunked token counts against SentencePiece."""

from base64 import b64decode
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    with_decoded_bytes,
    with_token_ids,
)
from starloom.llm.queries import (
    BYTE_VOCABULARY,
    PIECE_MODEL,
    document_token_counts,
    token_round_trip,
)
from starloom.llm.rank_queue import RankQueue
from starloom.llm.runtime import get_tokenizer_path
from starloom.llm.token_counts import with_token_counts
from tests.llm.corpus import (
    assert_columns_preserved,
    row_counter,
    create_documents_df,
    edge_case_rows,
    random_text,
    read_stored_rows,
)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.load(get_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split, Path(get_tokenizer_path(BYTE_VOCABULARY)).read_bytes().splitlines()
    )
    return make_tiktoken_encoder({b64decode(token): int(rank) for token, rank in lines})


@pytest.fixture(scope="module")
def expected_count():
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    return lambda text: len(processor.encode(text or ""))


SPLIT_BOUNDARY_CHARS = "astlé'1.😀—  \n\t\x0b\x1c\x85\xa0\u1680\u2003\u3000"
ENTRIES = st.lists(
    st.tuples(st.integers(0, 5) | st.integers(0, 4_999), st.integers(0, 9))
)


@given(ENTRIES, ENTRIES, st.integers(0, 5_000))
def test_rank_queue_yields_lowest_rank_bucket_first(queued, to_push, limit):
    queue = RankQueue(5_000)
    for rank, position in queued:
        queue.extend(rank, [position])
    for rank, positions in queue.drain(limit):
        assert rank == min(queued)[0] < limit
        assert positions == sorted(
            position for entry_rank, position in queued if entry_rank == rank
        )
        queued = [entry for entry in queued if entry[0] != rank]
        if to_push:
            queued.append(to_push.pop())
            queue.push(*queued[-1])
    assert all(rank >= limit for rank, _ in queued)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x52F)) | st.text(SPLIT_BOUNDARY_CHARS)
    )
)
@example(["two  ", "texts\n\n", "", "meet"])
@example(
    [
        "a" * 300_001,
        random_text("unspaced", 5_000).replace(" ", ""),
        " " * 999 + "7" * 999,
    ]
)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_non_monotonic_merge_ranks_match_tiktoken(tokens, text):
    byte_tokens = [bytes([byte]) for byte in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate([*byte_tokens, *map(str.encode, tokens)])
    }
    assert ByteBpe(ranks).encode(pa.array([text])).to_pylist() == [
        make_tiktoken_encoder(ranks)(text)
    ]


def test_word_cache_eviction_does_not_affect_token_ids(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr("starloom.llm.byte_bpe._REMEMBERED", 100)
    monkeypatch.setattr("starloom.llm.byte_bpe._WORDS_AT_ONCE", 64)
    for text in (random_text(1, 500), random_text(2, 500), random_text(1, 900)):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_decode_rejects_unknown_ids_and_preserves_null_lists(vocabulary):
    list_type = pa.list_(pa.int32())
    assert vocabulary.decode(pa.array([None, []], list_type)).to_pylist() == [None, b""]
    for ids in ([50_256], [-1], [None]):
        with pytest.raises((IndexError, ValueError)):
            vocabulary.decode(pa.array([ids], list_type))


def test_round_trip_query_matches_tiktoken(spark, corpus, expected_ids):
    expected = Counter()
    for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text"):
        ids = expected_ids(text or "")
        joined_ids = " ".join(map(str, ids))
        digests = (
            sha256(value.encode()).hexdigest() for value in (joined_ids, text or "")
        )
        expected[doc_id, len(ids), *digests] += 1
    assert row_counter(token_round_trip(spark, corpus)) == expected


def test_separate_decode_step_round_trips_and_preserves_columns(spark, vocabulary):
    result_df = with_decoded_bytes(
        with_token_ids(create_documents_df(spark, edge_case_rows()), vocabulary),
        vocabulary,
    )
    assert row_counter(result_df, "decoded") == Counter(
        ((text or "").encode(),) for _, text in edge_case_rows()
    )
    assert_columns_preserved(result_df)


def test_count_query_matches_sentencepiece(spark, corpus, expected_count):
    assert row_counter(document_token_counts(spark, corpus)) == Counter(
        (
            doc_id,
            len((text or "").encode()),
            expected_count(text),
            expected_count(text) > 4096,
        )
        for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text")
    )


@pytest.mark.parametrize("chunk, overlap", [(37, 1), (101, 24)])
def test_token_counts_are_independent_of_chunk_boundaries(
    spark, expected_count, chunk, overlap
):
    # Chunks that start misaligned within a long run share no token until their overlap is widened.
    units = " ", "a", "=", "ab", "\n", "\N{GRINNING FACE}", "漢", "▁"
    runs = [f"x{unit * 700}y" for unit in units]
    sizes = range(chunk - 1, chunk + overlap + 3)
    texts = [*runs, " ".join(runs), *(random_text(size, 60)[:size] for size in sizes)]
    rows = [*enumerate(texts), *edge_case_rows()[:-1]]
    result_df = with_token_counts(
        create_documents_df(spark, rows),
        get_tokenizer_path(PIECE_MODEL),
        chunk,
        overlap,
    )
    assert row_counter(result_df, "doc_id", "n_tokens") == Counter(
        (n, expected_count(t)) for n, t in rows
    )
    assert_columns_preserved(result_df)

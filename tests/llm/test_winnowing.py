"""Test winnowing against a brute-force implementation and verify its detection guarantee."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.hashing import POSITION_BITS, rolling_hashes
from starloom.llm.winnowing import (
    KGRAM_SIZE,
    WINDOW_SIZE,
    jaccard_similarity,
    matching_positions,
    winnow,
    with_fingerprints,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import create_df


def brute_force_fingerprint_positions(
    text: bytes, kgram_size: int, window_size: int
) -> list[int]:
    if len(text) < kgram_size + window_size - 1:
        return [0] * bool(text)
    kgrams = (
        np.frombuffer(text[pos : pos + kgram_size], np.uint8)
        for pos in range(len(text) - kgram_size + 1)
    )
    hashes = [int(rolling_hashes(kgram, kgram_size)[0]) for kgram in kgrams]
    sort_keys = [(value >> POSITION_BITS, -pos) for pos, value in enumerate(hashes)]
    return sorted(
        {
            -min(sort_keys[pos : pos + window_size])[1]
            for pos in range(len(sort_keys) - window_size + 1)
        }
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abé", max_size=40)),
    st.integers(1, 4),
    st.integers(1, 6),
)
@example(["a" * 9, random_text("several blocks", 11_000), "ab" * 9], 3, 5)
def test_selects_rightmost_minimum_hash_per_window(texts, kgram_size, window_size):
    actual = (
        winnow(pa.array(texts, pa.string()), kgram_size, window_size)
        .field("positions")
        .to_pylist()
    )
    encoded = [(text or "").encode() for text in texts]
    assert actual == [
        brute_force_fingerprint_positions(text, kgram_size, window_size)
        for text in encoded
    ]


def test_locates_shared_passage_of_guaranteed_length(spark):
    length, rows = KGRAM_SIZE + WINDOW_SIZE - 1, []
    for n in range(100):
        passage = random_text(n, 30, "abcdefgh")[:length]
        rows.append(
            (
                f"{'x' * n}{passage}{random_text(n, 9, 'xy')}",
                f"{'z' * 2 * n}{passage}z",
                n,
            )
        )
    pairs_df = with_fingerprints(
        create_df(spark, "a string, b string, n int", rows), ["a", "b"]
    )
    matches_col = matching_positions(F.col("a_fingerprint"), F.col("b_fingerprint"))
    for n, matches in pairs_df.select("n", matches_col).collect():
        assert matches
        assert all(
            right - left == n <= left <= n + length - KGRAM_SIZE
            for left, right in matches
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = random_text(1, 600)
    other_text = random_text(2, 600)
    rows = [
        (text, text),
        (text, text[:2800] + other_text[2800:]),
        (text, other_text),
        (None, ""),
        ("", "a"),
    ]
    pairs_df = with_fingerprints(
        create_df(spark, "a string, b string", rows), ["a", "b"]
    )
    similarities = pairs_df.select(
        jaccard_similarity(F.col("a_fingerprint"), F.col("b_fingerprint"))
    ).collect()
    identical, edited, unrelated, both_empty, one_empty = (
        value for (value,) in similarities
    )
    assert (identical, unrelated, both_empty, one_empty) == (
        1,
        0,
        1,
        0,
    ) and 0.4 < edited < 0.6


def test_handles_edge_cases_and_empty_input(spark):
    result_df = with_fingerprints(create_documents_df(spark, edge_case_rows()))
    rows = result_df.select("text", "text_fingerprint.encoded").collect()
    assert len(rows) == len(edge_case_rows())
    assert len({encoded for _, encoded in rows}) == len(
        {text or "" for text, _ in rows}
    )
    assert_columns_preserved(result_df)
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []

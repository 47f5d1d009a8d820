"""Test the suffix array and repeated-passage removal against brute-force implementations."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.arrays import RaggedArray
from starloom.llm.queries import repeated_passages
from starloom.llm.repeat_groups import find_repeat_groups
from starloom.llm.repeats import remove_repeats, with_repeats_removed
from starloom.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.llm.corpus import (
    assert_columns_preserved,
    row_counter,
    create_documents_df,
    edge_case_rows,
    random_text,
    read_stored_rows,
)

SEGMENT = st.tuples(st.integers(0, 1), st.integers(0, 2), st.text("ab", min_size=3))


def brute_force_remove_repeats(rows, min_length):
    """Yield each row's ID, original bytes, retained bytes and number of removed spans."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + min_length]
        for t in texts
        for pos in range(len(t) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = [True] * len(text)
        for pos in range(len(text) - min_length + 1):
            if window_counts[text[pos : pos + min_length]] > 1:
                keep_mask[pos : pos + min_length] = [False] * min_length
        yield doc_id, text, bytes(compress(text, keep_mask)), sum(
            not is_kept for is_kept, _ in groupby(keep_mask)
        )


def test_query_matches_brute_force(spark, corpus):
    cleaned_rows = brute_force_remove_repeats(
        read_stored_rows(corpus, "documents", "doc_id", "text"), 200
    )
    assert row_counter(repeated_passages(spark, corpus)) == Counter(
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            num_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, kept_bytes, num_spans in cleaned_rows
    )


@given(st.lists(SEGMENT, min_size=1))
def test_finds_only_maximal_repeats_with_all_occurrences(segments):
    buckets, anchors, texts = zip(*sorted(segments))
    substring_positions = defaultdict(set)
    for index, text in enumerate(texts):
        for start in range(len(text)):
            for stop in range(start + 3, len(text) + 1):
                substring_positions[
                    buckets[index], start - anchors[index], text[start:stop]
                ].add((index, start))

    def has_distinct_neighbors(positions, offset):
        return (
            len(
                {texts[i][pos + offset : pos + offset + 1] or i for i, pos in positions}
            )
            > 1
        )

    expected = [
        (len(substring), sorted(positions))
        for (_, _, substring), positions in substring_positions.items()
        if has_distinct_neighbors(positions, -1)
        and has_distinct_neighbors(positions, len(substring))
    ]
    data = RaggedArray.of_bytes(pa.array(texts))
    suffixes = build_suffix_array(data, np.array(buckets), np.array(anchors), 3)
    occurrences = list(zip(suffixes.segment.tolist(), suffixes.start.tolist()))
    actual = [
        (size, sorted(occurrences[a:b]))
        for size, a, b in find_maximal_repeats(suffixes)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("length, bucket_size", [(14, 1024), (14, 2), (200, 3)])
def test_oversized_buckets_and_periodic_texts_match_brute_force(
    spark, length, bucket_size
):
    rng = random.Random(length)
    passage = random_text("passage", 60)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(80)]
    texts += [
        random_text(n, 30) + passage[n : 90 + 10 * n] + random_text(-n - 0.5, 30)
        for n in range(25)
    ]
    texts += [
        "c" * (length - 1),
        "d" * length,
        "e" * (length + 1),
        "fg" * 40_000,
        "hij" * 67,
    ]
    rows = list(enumerate(texts))
    result_df = with_repeats_removed(
        create_documents_df(spark, rows), length, bucket_size
    )
    actual = {
        row.doc_id: (row.kept_bytes, len(row.removed_spans))
        for row in result_df.collect()
    }
    assert actual == {
        doc_id: tuple(rest)
        for doc_id, _, *rest in brute_force_remove_repeats(rows, length)
    }
    assert_columns_preserved(result_df)


def test_groups_are_maximal_and_list_every_occurrence(spark):
    rng = random.Random(1)
    passage = random_text("passage", 90, "abcdefgh")
    min_length = 14
    texts = [f"{chr(75 + n) * n}{passage}{chr(75 + n)}" for n in range(6)]
    texts += [f"{passage}-{passage}+", passage[100:400], passage[:300]]
    texts += ["".join(rng.choices("yz", k=rng.randint(0, 90))) for _ in range(40)]
    rows = [*enumerate(texts), *edge_case_rows()[:8]]
    encoded_rows = [(n, (text or "").encode()) for n, text in rows]
    groups = defaultdict(list)
    for row in find_repeat_groups(
        create_documents_df(spark, rows), min_length
    ).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))

    text_by_id = dict(encoded_rows)
    window_positions = defaultdict(list)
    repeat_counts = {}
    for n, text in encoded_rows:
        for pos in range(len(text) - min_length + 1):
            window_positions[text[pos : pos + min_length]].append((n, pos))
    for (_, size), occurrences in groups.items():
        (repeat,) = {text_by_id[n][pos : pos + size] for n, pos in occurrences}
        expected = [
            (n, pos)
            for n, pos in window_positions[repeat[:min_length]]
            if text_by_id[n].startswith(repeat, pos)
        ]
        assert sorted(occurrences) == sorted(expected) and repeat not in repeat_counts
        for offset in (-1, size):
            neighbors = [
                text_by_id[n][pos + offset : pos + offset + 1] for n, pos in occurrences
            ]
            assert len(occurrences) > 1 and (
                len(set(neighbors)) > 1 or b"" in neighbors
            )
        repeat_counts[repeat] = len(occurrences)
    assert (
        repeat_counts[passage.encode()] == 8
        and repeat_counts[passage[100:300].encode()] == 10
    )
    covered_windows = {
        (s[pos : pos + min_length], n)
        for s, n in repeat_counts.items()
        for pos in range(len(s))
    }
    assert all(
        (window, len(positions)) in covered_windows
        for window, positions in window_positions.items()
        if len(positions) > 1
    )


def test_returns_no_groups_without_repeats(spark):
    assert (
        find_repeat_groups(create_documents_df(spark, edge_case_rows()[:6])).collect()
        == []
    )


def test_removal_keeps_valid_utf8_and_preserves_nulls(spark):
    passage = random_text("passage", 50)
    # In UTF-8, the characters before the passage share their last byte and those after it their first.
    rows = [
        (1, f"one é{passage}é one"),
        (2, f"two ũ{passage}è two"),
        (3, None),
        (4, "clean"),
    ]
    docs_df = create_documents_df(spark, rows)
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert dict(row_counter(result_df, "doc_id", "text").keys()) == {
        1: "one  one",
        2: "two  two",
        3: None,
        4: "clean",
    }
    assert_columns_preserved(result_df)

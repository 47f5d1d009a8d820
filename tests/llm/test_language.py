"""Test cross-parsing against brute force, and language identification on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.language import (
    filter_by_language_score,
    train_language_model,
    with_language,
)
from starloom.llm.queries import document_languages
from starloom.llm.suffix_automaton import PADDING, SuffixAutomaton
from tests.llm.corpus import (
    assert_columns_preserved,
    row_counter,
    create_documents_df,
    random_text,
    read_stored_rows,
)
from tests.support import create_df

# Two synthetic languages whose alphabets overlap by half.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, random_text(n, 40, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    rows += [("aa", "a hot copy")] * 500 + [
        (None, "unlabelled"),
        ("cc", None),
        ("cc", "123"),
    ]
    return create_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_rows=20)


@given(st.text("abc", min_size=1), st.text("abcd", max_size=40))
def test_phrase_count_matches_greedy_longest_match_parsing(reference, text):
    expected_count, start = 0, 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        expected_count, start = expected_count + 1, stop
    padded_bytes = np.array([*text.encode(), PADDING, PADDING], np.uint8)[:, None]
    assert SuffixAutomaton.of(reference.encode()).count_phrases(padded_bytes) == [
        expected_count
    ]


def test_accuracy_on_held_out_documents(spark, medium):
    labels = dict(read_stored_rows(medium, "documents", "doc_id", "lang"))
    held_out = document_languages(spark, medium).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 3 == 1
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.97


def test_assigns_language_and_score_to_every_row(spark, corpus):
    texts = [text for (text,) in read_stored_rows(corpus, "documents", "text")]
    rows = document_languages(spark, corpus).collect()
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    n_without_letters = sum(not any(map(str.isalpha, text or "")) for text in texts)
    assert sum(row.lang_pred == "und" for row in rows) == n_without_letters


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled, model):
    assert list(model.automata) == ["aa", "bb"]
    assert all(
        10 * 200 < automaton.text_length <= 20 * 257
        for automaton in model.automata.values()
    )
    retrained_model = train_language_model(labelled.repartition(3), sample_rows=20)
    assert np.array_equal(
        retrained_model.automata["aa"].target, model.automata["aa"].target
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(labelled, max_languages=1)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed_text = f"{random_text('start', 3_000, ALPHABETS['aa'])} {random_text('rest', 50_000, ALPHABETS['bb'])}"
    texts = [mixed_text, "efg ", " he ef", None, "ABC, DAB!"]
    languages, scores = model.predict(pa.array(texts))
    assert (languages[0], languages[3], languages[4]) == ("bb", "und", "aa")
    assert list(scores) == [
        model.predict(pa.array([text], pa.string()))[1][0] for text in texts
    ]


def test_filters_out_unknown_scripts_and_texts_without_letters(spark, labelled, model):
    clean_text = random_text("clean", 30, ALPHABETS["bb"])
    cyrillic_text = "совсем другой язык"
    docs = create_documents_df(
        spark,
        [(1, clean_text), (1, clean_text), (2, cyrillic_text), (3, "42"), (4, None)],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and row_counter(
        filtered_df, "doc_id"
    ) == {(1,): 2}
    assert_columns_preserved(with_language(docs, model))

    empty_model = train_language_model(labelled.limit(0))
    assert row_counter(with_language(docs, empty_model), "lang_pred", "score") == {
        ("und", 0.0): 5
    }
    assert row_counter(filter_by_language_score(docs, empty_model), "doc_id") == {
        (1,): 2,
        (2,): 1,
    }

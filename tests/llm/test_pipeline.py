"""Tests for the corpus pipeline, using synthetic documents with one quality issue each."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
    write_corpus,
)

PASSAGE = random_text("passage", 60)
ITEM = random_text("item", 20)
DIRTY_TEXTS = {
    1: random_text(1, 100),
    2: "1234 ... 5678",
    3: random_text(1, 100),
    4: random_text(1, 100) + " and more",
    5: f"{random_text(5, 100)}<{PASSAGE}>",
    6: f"({PASSAGE}){random_text(6, 100)}",
    7: PASSAGE,
    8: f"{random_text(8, 100)} {ITEM}",
}
CLEANED_TEXTS = {
    1: DIRTY_TEXTS[1],
    5: f"{random_text(5, 100)}<>",
    6: f"(){random_text(6, 100)}",
}


@pytest.fixture
def flawed(tmp_path):
    rows = [
        (doc_id, text, "xx", "web", len(text)) for doc_id, text in DIRTY_TEXTS.items()
    ]
    return write_corpus(tmp_path, rows, benchmark=[(1, ITEM)])


@pytest.mark.parametrize(
    "name, kept", [*zip(dict(corpus_pipeline.STAGES), [7, 9, 6, 12, 12])]
)
def test_each_stage_handles_edge_cases_and_preserves_columns(spark, flawed, name, kept):
    docs_df = create_documents_df(spark, edge_case_rows()).withColumns(
        {
            "lang": F.when(F.col("doc_id") > 9005, "xx"),
            "n_chars": F.lit(None).cast("long"),
        }
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, flawed)
    assert (
        result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
        and result_df.count() == kept
    )
    assert_columns_preserved(result_df)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []

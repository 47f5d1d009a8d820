"""Test exact license name matching against SQL, and notices with inserted, deleted or moved words."""

import pytest

from starloom.llm.license_templates import NOTICES, LicenseTemplate
from starloom.llm.licenses import with_licenses
from starloom.llm.queries import license_mentions
from starloom.llm.sql import COMMON_LICENSE_MENTIONS
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import assert_matches_sql


def get_license_matches(spark, texts, **options):
    result = with_licenses(
        create_documents_df(spark, list(enumerate(texts))), **options
    ).orderBy("doc_id")
    return [
        [
            (match.label, match.start, match.stop, round(match.score, 2))
            for match in row.licenses
        ]
        for row in result.collect()
    ]


def test_query_matches_reference_sql(spark, corpus):
    result = license_mentions(spark, corpus)
    assert_matches_sql(result.drop("labels", "score"), corpus, COMMON_LICENSE_MENTIONS)
    for row in result.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels) and row.score <= 1


def test_matches_each_license_name_occurrence_separately(spark):
    texts = [
        "MIT\nLicense mit_license, mit mit license",
        "general public public license; general, public: LICENSE",
        "submit license, mit licenses, mit\N{NO-BREAK SPACE}license, MİT license, mit",
    ]
    assert get_license_matches(spark, texts) == [
        [("mit", 0, 2, 1), ("mit", 2, 4, 1), ("mit", 5, 7, 1)],
        [("gpl", 4, 7, 1)],
        [],
    ]


def test_merges_nearby_diagonals_and_verifies_spans(spark):
    # A synthetic notice of 40 distinct words.
    words = [f"w{n}" for n in range(40)]
    variants = [
        ["x"] * 5 + words + ["x"] * 30 + words,
        words[:13] + ["x", "y"] + words[13:26] + words[29:],
        words[:20],
        words[:20] + ["x"] * 100 + words[20:],
        words[20:] + words[:20],
        [
            word
            for n in range(0, 40, 8)
            for word in words[n + 4 : n + 8] + words[n : n + 4]
        ],
    ]
    matches = get_license_matches(
        spark,
        map(" ".join, variants),
        templates=[LicenseTemplate("t", " ".join(words), 0.7)],
    )
    assert matches == [
        [("t", 5, 45, 1), ("t", 75, 115, 1)],
        [("t", 0, 39, 0.93)],
        [],
        [],
        [],
        [],
    ]


def test_detects_each_notice_at_end_of_long_text(spark):
    texts = [
        f"{random_text(n, 5_000)} {notice.text.upper()}"
        for n, notice in enumerate(NOTICES)
    ]
    for notice, matches in zip(
        NOTICES, get_license_matches(spark, texts, templates=NOTICES)
    ):
        actual = [(label, start, score) for label, start, _, score in matches]
        assert actual == [(notice.label, 5_000, 1)]


def test_preserves_other_columns_and_rejects_empty_templates(spark):
    docs = create_documents_df(spark, edge_case_rows())
    assert_columns_preserved(with_licenses(docs))
    for templates in ([], [LicenseTemplate("blank", " ... ")]):
        with pytest.raises(ValueError):
            with_licenses(docs, templates)

"""Corpus dataset fixtures for the query tests."""

import pytest

from tests.llm.corpus import edge_case_rows, random_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    benchmark_text = random_text("item", 30)
    html = f"<p>{random_text('page', 40)}</p>"
    license_notice = "Under the MIT license, the Apache-License and the MIT License."
    rows = [
        *edge_case_rows(),
        (1, f"{random_text(1, 20)} {benchmark_text} {license_notice}"),
        (2, random_text(2, 200)),
        (3, random_text(2, 200) + " and a little more"),
    ]
    pages = [
        (None, None, None),
        (None, "http://example.com/", html),
        (5, "http://example.com/a b\r\nWARC-Type: request", html),
        (4, None, html),
        (4, None, html),
        (6, "http://example.com/é", "é" * 50),
        (7, "", "é" * 50),
        (8, "http://example.com/", "x" * 99),
        (8, "http://example.com/", "x" * 99),
        (9, "http://example.com/", ""),
        (10, "http://example.com/", "\r\n\r\nWARC/1.1\r\n\x00" * 200_000),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        [(*row, "xx" if index % 4 else None) for index, row in enumerate(rows)],
        pages,
        [(1, benchmark_text), (1, benchmark_text), (None, None), (2, "")],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Return a corpus path, parametrized over realistic, edge-case and empty tables."""
    return request.getfixturevalue(request.param)

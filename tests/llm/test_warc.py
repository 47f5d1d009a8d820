"""Tests for WARC archives: round trips, on-disk format, corruption and memory usage."""

import gzip
import io
import re
import tracemalloc
from datetime import datetime
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from starloom.llm import warc
from starloom.llm.page_archives import list_archived_pages, build_page_records
from starloom.llm.queries import page_archive_round_trip
from starloom.llm.sql import ARCHIVED_PAGES
from starloom.llm.warc import header_value, read_archives, write_archives
from tests.llm.corpus import row_counter, create_documents_df, random_text
from tests.support import assert_matches_sql

NOON = datetime(2025, 1, 1, 12)
HTML = f"<p>{random_text('page', 300)}</p>"


def make_warc_record(record_type: str, block: bytes, *fields: str) -> bytes:
    """Build a synthetic WARC record as a third-party tool might write it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:{record_type}>",
        *fields,
    ]
    header = "\r\n".join([*lines, f"content-length:{len(block)}\r\n\r\n"])
    return header.encode() + block + b"\r\n" * 2


@pytest.fixture
def chunks(spark):
    docs_df = create_documents_df(spark, [(2, HTML), (1, HTML), (3, None)])
    pages_df = docs_df.selectExpr(
        "*", "doc_id AS page_id", "'http://example.com/' AS url", "text AS html"
    )
    return build_page_records(pages_df, NOON, chunk_bytes=500)


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        page_archive_round_trip(spark, corpus).drop("url"), corpus, ARCHIVED_PAGES
    )


def test_writes_well_formed_records_and_deduplicates_payloads(chunks, tmp_path):
    summary_df = write_archives(chunks, str(tmp_path / "with space"))
    assert sum(row.records for row in summary_df.collect()) == 3
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*")
    )
    assert content.count(HTML.encode()) == 1
    record_types = []
    while content:
        header, rest = content.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-01-01T12:00:00Z")
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        assert (
            rest.startswith(b"HTTP/1.1 200")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        record_types.append(fields["WARC-Type"])
        content = rest[length + 4 :]
    assert sorted(record_types) == ["response", "response", "revisit"]
    with pytest.raises(FileExistsError):
        write_archives(chunks, str(tmp_path / "with space"))


def test_chunks_have_cumulative_digests_and_round_trip(spark, chunks, tmp_path):
    write_archives(chunks, str(tmp_path / "first"))
    first_df = read_archives(spark, str(tmp_path / "first"), chunk_bytes=333)
    payload = b""
    rows = (
        first_df.filter(header_value("Page-ID") == "1")
        .orderBy("chunk_number")
        .collect()
    )
    for index, row in enumerate(rows):
        payload += row.data
        assert (row.chunk_number, row.is_last) == (index, row is rows[-1]) and len(
            row.data
        ) <= 333
        assert (row.bytes_so_far, row.sha256_so_far) == (
            len(payload),
            sha256(payload).hexdigest(),
        )
    assert payload == HTML.encode()

    write_archives(first_df, str(tmp_path / "second"))
    second_df = read_archives(spark, str(tmp_path / "second"))
    assert row_counter(list_archived_pages(second_df)) == row_counter(
        list_archived_pages(first_df)
    )


def test_rejects_records_with_missing_chunk(chunks, tmp_path):
    with pytest.raises(PythonException, match="out of order or of the wrong length"):
        write_archives(chunks.filter("chunk_number != 1"), str(tmp_path))


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    message = b"HTTP/1.0 200 OK\r\n\r\n\xff\x00"
    response = make_warc_record("response", message, "Content-Type: application/http")
    (tmp_path / "crawl.warc").write_bytes(
        make_warc_record("warcinfo", b"a\r\n\r\nb") + response
    )
    assert row_counter(
        read_archives(spark, str(tmp_path)), header_value("WARC-Type"), "data"
    ) == {
        ("warcinfo", b"a\r\n\r\nb"): 1,
        ("response", b"\xff\x00"): 1,
    }


@pytest.mark.parametrize(
    "content, complaint",
    # These archives are intentionally corrupt.
    [
        (make_warc_record("resource", b"0123456789")[:-9], "cut short"),
        (
            make_warc_record(
                "response", b"x", f"WARC-Payload-Digest: sha256:{'0' * 64}"
            ),
            "match its digest",
        ),
        (b"no archive", "No record starts"),
    ],
    ids=["truncated", "altered", "foreign"],
)
def test_corrupt_archive_raises_error_with_file_name(
    spark, tmp_path, content, complaint
):
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match=f"bad.warc.gz.*{complaint}"):
        read_archives(spark, str(tmp_path)).collect()


def test_streams_large_record_with_bounded_memory():
    archive = io.BytesIO(
        gzip.compress(make_warc_record("resource", bytes(50 << 20)), 1)
    )
    tracemalloc.start()
    sizes = [
        len(chunk.data) for chunk, *_ in warc.stream_chunks(gzip.open(archive), 1 << 20)
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [1 << 20] * 50 and peak < 8 << 20

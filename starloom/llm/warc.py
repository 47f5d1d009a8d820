"""Read and write WARC archives as a DataFrame of record chunks.

Each row holds at most ``chunk_bytes`` of one record's payload, so tasks can stream records of any
size with bounded memory. The columns are:

* ``record_id`` and the zero-based ``chunk_number``. A record without a payload has one empty chunk.
* ``warc_head`` and ``http_head``: the record's raw header blocks, including trailing blank lines.
* ``data``: the chunk's slice of the payload.

Reading also adds ``archive``, ``is_last``, and the cumulative payload size and digest,
``bytes_so_far`` and ``sha256_so_far``. Executors open the archives directly, so the files must be
on a file system that Arrow can access, such as a shared mount, HDFS or S3.
"""

import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.runtime import Workspace, prepare_workers
from starloom.storage.files import SharedPath

CHUNK_BYTES = 1 << 20

_RECORD_END = b"\r\n\r\n"
_MAX_HEAD_BYTES = 1 << 24
_BATCH_BYTES = 4 << 20
_GZIP_FORMAT = 31

_WRITE_COLUMNS = ["record_id", "chunk_number", "warc_head", "http_head", "data"]
_READ_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int32(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "archive": pa.string(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "sha256_so_far": pa.string(),
    }
)

Batches = Iterator[pa.RecordBatch]


class WarcError(ValueError):
    """Raised when an archive is corrupt or chunks do not form a complete record."""


class Chunk(NamedTuple):
    """The fields of a chunk row that are required for writing."""

    record_id: str
    number: int
    warc_head: str
    http_head: bytes
    data: bytes


def header_value(name: str) -> Column:
    """Extract a WARC header field from ``warc_head``, returning null if it is missing or empty."""
    return F.nullif(F.regexp_extract("warc_head", _field_pattern(name), 1), F.lit(""))


def write_archives(
    chunks: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Write one archive per partition, with one gzip member per record, to a new or empty folder.

    A record's chunks must be contiguous and ordered within one partition, as they are when read.
    Each archive is written atomically, and a retried task overwrites its earlier output. Returns
    each ``archive`` with its number of ``records``. Empty input writes no files.
    """
    output_dir = SharedPath(chunks.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir.create_folder()
    workspace = Workspace(chunks.sparkSession)
    write = partial(_write_partition, str(output_dir), compression_level)
    return workspace.materialize(
        chunks.select(*_WRITE_COLUMNS).mapInArrow(write, "archive string, records long")
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder as chunks.

    A corrupt record, or a response whose payload does not match its hexadecimal SHA-256 digest,
    fails the job with an error that identifies the archive.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    reader = prepare_workers(spark).read.format("binaryFile")
    paths = (
        reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder).select("path")
    )
    return paths.mapInArrow(
        partial(_read_partition, chunk_bytes), from_arrow_schema(_READ_SCHEMA)
    )


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def _parse_header_field(warc_head: str, name: str) -> str:
    match = re.search(_field_pattern(name), warc_head)
    return match[1].strip() if match else ""


def _block_length(warc_head: str) -> int:
    length = _parse_header_field(warc_head, "Content-Length")
    if not (warc_head.startswith("WARC/") and length.isdecimal()):
        raise WarcError(f"No record starts with {warc_head[:80]!r}")
    return int(length)


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _write_partition(folder: str, level: int, batches: Batches) -> Batches:
    chunks = (
        Chunk(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    fs, path = _open(folder)
    filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
    temp_path = f"{path}/_{uuid4().hex}.tmp"
    record_count = 0
    with fs.open_output_stream(temp_path, buffer_size=CHUNK_BYTES) as archive:
        for start_chunk in chain([first_chunk], chunks):
            compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
            for part in _iter_record_bytes(start_chunk, chunks):
                archive.write(compressor.compress(part))
            archive.write(compressor.flush())
            record_count += 1
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{filename}"], "records": [record_count]}
    )


def _iter_record_bytes(
    start_chunk: Chunk, next_chunks: Iterator[Chunk]
) -> Iterator[bytes]:
    """Yield one record's bytes, consuming ``next_chunks`` until its Content-Length is reached."""
    yield start_chunk.warc_head.encode() + start_chunk.http_head
    remaining_bytes = _block_length(start_chunk.warc_head) - len(start_chunk.http_head)
    for chunk_number, chunk in enumerate(chain([start_chunk], next_chunks)):
        remaining_bytes -= len(chunk.data)
        if (chunk.record_id, chunk.number) != (
            start_chunk.record_id,
            chunk_number,
        ) or remaining_bytes < 0:
            break
        yield chunk.data
        if not remaining_bytes:
            yield _RECORD_END
            return
    raise WarcError(
        f"The chunks of {start_chunk.record_id} are out of order or of the wrong length"
    )


def _read_partition(chunk_bytes: int, batches: Batches) -> Batches:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=_READ_SCHEMA)

    rows, buffered_bytes = [], 0
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, path = _open(archive)
        try:
            with io.BufferedReader(fs.open_input_stream(path), CHUNK_BYTES) as stream:
                for chunk, *progress in stream_chunks(stream, chunk_bytes):
                    rows.append((*chunk, archive, *progress))
                    buffered_bytes += (
                        len(chunk.warc_head) + len(chunk.http_head) + len(chunk.data)
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
        except (OSError, WarcError) as error:
            raise WarcError(f"In {archive}: {error}") from error
    if rows:
        yield to_record_batch(rows)


def stream_chunks(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[Chunk, bool, int, str]]:
    """Yield ``(chunk, is_last, bytes_so_far, sha256_so_far)`` for each chunk of an open archive."""
    while warc_head := _read_head(stream, _MAX_HEAD_BYTES).decode(errors="replace"):
        if warc_head.isspace():
            continue
        record_id = _parse_header_field(warc_head, "WARC-Record-ID")
        length = _block_length(warc_head)
        is_http = (
            _parse_header_field(warc_head, "Content-Type")
            .lower()
            .startswith("application/http")
        )
        http_head = _read_head(stream, min(length, _MAX_HEAD_BYTES)) if is_http else b""
        length -= len(http_head)
        digest, bytes_read = sha256(), 0
        for chunk_number in count():
            data = stream.read(min(chunk_bytes, length - bytes_read))
            if not data and bytes_read < length:
                raise WarcError(f"{record_id} is cut short")
            digest.update(data)
            bytes_read += len(data)
            if bytes_read == length:
                _check_digest(warc_head, digest.hexdigest())
            chunk = Chunk(record_id, chunk_number, warc_head, http_head, data)
            yield chunk, bytes_read == length, bytes_read, digest.hexdigest()
            if bytes_read == length:
                break


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the next blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _check_digest(warc_head: str, actual: str) -> None:
    expected = re.fullmatch(
        "sha256:([0-9a-f]{64})",
        _parse_header_field(warc_head, "WARC-Payload-Digest").lower(),
    )
    if (
        expected
        and expected[1] != actual
        and _parse_header_field(warc_head, "WARC-Type") == "response"
    ):
        raise WarcError(
            f"{_parse_header_field(warc_head, 'WARC-Record-ID')} does not match its digest"
        )

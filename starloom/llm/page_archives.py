"""Archive web pages as WARC records, deduplicating identical payloads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.documents import text_or_empty
from starloom.llm.runtime import Workspace
from starloom.llm.warc import CHUNK_BYTES, header_value
from starloom.operators.combine import join_aggregated

MIN_REVISIT_BYTES = 100

# The WARC 1.1 profile for revisit records with the same payload as the record they refer to.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID_HEADER = "Page-ID"


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one WARC record per row of ``page_id``, ``url`` and ``html``, chunked for writing.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    page id becomes a response record and the others become revisits of it. Null ids sort last, and
    exactly one of any tied rows is the response. Null ``html`` becomes an empty payload and a null
    ``url`` becomes ``about:blank``. ``captured_at`` must be in UTC. Record ids are derived only
    from the input rows, so task retries write the same records.
    """
    captures = (
        pages.select(
            F.col("page_id").cast("long"),
            F.coalesce("url", F.lit("about:blank")).alias("url"),
            text_or_empty("html").cast("binary").alias("payload"),
        )
        .withColumns({"digest": F.sha2("payload", 256), "bytes": F.length("payload")})
        .withColumn(
            "capture", F.md5(F.format_string("%d %s %s", "page_id", "digest", "url"))
        )
    )
    originals = _find_original_captures(
        captures.filter(F.col("bytes") >= min_revisit_bytes)
    )
    # Rows with the same capture key are identical, so their order in the window does not matter.
    row_number = F.row_number().over(Window.partitionBy("capture").orderBy("capture"))
    record_id = F.col("record_id")
    original_id = _record_id(F.col("original"), F.lit(1))
    is_revisit = F.isnotnull("refers_to")
    records = (
        captures.join(originals, "capture", "left")
        .withColumn("record_id", _record_id(F.col("capture"), row_number))
        .withColumn("refers_to", F.when(original_id != record_id, original_id))
        .withColumn(
            "payload", F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
        )
        .withColumn(
            "http_head", F.format_string(_HTTP_HEADER_TEMPLATE, "bytes").cast("binary")
        )
        .withColumn("warc_head", _warc_header(captured_at))
    )
    last_chunk_number = F.greatest(
        F.ceil(F.length("payload") / chunk_bytes).cast("int") - 1, F.lit(0)
    )
    return records.withColumn(
        "chunk_number", F.explode(F.sequence(F.lit(0), last_chunk_number))
    ).select(
        "record_id",
        "chunk_number",
        "warc_head",
        "http_head",
        F.substring(
            "payload", F.col("chunk_number") * chunk_bytes + 1, chunk_bytes
        ).alias("data"),
    )


def list_archived_pages(chunks: DataFrame) -> DataFrame:
    """List the pages in chunks read from WARC archives.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the
    original page id, for revisits) and ``url``. Size and digest describe the payload as it was
    read. Revisits take both from the referenced response, or null if it is not in ``chunks``.
    """
    records = Workspace(chunks.sparkSession).materialize(
        chunks.filter("is_last").select(
            header_value(_PAGE_ID_HEADER).try_cast("long").alias("page_id"),
            header_value("WARC-Type").alias("record_type"),
            header_value("WARC-Target-URI").alias("url"),
            F.coalesce(header_value("WARC-Refers-To"), "record_id").alias("holder"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("sha256_so_far").alias("payload_digest"),
        )
    )
    record_type = F.col("record_type")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.filter(record_type == "response").select(
        "holder", *payload_cols, F.col("page_id").alias("original")
    )
    refers_to = F.when(record_type == "revisit", F.col("original")).alias("refers_to")
    return (
        records.filter(record_type.isin("response", "revisit"))
        .drop(*payload_cols)
        .join(responses, "holder", "left")
        .select("page_id", *payload_cols, "record_type", refers_to, "url")
    )


def _find_original_captures(captures: DataFrame) -> DataFrame:
    """Map each ``capture`` with a duplicated payload to the ``original`` capture that stores it."""
    spark = captures.sparkSession
    with Workspace(spark) as workspace:
        digests = workspace.materialize(captures.select("digest", "page_id", "capture"))
        sort_key = F.struct(F.isnull("page_id"), "page_id", "capture")
        duplicate_digests = (
            digests.groupBy("digest")
            .agg(
                F.min(sort_key)["capture"].alias("original"), F.count("*").alias("rows")
            )
            .filter(F.col("rows") > 1)
        )
        originals = join_aggregated(digests, duplicate_digests, ["digest"]).select(
            "capture", "original"
        )
        return Workspace(spark).materialize(originals.distinct())


def _record_id(capture_key: Column, row_number: Column) -> Column:
    """Build a name-based UUID from an MD5 digest by setting the version and variant digits."""
    digest = F.md5(F.concat(capture_key, row_number.cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _warc_header(captured_at: datetime) -> Column:
    is_revisit = F.isnotnull("refers_to")
    url = F.col("url")
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        _PAGE_ID_HEADER: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head") + F.length("payload"),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))

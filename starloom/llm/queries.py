"""Queries that apply the corpus operators to full tables stored as ``NAME.parquet`` in a directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import ByteBpe, with_round_trip
from starloom.llm.decontamination import with_contamination
from starloom.llm.documents import text_or_empty
from starloom.llm.language import train_language_model, with_language
from starloom.llm.license_templates import COMMON_NAMES, TEMPLATES
from starloom.llm.licenses import with_licenses, split_words
from starloom.llm.main_text import with_main_text
from starloom.llm.near_duplicates import cluster_near_duplicates
from starloom.llm.page_archives import list_archived_pages, build_page_records
from starloom.llm.repeats import with_repeats_removed
from starloom.llm.runtime import Workspace, prepare_workers, get_tokenizer_path
from starloom.llm.token_counts import with_token_counts
from starloom.llm.warc import read_archives, write_archives

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return prepare_workers(spark).read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's duplicate passage statistics and a digest of the remaining bytes."""
    return with_repeats_removed(read_table(spark, location, "documents")).select(
        "doc_id",
        _byte_count().alias("n_bytes"),
        (_byte_count() - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, excluding a ``held_out`` third of them from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_table(spark, location, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def license_mentions(spark: SparkSession, location: str) -> DataFrame:
    """Locate the three most common license names in each document, and list all matched labels."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    common_indices = [TEMPLATES.index(template) for template in COMMON_NAMES]
    return (
        with_licenses(
            read_table(spark, location, "documents").withColumn(
                "n_words", _word_count()
            )
        )
        .withColumn(
            "base",
            F.filter("licenses", lambda match: match["template"].isin(common_indices)),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("licenses").alias("labels"),
            F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
        )
    )


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate cluster id and its number of similar documents."""
    clusters = cluster_near_duplicates(read_table(spark, location, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and longest overlap in words."""
    docs, benchmark_items = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    overlap_lengths = F.transform(
        "overlaps", lambda overlap: overlap["stop"] - overlap["start"]
    )
    return with_contamination(docs, benchmark_items).select(
        "doc_id",
        "contaminated",
        F.size(F.array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        F.zeroifnull(F.array_max(overlap_lengths))
        .cast("long")
        .alias("longest_overlap"),
    )


def page_archive_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to temporary WARC archives, then read them back and list the records."""
    archive_dir = Workspace(spark).path("archives")
    write_archives(
        build_page_records(read_table(spark, location, "pages"), datetime.now(UTC)),
        archive_dir,
    )
    return list_archived_pages(read_archives(spark, archive_dir))


def token_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    tokenizer = ByteBpe.load(get_tokenizer_path(BYTE_VOCABULARY))
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return with_round_trip(read_table(spark, location, "documents"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = read_table(spark, location, "documents").withColumn("n_bytes", _byte_count())
    return with_token_counts(docs, get_tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text of each page."""
    return with_main_text(read_table(spark, location, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _byte_count() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def _word_count() -> Column:
    return F.size(split_words(text_or_empty())).cast("long")

"""From raw documents to token ids for training a language model.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import ByteBpe, with_round_trip
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.documents import text_or_empty, unique_column_name
from starloom.llm.language import filter_by_language_score, train_language_model
from starloom.llm.near_duplicates import drop_near_duplicates
from starloom.llm.queries import BYTE_VOCABULARY, read_table
from starloom.llm.repeats import remove_repeats
from starloom.llm.runtime import Workspace, get_tokenizer_path
from starloom.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop those matching no language.

    Documents whose text is null or has no letters are dropped. A missing label alone does not
    cause a document to be dropped.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining repeated passages, then drop documents with null or blank text."""
    return (
        remove_repeats(docs)
        .filter(F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding reproduces the text).

    Null text is treated as an empty string.
    """
    tokenizer = ByteBpe.load(get_tokenizer_path(BYTE_VOCABULARY))
    decoded_col = unique_column_name(docs, "decoded")
    return (
        with_round_trip(docs, tokenizer, decoded_col)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("round_trip", F.col(decoded_col) == text_or_empty().cast("binary"))
        .drop(decoded_col)
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor never recomputes an earlier stage. A checkpoint is deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for _, stage in STAGES:
            workspace = Workspace(spark)
            docs = workspace.materialize(stage(spark, docs, sf_dir))
            cleanup_stack.close()
            cleanup_stack.enter_context(workspace)
        cleanup_stack.pop_all()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Document keys, and helpers that attach results to documents while preserving their other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.runtime import prepare_workers

# Ids may be null or shared by different texts, so the key combines the id with a hash of the text.
# Rows with the same key have the same text, while duplicates with different ids keep distinct keys.
KEY_COLUMNS = ["doc", "version"]


def key_columns() -> list[Column]:
    """Return the non-null key columns derived from ``doc_id`` and ``text``."""
    doc_id = F.zeroifnull(F.col("doc_id").cast("long"))
    return [doc_id.alias("doc"), F.xxhash64("doc_id", "text").alias("version")]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_arrow_columns(
    df: DataFrame, func: Callable, schema: str, *input_cols: str
) -> DataFrame:
    """Add the columns in ``schema`` by running ``func`` as an Arrow UDF over ``input_cols``.

    ``func`` must return a struct array. Only the input columns are sent to Python. The result is
    wrapped in ``explode`` so that Spark does not re-evaluate the UDF for a downstream filter.
    """
    prepare_workers(df.sparkSession)
    udf = F.arrow_udf(lambda *arrays: func(*arrays), f"struct<{schema}>")
    temp_col = unique_column_name(df, "computed")
    return (
        df.withColumn(temp_col, F.explode(F.array(udf(*input_cols))))
        .withColumns({name: F.col(temp_col)[name] for name in udf.returnType.names})
        .drop(temp_col)
    )


def join_by_key(
    docs: DataFrame, results: DataFrame, how: str, once: bool = False
) -> DataFrame:
    """Join documents to ``results``, which must have unique keys, and drop the key columns.

    If ``once`` is true, deduplicate the output by key.
    """
    join_keys = [unique_column_name(docs, name) for name in KEY_COLUMNS]
    result_cols = [name for name in results.columns if name not in KEY_COLUMNS]
    joined = (
        docs.withColumns(dict(zip(join_keys, key_columns())))
        .drop(*result_cols)
        .join(
            results.withColumnsRenamed(dict(zip(KEY_COLUMNS, join_keys))),
            join_keys,
            how,
        )
    )
    return (joined.dropDuplicates(join_keys) if once else joined).drop(*join_keys)

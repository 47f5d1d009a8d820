"""Spark catalog views that expose published tables to consumers that do not use this library."""

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import SparkSession

from starloom.storage.files import SharedPath
from starloom.table import Table


def replace_view(
    spark: SparkSession, view_name: str, table: Table, paths: Sequence[str]
) -> None:
    """Create or replace a permanent view over the Parquet ``paths``, including column comments."""
    column_defs = ", ".join(
        f"`{field.name}` COMMENT {_quote_literal(field.metadata.get('comment', ''))}"
        for field in table.fields
    )
    if paths:
        base_path = commonprefix(paths).rpartition("/")[0]
        relative_paths = ",".join(path.removeprefix(f"{base_path}/") for path in paths)
        columns = ", ".join(f"`{column}`" for column in table.columns)
        query = f"SELECT {columns} FROM parquet.`{SharedPath(spark, base_path)}/{{{relative_paths}}}`"
    else:
        null_columns = ", ".join(
            f"NULL::{field.dataType.simpleString()} AS `{field.name}`"
            for field in table.fields
        )
        query = f"SELECT {null_columns} WHERE false"
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER({_quote_literal(view_name)}) ({column_defs}) AS {query}"
    )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"

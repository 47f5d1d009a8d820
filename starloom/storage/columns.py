"""Schema validation for every Parquet file of a table.

Spark reads a column that is missing from a file as nulls, which a load would then store. It can
also fill in a default value, so each column gets a sentinel as its default: a file that yields a
sentinel is missing that column. The reads run on the executors, on any file system Spark supports.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from starloom.functions.rows import concat_true_flags
from starloom.operators.combine import union_all
from starloom.table import Table

# Only this library writes this column, so external tables may omit it.
OPTIONAL_COLUMNS = ("load_id",)

# For each data type, a value that never occurs in real data.
_SENTINELS = {
    "bigint": "-9223372036854771717L",
    "date": "DATE '91717-01-07'",
    "decimal(15,2)": "-9999999917171.71BD",
    "string": "'\U0010ffff no such column \U0010ffff'",
    "timestamp_ntz": "TIMESTAMP_NTZ '91717-01-07 00:00:00'",
}
_MISSING_COLUMN_MESSAGE = "is missing in"
# Spark's errors for column types that conflict between files or differ from the read schema.
_TYPE_ERRORS = (
    "CANNOT_MERGE",
    "Failed merging schema",
    "PARQUET_COLUMN_DATA_TYPE_MISMATCH",
)
# Streaming errors also include the query plan, where the message appears without a column or file.
_COLUMN_ERROR_PATTERN = re.compile(
    "|".join([rf"\w {_MISSING_COLUMN_MESSAGE} \w", *_TYPE_ERRORS])
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def find_schema_mismatches(table: Table, actual_types: Mapping[str, str]) -> list[str]:
    """List mismatches with the declared types. ``timestamp`` is accepted for ``timestamp_ntz``."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in _expected_fields(table)
    }
    return [
        f"{table.name}.{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) not in (dtype, dtype.removesuffix("_ntz"))
    ]


def find_file_schema_mismatches(
    spark: SparkSession, table: Table, path: str
) -> list[str]:
    """List mismatches in the merged schema at ``path``, or else in a file with missing columns."""
    with schema_errors():
        merged_df = spark.read.option("mergeSchema", True).parquet(path)
        mismatches = find_schema_mismatches(table, dict(merged_df.dtypes))
        if mismatches or len(merged_df._jdf.inputFiles()) == 1:
            return mismatches
        df = spark.read.schema(schema_with_sentinels(table)).parquet(path)
        # Parquet footer statistics rule out sentinels without scanning rows. Spark does not use
        # them for timestamps, so those columns are checked separately.
        ts_fields = [
            field
            for field in _expected_fields(table)
            if field.dataType == TimestampNTZType()
        ]
        other_fields = [
            field for field in _expected_fields(table) if field not in ts_fields
        ]
        errors_df = union_all(
            _find_missing_columns(table, df, fields)
            for fields in (other_fields, ts_fields)
            if fields
        )
        return list(filter(None, errors_df.agg(F.min("gap")).first()))


def schema_with_sentinels(table: Table) -> StructType:
    """Return the declared schema with sentinel defaults for columns missing from a file."""

    def with_sentinel(field: StructField) -> StructField:
        metadata = (
            {"EXISTS_DEFAULT": _sentinel_literal(field)}
            if field in _expected_fields(table)
            else None
        )
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType(list(map(with_sentinel, table.fields)))


def fail_on_sentinels(table: Table, df: DataFrame) -> DataFrame:
    """Make a DataFrame read with ``schema_with_sentinels`` fail when a sentinel is evaluated."""

    def guard_column(field: StructField) -> Column:
        error = F.raise_error(_missing_column_error(table, F.lit(field.name)))
        return F.when(_is_sentinel(field), error).otherwise(F.col(field.name))

    return df.withColumns(
        {field.name: guard_column(field) for field in _expected_fields(table)}
    )


@contextmanager
def schema_errors() -> Iterator[None]:
    """Re-raise Spark failures caused by missing or mistyped columns as ``SchemaError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        for line in str(error).splitlines():
            if _COLUMN_ERROR_PATTERN.search(line):
                raise SchemaError(line) from error
        raise


def _expected_fields(table: Table) -> list[StructField]:
    return [field for field in table.fields if field.name not in OPTIONAL_COLUMNS]


def _sentinel_literal(field: StructField) -> str:
    return _SENTINELS[field.dataType.simpleString()]


def _is_sentinel(field: StructField) -> Column:
    return F.col(field.name) == F.expr(_sentinel_literal(field))


def _missing_column_error(table: Table, column_names: Column) -> Column:
    return F.concat(
        F.lit(f"{table.name}."),
        column_names,
        F.lit(f" {_MISSING_COLUMN_MESSAGE} "),
        "_metadata.file_path",
    )


def _find_missing_columns(
    table: Table, df: DataFrame, fields: list[StructField]
) -> DataFrame:
    missing_flags = {field.name: _is_sentinel(field) for field in fields}
    message = _missing_column_error(table, concat_true_flags(missing_flags))
    return df.filter(reduce(or_, missing_flags.values())).select(message.alias("gap"))

"""Ingest source extracts delivered as CSV files.

A delivery is a directory of UTF-8 files, each with a header row. Double-quoted fields may contain
any character, with quotes escaped by doubling. An empty field is null, and ``""`` is an empty
string. Values may contain line breaks, so files are not splittable and each is read by one task.
Large extracts should therefore be delivered as many files.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from starloom.functions.rows import concat_true_flags
from starloom.model import TEXT
from starloom.session import run_concurrently
from starloom.storage.scratch import ScratchDir
from starloom.storage.store import Snapshot, TableStore
from starloom.table import Table, column

# Delivery format options, valid for both Spark's CSV reader and its writer.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CORRUPT_RECORD_COLUMN = "_unparsed"


def malformed_rows_table(table: Table) -> Table:
    """Return the quarantine table for rows that could not be ingested into ``table``."""
    return Table(
        f"{table.name}_malformed",
        (
            column("file_name", TEXT, "The delivered file that holds the row"),
            column(
                "content",
                TEXT,
                "The fields as JSON, or the raw text if they do not add up",
            ),
            column(
                "reasons", TEXT, "field_count, or the columns whose values do not fit"
            ),
        ),
    )


def ingest_delivery(
    store: TableStore,
    table: Table,
    delivery_path: str,
    line_ending: str = CSV_OPTIONS["lineSep"],
) -> Snapshot:
    """Overwrite ``table`` with a delivery's well-formed rows and quarantine the malformed ones.

    The whole job fails if any file's header does not match the declared columns.
    """
    draft = store.draft()
    with ScratchDir(store.spark) as scratch:
        parsed_df = scratch.materialize(
            read_delivery(store.spark, table, delivery_path, line_ending)
        )
        is_valid = F.col("reasons").isNull()
        run_concurrently(
            store.spark,
            [
                partial(draft.write, table, parsed_df.filter(is_valid)),
                partial(
                    draft.write,
                    malformed_rows_table(table),
                    parsed_df.filter(~is_valid),
                ),
            ],
        )
    return draft.publish()


def read_delivery(
    spark: SparkSession, table: Table, delivery_path: str, line_ending: str
) -> DataFrame:
    """Read a delivery as the declared types, setting ``reasons`` and ``content`` on malformed rows.

    Fields are read as strings and cast here because the CSV reader's own parsing is too lenient:
    it reads the price ``1,5`` as 15.
    """
    string_schema = StructType(
        [StructField(name, TEXT) for name in (*table.columns, _CORRUPT_RECORD_COLUMN)]
    )
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        delivery_path,
        schema=string_schema,
        lineSep=line_ending,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        # The default null marker, an empty string, would also turn quoted empty strings into null.
        nullValue=uuid4().hex,
    )
    typed_fields = [field for field in table.fields if field.dataType != TEXT]
    parse_errors = {
        field.name: F.isnotnull(field.name) & F.isnull(_parse_field(field))
        for field in typed_fields
    }
    reasons = F.when(F.isnotnull(_CORRUPT_RECORD_COLUMN), "field_count").otherwise(
        concat_true_flags(parse_errors)
    )
    content = F.coalesce(_CORRUPT_RECORD_COLUMN, F.to_json(F.struct(*table.columns)))
    return (
        raw_df.withColumns(
            {"reasons": reasons, "file_name": F.col("_metadata.file_name")}
        )
        .withColumn("content", F.when(F.isnotnull("reasons"), content))
        .withColumns({field.name: _parse_field(field) for field in typed_fields})
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def _parse_field(field: StructField) -> Column:
    """Cast a string column to its declared type, returning null for invalid or lossy casts."""
    raw_value = F.col(field.name)
    match field.dataType:
        case DateType():
            pattern = r"[+-]?\d{4,}-\d\d-\d\d"
        case DecimalType(scale=scale):
            pattern = rf"[+-]?\d+(\.\d{{0,{scale}}}0*)?"
        case IntegralType():
            pattern = r"[+-]?\d+"
        case _:
            return raw_value.try_cast(field.dataType)
    return F.when(
        raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(field.dataType)
    )

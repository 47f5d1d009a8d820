"""Helpers for building small test tables and comparing results against DuckDB."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from starloom.model import ORDER_FEED, WAREHOUSE_TABLES
from starloom.sources.records import SOURCE_TABLES

ALL_TABLES = (*SOURCE_TABLES, *WAREHOUSE_TABLES, ORDER_FEED)

INITIAL_LOAD_TIME = datetime(2023, 1, 1, 2)


def to_arrow_table(table, rows):
    """Convert dicts to the table's export schema. Missing keys become null; extra keys are ignored."""
    fields = [
        (f.name, to_arrow_type(f.dataType)) for f in table.fields if f.name != "load_id"
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def write_tables(output_dir: Path, rows_by_table) -> str:
    """Write all thirteen tables to ``output_dir`` as Parquet, empty unless rows are given."""
    output_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = to_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


def create_df(spark, schema_ddl: str, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = spark.createDataFrame([], schema_ddl).schema
    fields = [(field.name, to_arrow_type(field.dataType)) for field in schema]
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, pa.schema(fields)), schema
    )


def make_person(role: str, number: int, **changes):
    """Build a craftsman or customer row with synthetic personal details."""
    return {
        f"{role}_id": number,
        f"{role}_name": f"{role} {number}",
        f"{role}_address": f"{number} Mill Lane",
        f"{role}_birthday": date(1980, 1, 1),
        f"{role}_email": f"{role}{number}@example.com",
        "load_dttm": INITIAL_LOAD_TIME,
    } | changes


def product(number: int, price="10.00", kind="toys", **changes):
    return {
        "product_id": number,
        "product_name": f"product {number}",
        "product_description": "Made by hand.",
        "product_type": kind,
        "product_price": price and Decimal(price),
        "load_dttm": INITIAL_LOAD_TIME,
    } | changes


def make_fact(
    number, customer, craftsman, created, completed=None, status="created", **changes
):
    """Build an order fact row whose product ID defaults to its order ID."""
    return {
        "order_id": number,
        "product_id": number,
        "craftsman_id": craftsman,
        "customer_id": customer,
        "order_created_date": created and date.fromisoformat(created),
        "order_completion_date": completed and date.fromisoformat(completed),
        "order_status": status,
        "load_dttm": INITIAL_LOAD_TIME,
    } | changes


def record(number: int = 1, **changes):
    """Build a denormalized order record in which customer 1 buys product 1 from craftsman 1."""
    order = make_fact(number, 1, 1, "2024-03-05")
    return (
        order
        | make_person("craftsman", 1)
        | product(1)
        | make_person("customer", 1)
        | changes
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(values.to_pylist() for values in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(location: str):
    """Open a DuckDB connection with a view for each Parquet table in ``location``."""
    connection = duckdb.connect()
    for file in Path(location).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def query_rows(location: str, sql: str) -> list[tuple]:
    return connect_duckdb(location).execute(sql).fetchall()


def assert_matches_sql(df, location: str, sql: str, generated=()):
    """Assert that schema and rows (including duplicates) match DuckDB, ignoring ``generated`` IDs."""
    actual, expected = (
        df.drop(*generated).toArrow(),
        connect_duckdb(location).sql(sql).to_arrow_table(),
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual, expected = _row_counter(actual), _row_counter(expected)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra


def _row_counter(table) -> Counter:
    rows = zip(*(values.to_pylist() for values in table.columns))
    return Counter(
        tuple(round(v, 10) if isinstance(v, float) else v for v in row) for row in rows
    )


def by_name(value):
    """Return a pytest parameter ID based on the query function's name rather than its SQL text."""
    return getattr(value, "__name__", "sql")

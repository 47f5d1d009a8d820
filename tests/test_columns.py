"""Schema validation: every input file must have the declared columns. Invalid files are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from starloom.model import ORDER_RECORDS, SRC1_ORDERS
from starloom.storage.columns import SchemaError
from starloom.storage.locations import read_tables
from starloom.streaming.feeds import append_batches, read_feed, run_stream
from starloom.warehouse.load import load_warehouse
from tests.support import ALL_TABLES, to_arrow_table, record, collect_sorted_rows
from tests.tasks import recording


def drop_column(name):
    return lambda arrow_table: arrow_table.drop_columns(name)


def cast_column(name, data_type):
    return lambda arrow_table: arrow_table.drop_columns(name).append_column(
        name, arrow_table[name].cast(data_type)
    )


def write_files_with_one_invalid(
    directory: Path, table, row, corrupt=None, invalid_index=0
) -> str:
    """Write ``table`` as three files, applying ``corrupt`` to the one at ``invalid_index``.

    All other tables are written empty. Return the source location.
    """
    (directory / f"{table.name}.parquet").mkdir(parents=True)
    for other_table in set(ALL_TABLES) - {table}:
        pq.write_table(
            to_arrow_table(other_table, []), directory / f"{other_table.name}.parquet"
        )
    for index in range(3):
        arrow_table = to_arrow_table(table, [row | {"order_id": index}])
        arrow_table = (
            corrupt(arrow_table) if corrupt and index == invalid_index else arrow_table
        )
        pq.write_table(
            arrow_table, directory / f"{table.name}.parquet" / f"part{index}.parquet"
        )
    return str(directory)


@pytest.mark.parametrize(
    "place, name",
    [
        (0, "order_id"),
        (1, "customer_address"),
        (1, "product_price"),
        (2, "order_completion_date"),
    ],
)
def test_load_fails_when_extract_file_is_missing_column(
    spark, store, tmp_path, place, name
):
    source_path = write_files_with_one_invalid(
        tmp_path / "in", SRC1_ORDERS, record(), drop_column(name), place
    )
    with pytest.raises(
        SchemaError, match=f"{name} is missing in .*part{place}.parquet"
    ):
        load_warehouse(spark, source_path, store.root, datetime(2025, 1, 1))
    assert store.snapshot().version == 0


@pytest.mark.parametrize(
    "place, kind", [(0, pa.string()), (1, pa.int32()), (2, pa.float64())]
)
def test_rejects_extract_file_with_wrong_column_type(spark, tmp_path, place, kind):
    source_path = write_files_with_one_invalid(
        tmp_path, SRC1_ORDERS, record(), cast_column("customer_id", kind), place
    )
    with pytest.raises(SchemaError):
        read_tables(spark, source_path, SRC1_ORDERS)


def test_all_null_column_passes_validation_without_scanning_rows(spark, tmp_path):
    source_path = write_files_with_one_invalid(
        tmp_path / "in", SRC1_ORDERS, record(customer_address=None)
    )
    with recording(spark, tmp_path / "log") as metrics:
        (orders_df,) = read_tables(spark, source_path, SRC1_ORDERS)
    assert not any(
        task["Task Metrics"]["Input Metrics"]["Records Read"]
        for task in metrics.tasks()
    )
    assert collect_sorted_rows(orders_df, "customer_address") == [(None,)] * 3


@pytest.mark.parametrize(
    "spoil", [drop_column("order_status"), cast_column("order_id", pa.string())]
)
def test_rejects_invalid_feed_file_before_and_after_stream_creation(
    spark, store, tmp_path, spoil
):
    feed_dir = tmp_path / SRC1_ORDERS.name
    feed_dir.mkdir()
    pq.write_table(to_arrow_table(SRC1_ORDERS, [record(1)]), feed_dir / "good.parquet")
    stream_df = read_feed(spark, str(tmp_path), SRC1_ORDERS)
    pq.write_table(
        spoil(to_arrow_table(SRC1_ORDERS, [record(2)])), feed_dir / "spoilt.parquet"
    )
    with pytest.raises(SchemaError, match="spoilt.parquet"):
        run_stream(append_batches(stream_df, store, ORDER_RECORDS))
    with pytest.raises(SchemaError):
        read_feed(spark, str(tmp_path), SRC1_ORDERS)
    assert store.snapshot().version == 0

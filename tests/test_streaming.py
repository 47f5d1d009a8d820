"""Streaming tests on handcrafted input. Each query is stopped and restarted between deliveries."""

from datetime import date, datetime, timedelta
from itertools import count
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starloom.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    EXT_ORDERS,
    F_ORDER,
    ORDER_RECORDS,
    SRC1_ORDERS,
    SRC2_LISTINGS,
    SRC2_ORDERS,
)
from starloom.sources.records import LOOKUP_TABLES, ORDER_TABLES, read_extracts
from starloom.storage.store import Draft, TableStore
from starloom.streaming import orders, reports
from starloom.streaming.feeds import (
    append_batches,
    deduplicate_stream,
    read_feed,
    forward_to_feed,
    run_stream,
)
from starloom.streaming.warehouse import warehouse_stream
from starloom.warehouse.load import import_warehouse
from starloom.warehouse.star import StarSchema
from tests.support import (
    to_arrow_table,
    make_fact,
    make_person,
    product,
    record,
    collect_sorted_rows,
    write_tables,
)


class FeedDirectories:
    """Manage one streaming input directory per table."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = count()

    def deliver(self, table, *rows):
        pq.write_table(
            to_arrow_table(table, rows), self._of(table) / f"{next(self.files)}.parquet"
        )

    def __getitem__(self, table):
        self._of(table)
        return read_feed(self.spark, str(self.folder), table)

    def _of(self, table):
        (self.folder / table.name).mkdir(parents=True, exist_ok=True)
        return self.folder / table.name


@pytest.fixture
def feeds(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    return FeedDirectories(spark, tmp_path / "feeds")


@pytest.fixture
def star(spark, tmp_path):
    tables = {
        D_CUSTOMER: [make_person("customer", 1), make_person("customer", 2)],
        D_CRAFTSMAN: [make_person("craftsman", 1), make_person("craftsman", 2)],
        D_PRODUCT: [product(1), product(2, kind=None), *map(product, range(3, 9))],
    }
    return StarSchema.at(spark, write_tables(tmp_path / "warehouse", tables))


@pytest.mark.parametrize("published", [False, True])
def test_batch_failing_before_or_after_publish_is_applied_exactly_once(
    feeds, store, monkeypatch, published
):
    def run_query():
        run_stream(
            append_batches(deduplicate_stream(feeds[SRC1_ORDERS]), store, ORDER_RECORDS)
        )

    def failing_publish(draft, original_publish=Draft.publish):
        if published:
            original_publish(draft)
        raise RuntimeError("power cut")

    feeds.deliver(SRC1_ORDERS, record(1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        run_query()
    feeds.deliver(SRC1_ORDERS, record(1), record(2))
    run_query()
    assert collect_sorted_rows(store.snapshot().read(ORDER_RECORDS), "order_id") == [
        (1,),
        (2,),
    ]


def test_staging_drops_late_duplicate_from_another_source(
    spark, feeds, store, tmp_path
):
    location = write_tables(
        tmp_path / "lookups", {table: [record()] for table in LOOKUP_TABLES}
    )
    lookups = read_extracts(spark, location, LOOKUP_TABLES)
    duplicate_record = record(1, order_status=None)
    deliveries = {
        SRC1_ORDERS: [duplicate_record],
        EXT_ORDERS: [
            duplicate_record,
            record(1, order_status=""),
            record(2, customer_id=9),
        ],
    }
    for table, rows in deliveries.items():
        feeds.deliver(table, *rows)
        extracts = {table: feeds[table] for table in ORDER_TABLES} | lookups
        run_stream(orders.conform_stream(extracts, str(feeds.folder)))
        run_stream(orders.stage_stream(feeds[ORDER_RECORDS], store))
    staged_df = store.snapshot().read(ORDER_RECORDS)
    assert collect_sorted_rows(staged_df, "order_id", "order_status") == [
        (1, None),
        (1, ""),
    ]


def test_orders_join_listings_regardless_of_arrival_order(feeds, store):
    deliveries = [
        (SRC2_ORDERS, [*map(record, range(20)), record(98, product_id=None)], 0),
        (SRC2_LISTINGS, [record(), record(), record(product_id=None)], 40),
        (SRC2_ORDERS, [record(0), record(99, product_id=2)], 42),
    ]
    for table, rows, expected_count in deliveries:
        feeds.deliver(table, *rows)
        run_stream(
            orders.listing_stream(feeds[SRC2_ORDERS], feeds[SRC2_LISTINGS], store)
        )
        assert store.snapshot().read(orders.LISTED_ORDERS).count() == expected_count


def test_salted_join_spreads_duplicate_orders_across_tasks(feeds, store, configure):
    configure({"spark.sql.shuffle.partitions": 4})
    feeds.deliver(SRC2_LISTINGS, record())
    for num_salts in (orders.LISTING_SALTS, 100):
        feeds.deliver(SRC2_ORDERS, *[record()] * 1000)
        run_stream(
            orders.listing_stream(
                feeds[SRC2_ORDERS], feeds[SRC2_LISTINGS], store, num_salts
            )
        )
    rows_per_file_df = (
        store.snapshot()
        .read(orders.LISTED_ORDERS)
        .groupBy("_metadata.file_name")
        .count()
    )
    rows_per_task = [
        row_count for (row_count,) in collect_sorted_rows(rows_per_file_df, "count")
    ]
    assert sum(rows_per_task) == 2000 and max(rows_per_task) < 450


def test_records_are_deduplicated_before_stateful_processing(spark, feeds):
    feeds.deliver(SRC1_ORDERS, *[record(1)] * 1000, record(2))
    run_stream(forward_to_feed(feeds[SRC1_ORDERS], str(feeds.folder), ORDER_RECORDS))
    forwarded_df = spark.read.parquet(str(feeds.folder / ORDER_RECORDS.name))
    assert collect_sorted_rows(forwarded_df, "order_id") == [(1,), (2,)]


def test_stale_message_does_not_revert_order_status(feeds, store):
    done_record = record(1, order_status="done", order_completion_date=date(2024, 3, 9))
    stale_record = record(1, order_created_date=date(2024, 3, 1))
    for rows in (
        [done_record, record(5 << 20, order_status="Done")],
        [stale_record, stale_record, record(None)],
    ):
        feeds.deliver(SRC1_ORDERS, *rows)
        run_stream(orders.progress_stream(feeds, store))
    assert collect_sorted_rows(store.snapshot().read(orders.ORDER_PROGRESS)) == [
        ("src1", 1, date(2024, 3, 1), date(2024, 3, 9), "done", 2),
        ("src1", 5 << 20, date(2024, 3, 5), None, None, 0),
    ]


def test_batches_with_same_load_time_are_equivalent_to_single_load(
    feeds, store, tmp_path
):
    existing_tables = {
        D_CUSTOMER: [
            make_person("customer", 1, customer_address="Z, before the stream")
        ]
    }
    import_warehouse(store, write_tables(tmp_path / "exported", existing_tables))
    null_date_record = record(9, order_created_date=None)
    for order_id, address in enumerate("BA"):
        null_key_record = record(order_id, customer_email=None)
        feeds.deliver(
            SRC1_ORDERS,
            record(1, customer_address=address),
            null_key_record,
            null_date_record,
        )
        run_stream(warehouse_stream(feeds[SRC1_ORDERS], store, datetime(2025, 1, 1)))

    warehouse = store.snapshot()
    assert collect_sorted_rows(
        warehouse.read(D_CUSTOMER), "customer_email", "customer_address"
    ) == [
        (None, "1 Mill Lane"),
        ("customer1@example.com", "B"),
    ]
    assert warehouse.read(F_ORDER).count() == 2
    assert collect_sorted_rows(warehouse.read(F_ORDER)) == collect_sorted_rows(
        store.snapshot(version=2).read(F_ORDER)
    )


def test_store_copied_without_checkpoint_rejects_new_input(
    spark, feeds, store, tmp_path
):
    feeds.deliver(SRC1_ORDERS, record(1))
    run_stream(append_batches(feeds[SRC1_ORDERS], store, ORDER_RECORDS))
    copied_root = copytree(
        store.root, str(tmp_path / "copy"), ignore=ignore_patterns("_streams")
    )
    feeds.deliver(SRC1_ORDERS, record(2))
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="was lost"):
            run_stream(
                append_batches(
                    feeds[SRC1_ORDERS], TableStore(spark, copied_root), ORDER_RECORDS
                )
            )


def test_late_order_updates_all_seven_sliding_windows(feeds, store, star):
    on_time_facts = [make_fact(1, 1, 1, "2022-01-09"), make_fact(2, 1, 1, "2024-01-01")]
    for rows in (on_time_facts, [make_fact(3, 1, 1, "2022-01-07")]):
        feeds.deliver(F_ORDER, *rows)
        run_stream(reports.weekly_fees_stream(feeds[F_ORDER], star.products, store))
    assert collect_sorted_rows(store.snapshot().read(reports.WEEKLY_FEES).dropna()) == [
        (date(2022, 1, 1) + timedelta(day), "toys", n, 10 * n, n)
        for day, n in enumerate([1, 1, 2, 2, 2, 2, 2, 1, 1])
    ]

import pytest

from starloom.audits import queries, sql
from starloom.model import D_PRODUCT, EXT_CUSTOMERS, EXT_ORDERS, F_ORDER
from tests.support import (
    make_fact,
    product,
    record,
    collect_sorted_rows,
    write_tables,
)


def test_reconciliation_counts_large_join_without_materializing_it(spark, tmp_path):
    duplicates = [record()] * 100_000
    location = write_tables(
        tmp_path, {EXT_ORDERS: duplicates, EXT_CUSTOMERS: duplicates}
    )
    counts_df = queries.load_reconciliation(spark, location).filter("source = 'ext'")
    assert collect_sorted_rows(counts_df, "joined_records", "distinct_records") == [
        (10**10, 1)
    ]


def test_repriced_order_uses_latest_stored_price(spark, tmp_path):
    prices = {1: "30", 2: "30", 3: "20"}
    tables = {
        D_PRODUCT: [
            product(n, price, product_name="bowl") for n, price in prices.items()
        ],
        F_ORDER: [make_fact(n, 1, 1, "2024-01-01") for n in prices]
        + [make_fact(n + 3, 2, 1, "2024-01-01", product_id=n) for n in (1, 2)],
    }
    duplicates_df = queries.repriced_order_duplicates(
        spark, write_tables(tmp_path, tables)
    )
    assert collect_sorted_rows(
        duplicates_df, "n_facts", "n_prices", "latest_price", "excess_money"
    ) == [(3, 2, 20, 60)]

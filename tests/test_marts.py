from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from starloom.functions.money import mean_price, round_to_type
from starloom.marts import queries, sql
from starloom.marts.craftsman_mart import (
    build_craftsman_mart,
    refresh_craftsman_mart,
)
from starloom.marts.customer_report import CUSTOMER_MART, accepted_rows, compute_report
from starloom.marts.daily_log import DAILY_LOG
from starloom.marts.export import REPORT_EXPORT, export_report
from starloom.marts.legacy_mart import (
    LEGACY_REJECTED_ROWS,
    refresh_legacy_mart,
    refreshed_rows,
)
from starloom.marts.legacy_report import compute_legacy_new_customer_rows
from starloom.model import D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT, F_ORDER, MONEY
from starloom.warehouse.star import StarSchema
from tests.support import (
    assert_matches_sql,
    make_fact,
    make_person,
    product,
    collect_sorted_rows,
    write_tables,
)

UPDATE_TIME = datetime(2023, 6, 1, 2)

# Eight orders whose expected reports were calculated by hand.
SHOP_TABLES = {
    D_CUSTOMER: [make_person("customer", customer_id) for customer_id in (1, 2, 3)],
    D_CRAFTSMAN: [make_person("craftsman", craftsman_id) for craftsman_id in (1, 2, 3)],
    D_PRODUCT: [
        product(1, "100", "toys"),
        product(2, "45", "toys"),
        product(3, "200", "decor"),
        product(4, "80", "decor"),
        product(5, "25", "toys"),
        product(6, "60", "decor"),
        product(7, "10", "toys"),
        product(8, "15", "decor"),
    ],
    F_ORDER: [
        make_fact(1, 1, 1, "2022-01-05", "2022-01-08", "done"),
        make_fact(2, 1, 1, "2022-01-10", "2022-01-14", "done"),
        make_fact(3, 1, 2, "2022-01-20", None, "delivery"),
        make_fact(4, 1, 2, "2022-02-02", None, "created"),
        make_fact(5, 2, 1, "2022-01-07", None, "in progress"),
        make_fact(6, 2, 1, "2022-02-11", "2022-02-12", "done"),
        make_fact(7, 3, 3, "2022-01-03", None, None),
        make_fact(8, 3, 3, "2022-01-04", None, "created"),
    ],
}

MART_KEY = CUSTOMER_MART.natural_key
MEASURE_COLUMNS = CUSTOMER_MART.columns[6:-1]


@pytest.fixture
def shop(spark, tmp_path):
    """Return a factory that builds a star schema from ``SHOP_TABLES``, upserting changes by id."""
    versions = count()

    def build_star(changes=None):
        tables = {}
        for table, rows in SHOP_TABLES.items():
            rows_by_id = {
                row[table.id_column]: row
                for row in rows + (changes or {}).get(table, [])
            }
            tables[table] = rows_by_id.values()
        return StarSchema.at(
            spark, write_tables(tmp_path / f"shop{next(versions)}", tables)
        )

    return build_star


def test_delta_extract_is_independent_of_session_time_zone(spark, hostile, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    assert_matches_sql(
        queries.delta_extract(spark, hostile), hostile, sql.CHANGED_ORDERS
    )


def test_report_matches_hand_calculated_values(shop):
    assert collect_sorted_rows(compute_report(shop()), *MART_KEY, *MEASURE_COLUMNS) == [
        (1, "2022-01", 345, 35, 3, 115, 3.5, "toys", 1, 2, 1, 0, 0, 1),
        (1, "2022-02", 80, 8, 1, 80, None, "decor", 2, 0, 1, 1, 0, 0),
        (2, "2022-01", 25, 3, 1, 25, None, "toys", 1, 0, 1, 0, 1, 0),
        (2, "2022-02", 60, 6, 1, 60, 1, "decor", 1, 1, 0, 0, 0, 0),
        (3, "2022-01", 25, 3, 2, 12.5, None, "decor", 3, 0, 1, 1, 0, 0),
    ]


def test_legacy_report_matches_hand_calculated_values(shop):
    assert collect_sorted_rows(
        compute_legacy_new_customer_rows(shop()), *MART_KEY, *MEASURE_COLUMNS
    ) == [
        (1, "2022-01", 130.5, 15, 2, 72.5, 3.5, "toys", 1, 2, 0, 0, 0, 0),
        (2, "2022-01", 22.5, 3, 1, 25, None, "toys", 1, 0, 1, 0, 1, 0),
        (2, "2022-02", 54, 6, 1, 60, 1, "toys", 1, 1, 0, 0, 0, 0),
        (3, "2022-01", 22.5, 3, 2, 12.5, None, "decor", 3, 0, 1, 1, 0, 0),
        (3, "2022-01", 22.5, 3, 2, 12.5, None, "toys", 3, 0, 1, 1, 0, 0),
    ]


def test_mean_just_below_half_cent_is_not_double_rounded(spark):
    prices_df = spark.range(20_001).selectExpr(
        "cast(id % 2 / 100 AS decimal(15,2)) AS product_price"
    )
    mean = mean_price(F.sum("product_price"), F.count("product_price"))
    assert collect_sorted_rows(prices_df.agg(round_to_type(mean, MONEY))) == [
        (Decimal("0.00"),)
    ]


def test_legacy_mart_replaces_existing_customers_and_logs_every_run(store, shop):
    null_name_changes = {D_CUSTOMER: [make_person("customer", 3, customer_name=None)]}
    initial = refresh_legacy_mart(
        shop(null_name_changes), store, date(2023, 2, 1), covered=date(2023, 2, 1)
    )
    assert (
        collect_sorted_rows(initial.read(LEGACY_REJECTED_ROWS), "reasons")
        == [("null:customer_name",)] * 2
    )

    updated_star = shop(
        {
            D_CUSTOMER: [
                make_person("customer", n, load_dttm=UPDATE_TIME) for n in (2, 3)
            ]
        }
    )
    refreshed = refresh_legacy_mart(updated_star, store, date(2023, 7, 1))
    # Counting only the changed orders, craftsman 1's two product types are tied.
    assert collect_sorted_rows(
        refreshed_rows(initial, refreshed), *MART_KEY, "top_product_category", "action"
    ) == [
        (1, "2022-01", "toys", "kept"),
        (2, "2022-01", "decor", "replaced"),
        (2, "2022-01", "toys", "replaced"),
        (2, "2022-02", "decor", "replaced"),
        (2, "2022-02", "toys", "replaced"),
        (3, "2022-01", "decor", "inserted"),
        (3, "2022-01", "toys", "inserted"),
    ]
    assert refreshed.read(LEGACY_REJECTED_ROWS).isEmpty()
    assert collect_sorted_rows(
        refreshed.read(DAILY_LOG), "delta_orders", "load_dttm"
    ) == [
        (4, UPDATE_TIME.date()),
        (8, date(2023, 2, 1)),
    ]


def test_export_overwrites_previous_export_and_writes_sorted_files(
    spark, store, shop, small, configure
):
    export_report(accepted_rows(compute_report(shop())), store)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    report_df = accepted_rows(compute_report(StarSchema.at(spark, small)))
    partition_dirs = export_report(report_df, store).folders(REPORT_EXPORT)

    files = [
        file
        for directory in partition_dirs
        for file in sorted(Path(directory).glob("*.parquet"))
    ]
    assert (
        len(files)
        > len(partition_dirs)
        == report_df.select("report_period").distinct().count()
    )
    positions = [
        p for file in files for p in pq.ParquetFile(file).read()["position"].to_pylist()
    ]
    assert positions == list(range(1, report_df.count() + 1))

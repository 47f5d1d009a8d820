import pyarrow.parquet as pq
import pytest

from starloom import model
from starloom.model import ORDER_RECORDS, SRC1_ORDERS, SRC3_CUSTOMERS
from starloom.sources import queries, sql
from starloom.sources.delimited import (
    CSV_OPTIONS,
    ingest_delivery,
    malformed_rows_table,
)
from starloom.sources.records import distinct_records, read_extracts, stage_records
from starloom.sources.screening import QUARANTINED_RECORDS, validate_staged_records
from starloom.storage.columns import SchemaError
from starloom.storage.locations import ParquetFolder
from starloom.table import Table, column
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    by_name,
    create_df,
    record,
    collect_sorted_rows,
    write_tables,
)

PRICES = Table(
    "prices",
    (
        column("id", model.BIGINT),
        column("label", model.TEXT),
        column("day", model.DATE),
        column("price", model.MONEY),
    ),
)


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.wide_source_records, sql.WIDE_RECORDS),
        (queries.two_table_source_records, sql.TWO_TABLE_RECORDS),
        (queries.normalized_source_records, sql.NORMALIZED_RECORDS),
        (queries.external_source_records, sql.EXTERNAL_RECORDS),
        (queries.stage_order_records, sql.DISTINCT_RECORDS),
        (queries.validate_order_records, sql.QUARANTINED_RECORDS),
    ],
    ids=by_name,
)
def test_query_matches_reference_sql(spark, location, query, expected):
    assert_matches_sql(query(spark, location), location, expected)


def test_staging_deduplicates_records_across_sources(spark, tmp_path):
    tables = read_extracts(spark, write_tables(tmp_path / "none", {}))
    location = write_tables(
        tmp_path / "all", {table: [record()] * 2 for table in tables}
    )
    staged_df = distinct_records(read_extracts(spark, location))
    assert collect_sorted_rows(staged_df) == [
        tuple(record()[name] for name in ORDER_RECORDS.columns)
    ]


def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path):
    customers = to_arrow_table(SRC3_CUSTOMERS, [record()]).drop_columns(
        ["customer_email"]
    )
    customers = customers.set_column(
        0, "customer_id", customers["customer_id"].cast("string")
    )
    pq.write_table(customers, tmp_path / "src3_customers.parquet")
    with pytest.raises(
        SchemaError, match="customer_id should be bigint.*customer_email.*missing"
    ):
        read_extracts(spark, str(tmp_path), [SRC3_CUSTOMERS])


def test_staging_overwrites_previous_run(spark, store, small, tmp_path):
    for location in (
        small,
        write_tables(tmp_path / "next", {SRC1_ORDERS: [record(5)]}),
    ):
        draft = store.draft()
        stage_records(draft, read_extracts(spark, location))
        draft.publish()
    assert collect_sorted_rows(store.snapshot().read(ORDER_RECORDS), "order_id") == [
        (5,)
    ]


def test_every_staged_record_is_valid_or_quarantined(spark, store, hostile):
    draft = store.draft()
    staged_df = stage_records(draft, read_extracts(spark, hostile))
    valid_df = validate_staged_records(draft)
    quarantined_df = draft.read(QUARANTINED_RECORDS).drop("reasons")
    assert not valid_df.isEmpty()
    assert collect_sorted_rows(valid_df.union(quarantined_df)) == collect_sorted_rows(
        staged_df
    )


def test_edge_case_strings_round_trip_through_csv(spark, store, tmp_path):
    # Synthetic edge-case values.
    labels = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b',
        "\\",
        'a\\"',
        "\\N",
        "null",
        "#x",
        ",",
        "\t",
    ]
    labels += [
        "\n",
        "\r",
        "a\r",
        "a\r\nb",
        "\n\n",
        "\x00",
        "﻿a",
        "Ёж \U0001f994",
        "y" * 2_000_000,
    ]
    source_df = create_df(
        spark,
        "id bigint, label string, day date, price decimal(15,2)",
        [(row_id, label, None, None) for row_id, label in enumerate(labels)]
        + [(None,) * 4],
    )
    source_df.write.options(**CSV_OPTIONS).csv(str(tmp_path / "delivery"))
    snapshot = ingest_delivery(store, PRICES, str(tmp_path / "delivery"))
    assert collect_sorted_rows(snapshot.read(PRICES)) == collect_sorted_rows(source_df)


def test_ingested_extract_can_be_read_as_source(spark, store, hostile, tmp_path):
    source_df = ParquetFolder(spark, hostile).read(SRC1_ORDERS)
    source_df.repartition(3).write.options(**CSV_OPTIONS).csv(
        str(tmp_path / "delivery")
    )
    ingest_delivery(store, SRC1_ORDERS, str(tmp_path / "delivery"))
    assert collect_sorted_rows(
        read_extracts(spark, store.root, [SRC1_ORDERS])[SRC1_ORDERS]
    ) == collect_sorted_rows(source_df)


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_malformed_rows_are_quarantined_with_content_and_file_name(
    store, tmp_path, line_ending
):
    # Synthetic rows; all but the first data row are deliberately malformed.
    lines = [
        "id,label,day,price",
        "1,good,2024-02-29,1.500",
        '2,comma,2024-02-29,"1,5"',
        "3,fraction,2024-02-29,1.005",
        "4,overflow,2024-02-29,10000000000000",
        "5.5,two faults,2023-02-29,1",
        "6,short",
        "7,long,2024-02-29,1,extra",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "monday.csv").write_bytes(
        line_ending.join([*lines, ""]).encode()
    )
    snapshot = ingest_delivery(store, PRICES, str(tmp_path / "in"), line_ending)

    assert collect_sorted_rows(snapshot.read(PRICES), "label") == [("good",)]
    malformed_df = snapshot.read(malformed_rows_table(PRICES))
    malformed_rows = collect_sorted_rows(
        malformed_df, "reasons", "file_name", "content"
    )
    assert [row[0] for row in malformed_rows] == ["field_count"] * 2 + ["id,day"] + [
        "price"
    ] * 3
    assert {row[1] for row in malformed_rows} == {"monday.csv"}
    assert (
        "6,short" in malformed_rows[0][2]
        and '"day":"2023-02-29"' in malformed_rows[2][2]
    )


def test_header_mismatch_fails_ingestion(store, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("id,day,label,price\n1,,,\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        ingest_delivery(store, PRICES, str(tmp_path / "in"))
    assert store.snapshot().version == 0

from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path
from shutil import copy

import pytest

from starloom.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    DIMENSIONS,
    F_ORDER,
    ORDER_FEED,
    SRC1_ORDERS,
    WAREHOUSE_TABLES,
)
from starloom.operators.constraints import ConstraintError
from starloom.plans.drills import run_with_injected_failure
from starloom.sources.records import SOURCES, SourceLocation
from starloom.sources.screening import QUARANTINED_RECORDS
from starloom.storage.locations import read_tables
from starloom.warehouse import queries, sql
from starloom.warehouse.load import (
    CHANGE_LOG,
    DIMENSIONS_WRITTEN,
    FACTS_WRITTEN,
    import_warehouse,
    load_warehouse,
    create_scratch_warehouse,
)
from starloom.warehouse.merging import ConflictError, LoadRules
from starloom.warehouse.repair import (
    MERGED_FACTS,
    MERGED_MEMBERS,
    purge_keyless_members,
    repair_duplicates,
)
from starloom.warehouse.star import StarSchema
from starloom.warehouse.versioned import (
    QUARANTINED_MESSAGES,
    read_denormalized_orders,
    load_versioned,
)
from tests.support import (
    ALL_TABLES,
    INITIAL_LOAD_TIME,
    assert_matches_sql,
    by_name,
    make_fact,
    make_person,
    record,
    collect_sorted_rows,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 3, day, 2) for day in (3, 4, 5))


@pytest.fixture
def load(spark, store, tmp_path):
    """Return a function that loads order records into the test warehouse."""
    delivery_ids = count()

    def run_load(load_time, *records, **rules):
        sources = write_tables(
            tmp_path / f"delivery{next(delivery_ids)}", {SRC1_ORDERS: records}
        )
        return load_warehouse(spark, sources, store.root, load_time, LoadRules(**rules))

    return run_load


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.resolve_order_keys, sql.RESOLVED_RECORDS),
        (queries.warehouse_load_changed_only, sql.OVERWRITTEN_VALUES),
        (queries.warehouse_load_screened, sql.SCREENED_LOAD_ACTION_COUNTS),
        (queries.keyless_member_purge, sql.PURGEABLE_MEMBERS),
        (queries.assign_surrogate_keys, sql.NEW_CUSTOMERS_WITH_IDS),
        (queries.dimension_duplicate_repair, sql.REPAIRED_FACTS),
    ],
    ids=by_name,
)
def test_query_matches_reference_sql(spark, location, query, expected):
    assert_matches_sql(query(spark, location), location, expected)


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.merge_dim_craftsman, sql.MERGED_CRAFTSMEN),
        (queries.merge_dim_customer, sql.MERGED_CUSTOMERS),
        (queries.merge_dim_product, sql.MERGED_PRODUCTS),
        (queries.merge_fact_order, sql.MERGED_FACTS),
        (queries.warehouse_load, sql.LOADED_FACTS),
    ],
    ids=by_name,
)
def test_upsert_matches_reference_sql_and_assigns_higher_ids_to_new_rows(
    spark, location, query, expected
):
    result_df = query(spark, location)
    id_column, stored_id_column = result_df.columns[:2]
    assert_matches_sql(result_df, location, expected, generated=[id_column])

    id_pairs = collect_sorted_rows(result_df, id_column, stored_id_column)
    assert len(dict(id_pairs)) == len(id_pairs)
    existing_id_pairs = [
        (new_id, new_id) for new_id, old_id in id_pairs if old_id is not None
    ]
    assert id_pairs[: len(existing_id_pairs)] == existing_id_pairs


def test_initial_load_matches_reference_sql_and_assigns_one_id_per_natural_key(
    spark, location
):
    result_df = queries.warehouse_first_load(spark, location)
    id_columns = [table.id_column for table in WAREHOUSE_TABLES]
    assert_matches_sql(
        result_df, location, sql.INITIAL_LOAD_ORDERS, generated=id_columns
    )
    for table in DIMENSIONS.values():
        members = set(
            collect_sorted_rows(result_df, table.id_column, *table.natural_key)
        )
        assert (
            len(members)
            == len({row[0] for row in members})
            == len({row[1:] for row in members})
        )


def test_each_source_can_have_its_own_location_and_table_names(
    spark, hostile, tmp_path
):
    sources = {}
    for source in SOURCES:
        table_names = {table.name: f"table{i}" for i, table in enumerate(source.tables)}
        sources[source.name] = SourceLocation(str(tmp_path / source.name), table_names)
        (tmp_path / source.name).mkdir()
        for logical_name, physical_name in table_names.items():
            copy(
                f"{hostile}/{logical_name}.parquet",
                tmp_path / source.name / f"{physical_name}.parquet",
            )
    job = partial(
        load_warehouse, spark, sources, create_scratch_warehouse(spark, hostile).root
    )
    result = job(queries.DEFAULT_LOAD_TIMESTAMP)
    assert_matches_sql(
        result.facts(), hostile, sql.LOADED_FACTS, generated=["order_id"]
    )
    assert job(queries.DEFAULT_LOAD_TIMESTAMP).load == result.load


def test_customer_history_matches_reference_sql_with_stable_ids(spark, location):
    result_df = queries.customer_history(spark, location)
    assert_matches_sql(
        result_df, location, sql.ADDRESS_HISTORY, generated=["customer_id"]
    )
    customers = set(
        collect_sorted_rows(
            result_df, "customer_id", "stored_id", *D_CUSTOMER.natural_key
        )
    )
    assert len(customers) == len({row[0] for row in customers})
    assert len(customers) == result_df.filter("version = 1").count()


def test_versioned_load_matches_reference_sql(spark, location):
    result_df = queries.versioned_order_load(spark, location)
    assert_matches_sql(
        result_df, location, sql.LATEST_ORDER_VERSIONS, generated=["order_id"]
    )


def test_versioned_load_preserves_ids_ignores_stale_updates_and_applies_each_delivery_once(
    spark, store, tmp_path
):
    def make_message(delivered_at, updated_at, order_id=1, **overrides):
        timestamps = {"delivered_at": delivered_at, "updated_at": updated_at}
        return record(order_id, **overrides, **timestamps, source="ext")

    initial_messages = [
        make_message(MONDAY, MONDAY),
        make_message(MONDAY, MONDAY, None, product_price=None),
    ]
    later_messages = [
        make_message(
            TUESDAY, TUESDAY, product_price=Decimal(12), order_status="created"
        ),
        make_message(WEDNESDAY, MONDAY, order_status="done"),
        make_message(WEDNESDAY, MONDAY, 2),
    ]
    rows_per_load = []
    for name, messages in (
        ("first", initial_messages),
        ("all", initial_messages + later_messages),
    ):
        location = write_tables(tmp_path / name, {ORDER_FEED: messages})
        snapshot = load_versioned(*read_tables(spark, location, ORDER_FEED), store)
        columns = ("source_order_id", "product_price", "order_status", "order_id")
        rows_per_load.append(
            collect_sorted_rows(read_denormalized_orders(snapshot), *columns)
        )
    assert [row[:3] for row in rows_per_load[1]] == [
        (1, 12, "created"),
        (2, 10, "created"),
    ]
    assert rows_per_load[0][0][3] == rows_per_load[1][0][3] and snapshot.version == 3
    reasons = collect_sorted_rows(snapshot.read(QUARANTINED_MESSAGES), "reasons")
    assert reasons == [("null:order_id,null:product_price",)]


def test_sources_and_existing_warehouse_can_be_read_from_catalog(spark, hostile):
    for table in ALL_TABLES:
        df = spark.read.parquet(f"{hostile}/{table.name}.parquet")
        df.createOrReplaceGlobalTempView(table.name)
    facts_df = queries.warehouse_load(spark, "catalog:global_temp")
    assert_matches_sql(facts_df, hostile, sql.LOADED_FACTS, generated=["order_id"])
    star = StarSchema.at(spark, "catalog:global_temp")
    assert collect_sorted_rows(star.orders()) == collect_sorted_rows(
        StarSchema.at(spark, hostile).orders()
    )


def test_second_load_updates_matched_rows_and_preserves_unmatched_rows(load):
    done_fields = {"order_status": "done", "order_completion_date": date(2024, 3, 9)}
    null_key_record = record(3, customer_email=None)
    first = load(
        MONDAY,
        record(1, **done_fields),
        record(2, **make_person("customer", 2)),
        null_key_record,
    ).warehouse
    new_address = {"customer_address": "1 Ash Road"}
    repriced_record = record(1, product_price=Decimal("12.00"), **new_address)
    second = load(TUESDAY, record(1, **new_address), repriced_record, null_key_record)

    columns = ("action", "product_price", "order_completion_date", "load_dttm")
    assert collect_sorted_rows(second.facts(), *columns) == [
        ("inserted", 12, None, TUESDAY),
        ("kept", 10, None, MONDAY),
        ("updated", 10, None, TUESDAY),
    ]
    assert collect_sorted_rows(
        second.warehouse.read(D_CUSTOMER), "customer_email", "customer_address"
    ) == [
        (None, "1 Mill Lane"),
        (None, "1 Mill Lane"),
        ("customer1@example.com", "1 Ash Road"),
        ("customer2@example.com", "2 Mill Lane"),
    ]
    for table in WAREHOUSE_TABLES:
        key_columns = (table.id_column, *table.natural_key)
        keys_after = collect_sorted_rows(second.warehouse.read(table), *key_columns)
        assert set(collect_sorted_rows(first.read(table), *key_columns)) <= set(
            keys_after
        )


def test_load_rewrites_only_affected_month_partitions(load):
    first = load(
        MONDAY, record(1), record(2, order_created_date=date(2024, 4, 1))
    ).warehouse
    second = load(
        TUESDAY, record(1, order_status="delivery"), record(3, order_created_date=None)
    )
    assert second.warehouse.folders(F_ORDER, ["2024-04"]) == first.folders(
        F_ORDER, ["2024-04"]
    )
    assert collect_sorted_rows(
        second.facts(), "order_created_date", "order_status", "action"
    ) == [
        (None, "created", "inserted"),
        (date(2024, 3, 5), "delivery", "updated"),
        (date(2024, 4, 1), "created", "kept"),
    ]


def test_new_members_and_orders_are_appended_without_rewriting_files(load):
    first = load(MONDAY, record()).warehouse
    new_member_fields = (
        make_person("customer", 2)
        | make_person("craftsman", 2)
        | {"product_name": "another"}
    )
    second = load(TUESDAY, record(2, **new_member_fields)).warehouse
    for table in WAREHOUSE_TABLES:
        assert set(first.folders(table)) < set(second.folders(table))
        assert second.read(table).count() == 2


def test_changed_only_reload_of_same_sources_preserves_existing_folders(spark, small):
    job = partial(
        load_warehouse, spark, small, create_scratch_warehouse(spark, small).root
    )
    first, second = (
        job(load_time, LoadRules(changed_only=True)).warehouse
        for load_time in (MONDAY, TUESDAY)
    )
    for table in WAREHOUSE_TABLES:
        assert set(first.folders(table)) <= set(second.folders(table))


def test_changed_only_load_timestamps_and_logs_only_changed_rows(load):
    load(MONDAY, record(), changed_only=True)
    second = load(TUESDAY, record(order_status="delivery"), changed_only=True)
    changes = collect_sorted_rows(
        second.changes(), "column_name", "old_value", "new_value"
    )
    assert changes == [("order_status", "created", "delivery")]
    third = load(WEDNESDAY, record(order_status="delivery"), changed_only=True)
    assert third.changes().isEmpty()
    assert collect_sorted_rows(
        third.warehouse.read(CHANGE_LOG), "load_id", "load_dttm"
    ) == [(2, TUESDAY)]
    assert collect_sorted_rows(third.warehouse.read(F_ORDER), "load_dttm") == [
        (TUESDAY,)
    ]
    assert collect_sorted_rows(third.warehouse.read(D_PRODUCT), "load_dttm") == [
        (MONDAY,)
    ]


def test_strict_load_rejects_conflicting_records(load, store):
    with pytest.raises(ConflictError, match="d_customer"):
        load(MONDAY, record(1), record(2, customer_address="1 Ash Road"), strict=True)
    assert store.snapshot().version == 0
    assert load(MONDAY, record(1), record(2), strict=True).facts().count() == 1


def test_load_with_validation_quarantines_invalid_records(load):
    result = load(MONDAY, record(1), record(2, product_price=Decimal(-1)), screen=True)
    assert collect_sorted_rows(result.facts(), "product_price") == [(10,)]
    assert collect_sorted_rows(
        result.warehouse.read(QUARANTINED_RECORDS), "reasons"
    ) == [("negative_price",)]


def test_load_is_idempotent_and_rejects_invalid_load_times(spark, store, load):
    first = load(TUESDAY, record(customer_email=None))
    rerun = load_warehouse(spark, first.load.origin, store.root, TUESDAY)
    assert rerun.load == first.load and store.snapshot().version == 1
    for load_time in (MONDAY, TUESDAY, WEDNESDAY.replace(tzinfo=UTC)):
        with pytest.raises(ValueError, match="load time"):
            load(load_time, record())


@pytest.mark.parametrize("step", [DIMENSIONS_WRITTEN, FACTS_WRITTEN])
def test_interrupted_load_publishes_nothing_and_resumes_with_same_result(
    spark, store, hostile, step
):
    imported = import_warehouse(store, hostile)
    job = partial(load_warehouse, spark, hostile, store.root, MONDAY)
    assert run_with_injected_failure(step, job)
    assert store.snapshot().contents == imported.contents

    steps = []
    resumed = job(on_step=steps.append).warehouse
    assert steps == [FACTS_WRITTEN]
    uninterrupted = load_warehouse(
        spark, hostile, create_scratch_warehouse(spark, hostile).root, MONDAY
    )
    for table in WAREHOUSE_TABLES:
        assert collect_sorted_rows(resumed.read(table)) == collect_sorted_rows(
            uninterrupted.warehouse.read(table)
        )


def test_surrogate_key_of_deleted_member_is_not_reused(store, load, tmp_path):
    exported_tables = {
        D_CRAFTSMAN: [make_person("craftsman", 5)],
        F_ORDER: [make_fact(1, 1, 10**9, "2024-01-01")],
    }
    import_warehouse(store, write_tables(tmp_path / "exported", exported_tables))
    existing_row, new_row = collect_sorted_rows(
        load(MONDAY, record()).warehouse.read(D_CRAFTSMAN), "craftsman_id"
    )
    assert existing_row == (5,) and new_row > (10**9,)
    with pytest.raises(ValueError, match="already holds tables"):
        import_warehouse(store, str(tmp_path / "exported"))


def test_import_rejects_warehouse_with_duplicate_ids(store, tmp_path):
    export_path = write_tables(
        tmp_path / "exported", {D_CUSTOMER: [make_person("customer", 1)] * 2}
    )
    with pytest.raises(ConstraintError, match="d_customer.customer_id has 1 repeats"):
        import_warehouse(store, export_path)
    assert store.snapshot().version == 0


def test_load_upserts_into_exported_tables_in_target_folder(store, load):
    write_tables(
        Path(store.root),
        {D_CUSTOMER: [make_person("customer", 1), make_person("customer", 7)]},
    )
    customers_df = load(MONDAY, record()).warehouse.read(D_CUSTOMER)
    assert collect_sorted_rows(customers_df, "customer_id", "load_dttm") == [
        (1, MONDAY),
        (7, INITIAL_LOAD_TIME),
    ]


def test_repair_accounts_for_every_member_and_is_idempotent(store, hostile):
    imported = import_warehouse(store, hostile)
    repaired = repair_duplicates(store)
    merged_members = collect_sorted_rows(repaired.read(MERGED_MEMBERS))
    for table in DIMENSIONS.values():
        id_mapping = {
            (old_id,): (new_id,)
            for name, old_id, new_id in merged_members
            if name == table.name
        }
        remaining_ids = collect_sorted_rows(repaired.read(table), table.id_column)
        assert id_mapping and set(id_mapping.values()) <= set(remaining_ids)
        assert sorted([*remaining_ids, *id_mapping]) == collect_sorted_rows(
            imported.read(table), table.id_column
        )

    rerun = repair_duplicates(store)
    assert rerun.read(MERGED_MEMBERS).isEmpty() and rerun.read(MERGED_FACTS).isEmpty()


def test_purge_removes_only_null_key_members_without_orders(store, tmp_path):
    null_key_customers = [
        make_person("customer", customer_id, customer_email=None)
        for customer_id in (1, 2)
    ]
    exported_tables = {
        D_CUSTOMER: [*null_key_customers, make_person("customer", 3)],
        F_ORDER: [make_fact(1, 1, 1, None)],
    }
    import_warehouse(store, write_tables(tmp_path / "exported", exported_tables))
    assert collect_sorted_rows(
        purge_keyless_members(store).read(D_CUSTOMER), "customer_id"
    ) == [(1,), (3,)]

"""Check how many rows and bytes the jobs shuffle when no table is small enough to broadcast."""

from datetime import datetime
from hashlib import shake_128

import pytest
from pyspark.sql import functions as F
from starloom.marts.craftsman_mart import (
    CRAFTSMAN_MART,
    CRAFTSMAN_MART_LOG,
    build_craftsman_mart,
    refresh_craftsman_mart,
)
from starloom.marts.customer_report import CUSTOMER_MART, compute_report
from starloom.marts.export import REPORT_EXPORT, export_report
from starloom.marts.legacy_mart import LEGACY_MART, refresh_legacy_mart
from starloom.marts.legacy_report import compute_legacy_new_customer_rows
from starloom.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    F_ORDER,
    ORDER_RECORDS,
    SRC1_ORDERS,
)
from starloom.operators.constraints import (
    ConstraintError,
    TableWrite,
    count_distinct_ids,
    enforce_constraints,
)
from starloom.operators.keysets import MAX_BITMAPS, KeySet
from starloom.operators.merge import upsert
from starloom.sources.records import read_extracts, stage_records
from starloom.sources.screening import QUARANTINED_RECORDS
from starloom.storage.scratch import ScratchDir
from starloom.streaming.feeds import read_feed, run_stream
from starloom.streaming.reports import customer_report_stream
from starloom.table import Table
from starloom.warehouse.load import load_warehouse, create_scratch_warehouse
from starloom.warehouse.merging import Load, LoadRules, merge_rows, resolve_keys
from starloom.warehouse.repair import repair_duplicates
from starloom.warehouse.star import StarSchema
from tests.support import (
    INITIAL_LOAD_TIME,
    make_fact,
    create_df,
    make_person,
    product,
    record,
    collect_sorted_rows,
    write_tables,
)
from tests.tasks import recording

NUM_FACTS = 6000
TEXT_BYTES = 1000
UPDATE_TIME = datetime(2025, 1, 1)


def incompressible_text(seed) -> str:
    """Generate text that resists compression, so every shuffle of it shows up in the metrics."""
    return shake_128(str(seed).encode()).hexdigest(TEXT_BYTES // 2)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a warehouse of 600 customers, each with one order per month for ten months."""
    tables = {
        D_CUSTOMER: [
            make_person("customer", n, customer_address=incompressible_text(n))
            for n in range(600)
        ],
        D_CRAFTSMAN: [
            make_person("craftsman", n, craftsman_address=incompressible_text(n))
            for n in range(499)
        ],
        D_PRODUCT: [product(n) for n in range(499)],
        F_ORDER: [
            make_fact(n, n % 600, n % 499, f"2022-{n // 600 + 1:02}-05", "2022-12-01")
            | {"product_id": n * 7 % 499}
            for n in range(NUM_FACTS)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture
def recorded(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return recording(spark, tmp_path / "log")


def test_report_shuffles_each_order_once_for_all_measures(spark, shop, recorded):
    report_df = compute_report(StarSchema.at(spark, shop))
    with recorded as metrics:
        assert len(collect_sorted_rows(report_df)) == NUM_FACTS
    # The three dimension joins add one shuffle each.
    assert metrics.rows_shuffled() < 4.5 * NUM_FACTS
    assert collect_sorted_rows(report_df.agg(F.sum("count_order"))) == [(NUM_FACTS,)]


def touch_half_of_orders(star: StarSchema) -> StarSchema:
    """Return the star schema with ``load_dttm`` updated on the orders of every second customer."""
    load_time = F.when(
        F.col("customer_id") % 2 == 0, F.lit(UPDATE_TIME).cast("timestamp_ntz")
    )
    return star.with_facts(
        star.facts.withColumn("load_dttm", F.coalesce(load_time, "load_dttm"))
    )


@pytest.mark.parametrize("max_bitmaps", [MAX_BITMAPS, 1])
def test_key_set_is_exact_for_sparse_ids(spark, max_bitmaps):
    ids = [None, -(2**63), -513, -512, -1, 0, 1, 63, 64, 511, 512, 2**40, 2**63 - 1]
    pairs = [(key_id, period) for key_id in ids for period in (None, "", "a")]
    df, keys_df = (
        create_df(spark, "id bigint, period string", rows)
        for rows in (pairs, pairs[::2])
    )
    key_set = KeySet.of(keys_df, ScratchDir(spark), max_bitmaps)
    assert collect_sorted_rows(key_set.inside(df)) == pairs[::2]
    assert collect_sorted_rows(key_set.outside(df)) == pairs[1::2]


def test_micro_batch_does_not_shuffle_mart_rows(spark, shop, store, recorded, tmp_path):
    star = StarSchema.at(spark, shop)
    feeds_path = str(tmp_path / "feeds")

    def ingest_batch(condition):
        star.facts.filter(condition).write.parquet(
            f"{feeds_path}/{F_ORDER.name}", mode="append"
        )
        run_stream(
            customer_report_stream(
                star.with_facts(read_feed(spark, feeds_path, F_ORDER)), store
            )
        )

    ingest_batch("order_id % 7 > 0")
    with recorded as metrics:
        ingest_batch("order_id % 7 = 0")
    assert store.snapshot().read(CUSTOMER_MART).count() == NUM_FACTS
    assert metrics.bytes_shuffled() < NUM_FACTS * TEXT_BYTES / 2


def test_upsert_shuffles_only_update_candidates(spark, shop, recorded):
    target_df = StarSchema.at(spark, shop).facts.drop("load_dttm", "load_id")
    changes_df = target_df.filter("order_id < 3").select(
        *F_ORDER.natural_key, *F_ORDER.attributes
    )
    changes_df = changes_df.withColumns(
        {"order_status": F.lit("done"), "is_new": F.lit(False)}
    )
    with recorded as metrics:
        merged = collect_sorted_rows(
            upsert(F_ORDER, target_df, changes_df, NUM_FACTS, {}),
            "order_id",
            "order_status",
        )
    assert merged == [(n, "done" if n < 3 else "created") for n in range(NUM_FACTS)]
    assert metrics.rows_shuffled() < 100


def test_merged_dimension_lookup_does_not_shuffle_natural_keys(spark, shop, recorded):
    draft = create_scratch_warehouse(spark, shop).draft()
    long_name = F.col("customer_address")
    draft.write(
        D_CUSTOMER, draft.read(D_CUSTOMER).withColumn("customer_name", long_name)
    )
    records_df = ScratchDir(spark).materialize(StarSchema.of(draft).orders())
    with recorded as metrics:
        resolved = collect_sorted_rows(
            resolve_keys(records_df, draft, merged=True), *F_ORDER.natural_key
        )
    assert resolved == collect_sorted_rows(records_df, *F_ORDER.natural_key)
    assert metrics.bytes_shuffled() < NUM_FACTS * TEXT_BYTES / 5


def test_resolve_keys_handles_hash_collisions(spark, shop, monkeypatch):
    snapshot = create_scratch_warehouse(spark, shop).snapshot()
    xxhash64 = F.xxhash64
    records_df = StarSchema.of(snapshot).orders()
    monkeypatch.setattr(F, "xxhash64", lambda *cols: xxhash64(*cols) % 500)
    resolved_df = resolve_keys(records_df, snapshot, merged=True)
    assert collect_sorted_rows(
        resolved_df, *F_ORDER.natural_key
    ) == collect_sorted_rows(records_df, *F_ORDER.natural_key)


def test_fact_enrichment_does_not_shuffle_craftsman_attributes_per_fact(
    spark, shop, recorded
):
    enriched_df = StarSchema.at(spark, shop).described_facts().drop("customer_address")
    with recorded as metrics:
        rows = enriched_df.collect()
    assert sorted(row.order_id for row in rows) == list(range(NUM_FACTS))
    assert all(
        row.craftsman_address == incompressible_text(row.craftsman_id) for row in rows
    )
    assert metrics.bytes_shuffled() < NUM_FACTS * TEXT_BYTES / 2.5


def test_staging_shuffles_only_duplicate_candidates(spark, store, recorded, tmp_path):
    records = [
        record(n, product_description=incompressible_text(n)) for n in range(NUM_FACTS)
    ]
    resent_records = [
        *records[:5],
        record(7, product_description="Same order, other words."),
    ]
    location = write_tables(
        tmp_path / "sources", {SRC1_ORDERS: records + resent_records}
    )
    with recorded as metrics:
        staged_df = stage_records(store.draft(), read_extracts(spark, location))
    assert staged_df.count() == staged_df.distinct().count() == NUM_FACTS + 1
    assert metrics.bytes_shuffled() < NUM_FACTS * TEXT_BYTES / 10


def test_duplicate_repair_shuffles_only_hashes_and_ids_of_unaffected_facts(
    spark, shop, recorded
):
    warehouse = create_scratch_warehouse(spark, shop)
    original_rows = collect_sorted_rows(warehouse.snapshot().read(F_ORDER))
    with recorded as metrics:
        repaired = repair_duplicates(warehouse, UPDATE_TIME)
    assert collect_sorted_rows(repaired.read(F_ORDER)) == original_rows
    assert metrics.rows_shuffled() < 4.5 * NUM_FACTS


def test_legacy_mart_write_does_not_shuffle_mart_rows(spark, shop, store, recorded):
    with recorded as metrics:
        snapshot = refresh_legacy_mart(
            StarSchema.at(spark, shop), store, UPDATE_TIME.date()
        )
    assert snapshot.read(LEGACY_MART).count() > NUM_FACTS / 4
    assert metrics.bytes_shuffled() < NUM_FACTS * TEXT_BYTES / 3


def test_legacy_report_joins_changed_orders_once(spark, shop, recorded, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    star = StarSchema.at(spark, shop)
    with recorded as metrics:
        assert not compute_legacy_new_customer_rows(star).isEmpty()
    assert metrics.rows_scanned("/f_order.parquet") == NUM_FACTS


def test_export_shuffles_rows_only_for_sorting(spark, shop, store, recorded):
    report_df = ScratchDir(spark).materialize(
        compute_report(StarSchema.at(spark, shop))
    )
    with recorded as metrics:
        exported_df = export_report(report_df, store).read(REPORT_EXPORT)
    assert collect_sorted_rows(
        exported_df.agg(F.max("position"), F.max("period_position"))
    ) == [(NUM_FACTS, 600)]
    assert metrics.rows_shuffled() < 2.5 * NUM_FACTS


@pytest.mark.parametrize("max_bitmaps", [MAX_BITMAPS, 1])
@pytest.mark.parametrize("copies", [1, 2])
def test_key_set_flags_rows_with_left_join_semantics(spark, max_bitmaps, copies):
    df = create_df(spark, "id bigint", [(None,), (-1,), (5,), (6,), (600,)])
    keys_df = create_df(spark, "id bigint", [(-1,), (600,), *[(5,)] * copies])
    flagged_df = KeySet.of(keys_df, ScratchDir(spark), max_bitmaps).marked(df, "found")
    expected = [
        (None, False),
        (-1, True),
        *[(5, True)] * copies,
        (6, False),
        (600, True),
    ]
    assert collect_sorted_rows(flagged_df) == expected


def change_one_customer_address(star: StarSchema) -> StarSchema:
    """Return the star schema with a space appended to the address of customer 8."""
    address = F.expr("concat(customer_address, if(customer_id = 8, ' ', ''))")
    return star._replace(
        customers=star.customers.withColumn("customer_address", address)
    )


def test_merge_updates_audit_columns_of_resent_rows_without_second_join(
    spark, shop, recorded
):
    draft = create_scratch_warehouse(spark, shop).draft()
    status = F.expr("if(order_id = 3, 'done', order_status)")
    resent_df = (
        draft.read(F_ORDER).filter("order_id > 0").withColumn("order_status", status)
    )
    load = Load.begin(draft, UPDATE_TIME, shop, LoadRules())
    with recorded as metrics:
        merge_rows(
            draft,
            F_ORDER,
            resent_df.select(*F_ORDER.natural_key, *F_ORDER.attributes),
            load,
        )
    expected = [
        (n, "done" if n == 3 else "created", UPDATE_TIME, 1)
        for n in range(1, NUM_FACTS)
    ]
    merged = collect_sorted_rows(
        draft.read(F_ORDER), "order_id", "order_status", "load_dttm", "load_id"
    )
    assert merged == [(0, "created", INITIAL_LOAD_TIME, None), *expected]
    assert metrics.rows_shuffled() < 4.5 * NUM_FACTS


def test_load_with_validation_writes_each_valid_record_once(spark, store, tmp_path):
    records = [record(1), record(2), record(3, order_status="lost")]
    location = write_tables(tmp_path / "sources", {SRC1_ORDERS: records})
    snapshot = load_warehouse(
        spark, location, store.root, UPDATE_TIME, LoadRules(screen=True)
    ).warehouse
    quarantined = collect_sorted_rows(
        snapshot.read(QUARANTINED_RECORDS), "order_id", "reasons"
    )
    assert quarantined == [(3, "unknown_status")]
    assert collect_sorted_rows(snapshot.read(ORDER_RECORDS), "order_id") == [(1,), (2,)]
    written_df = spark.read.parquet(
        f"{store.root}/{ORDER_RECORDS.name}", recursiveFileLookup=True
    )
    assert written_df.count() == len(records)


def test_craftsman_mart_looks_up_customers_without_shuffling_facts(
    spark, shop, store, recorded
):
    star = StarSchema.at(spark, shop)
    star = star._replace(customers=star.customers.filter("customer_id != 7"))
    with recorded as metrics:
        mart_df = build_craftsman_mart(star, store, INITIAL_LOAD_TIME).read(
            CRAFTSMAN_MART
        )
    assert collect_sorted_rows(mart_df.agg(F.sum("count_order"))) == [(NUM_FACTS - 10,)]
    assert metrics.rows_shuffled() < 3.5 * NUM_FACTS

    load_time = F.expr(
        f"if(customer_id = 8, TIMESTAMP_NTZ '{UPDATE_TIME}', customers_load_dttm)"
    )
    star = star._replace(
        customers=star.customers.withColumn("customers_load_dttm", load_time)
    )
    refreshed = refresh_craftsman_mart(star, store)
    assert collect_sorted_rows(refreshed.read(CRAFTSMAN_MART)) == collect_sorted_rows(
        mart_df
    )
    assert collect_sorted_rows(refreshed.read(CRAFTSMAN_MART_LOG)) == [
        (1, INITIAL_LOAD_TIME),
        (2, UPDATE_TIME),
    ]


def test_merge_into_empty_table_shuffles_only_to_assign_ids(
    spark, shop, store, recorded
):
    draft = store.draft()
    columns = [*D_CUSTOMER.natural_key, *D_CUSTOMER.attributes]
    draft.create(D_CUSTOMER)
    incoming_df = StarSchema.at(spark, shop).customers.select(*columns)
    with recorded as metrics:
        merge_rows(
            draft,
            D_CUSTOMER,
            incoming_df,
            Load.begin(draft, UPDATE_TIME, shop, LoadRules()),
        )
    assert collect_sorted_rows(
        draft.publish().read(D_CUSTOMER), *columns
    ) == collect_sorted_rows(incoming_df)
    assert metrics.rows_shuffled() < 1.1 * incoming_df.count()


def test_id_uniqueness_check_does_not_shuffle_one_row_per_id(spark, shop, recorded):
    with recorded as metrics:
        snapshot = create_scratch_warehouse(spark, shop).snapshot()
    assert snapshot.last_id(F_ORDER) == NUM_FACTS - 1
    assert metrics.rows_shuffled() < NUM_FACTS / 10


@pytest.mark.parametrize("last", [-1, 63, 64, 2**63 - 1])
def test_id_checks_are_exact_at_bitmap_word_boundaries(spark, last):
    table = Table("ids", F_ORDER.fields[:1], id_column="order_id")
    ids_df = create_df(spark, "order_id bigint", [(-(2**63),), (last - 1,), (last,)])
    duplicate_df = ids_df.filter(F.col("order_id") == last)
    empty_df = table.empty(spark)
    assert enforce_constraints({table: TableWrite(ids_df, empty_df, None, 0)}) == {
        table: last
    }
    for written_df, retained_df in [
        (ids_df.union(duplicate_df), None),
        (duplicate_df, ids_df),
    ]:
        with pytest.raises(ConstraintError, match="has 1 repeats"):
            enforce_constraints(
                {table: TableWrite(written_df, empty_df, retained_df, last)}
            )
    assert collect_sorted_rows(
        spark.range(1).select(
            count_distinct_ids(ids_df.union(duplicate_df), "order_id")
        )
    ) == [(3,)]

"""Query plan properties that determine whether the jobs scale to large, skewed tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.analytics import queries as analytics
from starloom.marts import queries as marts
from starloom.marts.craftsman_mart import build_craftsman_mart, refresh_craftsman_mart
from starloom.marts.customer_report import compute_report
from starloom.model import D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT, MEMBER_IDS
from starloom.operators.combine import join_salted, join_aggregated
from starloom.operators.merge import (
    detect_changes,
    greatest_per_key,
    update_from,
    semi_join_keys,
)
from starloom.warehouse.star import StarSchema
from tests.support import (
    connect_duckdb,
    make_person,
    product,
    collect_sorted_rows,
    write_tables,
)
from tests.tasks import recording

NUM_FACTS = 90_000
RECENT_LOAD_TIME = datetime(2024, 12, 1)


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Build a warehouse where one product, craftsman and customer each have a third of the facts.

    One low-volume customer has a load time later than the default watermark.
    """
    warehouse_dir = tmp_path_factory.mktemp("skewed")
    customers = [make_person("customer", customer_id) for customer_id in range(6000)]
    customers[7]["load_dttm"] = RECENT_LOAD_TIME
    dimensions = {
        D_CUSTOMER: customers,
        D_CRAFTSMAN: [
            make_person("craftsman", craftsman_id) for craftsman_id in range(500)
        ],
        D_PRODUCT: [product(n, f"{n % 97}", f"type {n % 9}") for n in range(2000)],
    }
    connect_duckdb(write_tables(warehouse_dir, dimensions)).execute(f"""
        COPY (
            SELECT n AS order_id,
                if(n % 3 = 0, 0, hash(n * 5 + 1) % 2000)::BIGINT AS product_id,
                if(n % 3 = 1, 0, hash(n * 5 + 2) % 500)::BIGINT AS craftsman_id,
                if(n % 3 = 2, 0, hash(n * 5 + 3) % 6000)::BIGINT AS customer_id,
                DATE '2024-01-01' + (hash(n * 5 + 4) % 300)::INT AS order_created_date,
                if(n % 2 = 0, order_created_date + (n % 20)::INT, NULL) AS order_completion_date,
                if(n % 2 = 0, 'done', 'created') AS order_status,
                TIMESTAMP '2023-01-01' AS load_dttm
            FROM range({NUM_FACTS}) numbers(n)
        ) TO '{warehouse_dir}/f_order.parquet' (ROW_GROUP_SIZE 4096)
    """)
    return str(warehouse_dir)


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and scale Spark's size thresholds down to the test data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        }
    )


def max_task_row_fraction(df) -> float:
    """Return the largest fraction of rows produced by a single task."""
    task_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(entry["counts"] for entry in task_ids.value_counts().to_pylist()) / len(
        task_ids
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "join",
    [
        lambda df: join_aggregated(df, df.groupBy("key").count(), ["key"]),
        lambda df: semi_join_keys(df, df.select("key").distinct()),
        lambda df: update_from(
            df, greatest_per_key(df, ["key"], ["v"]), ["key"], ["v"]
        ),
        lambda df: join_salted(df, df.select("key").distinct(), ["key"], by="v"),
    ],
    ids=["summary", "filter", "update", "salted"],
)
@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_key_is_split_across_tasks(spark, as_if_large, join, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 5000)
    df = spark.range(0, 200_000, 1, 16).select(
        key.alias("key"), F.xxhash64("id").alias("v")
    )
    assert max_task_row_fraction(join(df)) < 0.1


def test_existing_keys_are_deduplicated_before_upsert(spark, as_if_large, tmp_path):
    existing_df = spark.range(0, NUM_FACTS, 1, 16).selectExpr(
        "id AS customer_id",
        "string(if(id % 3 = 0, 0, id)) AS customer_name",
        "'' AS customer_email",
        "'' AS customer_address",
        "DATE '2000-01-01' AS customer_birthday",
    )
    incoming_df = existing_df.filter("customer_id < 3").drop("customer_id")
    with recording(spark, tmp_path / "log") as metrics:
        assert (
            collect_sorted_rows(
                detect_changes(D_CUSTOMER, existing_df, incoming_df), "is_new"
            )
            == [(False,)] * 3
        )
    assert metrics.rows_shuffled() < 100


def test_small_delta_does_not_shuffle_unchanged_facts(
    spark, skewed, as_if_large, tmp_path
):
    with recording(spark, tmp_path / "log") as metrics:
        assert set(
            collect_sorted_rows(marts.delta_extract(spark, skewed), "exist_customer_id")
        ) == {(7,)}
    # Only the delta and the 8,500 dimension rows need to be shuffled.
    assert metrics.rows_shuffled() < 9_000


def test_report_scans_facts_once_and_avoids_python_udfs(spark, small, capsys):
    plan = get_query_plan(compute_report(StarSchema.at(spark, small)), capsys)
    forbidden_pattern = (
        "product_description|craftsman_name|Cartesian|NestedLoop|Python|SinglePartition"
    )
    assert plan.count("f_order.parquet") == 1 and not re.search(forbidden_pattern, plan)


def test_top_products_applies_partial_limit_before_shuffle(spark, small, capsys):
    plan = get_query_plan(analytics.top_products_by_month(spark, small), capsys)
    assert "row_number(), 10, Partial" in plan

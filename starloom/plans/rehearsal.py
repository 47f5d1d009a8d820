"""Simulate a nightly run in scratch storage, reading the marts only through their catalog views."""

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.marts.craftsman_mart import CRAFTSMAN_MART, build_craftsman_mart
from starloom.marts.customer_mart import build_mart
from starloom.marts.customer_report import CUSTOMER_MART
from starloom.marts.load_log import INITIAL_WATERMARK
from starloom.model import DIMENSIONS, MONEY_TOTAL
from starloom.operators.combine import union_all
from starloom.plans.nightly import run_nightly
from starloom.sources.records import Sources
from starloom.storage.scratch import ScratchDir
from starloom.storage.store import Snapshot, TableStore
from starloom.warehouse.load import create_scratch_warehouse
from starloom.warehouse.merging import Load, get_last_write_time
from starloom.warehouse.star import StarSchema

_MARTS = {"customer": CUSTOMER_MART, "craftsman": CRAFTSMAN_MART}


def day_after_last_write(warehouse: Snapshot) -> datetime:
    """Return a deterministic load timestamp for dry runs, later than all stored timestamps."""
    return (get_last_write_time(warehouse) or INITIAL_WATERMARK) + timedelta(days=1)


def simulate_nightly_run(
    spark: SparkSession, sources: Sources, export_path: str
) -> DataFrame:
    """Build both marts from an exported warehouse and compare them before and after a nightly run.

    Returns every row of both marts, with its previous order count and amount. The marts are
    registered in a new catalog schema, so they do not shadow any production mart.
    """
    warehouse_store = create_scratch_warehouse(spark, export_path)
    mart_store = TableStore.temporary(spark)
    snapshot = warehouse_store.snapshot()
    schema = f"rehearsal_{uuid4().hex}"
    build_mart(StarSchema.of(snapshot), mart_store)
    build_craftsman_mart(StarSchema.of(snapshot), mart_store)
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{ScratchDir(spark).path(schema)}'")
    view_names = {member: f"{schema}.{mart.name}" for member, mart in _MARTS.items()}
    mart_store.name_in_catalog(
        {view_names[member]: mart for member, mart in _MARTS.items()}
    )

    marts_before = {member: spark.table(name) for member, name in view_names.items()}
    stamp = day_after_last_write(snapshot)
    load_result, _ = run_nightly(
        spark, sources, warehouse_store.root, mart_store.root, stamp
    )
    return union_all(
        _compare_mart_rows(
            member, marts_before[member], spark.table(name), load_result.load
        )
        for member, name in view_names.items()
    )


def _compare_mart_rows(
    member: str, before_df: DataFrame, after_df: DataFrame, load: Load
) -> DataFrame:
    join_keys = list(_MARTS[member].natural_key)
    amount = F.col(f"{member}_money").cast(MONEY_TOTAL)
    baseline_df = before_df.select(*join_keys, "count_order", amount).toDF(
        *join_keys, "orders_before", "money_before"
    )
    return after_df.join(baseline_df, join_keys, "left").select(
        F.lit(member).alias("mart"),
        load.stored_id(DIMENSIONS[member]).alias("stored_member_id"),
        F.col(f"{member}_name").alias("member_name"),
        F.col(f"{member}_email").alias("member_email"),
        "report_period",
        amount.alias("member_money"),
        "platform_money",
        "count_order",
        "count_order_done",
        "median_time_order_completed",
        "top_product_category",
        "orders_before",
        "money_before",
    )

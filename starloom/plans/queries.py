"""End-to-end simulations in scratch storage, using source extracts and an exported warehouse."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.functions.rows import all_not_null
from starloom.marts.customer_report import CUSTOMER_MART, REPORT_COLUMNS
from starloom.model import D_CRAFTSMAN, D_CUSTOMER, ORDER_FEED, WAREHOUSE_TABLES
from starloom.operators.combine import union_all
from starloom.operators.constraints import count_distinct_ids
from starloom.plans.drills import run_with_injected_failure
from starloom.plans.nightly import run_nightly
from starloom.plans.rehearsal import day_after_last_write
from starloom.storage.locations import read_tables
from starloom.storage.store import TableStore
from starloom.warehouse.load import (
    DIMENSIONS_WRITTEN,
    load_warehouse,
    create_scratch_warehouse,
)
from starloom.warehouse.queries import DEFAULT_LOAD_TIMESTAMP
from starloom.warehouse.repair import repair_duplicates
from starloom.warehouse.star import StarSchema


def warehouse_reload(
    spark: SparkSession,
    location: str,
    stamp: datetime = DEFAULT_LOAD_TIMESTAMP,
    nights: int = 2,
) -> DataFrame:
    """Load the same extracts on consecutive nights and return each run's per-table summary."""
    warehouse_path = create_scratch_warehouse(spark, location).root
    return union_all(
        load_warehouse(spark, location, warehouse_path, stamp + timedelta(days=night))
        .summary()
        .select(F.lit(night + 1).alias("run"), "*")
        for night in range(nights)
    )


def warehouse_load_restart(
    spark: SparkSession, location: str, stamp: datetime = DEFAULT_LOAD_TIMESTAMP
) -> DataFrame:
    """Fail a load between the dimension and fact writes, rerun it, and return per-table counts."""
    store = create_scratch_warehouse(spark, location)
    snapshot_before = store.snapshot()
    load_job = partial(load_warehouse, spark, location, store.root, stamp)
    if not run_with_injected_failure(DIMENSIONS_WRITTEN, load_job):
        raise RuntimeError("The load ran to its end, so no restart was rehearsed")
    snapshot_after = load_job().warehouse
    return union_all(
        snapshot_after.read(table).agg(
            F.lit(table.name).alias("table_name"),
            snapshot_before.read(table).agg(F.count("*")).scalar().alias("rows_before"),
            F.count("*").alias("rows_after"),
            count_distinct_ids(snapshot_after.read(table), table.id_column).alias(
                "distinct_ids"
            ),
            F.count_if(F.col("load_dttm") == timestamp_literal(stamp)).alias(
                "rows_stamped"
            ),
            F.count_if(~all_not_null(table.natural_key)).alias("null_key_rows"),
        )
        for table in WAREHOUSE_TABLES
    )

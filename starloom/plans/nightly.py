"""The nightly pipeline: load the raw extracts into the warehouse and refresh both marts."""

from datetime import datetime

from pyspark.sql import SparkSession

from starloom.marts.craftsman_mart import CRAFTSMAN_MART_LOG, refresh_craftsman_mart
from starloom.marts.customer_mart import CUSTOMER_MART_LOG, Refresh, refresh_mart
from starloom.marts.load_log import read_watermark
from starloom.sources.records import Sources
from starloom.storage.store import Snapshot, TableStore
from starloom.warehouse.load import LoadResult, find_completed_load, load_warehouse
from starloom.warehouse.merging import LoadRules
from starloom.warehouse.star import StarSchema


def run_nightly(
    spark: SparkSession,
    sources: Sources,
    warehouse_path: str,
    marts_path: str,
    stamp: datetime,
    rules: LoadRules = LoadRules(),
) -> tuple[LoadResult, Refresh]:
    """Load the warehouse, then refresh both marts from the snapshot that the load published.

    A new load is rejected before any write if ``stamp`` is not later than the marts' watermarks,
    since no incremental refresh would pick up its rows. After a failure at any point, rerun with
    the same arguments. Returns the results of the load and the customer mart refresh.
    """
    mart_store = TableStore(spark, marts_path)
    if not find_completed_load(
        TableStore(spark, warehouse_path).snapshot(), sources, stamp, rules
    ):
        _validate_load_timestamp(mart_store.snapshot(), stamp)
    load_result = load_warehouse(spark, sources, warehouse_path, stamp, rules)
    star = StarSchema.of(load_result.warehouse)
    refresh_result = refresh_mart(star, mart_store)
    refresh_craftsman_mart(star, mart_store)
    # An earlier run may have failed between publishing a mart and updating its catalog view.
    mart_store.snapshot().update_catalog()
    return load_result, refresh_result


def _validate_load_timestamp(mart_snapshot: Snapshot, stamp: datetime) -> None:
    for log_table in filter(mart_snapshot.has, (CUSTOMER_MART_LOG, CRAFTSMAN_MART_LOG)):
        watermark = read_watermark(mart_snapshot, log_table)
        if stamp.replace(tzinfo=None) <= watermark:
            raise ValueError(
                f"The load time {stamp} is not after {watermark} in {log_table.name}"
            )

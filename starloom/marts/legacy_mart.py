"""Persist the legacy report as a mart with a date-based load log, for backward compatibility."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import concat_true_flags
from starloom.marts.customer_mart import REJECTED_ROWS
from starloom.marts.customer_report import PERIOD_PARTITIONING, CUSTOMER_MART
from starloom.marts.daily_log import DAILY_LOG, log_run
from starloom.marts.legacy_report import LegacyDelta
from starloom.marts.load_log import read_watermark
from starloom.operators.combine import join_aggregated
from starloom.operators.keysets import KeySet
from starloom.operators.numbering import with_unique_ids
from starloom.session import run_concurrently
from starloom.storage.scratch import ScratchDir
from starloom.storage.store import Snapshot, TableStore
from starloom.table import Table, column
from starloom.warehouse.star import StarSchema

LEGACY_MART = Table(
    "legacy_customer_report",
    tuple(
        column(f.name, f.dataType, required=not f.nullable)
        for f in CUSTOMER_MART.fields
    ),
    id_column="id",
    partitioning=PERIOD_PARTITIONING,
)
LEGACY_REJECTED_ROWS = Table("legacy_customer_report_rejected", REJECTED_ROWS.fields)


def refresh_legacy_mart(
    star: StarSchema, store: TableStore, run_date: date, covered: date | None = None
) -> Snapshot:
    """Atomically refresh the rows of customers with a changed order and log the run.

    Rows for new customers are computed from their changed orders only. Existing customers' rows are
    deleted and recomputed from their full history. Rows missing a required value go to the rejected
    rows table. An empty store gets a full load. If the facts are an older snapshot than the
    dimensions, pass ``covered`` to log that date instead of the latest timestamp's date.
    """
    draft = store.draft()
    draft.create(LEGACY_MART, LEGACY_REJECTED_ROWS, DAILY_LOG)
    watermark = read_watermark(draft, DAILY_LOG)
    existing_rows = draft.read(LEGACY_MART)
    with ScratchDir(store.spark) as scratch:
        delta = LegacyDelta.since(star, watermark, scratch)
        affected_keys = KeySet.of(delta.customers.select("customer_id"), scratch)
        known_ids = affected_keys.inside(existing_rows).select("customer_id").distinct()
        aggregates = delta.groups_of_new(known_ids).unionByName(
            delta.groups_of_known(known_ids)
        )
        null_checks = {
            f"null:{name}": F.isnull(name)
            for name in LEGACY_MART.required
            if name != "id"
        }
        report = with_unique_ids(
            delta.report(aggregates, scratch), "id", scratch
        ).withColumns(
            {
                "id": F.col("id") + draft.last_id(LEGACY_MART),
                "reasons": concat_true_flags(null_checks),
            }
        )

        accepted = report.filter(F.isnull("reasons")).drop("reasons")
        periods = draft.partitions_for(
            LEGACY_MART, affected_keys.inside(existing_rows).unionByName(accepted)
        )
        mart = affected_keys.outside(draft.read(LEGACY_MART, periods)).unionByName(
            accepted
        )
        rejected = affected_keys.outside(draft.read(LEGACY_REJECTED_ROWS)).unionByName(
            report.filter(F.isnotnull("reasons")).drop("id")
        )
        order_counts = delta.customers.withColumnRenamed("count", "orders")
        run_concurrently(
            store.spark,
            [
                partial(draft.write, LEGACY_MART, mart, periods, rebalance=False),
                partial(draft.write, LEGACY_REJECTED_ROWS, rejected),
                partial(log_run, draft, order_counts, watermark, run_date, covered),
            ],
        )
    return draft.publish()


def refreshed_rows(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the refreshed mart with each row's ``action`` and the run's ``logged_date``."""
    known_ids = (
        before.read(LEGACY_MART)
        .select("customer_id", F.lit(True).alias("known"))
        .distinct()
    )
    action = (
        F.when(F.col("id") <= before.last_id(LEGACY_MART), "kept")
        .when(F.col("known"), "replaced")
        .otherwise("inserted")
    )
    logged_date = after.read(DAILY_LOG).agg(F.max_by("load_dttm", "id")).scalar()
    return join_aggregated(
        after.read(LEGACY_MART), known_ids, ["customer_id"], "left"
    ).select(
        *LEGACY_MART.columns, action.alias("action"), logged_date.alias("logged_date")
    )

"""Load log that stores watermarks as dates rather than timestamps, matching the legacy report."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.marts.delta import latest_member_timestamp
from starloom.marts.load_log import read_watermark
from starloom.model import BIGINT, DATE
from starloom.storage.store import Draft, Snapshot, TableStore
from starloom.table import Table, column
from starloom.warehouse.star import StarSchema

DAILY_LOG = Table(
    "daily_load_log",
    (
        column("id", BIGINT, "Generated; rises with each run", required=True),
        column("run_date", DATE, "The day of the run", required=True),
        column("watermark", DATE, "The date that the run started from", required=True),
        column(
            "delta_orders", BIGINT, "Orders found changed since then", required=True
        ),
        column(
            "load_dttm", DATE, "The date that the next run starts from", required=True
        ),
    ),
    id_column="id",
)


def count_orders_by_member_timestamp(star: StarSchema) -> DataFrame:
    """Count ``orders`` by the latest load timestamp (``stamp``) of their dimension members."""
    return (
        star.orders()
        .groupBy(latest_member_timestamp().alias("stamp"))
        .agg(F.count("*").alias("orders"))
    )


def append_daily_log(
    store: TableStore, order_counts: DataFrame, run_date: date
) -> Snapshot:
    """Append a log entry for a run at the start of ``run_date``.

    The new watermark is the date of the delta's latest timestamp, or ``run_date`` if the delta is
    empty. Dates are interpreted as midnight, so the next run counts that day's changes again.
    ``order_counts`` is the output of ``count_orders_by_member_timestamp``.
    """
    draft = store.draft()
    draft.create(DAILY_LOG)
    watermark = read_watermark(draft, DAILY_LOG)
    changed_at = F.col("stamp")
    in_delta = (changed_at > timestamp_literal(watermark)) & (
        changed_at < timestamp_literal(run_date)
    )
    log_run(draft, order_counts.filter(in_delta), watermark, run_date)
    return draft.publish()


def log_run(
    draft: Draft,
    delta: DataFrame,
    watermark: datetime,
    run_date: date,
    covered: date | None = None,
) -> None:
    """Log a run whose ``delta`` holds counts of changed ``orders`` by ``stamp`` since ``watermark``.

    The next watermark is ``covered``, falling back to the latest timestamp's date, then ``run_date``.
    """
    next_watermark = F.coalesce(
        F.lit(covered), F.max("stamp").cast(DATE), F.lit(run_date)
    )
    entry = delta.agg(
        F.lit(draft.last_id(DAILY_LOG) + 1).alias("id"),
        F.lit(run_date).alias("run_date"),
        F.lit(watermark.date()).alias("watermark"),
        F.zeroifnull(F.sum("orders")).alias("delta_orders"),
        next_watermark.alias("load_dttm"),
    )
    draft.append(DAILY_LOG, entry)

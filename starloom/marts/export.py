"""Export the customer report, globally sorted and partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.marts.customer_report import (
    PERIOD_PARTITIONING,
    REPORT_COLUMNS,
    REPORT_FIELDS,
)
from starloom.model import BIGINT
from starloom.operators.numbering import with_group_row_number, with_global_row_number
from starloom.storage.store import Snapshot, TableStore
from starloom.table import Table, column

REPORT_EXPORT = Table(
    "customer_report_export",
    (
        column("position", BIGINT, "The row's place in the whole report, from 1"),
        column("period_position", BIGINT, "The row's place within its month, from 1"),
        *(
            column(field.name, field.dataType, field.metadata["comment"])
            for field in REPORT_FIELDS
        ),
    ),
    partitioning=PERIOD_PARTITIONING._replace(sorted_by="position"),
)


def export_report(report: DataFrame, store: TableStore) -> Snapshot:
    """Overwrite the export with ``report``, sorted by period, descending order count and customer ID.

    Reading a partition's files in filename order preserves this sort order.
    """
    sort_keys = ["report_period", F.desc("count_order"), "customer_id"]
    numbered_rows = with_global_row_number(
        report.select(*REPORT_COLUMNS), sort_keys, "position"
    )
    numbered_rows = with_group_row_number(
        numbered_rows, ["report_period"], "position", "period_position", few_groups=True
    )
    draft = store.draft()
    draft.write(REPORT_EXPORT, numbered_rows)
    return draft.publish()

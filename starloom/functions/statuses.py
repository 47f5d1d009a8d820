"""Order statuses. Matching is exact: ``Done`` and ``done `` are unknown statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order lifecycle stages, in sequence.
STAGES = ("created", "in progress", "delivery", "done")
CREATED, IN_PROGRESS, DELIVERY, DONE = STAGES
OPEN_STAGES = (CREATED, IN_PROGRESS, DELIVERY)

STATUS_COUNTS = (
    "count_order_done",
    "count_order_not_done",
    "count_order_created",
    "count_order_in_progress",
    "count_order_delivery",
)


def status_counts() -> list[Column]:
    """Return the aggregate expressions for a report's five status counts.

    Unknown statuses count as not done. Null statuses are excluded from every count.
    """
    status = F.col("order_status")
    conditions = (
        status == DONE,
        status != DONE,
        *(status == stage for stage in OPEN_STAGES),
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(STATUS_COUNTS, conditions)
    ]


def stage_number(status_col: str = "order_status") -> Column:
    """Return a status's 1-based position in ``STAGES``, or null for an unknown or null status."""
    numbered = enumerate(STAGES, start=1)
    return F.coalesce(
        *(F.when(F.col(status_col) == stage, number) for number, stage in numbered)
    )

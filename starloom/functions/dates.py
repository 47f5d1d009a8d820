"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date maps to the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def created_month() -> Column:
    """Return the first day of the month in which an order was created.

    Jobs group by this four-byte date and format it once per group with ``period_label``.
    """
    return F.trunc("order_created_date", "month")


def period_label(date_col: Column | str) -> Column:
    """Format a date as its report period, such as ``2024-07``."""
    return F.date_format(date_col, "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from one ``timestamp_ntz`` column to a later one."""
    return (F.col(end) - F.col(start)).cast("long")


def days_to_complete() -> Column:
    """Return the days from order creation to completion, or null if either date is null."""
    return F.datediff("order_completion_date", "order_created_date")


def list_report_periods(start_date: date, end_date: date) -> list[str]:
    """List the monthly report periods from ``start_date`` to ``end_date``, inclusive."""
    start, end = (day.year * 12 + day.month - 1 for day in (start_date, end_date))
    return [f"{index // 12:04}-{index % 12 + 1:02}" for index in range(start, end + 1)]

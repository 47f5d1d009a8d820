"""Append-only load log that tracks a mart's high watermark."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.model import BIGINT, TIMESTAMP
from starloom.storage.store import Draft, Snapshot
from starloom.table import Table, column

# Default watermark for an empty log; earlier than any load timestamp.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def load_log_table(mart: Table) -> Table:
    """Return the load log table definition for ``mart``."""
    return Table(
        f"{mart.name}_loads",
        (
            column("id", BIGINT, "Generated; rises with each load", required=True),
            column(
                "load_dttm",
                TIMESTAMP,
                "The latest warehouse stamp covered",
                required=True,
            ),
        ),
        id_column="id",
    )


def read_watermark(snapshot: Snapshot, log: Table) -> datetime:
    """Return the latest logged watermark. Rows with a strictly later timestamp are unprocessed."""
    latest = snapshot.read(log).agg(F.max("load_dttm").cast(TIMESTAMP)).first()[0]
    return latest or INITIAL_WATERMARK


def log_load(
    draft: Draft, log: Table, rows: DataFrame, watermark: datetime | None = None
) -> None:
    """Append ``watermark`` to the log, defaulting to the maximum ``last_written`` in ``rows``, if any."""
    new_watermark = timestamp_literal(watermark) if watermark else F.max("last_written")
    entry = rows.agg(
        F.lit(draft.last_id(log) + 1).alias("id"), new_watermark.alias("load_dttm")
    )
    draft.append(log, entry.dropna())

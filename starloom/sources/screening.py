"""Validate order records before a load and quarantine the invalid ones."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import concat_true_flags
from starloom.functions.statuses import DONE, STAGES
from starloom.model import ORDER_KEY, ORDER_RECORDS, TEXT
from starloom.session import run_concurrently
from starloom.storage.store import UNPARTITIONED, Draft
from starloom.table import Partitioning, Table, column

QUARANTINED_RECORDS = Table(
    "quarantined_order_records",
    (
        *ORDER_RECORDS.fields,
        column("reasons", TEXT, "The broken rules, joined by commas"),
    ),
)


def _any_null(*columns: str) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


_VALIDATION_RULES = {
    # The load would drop the order or reinsert it on every nightly run.
    "null_key": _any_null(*ORDER_KEY),
    # The customer report could reject the month that contains the order.
    "null_required": _any_null("customer_address", "customer_birthday", "product_type"),
    "unknown_status": f"order_status IS NULL OR order_status NOT IN {STAGES}",
    "completed_before_created": "order_completion_date < order_created_date",
    "done_without_date": f"order_status = '{DONE}' AND order_completion_date IS NULL",
    "negative_price": "product_price < 0",
}

# Staging valid records in their own partition means validation does not have to rewrite them.
VALIDITY_PARTITIONING = Partitioning(
    "verdict", f"if(({') OR ('.join(_VALIDATION_RULES.values())}), 'broken', 'valid')"
)


def violated_rules() -> Column:
    """Return the comma-separated names of the rules a record violates, or null if it is valid."""
    return concat_true_flags(
        {name: F.expr(rule) for name, rule in _VALIDATION_RULES.items()}
    )


def validate_staged_records(draft: Draft) -> DataFrame:
    """Quarantine the staged records that violate a rule and return the valid ones."""
    partitions_to_check = [UNPARTITIONED, "broken"]
    checked_df = draft.read(ORDER_RECORDS, partitions_to_check).withColumn(
        "reasons", violated_rules()
    )
    is_valid = F.col("reasons").isNull()
    run_concurrently(
        draft.spark,
        [
            partial(
                draft.write,
                ORDER_RECORDS,
                checked_df.filter(is_valid),
                partitions_to_check,
            ),
            partial(draft.write, QUARANTINED_RECORDS, checked_df.filter(~is_valid)),
        ],
    )
    return draft.read(ORDER_RECORDS)

"""Detect and report warehouse changes since a watermark.

Dimension-based change detection checks the load timestamps of an order's three dimension members.
This is sufficient as long as every load updates the timestamp of every member it processes. A
refresh also checks the fact's own timestamp, which catches manual corrections and loads that write
only changed rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import (
    created_month,
    days_to_complete,
    period_label,
    timestamp_literal,
)
from starloom.marts.changes import written_after
from starloom.model import CUSTOMER, MEMBER_IDS
from starloom.operators.combine import join_aggregated
from starloom.operators.keysets import KeySet
from starloom.operators.prefilter import likely_matches, with_likely_match
from starloom.storage.scratch import ScratchDir
from starloom.warehouse.star import (
    CRAFTSMAN_TIMESTAMP_COLUMN,
    CUSTOMER_TIMESTAMP_COLUMN,
    MEMBER_TIMESTAMP_COLUMNS,
    PRODUCT_TIMESTAMP_COLUMN,
    TIMESTAMP_COLUMN_BY_ID,
    StarSchema,
)


def latest_member_timestamp() -> Column:
    """Return the latest load timestamp among a joined order's three dimension members."""
    return F.greatest(*MEMBER_TIMESTAMP_COLUMNS)


def known_customers(facts: DataFrame, watermark: datetime) -> DataFrame:
    """Return the distinct IDs of customers with a fact loaded at or before ``watermark``."""
    loaded_facts = facts.filter(F.col("load_dttm") <= timestamp_literal(watermark))
    return loaded_facts.select("customer_id").distinct()


def changed_orders(
    star: StarSchema, watermark: datetime, include_fact_changes: bool = False
) -> DataFrame:
    """Return joined orders whose dimension members, or optionally facts, changed since ``watermark``.

    Facts are prefiltered map-side by the IDs of the changed members, so only the remaining
    candidates are shuffled for the dimension joins.
    """
    since = timestamp_literal(watermark)
    fact_changed = F.lit(include_fact_changes) & (F.col("load_dttm") > since)
    prefiltered_star = star.with_facts(
        _prefilter_changed_facts(star, watermark, fact_changed)
    )
    return prefiltered_star.orders().filter(
        fact_changed | (latest_member_timestamp() > since)
    )


def changed_facts(
    star: StarSchema, watermark: datetime, scratch: ScratchDir
) -> DataFrame:
    """Return the ``changed_orders``, including fact-level changes, without dimension attributes.

    Uses bitmaps to check which members exist and which changed, falling back to a join when the IDs
    cannot be packed into a bitmap.
    """
    since = timestamp_literal(watermark)
    facts = star.facts
    flags = [f"changed_{id_column}" for id_column in MEMBER_IDS]
    for id_column, flag in zip(MEMBER_IDS, flags):
        is_changed = (F.col(TIMESTAMP_COLUMN_BY_ID[id_column]) > since).alias(flag)
        members = (
            star.members(id_column)
            .select(id_column, is_changed)
            .dropna(subset=id_column)
        )
        existing_keys = KeySet.of(members.select(id_column), scratch)
        if existing_keys.bitmaps is None:
            facts = facts.join(members, id_column)
        else:
            changed_keys = KeySet.of(members.filter(flag).select(id_column), scratch)
            facts = changed_keys.marked(existing_keys.inside(facts), flag)
    return facts.filter(F.greatest(F.col("load_dttm") > since, *flags)).drop(*flags)


def _prefilter_changed_facts(
    star: StarSchema, watermark: datetime, always_include: Column
) -> DataFrame:
    facts = star.facts
    flags = [f"likely_{id_column}" for id_column in MEMBER_IDS]
    for id_column, flag in zip(MEMBER_IDS, flags):
        changed_members = written_after(star.members(id_column), watermark)
        facts = with_likely_match(facts, changed_members, [id_column], flag)
    return facts.filter(F.greatest(always_include, *flags)).drop(*flags)


def extract_delta(
    star: StarSchema, watermark: datetime, known_ids: DataFrame
) -> DataFrame:
    """Return orders with a changed dimension member, marking those of customers in ``known_ids``."""
    orders = changed_orders(star, watermark)
    candidate_facts = _prefilter_changed_facts(star, watermark, F.lit(False))
    existing_customers = likely_matches(
        known_ids, candidate_facts, ["customer_id"]
    ).withColumn("exist_customer_id", F.col("customer_id"))
    return join_aggregated(orders, existing_customers, ["customer_id"], "left").select(
        "order_id",
        *(field.name for field in CUSTOMER),
        "product_id",
        "product_price",
        "product_type",
        "craftsman_id",
        days_to_complete().alias("diff_order_date"),
        "order_status",
        period_label("order_created_date").alias("report_period"),
        "exist_customer_id",
        *MEMBER_TIMESTAMP_COLUMNS,
    )


def compute_refresh_scope(
    star: StarSchema, watermark: datetime, known_ids: DataFrame
) -> DataFrame:
    """Count each changed customer's changed orders and periods, and the orders a refresh must read.

    ``fact_only`` flags customers that dimension-based change detection would miss.
    """
    since = timestamp_literal(watermark)
    craftsman_or_product_changed = (
        F.greatest(CRAFTSMAN_TIMESTAMP_COLUMN, PRODUCT_TIMESTAMP_COLUMN) > since
    )
    monthly_counts = (
        star.sales()
        .groupBy("customer_id", created_month().alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(
                craftsman_or_product_changed | (F.col("load_dttm") > since)
            ).alias("changed"),
            F.bool_or(craftsman_or_product_changed).alias("by_member"),
        )
    )
    customer_changed = F.col(CUSTOMER_TIMESTAMP_COLUMN) > since
    changed_count = F.when(customer_changed, F.col("orders")).otherwise(
        F.col("changed")
    )
    measures = {
        "changed_orders": F.sum(changed_count),
        "changed_periods": F.count(F.when(changed_count > 0, F.col("month"))),
        "total_orders": F.sum("orders"),
        "fact_only": ~F.bool_or(customer_changed | F.col("by_member")),
    }
    return (
        monthly_counts.join(star.customers, "customer_id")
        .groupBy("customer_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter(F.col("changed_orders") > 0)
        .join(known_ids.withColumn("seen", F.lit(True)), "customer_id", "left")
        .select("customer_id", F.isnotnull("seen").alias("is_known"), *measures)
    )

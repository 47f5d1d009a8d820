"""Measures shared by all monthly reports.

Orders are projected to the columns a report needs and shuffled once, by member and month. Medians
and modes are computed by sorting within partitions, so no group has to fit in memory, and a skewed
member is spread over as many tasks as it has months.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import created_month, days_to_complete, period_label
from starloom.functions.money import mean_price, platform_fee
from starloom.functions.statuses import status_counts
from starloom.model import MEMBER_IDS, TIMESTAMP
from starloom.operators.frequencies import most_frequent
from starloom.operators.keysets import KeySet
from starloom.storage.scratch import HIGH_COMPRESSION_CODEC, ScratchDir
from starloom.warehouse.star import (
    TIMESTAMP_COLUMN_BY_ID,
    StarSchema,
    latest_load_timestamp,
)

# Number of most recent facts sampled to find a lower bound for a report's latest load timestamp.
_TIMESTAMP_SAMPLE_SIZE = 16


def with_watermark_candidates(
    star: StarSchema, watermark: datetime | None = None
) -> StarSchema:
    """Keep only the load timestamps that could be the latest, or none if ``watermark`` is given.

    Any fact that joins to all three dimensions rules out timestamps earlier than its own. If no
    sampled fact does, all timestamps are kept. Rows are never dropped.
    """
    if watermark:
        return star.without_stamps()
    sorted_facts = star.facts.select("load_dttm", *MEMBER_IDS).orderBy(
        F.desc("load_dttm")
    )
    sample = sorted_facts.limit(_TIMESTAMP_SAMPLE_SIZE)
    for id_column in MEMBER_IDS:
        sample = F.broadcast(sample).join(
            star.members(id_column).select(id_column), id_column
        )
    (lower_bound,) = sample.agg(F.max("load_dttm").cast(TIMESTAMP)).first()
    return star.with_stamps_since(lower_bound) if lower_bound else star


def filter_star_by_keys(
    star: StarSchema, key_set: KeySet, scratch: ScratchDir
) -> StarSchema:
    """Filter the star's facts by member id, or by member id and ``report_period``.

    The facts are scanned once and materialized. Spark then knows their size and can broadcast a
    small result instead of shuffling the dimensions.
    """
    facts = star.facts.withColumn("report_period", period_label("order_created_date"))
    filtered_facts = key_set.inside(facts).drop("report_period", "order_id", "load_id")
    return star.with_facts(scratch.materialize(filtered_facts, HIGH_COMPRESSION_CODEC))


def summarize_months(
    star: StarSchema, member_column: str, partner_column: str
) -> DataFrame:
    """Return one row per member and month, with member attributes and exact, unrounded measures.

    ``member_column`` and ``partner_column`` are the buyer and seller id columns, in either order.
    In addition to the ``monthly_measures``, each row has the modes ``top_product_category`` and
    ``top_partner``, the distinct count of ``partners``, and ``last_written``, the latest load
    timestamp of its facts and their dimension rows. Facts already ``matched_to`` the partner
    dimension are not joined to it again. If facts and members have a ``lane`` salt column, it is
    added to the join key and the aggregation needs no extra shuffle. A member's month must not span
    more than one salt value.
    """
    join_key = (
        [member_column, "lane"]
        if "lane" in star.members(member_column).columns
        else [member_column]
    )
    orders = _with_month_and_days(star.facts)
    group_key = [*join_key, "month"]
    for id_column in (partner_column, "product_id"):
        if TIMESTAMP_COLUMN_BY_ID[id_column] not in orders.columns:
            orders = orders.join(star.members(id_column), id_column)
        orders = orders.withColumn("load_dttm", latest_load_timestamp(orders)).drop(
            TIMESTAMP_COLUMN_BY_ID[id_column]
        )
    type_window = Window.partitionBy(*group_key, "product_type")
    partner_window = Window.partitionBy(*group_key, partner_column)
    orders_with_counts = orders.repartition(
        *(join_key if "lane" in join_key else group_key)
    ).withColumns(
        {
            "type_orders": F.count("*").over(type_window),
            "partner_orders": F.count("*").over(partner_window),
            "partner_turn": F.row_number().over(partner_window.orderBy(partner_column)),
        }
    )
    totals = _monthly_totals(
        orders_with_counts,
        join_key,
        most_frequent("product_type", "type_orders").alias("top_product_category"),
        most_frequent(partner_column, "partner_orders").alias("top_partner"),
        F.count_if(F.col("partner_turn") == 1).alias("partners"),
        F.max("load_dttm").alias("load_dttm"),
    )
    summary = _with_derived_measures(totals.join(star.members(member_column), join_key))
    return summary.withColumn("last_written", latest_load_timestamp(summary))


def monthly_measures(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``orders`` by ``keys`` and creation ``month``, without rounding.

    Returns the ``report_period``, ``turnover`` (the sum of prices, regardless of status), the
    platform fee, total and per-status order counts, the mean price and the exact median days to
    complete. Measures ignore nulls and are null when there are no values.
    """
    return _with_derived_measures(_monthly_totals(_with_month_and_days(orders), keys))


def _with_month_and_days(orders: DataFrame) -> DataFrame:
    return orders.withColumns({"month": created_month(), "days": days_to_complete()})


def _monthly_totals(
    orders: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    days_window = Window.partitionBy(*keys, "month").orderBy(F.asc_nulls_last("days"))
    month_window = days_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_offset = 2 * F.row_number().over(days_window).cast("long") - F.count(
        "days"
    ).over(month_window)
    return (
        orders.withColumn("past_half", median_offset)
        .withColumn(
            "middle_days", F.when(F.col("past_half").between(0, 2), F.col("days"))
        )
        .groupBy(*keys, "month")
        .agg(
            F.sum("product_price").alias("turnover"),
            F.count("*").alias("count_order"),
            F.count("product_price").alias("priced"),
            F.avg("middle_days").alias("median_time_order_completed"),
            *status_counts(),
            *extra_aggs,
        )
    )


def _with_derived_measures(totals: DataFrame) -> DataFrame:
    turnover = F.col("turnover")
    return totals.withColumns(
        {
            "report_period": period_label("month"),
            "platform_money": platform_fee(turnover),
            "avg_price_order": mean_price(turnover, F.col("priced")),
        }
    ).drop("priced")

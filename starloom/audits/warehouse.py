"""Warehouse audits: keys, referential integrity, labels, duplicate facts and status regressions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import total_money
from starloom.functions.rows import all_not_null, concat_true_flags
from starloom.functions.statuses import STAGES, stage_number
from starloom.model import D_PRODUCT, F_ORDER, MONEY_TOTAL
from starloom.operators.combine import join_aggregated, union_all
from starloom.operators.constraints import key_statistics
from starloom.operators.frequencies import most_frequent
from starloom.sources.records import SOURCES
from starloom.table import Table


def audit_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count nulls and duplicates in every table's id, and in its natural key if it has one."""
    lookup_ids = {
        lookup.table: lookup.ids for source in SOURCES for lookup in source.lookups
    }
    audits = []
    for table, df in tables.items():
        keys = {
            "id": lookup_ids.get(table, table.columns[:1]),
            "natural": table.natural_key,
        }
        audits += [
            key_statistics(df, key).select(
                F.lit(table.name).alias("table_name"),
                F.lit(key_kind).alias("key_kind"),
                "*",
            )
            for key_kind, key in keys.items()
            if key
        ]
    return union_all(audits)


def find_unmatched_ids(
    facts: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Find foreign keys missing from their dimension, and members that no fact references."""
    foreign_keys = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.col(table.id_column).alias("member_id"),
        )
        for table in dimensions
    ]
    referenced_ids = (
        facts.select(F.inline(F.array(*foreign_keys)), "load_dttm")
        .groupBy("table_name", "member_id")
        .agg(F.count("*").alias("n_facts"), F.max("load_dttm").alias("last_used"))
    )
    dimension_ids = union_all(
        members.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id_column).alias("member_id"),
            "load_dttm",
        )
        for table, members in dimensions.items()
    )
    problem = F.when(F.isnull("load_dttm"), "dangling").when(
        F.isnull("n_facts"), "unused"
    )
    return (
        referenced_ids.join(dimension_ids, ["table_name", "member_id"], "full")
        .filter(problem.isNotNull())
        .select(
            "table_name",
            "member_id",
            problem.alias("problem"),
            F.zeroifnull("n_facts").alias("n_facts"),
            F.coalesce("last_used", "load_dttm").alias("last_load_dttm"),
        )
    )


def find_repriced_orders(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Find orders stored once per price, because a price change creates a new product row.

    The last stored price is assumed to be correct, and the others are summed as ``excess_money``.
    Only facts for articles with multiple prices are aggregated, using ``article_id`` to identify
    each product name and description pair.
    """
    article_key = ["product_name", "product_description"]
    price = F.col("product_price")
    products = products.filter(all_not_null(D_PRODUCT.natural_key))
    repriced_articles = (
        products.groupBy(*article_key)
        .agg(
            F.min("product_id").alias("article_id"),
            (F.min(price) < F.max(price)).alias("varies"),
        )
        .filter("varies")
    )
    order_key = ("craftsman_id", "customer_id", "order_created_date", "product_name")
    latest_price = F.max_by(price, "order_id")
    return (
        facts.join(
            join_aggregated(products, repriced_articles, article_key), "product_id"
        )
        .filter(F.isnotnull("order_created_date"))
        .groupBy(*order_key, "article_id")
        .agg(
            F.max("order_id").alias("latest_order_id"),
            F.count("*").alias("n_facts"),
            F.count_distinct(price).alias("n_prices"),
            latest_price.alias("latest_price"),
            (F.sum(price) - latest_price).cast(MONEY_TOTAL).alias("excess_money"),
        )
        .filter(F.col("n_prices") > 1)
        .select(
            "latest_order_id",
            *order_key,
            "n_facts",
            "n_prices",
            "latest_price",
            "excess_money",
        )
    )


def find_status_regressions(facts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Find stored orders whose status or completion date ``incoming`` facts would regress.

    An order regresses if it moves to an earlier or unknown stage, or loses its completion date.
    The load's upsert overwrites every matched row, so a source that resends a stale state reverts
    the newer one. ``incoming`` must be unique on the natural key.
    """
    key = list(F_ORDER.natural_key)
    rename_map = {
        name: f"incoming_{name.removeprefix('order_')}" for name in F_ORDER.attributes
    }
    regression_flags = {
        "earlier_stage": stage_number("incoming_status") < stage_number(),
        "stage_unknown": stage_number().isNotNull()
        & stage_number("incoming_status").isNull(),
        "date_erased": F.isnotnull("order_completion_date")
        & F.isnull("incoming_completion_date"),
    }
    return (
        facts.join(incoming.withColumnsRenamed(rename_map), key)
        .select("order_id", *key, *rename_map, *rename_map.values())
        .withColumn("effects", concat_true_flags(regression_flags))
        .filter(F.isnotnull("effects"))
    )


def find_nonstandard_labels(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Find nonstandard statuses and product types, which exact-match reports count separately.

    ``likely_label`` is the canonical value after normalizing case, surrounding spaces and
    underscores: one of the four stages, or the spelling of a product type with the most orders. It
    is null for a status that matches no stage.
    """
    label, normalized = F.col("label"), F.col("plain")
    top_spelling = most_frequent("label", "count_order").over(
        Window.partitionBy("column_name", normalized)
    )
    stage = F.when(normalized.isin(*STAGES), normalized)
    likely_label = F.when(F.col("column_name") == "order_status", stage).otherwise(
        top_spelling
    )
    return (
        facts.groupBy("product_id", "order_status")
        .count()
        .join(products, "product_id", "left")
        .withColumn("money", F.col("product_price") * F.col("count"))
        .unpivot(
            ["count", "money"], ["order_status", "product_type"], "column_name", "label"
        )
        .filter(label.isNotNull())
        .groupBy("column_name", label)
        .agg(
            F.sum("count").alias("count_order"),
            total_money("money").alias("order_money"),
        )
        .withColumn("plain", F.lower(F.trim(F.translate(label, "_", " "))))
        .select(
            "column_name",
            label,
            likely_label.alias("likely_label"),
            "count_order",
            "order_money",
        )
        .filter(~label.eqNullSafe(F.col("likely_label")))
    )

"""Audits of the source extracts: rows that a load would drop, deduplicate or fail on."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom.functions.money import total_money
from starloom.functions.rows import all_not_null, row_digest, concat_true_flags
from starloom.model import (
    DIMENSIONS,
    F_ORDER,
    MEMBER_KEYS,
    MONEY,
    MONEY_TOTAL,
    ORDER_KEY,
    TEXT,
)
from starloom.operators.combine import join_aggregated, union_all
from starloom.operators.merge import find_conflicting_keys
from starloom.sources.records import SOURCES, Extracts, Source, records_by_source
from starloom.table import Table


def profile_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute exact null, distinct, top-value, blank and length statistics for every column.

    All tables are unpivoted into one DataFrame, so each is scanned once and every value is counted
    under its own shuffle key. Columns are identified by index, which is more compact than names.
    """
    columns = [(table, field) for table in tables for field in table.fields]
    value = F.col("value")
    row_count = F.col("count")
    column_index = F.col("number")

    def unpivot_table(table: Table) -> DataFrame:
        string_columns = [
            F.col(field.name).cast(TEXT).alias(str(index))
            for index, (parent_table, field) in enumerate(columns)
            if parent_table is table
        ]
        return (
            tables[table].select(*string_columns).unpivot([], None, "number", "value")
        )

    value_counts = (
        union_all(map(unpivot_table, tables)).groupBy(column_index, value).count()
    )
    # Add a zero-count null per column so that the columns of empty tables appear in the output.
    placeholders = value_counts.sparkSession.range(
        len(columns), numPartitions=1
    ).select(F.col("id").cast(TEXT), F.lit(None), F.lit(0))

    def lookup_by_column(metadata: list) -> Column:
        return F.lit(metadata)[column_index.cast("int")]

    is_text = lookup_by_column([field.dataType == TEXT for _, field in columns])
    blank_rows = F.zeroifnull(F.sum(F.when(F.trim(value) == "", row_count)))
    return (
        value_counts.union(placeholders)
        .groupBy(column_index)
        .agg(
            lookup_by_column([table.name for table, _ in columns]).alias("table_name"),
            lookup_by_column([field.name for _, field in columns]).alias("column_name"),
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), row_count).otherwise(0)).alias(
                "top_value_rows"
            ),
            F.when(is_text, blank_rows).alias("blank_rows"),
            F.when(is_text, F.max(F.length(value))).alias("max_length"),
        )
        .drop(column_index)
    )


def find_orphaned_orders(extracts: Extracts) -> DataFrame:
    """Return one row per source order and lookup table in which it has no match."""
    orphans = []
    for source in SOURCES:
        for lookup in source.lookups:
            lookup_keys = extracts[lookup.table].select(*lookup.ids).distinct()
            reason = F.when(all_not_null(lookup.ids), "unknown_id").otherwise("null_id")
            orphans.append(
                join_aggregated(
                    extracts[source.orders], lookup_keys, lookup.ids, "left_anti"
                ).select(
                    F.lit(source.name).alias("source"),
                    F.lit(lookup.name).alias("lookup"),
                    reason.alias("reason"),
                    "order_id",
                    "craftsman_id",
                    "product_id",
                    "customer_id",
                    "order_created_date",
                )
            )
    return union_all(orphans)


def reconcile_sources(extracts: Extracts) -> DataFrame:
    """Return one row per source with its row counts at each step from extract to fact table."""
    has_members = F.col("has_members")
    has_key = F.col("has_key")

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    totals = (
        records_by_source(extracts)
        .distinct()
        .withColumns(
            {
                "has_members": all_not_null(MEMBER_KEYS),
                "has_key": all_not_null(ORDER_KEY),
            }
        )
        .groupBy("source", row_digest(ORDER_KEY), "product_price", has_members, has_key)
        .count()
        .groupBy("source")
        .agg(
            F.sum("count").alias("distinct_records"),
            count_records_if(~has_members).alias("keyless_records"),
            count_records_if(has_members & ~has_key).alias("undated_records"),
            count_records_if(has_key).alias("keyed_records"),
            F.count_if(has_key).alias("order_keys"),
            total_money(F.when(has_key, F.col("product_price"))).alias("order_money"),
        )
    )
    join_stats = union_all(
        _compute_join_cardinality(source, extracts) for source in SOURCES
    )
    return join_stats.join(totals, "source", "left").fillna(0)


def _compute_join_cardinality(source: Source, extracts: Extracts) -> DataFrame:
    """Compute the join's row count from per-key counts (``copies``) without materializing it."""
    orders = extracts[source.orders]
    join_keys = [name for lookup in source.lookups for name in lookup.ids]
    key_counts = orders.groupBy(*join_keys).agg(
        F.count("*").alias("rows"), F.count("*").alias("copies")
    )
    for lookup in source.lookups:
        match_counts = extracts[lookup.table].groupBy(*lookup.ids).count()
        key_counts = (
            join_aggregated(key_counts, match_counts, lookup.ids, "left")
            .withColumn("copies", F.col("copies") * F.zeroifnull("count"))
            .drop("count")
        )
    return key_counts.agg(
        F.lit(source.name).alias("source"),
        F.sum("rows").alias("order_rows"),
        F.sum(F.when(F.col("copies") == 0, F.col("rows"))).alias("orphan_rows"),
        F.sum("copies").alias("joined_records"),
    )


def compute_source_overlap(records: DataFrame) -> DataFrame:
    """Count the orders delivered by each exact combination of sources, and how many conflict."""
    source_flags = {
        source.name: F.bool_or(F.col("source") == source.name) for source in SOURCES
    }
    order_state = F.struct(*F_ORDER.attributes)
    return (
        records.filter(all_not_null(ORDER_KEY))
        .groupBy(row_digest(ORDER_KEY), "product_price")
        .agg(
            concat_true_flags(source_flags).alias("sources"),
            (F.min(order_state) != F.max(order_state)).alias("conflicting"),
        )
        .groupBy("sources")
        .agg(
            F.count("*").alias("n_orders"),
            total_money("product_price").alias("order_money"),
            F.count_if("conflicting").alias("conflicting_orders"),
        )
    )


def find_repeat_purchases(records: DataFrame) -> DataFrame:
    """Find distinct orders of a source that share a fact key, and the amount lost by merging them."""
    key = ("source", *ORDER_KEY)
    lost_amount = F.col("product_price") * (F.col("n_orders") - 1)
    return (
        records.select(*key, "order_id")
        .dropna()
        .groupBy(*key)
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.min("order_id").alias("first_order_id"),
        )
        .filter(F.col("n_orders") > 1)
        .withColumn("lost_money", lost_amount.cast(MONEY_TOTAL))
    )


def find_member_conflicts(
    records: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Find dimension members with conflicting versions, and the outcome of a plain SQL MERGE.

    The MERGE would raise an ``error`` if the key exists, and otherwise insert a ``duplicate``.
    """
    source_members = _unpivot_source_members(records)
    stored_counts = _union_dimension_members(dimensions).groupBy("member").count()
    return (
        find_conflicting_keys(source_members, ["member"], ["version"])
        .join(stored_counts, "member", "left")
        .select(
            "member.*",
            "versions",
            F.zeroifnull("count").alias("stored_rows"),
            F.when(F.col("count") > 0, "error").otherwise("duplicate").alias("outcome"),
        )
    )


def map_source_ids(
    records: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Map each source's member ids to warehouse ids, or to null where there is no match.

    ``records`` must be deduplicated within each source. They are aggregated per member before the
    join, so a member with many orders is looked up only once.
    """
    return (
        _unpivot_source_members(records)
        .filter(F.isnotnull("source_id"))
        .groupBy("source", "entity", "source_id", "member")
        .count()
        .join(_union_dimension_members(dimensions), "member", "left")
        .groupBy("source", "entity", "source_id", "warehouse_id")
        .agg(F.sum("count").alias("n_records"))
    )


def _unpivot_source_members(records: DataFrame) -> DataFrame:
    """Explode each record into one row per dimension, so one scan covers all three dimensions."""
    members = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.col(dimension.id_column).alias("source_id"),
            _member_key(entity),
            F.array(*(F.col(name).cast(TEXT) for name in dimension.attributes)).alias(
                "version"
            ),
        )
        for entity, dimension in DIMENSIONS.items()
    ]
    return records.select("source", F.inline(F.array(*members)))


def _union_dimension_members(dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    return union_all(
        dimensions[table].select(
            _member_key(entity), F.col(table.id_column).alias("warehouse_id")
        )
        for entity, table in DIMENSIONS.items()
    )


def _member_key(entity: str) -> Column:
    """Build the natural key in a schema shared by all dimensions; null if any key column is null."""
    natural_key = DIMENSIONS[entity].natural_key

    def key_column_or_null(suffix: str, data_type: DataType) -> Column:
        name = f"{entity}_{suffix}"
        return F.col(name) if name in natural_key else F.lit(None).cast(data_type)

    member = F.struct(
        F.lit(entity).alias("entity"),
        key_column_or_null("name", TEXT).alias("member_name"),
        key_column_or_null("email", TEXT).alias("email"),
        key_column_or_null("description", TEXT).alias("description"),
        key_column_or_null("price", MONEY).alias("price"),
    )
    return F.when(all_not_null(natural_key), member).alias("member")

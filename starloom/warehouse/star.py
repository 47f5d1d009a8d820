"""Read and join the star schema tables.

These joins use no broadcast hints, since every dimension grows with the business. Spark broadcasts
a dimension automatically if it is small enough, and otherwise splits skewed partitions.
"""

from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import created_month, timestamp_literal
from starloom.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    F_ORDER,
    REVISIONS,
    TIMESTAMP,
)
from starloom.operators.combine import join_null_safe
from starloom.operators.keysets import KeySet
from starloom.operators.prefilter import certain_misses, likely_matches
from starloom.storage.locations import Tables, open_tables, read_all, read_tables
from starloom.storage.scratch import ScratchDir
from starloom.storage.store import UNPARTITIONED, Snapshot

# Aliases that distinguish each dimension's ``load_dttm`` from the fact table's.
CRAFTSMAN_TIMESTAMP_COLUMN = "craftsman_load_dttm"
CUSTOMER_TIMESTAMP_COLUMN = "customers_load_dttm"
PRODUCT_TIMESTAMP_COLUMN = "products_load_dttm"
MEMBER_TIMESTAMP_COLUMNS = (
    CRAFTSMAN_TIMESTAMP_COLUMN,
    CUSTOMER_TIMESTAMP_COLUMN,
    PRODUCT_TIMESTAMP_COLUMN,
)
TIMESTAMP_COLUMN_BY_ID = dict(
    zip(("craftsman_id", "customer_id", "product_id"), MEMBER_TIMESTAMP_COLUMNS)
)


def latest_load_timestamp(df: DataFrame) -> Column:
    """Return the latest of the fact and dimension load timestamps present in ``df``."""
    timestamps = [
        F.col(name)
        for name in ("load_dttm", *MEMBER_TIMESTAMP_COLUMNS)
        if name in df.columns
    ]
    return F.greatest(*timestamps) if len(timestamps) > 1 else timestamps[0]


class StarSchema(NamedTuple):
    """The fact table and its dimensions, whose load timestamps are aliased to avoid ambiguous columns."""

    facts: DataFrame
    craftsmen: DataFrame
    products: DataFrame
    customers: DataFrame
    revisions: DataFrame
    # The source snapshot, if any. Only set while ``facts`` is that snapshot's full fact table.
    stored_in: Snapshot | None = None

    @classmethod
    def of(cls, tables: Tables) -> Self:
        facts, *dimensions = read_all(
            tables, F_ORDER, D_CRAFTSMAN, D_PRODUCT, D_CUSTOMER
        )
        timestamp_columns = (
            CRAFTSMAN_TIMESTAMP_COLUMN,
            PRODUCT_TIMESTAMP_COLUMN,
            CUSTOMER_TIMESTAMP_COLUMN,
        )
        return cls(
            facts,
            *(
                dimension_df.drop("load_id").withColumnRenamed(
                    "load_dttm", timestamp_column
                )
                for dimension_df, timestamp_column in zip(dimensions, timestamp_columns)
            ),
            (
                tables.read(REVISIONS)
                if tables.has(REVISIONS)
                else REVISIONS.empty(tables.spark)
            ),
            tables if isinstance(tables, Snapshot) else None,
        )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        return cls.of(open_tables(spark, location))

    def with_facts(self, facts: DataFrame) -> Self:
        """Return a copy with the given facts and the same dimensions."""
        return self._replace(facts=facts, stored_in=None)

    def in_months(self, periods: Collection[str]) -> Self:
        """Filter to facts created in the given ``yyyy-MM`` months, pruning other months' partitions."""
        facts = (
            self.stored_in.read(F_ORDER, [*periods, UNPARTITIONED])
            if self.stored_in
            else self.facts
        )
        if not periods:
            return self.with_facts(facts.limit(0))
        # The date range filter lets Parquet skip row groups when the data is not partitioned by month.
        months = F.array(*(F.lit(period).cast("date") for period in periods))
        start_date = F.array_min(months)
        end_date = F.last_day(F.array_max(months))
        in_range = F.col("order_created_date").between(start_date, end_date)
        return self.with_facts(
            facts.filter(in_range & F.array_contains(months, created_month()))
        )

    def with_stamps_since(self, cutoff: datetime | None) -> Self:
        """Null out load timestamps older than ``cutoff``, or all of them if it is None.

        The cutoff is inclusive for facts and exclusive for dimensions. Timestamps compress poorly,
        so they add more to the shuffle size than any other order column.
        """
        cutoff_lit = (
            timestamp_literal(cutoff) if cutoff else F.lit(None).cast(TIMESTAMP)
        )

        def mask_old_timestamps(df: DataFrame, name: str) -> DataFrame:
            is_recent = (
                F.col(name) > cutoff_lit
                if name in MEMBER_TIMESTAMP_COLUMNS
                else F.col(name) >= cutoff_lit
            )
            return df.withColumn(name, F.when(is_recent, F.col(name)))

        return self.with_facts(mask_old_timestamps(self.facts, "load_dttm"))._replace(
            craftsmen=mask_old_timestamps(self.craftsmen, CRAFTSMAN_TIMESTAMP_COLUMN),
            products=mask_old_timestamps(self.products, PRODUCT_TIMESTAMP_COLUMN),
            customers=mask_old_timestamps(self.customers, CUSTOMER_TIMESTAMP_COLUMN),
        )

    def without_stamps(self) -> Self:
        """Null out all load timestamps, for jobs that do not use them."""
        return self.with_stamps_since(None)

    def matched_to(self, id_column: str, scratch: ScratchDir) -> Self:
        """Keep the facts that match a dimension member on ``id_column``, adding its load timestamp.

        Existence is checked with bitmaps, so only facts whose member has a non-null timestamp need
        a join. There are few of these after ``with_stamps_since``. Falls back to joining all facts
        if the ids cannot be packed into bitmaps.
        """
        members = self.members(id_column).select(
            id_column, TIMESTAMP_COLUMN_BY_ID[id_column]
        )
        member_ids = KeySet.of(members.select(id_column).dropna(), scratch)
        if member_ids.bitmaps is None:
            return self.with_facts(self.facts.join(members, id_column))
        facts = member_ids.inside(self.facts)
        timestamped_members = members.dropna()
        null_timestamp = {
            TIMESTAMP_COLUMN_BY_ID[id_column]: F.lit(None).cast(TIMESTAMP)
        }
        if timestamped_members.isEmpty():
            return self.with_facts(facts.withColumns(null_timestamp))
        joined_df = likely_matches(facts, timestamped_members, [id_column]).join(
            timestamped_members, id_column, "left"
        )
        remaining_df = certain_misses(
            facts, timestamped_members, [id_column]
        ).withColumns(null_timestamp)
        return self.with_facts(remaining_df.unionByName(joined_df))

    def members(self, id_column: str) -> DataFrame:
        """Return the dimension referenced by the foreign key ``id_column``."""
        return {
            "craftsman_id": self.craftsmen,
            "product_id": self.products,
            "customer_id": self.customers,
        }[id_column]

    def sales(self) -> DataFrame:
        """Join the facts to the craftsman and product dimensions.

        Per-customer jobs aggregate this first, then join the much smaller result to ``customers``.
        """
        return self.facts.join(self.craftsmen, "craftsman_id").join(
            self.products, "product_id"
        )

    def orders(self) -> DataFrame:
        """Join the facts to all three dimensions, dropping facts that reference a deleted member."""
        return self.sales().join(self.customers, "customer_id")

    def described_facts(self) -> DataFrame:
        """Left join the facts to all three dimensions.

        Each distinct listing (a craftsman and product pair) is enriched once and joined last. This
        avoids shuffling the product and craftsman text columns once per fact.
        """
        listing_key = ["craftsman_id", "product_id"]
        listings = (
            self.facts.select(*listing_key)
            .distinct()
            .join(self.craftsmen, "craftsman_id", "left")
            .join(self.products, "product_id", "left")
        )
        facts_with_customers = self.facts.join(self.customers, "customer_id", "left")
        return join_null_safe(facts_with_customers, listings, listing_key, "left")


def read_priced_orders(
    spark: SparkSession, location: str, how: str = "inner"
) -> DataFrame:
    """Read the facts at ``location`` joined to their products. An inner join drops unmatched facts."""
    facts, products = read_tables(spark, location, F_ORDER, D_PRODUCT)
    return facts.join(products.drop("load_dttm", "load_id"), "product_id", how)

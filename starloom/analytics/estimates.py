"""Approximate aggregations using sketches whose size is independent of the data volume."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starloom.functions.dates import created_month, days_to_complete, period_label
from starloom.model import BIGINT, D_CUSTOMER, DATE, MEMBER_IDS, TEXT
from starloom.sources.records import SOURCES
from starloom.storage.store import Snapshot, TableStore
from starloom.table import Table, column

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Sketches have 2 ** SKETCH_BITS buckets or entries, giving a standard error of about 1%.
SKETCH_BITS = 14

CUSTOMER_SKETCHES = Table(
    "monthly_customer_sketches",
    (
        column("product_type", TEXT),
        column("month", DATE, "The first day of the month of creation"),
        column("count_order", BIGINT),
        column("customers", BinaryType(), "HyperLogLog sketch of the buyers' ids"),
    ),
)


def estimate_completion_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median and p90 days to complete, per craftsman and overall (null id)."""
    quantiles = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY).cast(
        "array<double>"
    )
    return (
        facts.select("craftsman_id", days_to_complete().alias("days"))
        .filter(F.isnotnull("days"))
        .rollup("craftsman_id")
        .agg(
            F.count("*").alias("n_orders"),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
        )
    )


def write_customer_sketches(orders: DataFrame, store: TableStore) -> Snapshot:
    """Write one HyperLogLog sketch of customer ids per product type and month."""
    sketches = (
        orders.dropna(subset=["order_created_date", "product_type"])
        .groupBy("product_type", created_month().alias("month"))
        .agg(
            F.count("*").alias("count_order"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        )
    )
    draft = store.draft()
    draft.write(CUSTOMER_SKETCHES, sketches)
    return draft.publish()


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per product type by month, year and ``all``."""
    periods = F.array(
        period_label("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("product_type", "period")
        .agg(
            F.sum("count_order").alias("count_order"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def find_hot_keys(facts: DataFrame, min_share: float) -> DataFrame:
    """Find craftsman, product and customer ids that appear in at least ``min_share`` of fact rows.

    The first pass finds candidates using ``2 / min_share`` counters per column, with no false
    negatives. The second pass counts only those candidates. Neither shuffles the long tail of ids.
    """
    candidates = facts.freqItems(MEMBER_IDS, min_share / 2).first()
    candidate_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(name).isin(ids), F.col(name)).alias("member_id"),
        )
        for name, ids in zip(MEMBER_IDS, candidates)
    ]
    return (
        facts.select(F.inline(F.array(*candidate_structs)))
        .filter(F.isnotnull("member_id"))
        .groupBy("column_name", "member_id")
        .agg(F.count("*").alias("approx_orders"))
        .withColumn("total_orders", facts.agg(F.count("*")).scalar())
        .filter(F.try_divide("approx_orders", "total_orders") >= min_share)
    )


def estimate_customer_overlap(customers: DataFrame) -> DataFrame:
    """Estimate customer counts, union and intersection per source pair using Theta sketches."""
    key_cols = D_CUSTOMER.natural_key
    source_names = [source.name for source in SOURCES]
    key_hashes = {
        name: F.when(F.col("source") == name, F.xxhash64(*key_cols))
        for name in source_names
    }
    sketches = customers.dropna(subset=key_cols).agg(
        *(
            F.theta_sketch_agg(expr, SKETCH_BITS).alias(name)
            for name, expr in key_hashes.items()
        )
    )
    pair_estimates = [
        F.struct(
            F.lit(a).alias("source_a"),
            F.lit(b).alias("source_b"),
            F.theta_sketch_estimate(a).alias("approx_a"),
            F.theta_sketch_estimate(b).alias("approx_b"),
            F.theta_sketch_estimate(F.theta_union(a, b, SKETCH_BITS)).alias(
                "approx_union"
            ),
            F.theta_sketch_estimate(F.theta_intersection(a, b)).alias("approx_shared"),
        )
        for a, b in combinations(source_names, 2)
    ]
    return sketches.select(F.inline(F.array(*pair_estimates)))

"""Audits of the customer report against a rebuild, the legacy calculation and the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import period_label
from starloom.functions.money import money_or_zero, total_money
from starloom.functions.rows import concat_true_flags
from starloom.marts.customer_report import (
    CUSTOMER_MART,
    accepted_rows,
    repartition_for_report,
    compute_report,
)
from starloom.marts.preview import COMPARED, side_by_side
from starloom.model import MONEY_TOTAL
from starloom.operators.keysets import KeySet
from starloom.operators.prefilter import certain_misses, likely_matches
from starloom.storage.scratch import HIGH_COMPRESSION_CODEC, ScratchDir
from starloom.warehouse.star import (
    PRODUCT_TIMESTAMP_COLUMN,
    TIMESTAMP_COLUMN_BY_ID,
    StarSchema,
)


def detect_mart_drift(stored: DataFrame, star: StarSchema) -> DataFrame:
    """Find mart rows that are ``missing``, ``surplus`` or ``different`` compared with a rebuild.

    Row hashes identify the mismatches, and only those are shuffled for a column-level comparison.
    """
    key = list(CUSTOMER_MART.natural_key)
    scratch = ScratchDir(stored.sparkSession)
    report = compute_report(repartition_for_report(star.without_stamps(), scratch))
    rebuilt = scratch.materialize(accepted_rows(report), HIGH_COMPRESSION_CODEC)
    old, new = F.col("before"), F.col("after")
    mismatches = side_by_side(stored, rebuilt, shown=()).filter(~old.eqNullSafe(new))
    drifted_keys = scratch.materialize(mismatches.select(*key))
    changed_columns = concat_true_flags(
        {name: ~old[name].eqNullSafe(new[name]) for name in COMPARED}
    )
    drift = (
        F.when(old.isNull(), "missing")
        .when(new.isNull(), "surplus")
        .otherwise("different")
    )
    amount_diff = money_or_zero(new["customer_money"]) - money_or_zero(
        old["customer_money"]
    )
    return (
        side_by_side(
            *(likely_matches(df, drifted_keys, key) for df in (stored, rebuilt))
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *key,
            drift.alias("drift"),
            F.when(drift == "different", changed_columns).alias("columns_differing"),
            amount_diff.cast(MONEY_TOTAL).alias("money_gap"),
        )
    )


def compare_legacy_report(report: DataFrame, legacy: DataFrame) -> DataFrame:
    """Summarize the monthly differences between the ``legacy`` and current customer ``report``."""
    columns = ("report_period", "customer_id", "customer_money")
    is_legacy = F.col("is_legacy")
    amount = F.col("customer_money")
    return (
        report.select(*columns, F.lit(False).alias("is_legacy"))
        .unionByName(legacy.select(*columns, F.lit(True).alias("is_legacy")))
        .filter(F.isnotnull("report_period"))
        .groupBy("report_period", "customer_id")
        .agg(
            F.count_if(~is_legacy).alias("rows"),
            F.count_if(is_legacy).alias("legacy_rows"),
            F.sum(F.when(~is_legacy, amount)).alias("money"),
            F.sum(F.when(is_legacy, amount)).alias("legacy_money"),
        )
        .groupBy("report_period")
        .agg(
            F.sum("rows").alias("documented_rows"),
            F.sum("legacy_rows").alias("as_written_rows"),
            F.count_if(F.col("legacy_rows") == 0).alias("customers_lost"),
            F.count_if(F.col("legacy_rows") > 1).alias("customers_repeated"),
            total_money("money").alias("documented_money"),
            total_money("legacy_money").alias("as_written_money"),
        )
    )


def compute_report_coverage(star: StarSchema, mart: DataFrame) -> DataFrame:
    """Compute monthly order counts and amounts, split by whether the mart includes them.

    An order is excluded if it has a ``missing_member`` or if its report row was ``rejected``. The
    ``reported`` totals equal the mart's, and the three categories add up to the fact table's.

    Facts are flagged map-side, and only their counts per product are shuffled.
    """
    scratch = ScratchDir(mart.sparkSession)
    facts = star.facts.withColumn("report_period", period_label("order_created_date"))
    suspect_keys = scratch.materialize(_find_missing_or_duplicate_months(facts, mart))
    for id_column in ("craftsman_id", "customer_id"):
        members = star.members(id_column).dropna(
            subset=[id_column, TIMESTAMP_COLUMN_BY_ID[id_column]]
        )
        facts = KeySet.of(members.select(id_column), scratch).marked(
            facts, f"has_{id_column}"
        )

    key = list(CUSTOMER_MART.natural_key)
    suspect_facts = (
        likely_matches(facts, suspect_keys, key)
        .join(likely_matches(mart.select("id", *key), suspect_keys, key), key, "left")
        .select(*facts.columns, F.isnotnull("id").alias("listed"))
    )
    covered_facts = certain_misses(facts, suspect_keys, key).withColumn(
        "listed", F.lit(True)
    )
    has_members = (F.col("has_craftsman_id") & F.col("has_customer_id")).alias("joins")
    coverage_status = (
        F.when(~F.col("joins") | F.isnull(PRODUCT_TIMESTAMP_COLUMN), "missing_member")
        .when(~F.col("listed"), "rejected")
        .otherwise("reported")
    )
    total_amount = total_money(F.col("product_price") * F.col("count"))
    return (
        suspect_facts.unionByName(covered_facts)
        .groupBy("product_id", "report_period", has_members, "listed")
        .count()
        .join(star.products, "product_id", "left")
        .groupBy("report_period", coverage_status.alias("fate"))
        .agg(F.sum("count").alias("count_order"), total_amount.alias("order_money"))
    )


def _find_missing_or_duplicate_months(facts: DataFrame, mart: DataFrame) -> DataFrame:
    key = list(CUSTOMER_MART.natural_key)
    return (
        facts.select(*key, F.lit(0).alias("listed"))
        .union(mart.select(*key, F.lit(1)))
        .groupBy(*key)
        .agg(F.sum("listed").alias("listed"))
        .filter(F.col("listed") != 1)
        .select(*key)
    )

"""Naive Bayes classifier that predicts a product's type from its name, description and price.

The model is a table of term weights and scoring is a join, so vocabulary size is unbounded.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.combine import join_salted
from starloom.storage.scratch import materialize

SMOOTHING = 0.1

# Weights are fixed-point integers in units of 1e-9, so their sums do not depend on row order.
_SCALE = 10**9


class ProductTypeModel(NamedTuple):
    """Term ``counts`` per type, with totals under a null type, and one ``types`` row per type."""

    counts: DataFrame
    types: DataFrame


def fit_type_model(train_df: DataFrame) -> ProductTypeModel:
    """Fit the model by counting the terms of labeled products. Training is not iterative."""
    counts = materialize(
        train_df.select("product_type", F.explode(_extract_terms()).alias("term"))
        .groupingSets([["term", "product_type"], ["term"]], "term", "product_type")
        .count()
    )
    vocab_size = counts.filter(F.isnull("product_type")).count()
    totals = counts.groupBy("product_type").agg(F.sum("count").alias("terms"))
    unseen_log_prob = F.log(SMOOTHING / (F.col("terms") + SMOOTHING * vocab_size))
    types = (
        train_df.groupBy("product_type")
        .count()
        .join(totals, "product_type")
        .select(
            "product_type",
            F.log("count").alias("prior"),
            unseen_log_prob.alias("unseen"),
        )
    )
    return ProductTypeModel(counts, materialize(types))


def predict_types(model: ProductTypeModel, products: DataFrame) -> DataFrame:
    """Add each product's ``predicted_type`` and the model's ``confidence`` in it.

    Out-of-vocabulary terms are ignored, and ties go to the type that sorts first. A model fitted
    on no data predicts null with confidence 0.
    """
    # Score every in-vocabulary term as unseen, then add a gain for terms observed with the type.
    gain = F.round(F.log1p(F.col("count") / SMOOTHING) * _SCALE).cast("long")
    terms = products.select("product_id", F.explode(_extract_terms()).alias("term"))
    has_type = F.isnotnull("product_type")
    product_gains = (
        join_salted(
            terms, model.counts.withColumn("gain", gain), ["term"], by="product_id"
        )
        .groupBy("product_id", "product_type")
        .agg(F.sum("gain").alias("gain"), F.count("*").alias("terms"))
        .groupBy("product_id")
        .agg(
            F.collect_list(F.when(has_type, F.struct("product_type", "gain"))).alias(
                "gains"
            ),
            F.max("terms").alias("known_terms"),
        )
        .withColumn("gains", F.map_from_entries("gains"))
    )

    def compute_loss(type_stats: Column) -> Column:
        total_gain = (
            F.zeroifnull(F.try_element_at("gains", type_stats["product_type"])) / _SCALE
        )
        score = (
            type_stats["prior"]
            + F.zeroifnull("known_terms") * type_stats["unseen"]
            + total_gain
        )
        return F.struct(
            (-score).alias("loss"), type_stats["product_type"].alias("type")
        )

    def add_odds(acc: Column, candidate: Column) -> Column:
        return acc + F.exp(F.col("best.loss") - candidate["loss"])

    confidence = F.try_divide(F.lit(1.0), F.aggregate("losses", F.lit(0.0), add_odds))
    return (
        products.join(product_gains, "product_id", "left")
        .withColumn(
            "types",
            model.types.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar(),
        )
        .withColumn("losses", F.transform("types", compute_loss))
        .withColumn("best", F.array_min("losses"))
        .select(
            *products.columns,
            F.col("best.type").alias("predicted_type"),
            F.zeroifnull(confidence).alias("confidence"),
        )
    )


def _extract_terms() -> Column:
    """Return the distinct name tokens, distinct description tokens and a log2 price bucket."""

    def tokenize(column: str) -> Column:
        text = F.lower(F.coalesce(column, F.lit("")))
        return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0))

    name_tokens = F.transform(
        tokenize("product_name"), lambda token: F.concat(F.lit("name:"), token)
    )
    price_bucket = F.concat_ws(":", F.lit("price:"), F.floor(F.log2("product_price")))
    return F.concat(name_tokens, tokenize("product_description"), F.array(price_bucket))

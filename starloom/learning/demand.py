"""Weekly demand forecasting per product type."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.storage.scratch import materialize

WEEKS_PER_YEAR = 52
# Number of trailing weeks averaged to estimate a product type's current level.
LEVEL_WEEKS = 8
# Pseudo-count, in orders per week, that shrinks the seasonal factor towards 1.
PRIOR_ORDERS = 20


def forecast_demand(
    facts: DataFrame, products: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Return forecast and actual orders per product type for ``weeks`` weeks from ``start``.

    The forecast is the type's recent level times a seasonal factor: the ratio of the same week
    last year to last year's level. The factor is pooled across all types, since rare types are
    too noisy to estimate separately. Forecasts use only orders created before ``start``.
    """
    if not 0 < weeks <= WEEKS_PER_YEAR:
        raise ValueError(f"Can forecast 1 to {WEEKS_PER_YEAR} weeks, not {weeks}")
    week, count = F.col("week"), F.col("count")
    week_number = F.floor(F.datediff("order_created_date", F.lit(start)) / 7).cast(
        "int"
    )
    weekly_counts = materialize(
        facts.filter(F.isnotnull("order_created_date"))
        .groupBy("product_id", week_number.alias("week"))
        .count()
        .join(products.filter(F.isnotnull("product_type")), "product_id")
        .groupBy("product_type", "week")
        .agg(F.sum(count).alias("count"))
    )

    def weekly_mean(first_week: int, num_weeks: int) -> Column:
        return (
            F.zeroifnull(
                F.sum(
                    F.when(week.between(first_week, first_week + num_weeks - 1), count)
                )
            )
            / num_weeks
        )

    last_year_level = weekly_mean(-WEEKS_PER_YEAR - LEVEL_WEEKS, LEVEL_WEEKS)
    has_last_year = F.min(week) < -WEEKS_PER_YEAR - LEVEL_WEEKS
    factors = [
        (weekly_mean(weeks_ahead - WEEKS_PER_YEAR, 1) + PRIOR_ORDERS)
        / (last_year_level + PRIOR_ORDERS)
        for weeks_ahead in range(weeks)
    ]
    seasonality = weekly_counts.agg(
        F.when(has_last_year, F.array(*factors)).otherwise(
            F.array_repeat(F.lit(1.0), weeks)
        )
    )
    return (
        weekly_counts.filter(week < 0)
        .groupBy("product_type")
        .agg(weekly_mean(-LEVEL_WEEKS, LEVEL_WEEKS).alias("level"))
        .withColumn("season", seasonality.scalar())
        .select("product_type", "level", F.posexplode("season").alias("week", "factor"))
        .join(weekly_counts, ["product_type", "week"], "left")
        .select(
            "product_type",
            F.date_add(F.lit(start), week * 7).alias("week_start"),
            F.zeroifnull(count).alias("actual_orders"),
            (F.col("level") * F.col("factor")).alias("forecast_orders"),
        )
    )

"""Monthly customer report: spend, top product category and top craftsman per customer and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField

from starloom.functions.dates import period_label
from starloom.functions.money import round_to_type
from starloom.functions.rows import concat_true_flags
from starloom.marts.measures import summarize_months
from starloom.model import BIGINT, DATE, MONEY, TEXT
from starloom.operators.frequencies import is_hot_key_candidate
from starloom.storage.scratch import ScratchDir
from starloom.table import Partitioning, Table, column
from starloom.warehouse.star import StarSchema

PERIOD_PARTITIONING = Partitioning("month", "report_period")

# Maximum number of tasks that a hot customer's months are spread across.
_NUM_SALTS = 64


def _required_column(name: str, data_type: DataType, comment: str) -> StructField:
    return column(name, data_type, comment, required=True)


REPORT_FIELDS = (
    _required_column("customer_id", BIGINT, "The customer's warehouse id"),
    _required_column("customer_name", TEXT, "The customer's full name"),
    _required_column("customer_address", TEXT, "The customer's current address"),
    _required_column("customer_birthday", DATE, "The customer's date of birth"),
    _required_column("customer_email", TEXT, "The customer's email address"),
    _required_column(
        "customer_money",
        MONEY,
        "Sum of the prices of the month's orders, in any status",
    ),
    _required_column(
        "platform_money", BIGINT, "The platform's 10% of that sum, in whole units"
    ),
    _required_column("count_order", BIGINT, "Orders created in the month"),
    _required_column(
        "avg_price_order", DecimalType(10, 2), "Mean price of those orders"
    ),
    column(
        "median_time_order_completed",
        DecimalType(10, 1),
        "Median days from creation to completion; null if no order is completed",
    ),
    _required_column(
        "top_product_category", TEXT, "Most ordered product type; the lowest on a tie"
    ),
    column(
        "popular_craftsman_id",
        BIGINT,
        "Craftsman with the most orders; the lowest on a tie",
    ),
    _required_column("count_order_done", BIGINT, "Orders that are done"),
    _required_column(
        "count_order_not_done", BIGINT, "Orders that have a status other than done"
    ),
    _required_column("count_order_created", BIGINT, "Orders that are not yet started"),
    _required_column("count_order_in_progress", BIGINT, "Orders that are being made"),
    _required_column("count_order_delivery", BIGINT, "Orders that are on their way"),
    _required_column(
        "report_period", TEXT, "The month in which the orders were created, as yyyy-MM"
    ),
)
REPORT_COLUMNS = [field.name for field in REPORT_FIELDS]

CUSTOMER_MART = Table(
    "customer_report",
    (
        _required_column("id", BIGINT, "Generated; kept when the row is refreshed"),
        *REPORT_FIELDS,
    ),
    id_column="id",
    natural_key=("customer_id", "report_period"),
    partitioning=PERIOD_PARTITIONING,
)

_ROUNDED_COLUMNS = (
    "customer_money",
    "platform_money",
    "avg_price_order",
    "median_time_order_completed",
)


def rounded_measures() -> dict[str, Column]:
    """Return expressions that round each exact measure once to its column type; null on overflow."""
    return {
        name: round_to_type(F.col(name), CUSTOMER_MART.schema[name].dataType)
        for name in _ROUNDED_COLUMNS
    }


def repartition_for_report(
    star: StarSchema, scratch: ScratchDir, stale_rows: DataFrame | None = None
) -> StarSchema:
    """Return a star schema that produces the same report with two fewer shuffles.

    Facts are matched to craftsmen without a shuffle. Facts and customers get a salt column,
    ``lane``, to mitigate join skew: a hot customer's orders are salted by month and the customer row
    is replicated for each salt, while other customers use a single salt. If the mart's
    ``stale_rows`` are given, customers also get an ``ids`` map from period to existing row ID.
    """
    is_hot_key = is_hot_key_candidate(star.facts, "customer_id")
    salted_key = ["customer_id", "lane"]

    def with_salt(df: DataFrame, period: Column) -> DataFrame:
        return df.withColumn(
            "lane", F.when(is_hot_key, F.pmod(F.hash(period), _NUM_SALTS)).otherwise(0)
        )

    salts = F.sequence(F.lit(0), F.when(is_hot_key, _NUM_SALTS - 1).otherwise(0))
    customers = star.customers.withColumn("lane", F.explode(salts))
    if stale_rows is not None:
        ids_by_period = F.map_from_entries(
            F.collect_list(F.struct("report_period", "id"))
        )
        # A customer's months are in different files, so map-side aggregation would not help.
        salted_rows = with_salt(stale_rows, F.col("report_period")).repartition(
            *salted_key
        )
        customers = customers.join(
            salted_rows.groupBy(salted_key).agg(ids_by_period.alias("ids")),
            salted_key,
            "left",
        )
    facts = star.matched_to("craftsman_id", scratch).facts
    salted_star = star.with_facts(with_salt(facts, period_label("order_created_date")))
    return salted_star._replace(customers=customers)


def compute_report(star: StarSchema, *extra_columns: Column) -> DataFrame:
    """Compute one row per customer and month, including rows that violate the mart's constraints.

    ``reasons`` lists a row's null and overflow violations and is null for a valid row.
    ``last_written`` is the latest load timestamp across its facts and their dimension members.
    ``extra_columns`` are appended and may reference ``report_period`` and the customer's attributes.
    """
    rounded = rounded_measures()
    required_columns = [
        name for name in CUSTOMER_MART.required if name in REPORT_COLUMNS
    ]
    violations = {f"null:{name}": F.isnull(name) for name in required_columns} | {
        f"overflow:{name}": F.isnotnull(name) & value.isNull()
        for name, value in rounded.items()
    }
    return (
        summarize_months(star, "customer_id", "craftsman_id")
        .withColumnsRenamed(
            {"turnover": "customer_money", "top_partner": "popular_craftsman_id"}
        )
        .select(
            *(
                rounded[name].alias(name) if name in rounded else name
                for name in REPORT_COLUMNS
            ),
            concat_true_flags(violations).alias("reasons"),
            "last_written",
            *extra_columns,
        )
    )


def accepted_rows(report: DataFrame) -> DataFrame:
    """Return the report rows that satisfy the mart's constraints."""
    return report.filter(F.isnull("reasons")).drop("reasons", "last_written")


def rejected_rows(report: DataFrame) -> DataFrame:
    """Return the report rows that violate the mart's constraints, with their ``reasons``."""
    return report.filter(F.isnotnull("reasons")).select(*REPORT_COLUMNS, "reasons")


def violations_by_column(
    report: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Count the null and overflowing values in each column of a computed report."""

    def count_violations(name: str) -> Column:
        overflow_count = F.count_if(
            F.find_in_set(F.lit(f"overflow:{name}"), "reasons") > 0
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name in CUSTOMER_MART.required).alias("required"),
            F.count("*").alias("total_rows"),
            (F.count_if(F.isnull(name)) - overflow_count).alias("null_rows"),
            overflow_count.alias("overflow_rows"),
        )

    return report.agg(F.array(*map(count_violations, columns)).alias("counts")).select(
        F.inline("counts")
    )

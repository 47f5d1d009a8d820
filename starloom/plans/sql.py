"""Independent DuckDB reference queries that the tests compare with the pipeline simulations."""

from starloom.marts.customer_report import REPORT_COLUMNS
from starloom.marts.sql import (
    CRAFTSMAN_REPORT,
    CUSTOMER_REPORT,
    craftsman_report_sql,
    customer_report_sql,
    joined_orders,
)
from starloom.model import WAREHOUSE_TABLES
from starloom.sources.sql import DISTINCT_RECORDS, RECORD_COLUMNS
from starloom.warehouse.sql import (
    REPAIRED_FACTS,
    LOAD_TIMESTAMP,
    action_counts_sql,
    load_ctes_sql,
)

_AFTER_ONE_LOAD = f"WITH records AS ({DISTINCT_RECORDS}), {load_ctes_sql('', 'run1_')}"

_STORED_IDS = {
    "customer_id": """
        (SELECT customer_id FROM d_customer WHERE customer_id = report.customer_id)
        AS stored_customer_id""",
    "popular_craftsman_id": """
        (SELECT craftsman_id FROM d_craftsman WHERE craftsman_id = popular_craftsman_id)
        AS stored_craftsman_id""",
}

REPORT_AFTER_LOAD = f"""
{_AFTER_ONE_LOAD}
SELECT {", ".join(_STORED_IDS.get(name, name) for name in REPORT_COLUMNS)}
FROM ({customer_report_sql(joined_orders("run1_f_order", "run1_"))}) report
"""

REPORT_AFTER_REPAIR = customer_report_sql(joined_orders(f"({REPAIRED_FACTS})"))

ACTIONS_OF_TWO_LOADS = f"""
{_AFTER_ONE_LOAD}, {load_ctes_sql("run1_", "run2_", f"{LOAD_TIMESTAMP} + INTERVAL 1 DAY")}
SELECT 1 AS run, * FROM ({action_counts_sql("run1_")})
UNION ALL
SELECT 2, * FROM ({action_counts_sql("run2_")})
"""

TABLE_COUNTS_AFTER_LOAD = _AFTER_ONE_LOAD + " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS rows_before,
           count(*) AS rows_after, count(DISTINCT {table.id_column}) AS distinct_ids,
           count(*) FILTER (load_dttm = {LOAD_TIMESTAMP}) AS rows_stamped,
           count(*) FILTER ({" IS NULL OR ".join(table.natural_key)} IS NULL) AS null_key_rows
    FROM run1_{table.name}
    """ for table in WAREHOUSE_TABLES)


def _mart_rows(member: str, before_sql: str, after_sql: str) -> str:
    return f"""
    SELECT '{member}' AS mart,
           (SELECT {member}_id FROM d_{member} WHERE {member}_id = a.{member}_id) stored_member_id,
           a.{member}_name AS member_name, a.{member}_email AS member_email, report_period,
           a.{member}_money::DECIMAL(25, 2) AS member_money, a.platform_money, a.count_order,
           a.count_order_done, a.median_time_order_completed, a.top_product_category,
           b.count_order AS orders_before, b.{member}_money::DECIMAL(25, 2) AS money_before
    FROM ({after_sql}) a LEFT JOIN ({before_sql}) b USING ({member}_id, report_period)
    """


_LOADED_ORDERS = joined_orders("run1_f_order", "run1_")

MARTS_AROUND_LOAD = f"""
{_AFTER_ONE_LOAD}
{_mart_rows("customer", CUSTOMER_REPORT, customer_report_sql(_LOADED_ORDERS))}
UNION ALL
{_mart_rows("craftsman", CRAFTSMAN_REPORT, craftsman_report_sql(_LOADED_ORDERS))}
"""


def _delivery(number: int) -> str:
    input_prefix = f"after{number - 1}_" if number > 1 else ""
    output_prefix = f"after{number}_"
    return f"""
    records{number} AS (
        SELECT DISTINCT {RECORD_COLUMNS} FROM order_feed JOIN deliveries USING (delivered_at)
        WHERE number = {number}
    ),
    {load_ctes_sql(input_prefix, output_prefix, records=f"records{number}")},
    mart{number} AS MATERIALIZED ({customer_report_sql(joined_orders(f"{output_prefix}f_order", output_prefix))})
    """


def _restated_months(number: int) -> str:
    change_predicate = " OR ".join(
        f"a.{name} IS DISTINCT FROM b.{name}" for name in REPORT_COLUMNS
    )
    return f"""
    SELECT delivered_at, report_period, count(a.count_order) AS mart_rows,
           coalesce(sum(a.count_order), 0)::BIGINT AS count_order,
           coalesce(sum(a.count_order_done), 0)::BIGINT AS count_order_done,
           coalesce(sum(a.customer_money), 0)::DECIMAL(25, 2) AS customer_money,
           count(*) FILTER (b.count_order IS NULL) AS rows_inserted,
           count(*) FILTER (a.count_order IS NULL) AS rows_deleted,
           count(a.count_order + b.count_order) FILTER ({change_predicate}) AS rows_changed
    FROM mart{number} a FULL JOIN mart{number - 1} b USING (customer_id, report_period)
    JOIN deliveries ON number = {number}
    GROUP BY delivered_at, report_period
    """


# SQL has no loops, so the loads are unrolled for a feed of up to six deliveries.
RESTATED_MONTHS = f"""
WITH deliveries AS (
    SELECT delivered_at, row_number() OVER (ORDER BY delivered_at) AS number
    FROM order_feed GROUP BY delivered_at
),
mart0 AS MATERIALIZED ({CUSTOMER_REPORT}),
{", ".join(map(_delivery, range(1, 7)))}
{" UNION ALL ".join(map(_restated_months, range(1, 7)))}
"""

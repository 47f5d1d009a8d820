"""Independent DuckDB SQL reference implementations of the mart jobs, used by the tests.

The jobs do not guarantee specific values for generated ids, so these queries omit them.
"""

from starloom.marts.customer_report import REPORT_COLUMNS
from starloom.sources.sql import CUSTOMERS_BY_SOURCE

WATERMARK = "TIMESTAMP '2024-10-01 00:00:00'"

_KNOWN_CUSTOMERS = f"(SELECT customer_id FROM f_order WHERE load_dttm <= {WATERMARK})"
_CUSTOMER_COLUMNS = (
    "customer_id, customer_name, customer_address, customer_birthday, customer_email"
)
_REPORT_SELECT_LIST = ", ".join(REPORT_COLUMNS)
_NULLABLE_COLUMNS = ("median_time_order_completed", "popular_craftsman_id")
_MEASURE_TYPES = {
    "customer_money": "DECIMAL(15, 2)",
    "platform_money": "BIGINT",
    "avg_price_order": "DECIMAL(10, 2)",
}
_MEASURE_CASTS = ", ".join(
    f"try_cast({name} AS {sql_type}) AS {name}"
    for name, sql_type in _MEASURE_TYPES.items()
)

# Compute the mean in integer cents, because DuckDB divides decimals in floating point.
_MEASURES = """
    sum(product_price) AS turnover,
    round(turnover * 0.1) AS platform_money,
    count(*) AS count_order,
    (sign(turnover) * ((abs(turnover * 200)::HUGEINT + count(product_price))
        // nullif(2 * count(product_price), 0)))::DECIMAL(30, 0) * 0.01 AS avg_price_order,
    median(days)::DECIMAL(10, 1) AS median_time_order_completed,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(*) FILTER (order_status <> 'done') AS count_order_not_done,
    count(*) FILTER (order_status = 'created') AS count_order_created,
    count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
    count(*) FILTER (order_status = 'delivery') AS count_order_delivery
"""


def joined_orders(fact_table: str = "f_order", prefix: str = "") -> str:
    """Build SQL joining ``fact_table`` to the three dimensions with the given name ``prefix``."""
    return f"""
    SELECT order_id, order_status, product_id, product_type, product_price,
           craftsman_id, craftsman_name, craftsman_email, {_CUSTOMER_COLUMNS},
           strftime(order_created_date, '%Y-%m') AS report_period,
           date_diff('day', order_created_date, order_completion_date)::INT AS days,
           f.load_dttm AS fact_stamp, k.load_dttm AS craftsman_load_dttm,
           c.load_dttm AS customers_load_dttm, p.load_dttm AS products_load_dttm,
           greatest(k.load_dttm, c.load_dttm, p.load_dttm) AS member_stamp
    FROM {fact_table} f
    JOIN {prefix}d_craftsman k USING (craftsman_id)
    JOIN {prefix}d_customer c USING (customer_id)
    JOIN {prefix}d_product p USING (product_id)
    """


def _most_frequent(value_column: str, group_column: str) -> str:
    return f"""(
        SELECT {value_column} FROM orders o
        WHERE o.{group_column} = m.{group_column} AND o.report_period IS NOT DISTINCT FROM m.report_period
          AND o.{value_column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )"""


def _unvalidated_report(orders_sql: str) -> str:
    return f"""
    WITH orders AS MATERIALIZED ({orders_sql})
    SELECT *, turnover AS customer_money,
           {_most_frequent("product_type", "customer_id")} AS top_product_category,
           {_most_frequent("craftsman_id", "customer_id")} AS popular_craftsman_id
    FROM (
        SELECT {_CUSTOMER_COLUMNS}, report_period, {_MEASURES}
        FROM orders GROUP BY {_CUSTOMER_COLUMNS}, report_period
    ) m
    """


def customer_report_sql(orders_sql: str) -> str:
    """Build SQL for the valid customer report rows from a ``joined_orders`` query."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in REPORT_COLUMNS if name != _NULLABLE_COLUMNS[0]
    )
    return f"""
    SELECT {_REPORT_SELECT_LIST} FROM (SELECT * REPLACE ({_MEASURE_CASTS}) FROM ({_unvalidated_report(orders_sql)}))
    WHERE {not_null_filter}
    """


CUSTOMER_REPORT = customer_report_sql(joined_orders())


def craftsman_report_sql(orders_sql: str) -> str:
    """Build SQL for the craftsman report from a ``joined_orders`` query."""
    return f"""
    WITH orders AS MATERIALIZED ({orders_sql} WHERE order_created_date IS NOT NULL)
    SELECT craftsman_id, craftsman_name, craftsman_email,
           round(turnover * 0.9, 2)::DECIMAL(25, 2) AS craftsman_money,
           platform_money::BIGINT AS platform_money, count_order, count_customer,
           avg_price_order::DECIMAL(15, 2) AS avg_price_order, median_time_order_completed,
           {_most_frequent("product_type", "craftsman_id")} AS top_product_category,
           COLUMNS('count_order_.*'), report_period
    FROM (
        SELECT craftsman_id, craftsman_name, craftsman_email, report_period,
               count(DISTINCT customer_id) AS count_customer, {_MEASURES}
        FROM orders GROUP BY 1, 2, 3, 4
    ) m
    """


CRAFTSMAN_REPORT = craftsman_report_sql(joined_orders())


def _violations(name: str) -> str:
    cast_expr = (
        f"try_cast({name} AS {_MEASURE_TYPES[name]})"
        if name in _MEASURE_TYPES
        else name
    )
    return f"""
    SELECT '{name}' AS column_name, {name not in _NULLABLE_COLUMNS} AS required, count(*) AS total_rows,
           count(*) - count({name}) AS null_rows, count({name}) - count({cast_expr}) AS overflow_rows
    FROM report
    """


REPORT_VIOLATIONS = f"""
WITH report AS MATERIALIZED ({_unvalidated_report(joined_orders())})
SELECT *, NOT bool_or(required AND null_rows > 0 OR overflow_rows > 0) OVER () AS published
FROM ({" UNION ALL ".join(map(_violations, REPORT_COLUMNS))})
"""


def legacy_report(watermark: str, source_sql: str, fact_table: str = "f_order") -> str:
    """Build SQL for the legacy report over ``source_sql``, a query on ``orders`` and ``delta``."""
    return f"""
    WITH orders AS MATERIALIZED ({joined_orders(fact_table)}),
    delta AS (FROM orders WHERE member_stamp > {watermark}),
    pairs AS (
        SELECT *, round(turnover * 0.9, 2) AS customer_money, craftsman_id AS popular_craftsman_id
        FROM (
            SELECT {_CUSTOMER_COLUMNS}, craftsman_id, report_period, {_MEASURES}
            FROM ({source_sql}) GROUP BY {_CUSTOMER_COLUMNS}, craftsman_id, report_period
        )
        JOIN (
            SELECT craftsman_id, product_type AS top_product_category, count(*) AS sold
            FROM delta GROUP BY ALL
        ) USING (craftsman_id)
        QUALIFY sold = max(sold) OVER (PARTITION BY customer_id)
    )
    SELECT {_REPORT_SELECT_LIST} FROM (SELECT * REPLACE ({_MEASURE_CASTS}) FROM pairs)
    """


LEGACY_REPORT = legacy_report("TIMESTAMP '1900-01-01'", "FROM delta")

LEGACY_NEW_CUSTOMER_ROWS = legacy_report(
    WATERMARK, f"FROM delta WHERE customer_id NOT IN {_KNOWN_CUSTOMERS}"
)

LEGACY_KNOWN_CUSTOMER_ROWS = legacy_report(
    WATERMARK,
    f"FROM orders SEMI JOIN delta USING (customer_id) WHERE customer_id IN {_KNOWN_CUSTOMERS}",
)

CHANGED_ORDERS = f"""
SELECT order_id, {_CUSTOMER_COLUMNS}, product_id, product_price, product_type, craftsman_id,
       days AS diff_order_date, order_status, report_period,
       if(customer_id IN {_KNOWN_CUSTOMERS}, customer_id, NULL) AS exist_customer_id,
       craftsman_load_dttm, customers_load_dttm, products_load_dttm
FROM ({joined_orders()})
WHERE member_stamp > {WATERMARK}
"""

CHANGED_CUSTOMERS = f"""
SELECT customer_id, customer_id IN {_KNOWN_CUSTOMERS} AS is_known,
       count(*) FILTER (changed) AS changed_orders,
       count(DISTINCT report_period) FILTER (changed) AS changed_periods,
       count(*) AS total_orders, max(member_stamp) <= {WATERMARK} AS fact_only
FROM (
    SELECT *, greatest(fact_stamp, member_stamp) > {WATERMARK} AS changed FROM ({joined_orders()})
)
GROUP BY customer_id
HAVING bool_or(changed)
"""

DAILY_LOG_ENTRIES = f"""
WITH RECURSIVE orders AS MATERIALIZED ({joined_orders()}),
runs (id, run_date) AS (
    VALUES (1, DATE '2023-01-15'), (2, DATE '2024-01-15'),
           (3, DATE '2025-01-15'), (4, DATE '2025-01-16')
),
log (id, run_date, watermark, delta_orders, load_dttm) AS (
    SELECT 0::BIGINT, NULL::DATE, NULL::DATE, NULL::BIGINT, DATE '1900-01-01'
    UNION ALL
    SELECT runs.id, runs.run_date, log.load_dttm, count(member_stamp),
           coalesce(max(member_stamp)::DATE, runs.run_date)
    FROM log
    JOIN runs ON runs.id = log.id + 1
    LEFT JOIN orders ON member_stamp > log.load_dttm AND member_stamp < runs.run_date
    GROUP BY 1, 2, 3
)
FROM log WHERE id > 0
"""

UPDATED_CUSTOMER_DETAILS = f"""
WITH updates AS (
    SELECT DISTINCT ON (customer_name, customer_email) * FROM ({CUSTOMERS_BY_SOURCE})
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY customer_address DESC, customer_birthday DESC
)
SELECT customer_id, report_period, customer_name,
       coalesce(u.customer_address, m.customer_address) AS customer_address,
       coalesce(u.customer_birthday, m.customer_birthday) AS customer_birthday,
       customer_email, customer_money, count_order,
       coalesce(u.customer_address <> m.customer_address
                OR u.customer_birthday <> m.customer_birthday, false) AS changed
FROM ({CUSTOMER_REPORT}) m LEFT JOIN updates u USING (customer_name, customer_email)
"""

EXPORT_POSITIONS = f"""
SELECT row_number() OVER (ORDER BY report_period, count_order DESC, customer_id) AS position,
       row_number() OVER (PARTITION BY report_period ORDER BY count_order DESC, customer_id)
           AS period_position,
       report_period, customer_id, count_order, customer_money
FROM ({CUSTOMER_REPORT})
"""

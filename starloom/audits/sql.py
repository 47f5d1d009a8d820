"""Independent DuckDB SQL reference implementations of the audits, used by the tests."""

from starloom.marts.sql import CUSTOMER_REPORT, LEGACY_REPORT, joined_orders
from starloom.model import DIMENSIONS, SRC2_LISTINGS, TEXT, WAREHOUSE_TABLES
from starloom.sources.records import SOURCE_TABLES
from starloom.sources.sql import HAS_MEMBER_KEYS, MEMBER_KEY_COLUMNS, RECORDS_BY_SOURCE
from starloom.warehouse.sql import MERGED_FACTS

_ORDER_KEY = f"{MEMBER_KEY_COLUMNS}, order_created_date"
_HAS_ORDER_KEY = f"{HAS_MEMBER_KEYS} AND order_created_date IS NOT NULL"


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    blank_count = (
        f"count(*) FILTER (replace({column}, ' ', '') = '')" if is_text else "NULL"
    )
    max_length = f"max(length({column}))" if is_text else "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_values,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_value_rows,
           ({blank_count})::BIGINT AS blank_rows, {max_length}::INT AS max_length
    FROM {table}
    """


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(table.name, field.name, field.dataType == TEXT)
    for table in SOURCE_TABLES
    for field in table.fields
)


def _orphans_sql(
    source: str, lookup: str, orders_table: str, lookup_table: str, *join_keys: str
) -> str:
    return f"""
    SELECT '{source}' AS source, '{lookup}' AS lookup,
           if({" IS NULL OR ".join(join_keys)} IS NULL, 'null_id', 'unknown_id') AS reason,
           order_id, craftsman_id, product_id, customer_id, order_created_date
    FROM {orders_table} ANTI JOIN {lookup_table} USING ({", ".join(join_keys)})
    """


ORPHANED_ORDERS = " UNION ALL ".join(
    [
        _orphans_sql(
            "src2",
            "listing",
            "src2_orders_customers",
            "src2_masters_products",
            "craftsman_id",
            "product_id",
        ),
        _orphans_sql(
            "src3", "craftsman", "src3_orders", "src3_craftsmen", "craftsman_id"
        ),
        _orphans_sql(
            "src3", "customer", "src3_orders", "src3_customers", "customer_id"
        ),
        _orphans_sql(
            "ext", "customer", "ext_products_orders", "ext_customers", "customer_id"
        ),
    ]
)


def _reconciliation_sql(source: str, orders_table: str, lookup_joins: str) -> str:
    return f"""
    SELECT '{source}' AS source, (SELECT count(*) FROM {orders_table}) AS order_rows,
           (SELECT count(*) FROM {orders_table}) - (SELECT count(*) FROM {orders_table} {lookup_joins})
               AS orphan_rows,
           (SELECT count(*) FROM records WHERE source = '{source}') AS joined_records,
           count(*) AS distinct_records,
           count(*) FILTER (NOT {HAS_MEMBER_KEYS}) AS keyless_records,
           count(*) FILTER ({HAS_MEMBER_KEYS} AND order_created_date IS NULL) AS undated_records,
           count(*) FILTER ({_HAS_ORDER_KEY}) AS keyed_records,
           (SELECT count(*) FROM keys WHERE source = '{source}') AS order_keys,
           (SELECT coalesce(sum(product_price), 0)::DECIMAL(25, 2) FROM keys
            WHERE source = '{source}') AS order_money
    FROM (SELECT DISTINCT * FROM records WHERE source = '{source}')
    """


_RECONCILED_TABLES = {
    "src1": ("src1_orders_wide", ""),
    "src2": (
        "src2_orders_customers",
        "SEMI JOIN src2_masters_products USING (craftsman_id, product_id)",
    ),
    "src3": (
        "src3_orders",
        "SEMI JOIN src3_craftsmen USING (craftsman_id) "
        "SEMI JOIN src3_customers USING (customer_id)",
    ),
    "ext": ("ext_products_orders", "SEMI JOIN ext_customers USING (customer_id)"),
}

SOURCE_RECONCILIATION = f"""
WITH records AS MATERIALIZED ({RECORDS_BY_SOURCE}),
keys AS (SELECT DISTINCT source, {_ORDER_KEY} FROM records WHERE {_HAS_ORDER_KEY})
""" + " UNION ALL ".join(
    _reconciliation_sql(source, *args) for source, args in _RECONCILED_TABLES.items()
)

SOURCE_OVERLAP = f"""
SELECT array_to_string([s FOR s IN ['src1', 'src2', 'src3', 'ext'] IF s IN seen], ',') AS sources,
       count(*) AS n_orders, sum(product_price)::DECIMAL(25, 2) AS order_money,
       count(*) FILTER (states > 1) AS conflicting_orders
FROM (
    SELECT product_price, list(source) AS seen,
           count(DISTINCT (order_completion_date, order_status)) AS states
    FROM ({RECORDS_BY_SOURCE}) WHERE {_HAS_ORDER_KEY} GROUP BY {_ORDER_KEY}
)
GROUP BY 1
"""

REPEAT_PURCHASES = f"""
SELECT source, {_ORDER_KEY}, count(DISTINCT order_id) AS n_orders, min(order_id) AS first_order_id,
       (product_price::DECIMAL(25, 2) * (n_orders - 1))::DECIMAL(25, 2) AS lost_money
FROM ({RECORDS_BY_SOURCE})
WHERE {_HAS_ORDER_KEY}
GROUP BY source, {_ORDER_KEY}
HAVING n_orders > 1
"""


def _conflicts_sql(entity: str, email: str, description: str, price: str) -> str:
    dimension = DIMENSIONS[entity]
    key = ", ".join(dimension.natural_key)
    attributes = ", ".join(dimension.attributes)
    return f"""
    SELECT '{entity}' AS entity, {entity}_name AS member_name, {email}::VARCHAR AS email,
           {description}::VARCHAR AS description, {price}::DECIMAL(15, 2) AS price,
           count(DISTINCT version) AS versions, count(DISTINCT {entity}_id) AS stored_rows,
           if(stored_rows > 0, 'error', 'duplicate') AS outcome
    FROM (SELECT DISTINCT {key}, row({attributes}) AS version FROM records)
    LEFT JOIN {dimension.name} USING ({key})
    WHERE {" IS NOT NULL AND ".join(dimension.natural_key)} IS NOT NULL
    GROUP BY {key}
    HAVING versions > 1
    """


MEMBER_CONFLICTS = f"""
WITH records AS MATERIALIZED ({RECORDS_BY_SOURCE})
{_conflicts_sql("craftsman", "craftsman_email", "NULL", "NULL")}
UNION ALL {_conflicts_sql("customer", "customer_email", "NULL", "NULL")}
UNION ALL {_conflicts_sql("product", "NULL", "product_description", "product_price")}
"""

_ID_MAPS = " UNION ALL ".join(f"""
    SELECT source, '{entity}' AS entity, r.{entity}_id AS source_id, d.{entity}_id AS warehouse_id,
           count(*) AS n_records
    FROM records r LEFT JOIN {dimension.name} d USING ({", ".join(dimension.natural_key)})
    WHERE r.{entity}_id IS NOT NULL
    GROUP BY ALL
    """ for entity, dimension in DIMENSIONS.items())

SOURCE_ID_MAP = (
    f"WITH records AS (SELECT DISTINCT * FROM ({RECORDS_BY_SOURCE})) {_ID_MAPS}"
)


def _key_statistics_sql(table: str, key_kind: str, *key_columns: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{key_kind}' AS key_kind,
           (SELECT count(*) FROM {table}) AS total_rows,
           ((SELECT count(*) FROM {table}) - coalesce(sum(n), 0))::BIGINT AS null_key_rows,
           count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
           coalesce(max(n), 0) AS max_rows_per_key,
           count(*) = (SELECT count(*) FROM {table}) AS passed
    FROM (
        SELECT count(*) AS n FROM {table}
        WHERE {" IS NOT NULL AND ".join(key_columns)} IS NOT NULL GROUP BY {", ".join(key_columns)}
    )
    """


KEY_STATISTICS = " UNION ALL ".join(
    [
        _key_statistics_sql(SRC2_LISTINGS.name, "id", "craftsman_id", "product_id"),
        *(
            _key_statistics_sql(table.name, "id", table.columns[0])
            for table in (*SOURCE_TABLES, *WAREHOUSE_TABLES)
            if table is not SRC2_LISTINGS
        ),
        *(
            _key_statistics_sql(table.name, "natural", *table.natural_key)
            for table in WAREHOUSE_TABLES
        ),
    ]
)

UNMATCHED_IDS = " UNION ALL ".join(f"""
    SELECT 'd_{entity}' AS table_name, {entity}_id AS member_id, 'dangling' AS problem,
           count(*) AS n_facts, max(load_dttm) AS last_load_dttm
    FROM f_order ANTI JOIN d_{entity} USING ({entity}_id) GROUP BY {entity}_id
    UNION ALL
    SELECT 'd_{entity}', {entity}_id, 'unused', 0, load_dttm
    FROM d_{entity} ANTI JOIN f_order USING ({entity}_id)
    """ for entity in DIMENSIONS)

REPRICED_ORDERS = """
SELECT max(order_id) AS latest_order_id, craftsman_id, customer_id, order_created_date,
       product_name, count(*) AS n_facts, count(DISTINCT product_price) AS n_prices,
       arg_max(product_price, order_id) AS latest_price,
       (sum(product_price) - latest_price)::DECIMAL(25, 2) AS excess_money
FROM f_order JOIN d_product USING (product_id)
WHERE product_name || product_description || product_price || order_created_date IS NOT NULL
GROUP BY craftsman_id, customer_id, order_created_date, product_name, product_description
HAVING n_prices > 1
"""

LEGACY_GAP_PER_MONTH = f"""
SELECT report_period, count(report.customer_id) AS documented_rows,
       coalesce(sum(legacy.n), 0)::BIGINT AS as_written_rows,
       count(*) FILTER (legacy.n IS NULL) AS customers_lost,
       count(*) FILTER (legacy.n > 1) AS customers_repeated,
       coalesce(sum(report.customer_money), 0)::DECIMAL(25, 2) AS documented_money,
       coalesce(sum(legacy.money), 0)::DECIMAL(25, 2) AS as_written_money
FROM ({CUSTOMER_REPORT}) report
FULL JOIN (
    SELECT customer_id, report_period, count(*) AS n, sum(customer_money) AS money
    FROM ({LEGACY_REPORT}) WHERE report_period IS NOT NULL GROUP BY ALL
) legacy USING (customer_id, report_period)
GROUP BY 1
"""

REPORT_COVERAGE = f"""
SELECT report_period,
       CASE WHEN order_id NOT IN (SELECT order_id FROM ({joined_orders()})) THEN 'missing_member'
            WHEN customer_money IS NULL THEN 'rejected' ELSE 'reported' END AS fate,
       count(*) AS count_order, coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS order_money
FROM (SELECT *, strftime(order_created_date, '%Y-%m') AS report_period FROM f_order)
LEFT JOIN d_product USING (product_id)
LEFT JOIN ({CUSTOMER_REPORT}) USING (customer_id, report_period)
GROUP BY 1, 2
"""

STATUS_REGRESSIONS = f"""
SELECT * EXCLUDE (stages, was, becomes)
FROM (
    SELECT f.* EXCLUDE (load_dttm), m.order_completion_date AS incoming_completion_date,
           m.order_status AS incoming_status,
           ['created', 'in progress', 'delivery', 'done'] AS stages,
           list_position(stages, f.order_status) AS was,
           list_position(stages, m.order_status) AS becomes,
           concat_ws(',',
               if(becomes < was, 'earlier_stage', NULL),
               if(was IS NOT NULL AND becomes IS NULL, 'stage_unknown', NULL),
               if(f.order_completion_date IS NOT NULL AND m.order_completion_date IS NULL,
                  'date_erased', NULL)
           ) AS effects
    FROM f_order f JOIN ({MERGED_FACTS}) m ON m.stored_id = f.order_id
)
WHERE effects <> ''
"""

NONSTANDARD_LABELS = """
WITH labels AS MATERIALIZED (
    SELECT column_name, label, lower(trim(replace(label, '_', ' '), ' ')) AS plain,
           count(*) AS count_order, coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS order_money
    FROM (FROM f_order LEFT JOIN d_product USING (product_id))
    UNPIVOT (label FOR column_name IN (order_status, product_type))
    GROUP BY 1, 2
)
FROM (
    SELECT column_name, label,
           CASE WHEN column_name = 'product_type' THEN (
                    SELECT first(o.label ORDER BY o.count_order DESC, o.label) FROM labels o
                    WHERE o.column_name = l.column_name AND o.plain = l.plain
                )
                WHEN plain IN ('created', 'in progress', 'delivery', 'done') THEN plain
           END AS likely_label,
           count_order, order_money
    FROM labels l
)
WHERE label IS DISTINCT FROM likely_label
"""

DELIVERY_COUNTS = """
WITH slots AS (
    SELECT *, lag(delivered_at) OVER (PARTITION BY source ORDER BY delivered_at) AS previous
    FROM (SELECT DISTINCT source FROM order_feed), (SELECT DISTINCT delivered_at FROM order_feed)
),
usable AS (FROM order_feed WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
orders AS (
    SELECT source, delivered_at, max(updated_at) AS latest, (
        SELECT max(updated_at) FROM usable e
        WHERE e.source = u.source AND e.order_id = u.order_id AND e.delivered_at < u.delivered_at
    ) AS earlier
    FROM usable u GROUP BY source, delivered_at, order_id
)
SELECT source, delivered_at, delivered_rows, delivered_rows - usable_rows AS unusable_rows,
       late_rows, newest_update, new_orders, newer_orders, repeated_orders, outdated_orders
FROM slots s,
    (SELECT count(*) AS delivered_rows FROM order_feed f
     WHERE f.source = s.source AND f.delivered_at = s.delivered_at),
    (SELECT count(*) AS usable_rows, count(CASE WHEN updated_at < previous THEN 1 END) AS late_rows,
            max(updated_at) AS newest_update
     FROM usable u WHERE u.source = s.source AND u.delivered_at = s.delivered_at),
    (SELECT count(*) FILTER (earlier IS NULL) AS new_orders,
            count(*) FILTER (latest > earlier) AS newer_orders,
            count(*) FILTER (latest = earlier) AS repeated_orders,
            count(*) FILTER (latest < earlier) AS outdated_orders
     FROM orders o WHERE o.source = s.source AND o.delivered_at = s.delivered_at)
"""

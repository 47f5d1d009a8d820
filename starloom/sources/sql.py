"""Independent DuckDB reference queries that the tests compare with staging and validation."""

RECORD_COLUMNS = """
    order_id, order_created_date, order_completion_date, order_status,
    craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
    product_id, product_name, product_description, product_type, product_price,
    customer_id, customer_name, customer_address, customer_birthday, customer_email
"""

RECORDS_BY_SOURCE = f"""
SELECT source, {RECORD_COLUMNS}
FROM (
    SELECT 'src1' AS source, * FROM src1_orders_wide
    UNION ALL BY NAME
    SELECT 'src2' AS source, *
    FROM src2_orders_customers JOIN src2_masters_products USING (craftsman_id, product_id)
    UNION ALL BY NAME
    SELECT 'src3' AS source, *
    FROM src3_orders
    JOIN src3_craftsmen USING (craftsman_id)
    JOIN src3_customers USING (customer_id)
    UNION ALL BY NAME
    SELECT 'ext' AS source, * FROM ext_products_orders JOIN ext_customers USING (customer_id)
)
"""

DISTINCT_RECORDS = f"SELECT DISTINCT * EXCLUDE (source) FROM ({RECORDS_BY_SOURCE})"

WIDE_RECORDS = f"{DISTINCT_RECORDS} WHERE source = 'src1'"
TWO_TABLE_RECORDS = f"{DISTINCT_RECORDS} WHERE source = 'src2'"
NORMALIZED_RECORDS = f"{DISTINCT_RECORDS} WHERE source = 'src3'"
EXTERNAL_RECORDS = f"{DISTINCT_RECORDS} WHERE source = 'ext'"

CUSTOMERS_BY_SOURCE = """
SELECT source, customer_name, customer_email, customer_address, customer_birthday
FROM (
    SELECT 'src1' AS source, * FROM src1_orders_wide
    UNION ALL BY NAME SELECT 'src2' AS source, * FROM src2_orders_customers
    UNION ALL BY NAME SELECT 'src3' AS source, * FROM src3_customers
    UNION ALL BY NAME SELECT 'ext' AS source, * FROM ext_customers
)
"""

MEMBER_KEY_COLUMNS = """
    craftsman_name, craftsman_email, customer_name, customer_email,
    product_name, product_description, product_price
"""

HAS_MEMBER_KEYS = """(
    craftsman_name || craftsman_email || customer_name || customer_email
    || product_name || product_description || product_price IS NOT NULL
)"""

QUARANTINED_RECORDS = f"""
FROM (
    SELECT *, concat_ws(',',
        if(NOT {HAS_MEMBER_KEYS} OR order_created_date IS NULL, 'null_key', NULL),
        if(customer_address || customer_birthday || product_type IS NULL, 'null_required', NULL),
        if(order_status IN ('created', 'in progress', 'delivery', 'done'), NULL, 'unknown_status'),
        if(order_completion_date < order_created_date, 'completed_before_created', NULL),
        if(order_status = 'done' AND order_completion_date IS NULL, 'done_without_date', NULL),
        if(product_price < 0, 'negative_price', NULL)
    ) AS reasons
    FROM ({DISTINCT_RECORDS})
)
WHERE reasons <> ''
"""

VALID_RECORDS = (
    f"{DISTINCT_RECORDS} EXCEPT SELECT * EXCLUDE (reasons) FROM ({QUARANTINED_RECORDS})"
)

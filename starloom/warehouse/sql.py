"""DuckDB SQL reference implementations of the warehouse load and its steps, used by the tests.

The load does not guarantee specific values for generated ids, so these queries do not return them.
"""

from starloom.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    DIMENSIONS,
    F_ORDER,
    WAREHOUSE_TABLES,
)
from starloom.sources.sql import (
    CUSTOMERS_BY_SOURCE,
    DISTINCT_RECORDS,
    MEMBER_KEY_COLUMNS,
    RECORD_COLUMNS,
    VALID_RECORDS,
)
from starloom.table import Table

LOAD_TIMESTAMP = "TIMESTAMP '2025-01-01 02:00:00'"


def upsert_sql(
    table: Table, target: str, source_sql: str, stamp: str = LOAD_TIMESTAMP
) -> str:
    """Build a query for ``target`` after an upsert, with each row's ``stored_id`` and ``action``."""
    id_column = table.id_column
    key = ", ".join(table.natural_key)
    value_columns = [
        name
        for name in table.columns
        if name in (*table.natural_key, *table.attributes)
    ]
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in table.attributes)
    has_null_key = " OR ".join(f"{name} IS NULL" for name in table.natural_key)
    merged_columns = ", ".join(
        f"if(won, w.{name}, s.{name}) AS {name}" for name in value_columns
    )
    return f"""
    WITH winners AS (
        SELECT {", ".join(value_columns)}, true AS won FROM ({source_sql})
        QUALIFY {has_null_key} OR row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1
    )
    SELECT {id_column}, {id_column} AS stored_id, {merged_columns},
           if(won, {stamp}, load_dttm) AS load_dttm, if(won, 'updated', 'kept') AS action
    FROM {target} s LEFT JOIN winners w USING ({key})
    UNION ALL
    SELECT (SELECT coalesce(max({id_column}), 0) FROM {target}) + 1000000000 + row_number() OVER (),
           NULL, {", ".join(value_columns)}, {stamp}, 'inserted'
    FROM winners ANTI JOIN {target} USING ({key})
    """


def _distinct_members_sql(dimension: Table, records: str) -> str:
    columns = ", ".join(dimension.natural_key + dimension.attributes)
    return f"SELECT DISTINCT {columns} FROM {records}"


def _resolve_member_ids_sql(records: str, prefix: str = "") -> str:
    return f"""
    SELECT r.order_id AS source_order_id, p.product_id, k.craftsman_id, c.customer_id,
           order_created_date, order_completion_date, order_status
    FROM {records} r
    JOIN {prefix}d_product p USING (product_name, product_description, product_price)
    JOIN {prefix}d_craftsman k USING (craftsman_name, craftsman_email)
    JOIN {prefix}d_customer c USING (customer_name, customer_email)
    """


def load_ctes_sql(
    input_prefix: str,
    output_prefix: str,
    stamp: str = LOAD_TIMESTAMP,
    records: str = "records",
) -> str:
    """Build the CTEs that load ``records``, using the given input and output table name prefixes."""
    sources = {
        table: _distinct_members_sql(table, records) for table in DIMENSIONS.values()
    }
    sources[F_ORDER] = _resolve_member_ids_sql(records, output_prefix)
    return ",\n".join(
        f"{output_prefix}{table.name} AS MATERIALIZED ({upsert_sql(table, input_prefix + table.name, source_sql, stamp)})"
        for table, source_sql in sources.items()
    )


def facts_after_load_sql(records: str) -> str:
    """Build a query for all facts and their members' keys after loading the distinct ``records``."""
    return f"""
    WITH records AS ({records}), {load_ctes_sql("", "new_")}
    SELECT f.stored_id AS stored_order_id, {MEMBER_KEY_COLUMNS},
           order_created_date, order_completion_date, order_status, f.load_dttm, f.action
    FROM new_f_order f
    LEFT JOIN new_d_craftsman USING (craftsman_id)
    LEFT JOIN new_d_customer USING (customer_id)
    LEFT JOIN new_d_product USING (product_id)
    """


def action_counts_sql(prefix: str) -> str:
    """Build a query counting inserted, updated and kept rows per ``load_ctes_sql`` CTE with this prefix."""
    return " UNION ALL ".join(f"""
        SELECT '{table.name}' AS table_name,
               count(*) FILTER (action = 'inserted') AS rows_inserted,
               count(*) FILTER (action = 'updated') AS rows_updated,
               count(*) FILTER (action = 'kept') AS rows_kept, count(*) AS rows_after
        FROM {prefix}{table.name}
        """ for table in WAREHOUSE_TABLES)


def _merge_sql(table: Table, source_sql: str) -> str:
    return f"""
    WITH records AS ({DISTINCT_RECORDS})
    SELECT * EXCLUDE ({table.id_column}) FROM ({upsert_sql(table, table.name, source_sql)})
    """


MERGED_CRAFTSMEN = _merge_sql(
    D_CRAFTSMAN, _distinct_members_sql(D_CRAFTSMAN, "records")
)
MERGED_CUSTOMERS = _merge_sql(D_CUSTOMER, _distinct_members_sql(D_CUSTOMER, "records"))
MERGED_PRODUCTS = _merge_sql(D_PRODUCT, _distinct_members_sql(D_PRODUCT, "records"))
MERGED_FACTS = _merge_sql(F_ORDER, _resolve_member_ids_sql("records"))

RESOLVED_RECORDS = _resolve_member_ids_sql(f"({DISTINCT_RECORDS})")

LOADED_FACTS = facts_after_load_sql(DISTINCT_RECORDS)

SCREENED_LOAD_ACTION_COUNTS = f"""
WITH records AS ({VALID_RECORDS}), {load_ctes_sql("", "new_")}
{action_counts_sql("new_")}
"""

INITIAL_LOAD_ORDERS = f"""
WITH records AS ({DISTINCT_RECORDS}),
no_d_craftsman AS (FROM d_craftsman LIMIT 0), no_d_product AS (FROM d_product LIMIT 0),
no_d_customer AS (FROM d_customer LIMIT 0), no_f_order AS (FROM f_order LIMIT 0),
{load_ctes_sql("no_", "new_")}
SELECT * EXCLUDE (order_id, craftsman_id, product_id, customer_id)
FROM (
    SELECT {RECORD_COLUMNS}, f.load_dttm
    FROM new_f_order f
    JOIN new_d_craftsman USING (craftsman_id)
    JOIN new_d_customer USING (customer_id)
    JOIN new_d_product USING (product_id)
)
"""

_CHANGES_PER_COLUMN = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, {table.id_column} AS row_id, '{name}' AS column_name,
           s.{name}::VARCHAR AS old_value, n.{name}::VARCHAR AS new_value
    FROM {table.name} s JOIN new_{table.name} n USING ({table.id_column})
    WHERE s.{name} IS DISTINCT FROM n.{name}
    """ for table in WAREHOUSE_TABLES for name in table.attributes)

OVERWRITTEN_VALUES = f"""
WITH records AS ({DISTINCT_RECORDS}), {load_ctes_sql("", "new_")}
{_CHANGES_PER_COLUMN}
"""

NEW_CUSTOMERS_WITH_IDS = f"""
SELECT (SELECT coalesce(max(customer_id), 0) FROM d_customer)
           + row_number() OVER (ORDER BY customer_name, customer_email) AS customer_id, *
FROM (
    SELECT customer_name, customer_email FROM ({CUSTOMERS_BY_SOURCE})
    EXCEPT
    SELECT customer_name, customer_email FROM d_customer
)
WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
"""


def _surviving_id_sql(dimension: Table) -> str:
    id_column = dimension.id_column
    key = ", ".join(dimension.natural_key)
    return f"""coalesce((
        SELECT min(twin.{id_column})
        FROM {dimension.name} own JOIN {dimension.name} twin USING ({key})
        WHERE own.{id_column} = f.{id_column}
    ), f.{id_column}) AS {id_column}"""


REPAIRED_FACTS = f"""
SELECT *, if(order_created_date IS NULL, 1, count(*) OVER same_key) AS merged_facts
FROM (
    SELECT * REPLACE ({_surviving_id_sql(D_PRODUCT)}, {_surviving_id_sql(D_CRAFTSMAN)}, {_surviving_id_sql(D_CUSTOMER)})
    FROM f_order f
)
WINDOW same_key AS (PARTITION BY product_id, craftsman_id, customer_id, order_created_date)
QUALIFY order_created_date IS NULL
     OR row_number() OVER (same_key ORDER BY load_dttm DESC, order_id) = 1
"""

PURGEABLE_MEMBERS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, {table.id_column} AS member_id, load_dttm
    FROM {table.name} ANTI JOIN f_order USING ({table.id_column})
    WHERE {" IS NULL OR ".join(table.natural_key)} IS NULL
    """ for table in DIMENSIONS.values())

_CUSTOMER_HISTORY_WINDOW = "PARTITION BY stored_id, customer_name, customer_email ORDER BY valid_from NULLS FIRST"

ADDRESS_HISTORY = f"""
WITH delivered AS (
    SELECT DISTINCT ON (delivered_at, customer_name, customer_email) * FROM order_feed
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
    ORDER BY customer_address DESC NULLS LAST
),
states AS (
    SELECT customer_id AS stored_id, customer_name, customer_email, customer_address,
           NULL::TIMESTAMP AS valid_from
    FROM d_customer
    UNION ALL
    SELECT c.customer_id, customer_name, customer_email, d.customer_address, delivered_at
    FROM delivered d LEFT JOIN d_customer c USING (customer_name, customer_email)
),
moves AS (
    FROM states
    WINDOW w AS ({_CUSTOMER_HISTORY_WINDOW})
    QUALIFY row_number() OVER w = 1
         OR customer_address IS DISTINCT FROM lag(customer_address) OVER w
)
SELECT stored_id, customer_name, customer_email, (row_number() OVER spans)::INT AS version,
       customer_address, valid_from, lead(valid_from) OVER spans AS valid_to
FROM moves
WINDOW spans AS ({_CUSTOMER_HISTORY_WINDOW})
"""


def _latest_per_key_sql(key: str, order_columns: str, select_columns: str) -> str:
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in order_columns.split(","))
    return f"""(
        SELECT {select_columns} FROM usable
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1
    )"""


def _join_latest_members_sql(dimension: Table) -> str:
    key = ", ".join(dimension.natural_key)
    attributes = ", ".join(dimension.attributes)
    return f"JOIN {_latest_per_key_sql(key, f'updated_at, {attributes}', f'{key}, {attributes}')} USING ({key})"


_ORDER_FIELDS = "order_created_date, order_completion_date, order_status, updated_at"
_LATEST_ORDERS = _latest_per_key_sql(
    "source, order_id",
    f"updated_at, {RECORD_COLUMNS}",
    f"source, order_id, {_ORDER_FIELDS}, {MEMBER_KEY_COLUMNS}",
)

LATEST_ORDER_VERSIONS = f"""
WITH usable AS (
    FROM order_feed
    WHERE {" IS NOT NULL AND ".join(["order_id", *MEMBER_KEY_COLUMNS.split(",")])} IS NOT NULL
)
SELECT source, order_id AS source_order_id, {_ORDER_FIELDS},
       craftsman_name, craftsman_address, craftsman_birthday, craftsman_email,
       product_name, product_description, product_type, product_price,
       customer_name, customer_address, customer_birthday, customer_email
FROM {_LATEST_ORDERS} {" ".join(map(_join_latest_members_sql, DIMENSIONS.values()))}
"""

"""Independent DuckDB SQL reference queries used to test the exact analytical reports."""

DATED_ORDERS = """(
    SELECT f.*, product_name, product_description, product_type, product_price,
           strftime(order_created_date, '%Y-%m') AS report_period,
           date_trunc('month', order_created_date)::DATE AS month,
           coalesce(product_price, 0) AS money
    FROM f_order f JOIN d_product USING (product_id)
    WHERE order_created_date IS NOT NULL
)"""

LIFETIME_SUMMARY = """
WITH favourites AS (
    SELECT DISTINCT ON (customer_id) customer_id, craftsman_id AS favourite, count(*) AS orders
    FROM f_order GROUP BY customer_id, craftsman_id ORDER BY orders DESC, craftsman_id
)
SELECT customer_id, count(order_id) AS count_order,
       coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money,
       min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date,
       count(DISTINCT date_trunc('month', order_created_date)) AS active_months,
       count(DISTINCT craftsman_id) AS count_craftsman, min(favourite) AS popular_craftsman_id,
       coalesce(min(orders), 0) AS popular_craftsman_orders
FROM d_customer
LEFT JOIN f_order USING (customer_id)
LEFT JOIN d_product USING (product_id)
LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id
"""

SPEND_TREND = f"""
WITH calendar AS (
    SELECT customer_id,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM {DATED_ORDERS} GROUP BY customer_id
),
spend AS (
    SELECT customer_id, month, coalesce(sum(money), 0)::DECIMAL(25, 2) AS money
    FROM calendar LEFT JOIN {DATED_ORDERS} USING (customer_id, month) GROUP BY ALL
)
SELECT customer_id, strftime(month, '%Y-%m') AS report_period, money AS customer_money,
       (money - lag(money) OVER timeline)::DECIMAL(25, 2) AS money_change,
       (sum(money) OVER (timeline ROWS 2 PRECEDING))::DECIMAL(25, 2) AS money_3_months,
       (sum(money) OVER timeline)::DECIMAL(25, 2) AS money_to_date
FROM spend
WINDOW timeline AS (PARTITION BY customer_id ORDER BY month)
"""

COHORT_RETENTION = """
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_created_date)) AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM f_order GROUP BY customer_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_period,
       date_diff('month', cohort, order_created_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS count_order,
       active_customers / cohort_size AS retention
FROM f_order JOIN cohorts USING (customer_id)
WHERE order_created_date IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_CATEGORIES = f"""
SELECT customer_id, report_period, product_type, count(*) AS count_product,
       (sum(count(*)) OVER same_month)::BIGINT AS count_order,
       count(*) OVER (PARTITION BY customer_id, report_period, count(*)) AS tied
FROM {DATED_ORDERS}
WHERE product_type IS NOT NULL
GROUP BY 1, 2, 3
WINDOW same_month AS (PARTITION BY customer_id, report_period)
QUALIFY count(*) = max(count(*)) OVER same_month
"""

CATEGORY_RANKS = """
SELECT craftsman_id, product_type, count(*) AS count_product,
       rank() OVER (PARTITION BY craftsman_id ORDER BY count(*) DESC) AS rank_count_product,
       count(*) / sum(count(*)) OVER (PARTITION BY craftsman_id) AS share
FROM f_order JOIN d_product USING (product_id)
GROUP BY 1, 2
"""

TOP_PRODUCTS = f"""
SELECT report_period, product_type,
       row_number() OVER (
           PARTITION BY report_period, product_type
           ORDER BY sum(product_price) DESC, count(*) DESC, product_id
       )::INT AS position,
       product_id, product_name, count(*) AS count_order,
       sum(product_price)::DECIMAL(25, 2) AS customer_money
FROM {DATED_ORDERS}
WHERE product_type IS NOT NULL AND product_price IS NOT NULL
GROUP BY report_period, product_type, product_id, product_name
QUALIFY position <= 10
"""

PRICE_HISTORY = f"""
SELECT min(product_id) AS product_id, min(min(product_id)) OVER article AS article_id,
       product_name, product_price, (row_number() OVER timeline)::INT AS version,
       min(order_created_date) AS first_order_date, max(order_created_date) AS last_order_date,
       count(*) AS count_order,
       (product_price - lag(product_price) OVER timeline)::DECIMAL(16, 2) AS price_change
FROM {DATED_ORDERS}
WHERE product_name || product_description || product_price IS NOT NULL
GROUP BY product_name, product_description, product_price
WINDOW article AS (PARTITION BY product_name, product_description),
       timeline AS (article ORDER BY min(order_created_date), product_price)
"""

REVENUE_ROLLUP = f"""
SELECT CASE grouping(report_year, report_period, product_type)
           WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
       END AS level,
       report_year, report_period, product_type, count(*) AS count_order,
       count(DISTINCT customer_id) AS count_customer, sum(money)::DECIMAL(25, 2) AS customer_money,
       (sum(money) * 0.1)::DECIMAL(26, 3) AS platform_money,
       (sum(money) * 0.9)::DECIMAL(26, 3) AS craftsman_money
FROM (SELECT *, year(month)::INT AS report_year FROM {DATED_ORDERS})
GROUP BY ROLLUP (report_year, report_period, product_type)
HAVING count(*) > 0
"""

DAILY_BACKLOG = f"""
WITH spans AS MATERIALIZED (
    SELECT product_type, order_created_date AS opens,
           if(order_completion_date < opens, opens, order_completion_date) AS closes,
           count(*) AS n, sum(money) AS money
    FROM {DATED_ORDERS} GROUP BY product_type, order_created_date, order_completion_date
),
calendar AS (
    SELECT product_type, unnest(
        generate_series(min(opens), (SELECT max(opens) FROM spans), INTERVAL 1 DAY)
    )::DATE AS day
    FROM spans GROUP BY product_type
)
SELECT c.product_type, day AS backlog_date,
       sum(if(opens = day, n, 0))::BIGINT AS opened, sum(if(closes = day, n, 0))::BIGINT AS closed,
       sum(if(closes <= day, 0, n))::BIGINT AS open_orders,
       sum(if(closes <= day, 0, money))::DECIMAL(25, 2) AS open_money
FROM calendar c JOIN spans s ON c.product_type IS NOT DISTINCT FROM s.product_type AND opens <= day
GROUP BY 1, 2
"""

OVERDUE_ORDERS = f"""
WITH durations AS (
    SELECT product_type, list_sort(list(order_completion_date - order_created_date)) AS days
    FROM {DATED_ORDERS}
    WHERE order_status = 'done' AND order_completion_date >= order_created_date
    GROUP BY product_type
),
limits AS (SELECT product_type, days[(9 * len(days) + 9) // 10]::INT AS limit_days FROM durations)
SELECT order_id, craftsman_id, customer_id, product_type, order_status,
       (DATE '2024-11-01' - order_created_date)::INT AS age_days, limit_days
FROM {DATED_ORDERS} JOIN limits USING (product_type)
WHERE order_status IN ('created', 'in progress', 'delivery') AND age_days > limit_days
"""

LATE_UPDATES = f"""
SELECT report_period, date_diff('month', month, load_dttm::DATE)::INT AS months_late,
       count(*) AS count_order, sum(money)::DECIMAL(25, 2) AS customer_money,
       sum(count(*)) OVER (PARTITION BY report_period ORDER BY months_late)
           / sum(count(*)) OVER (PARTITION BY report_period) AS settled_share
FROM {DATED_ORDERS}
GROUP BY 1, 2
"""

SHARED_CUSTOMERS = """
WITH buyers AS (
    SELECT craftsman_id, customer_id, count(*) OVER (PARTITION BY craftsman_id) AS customers
    FROM f_order GROUP BY 1, 2
)
SELECT a.craftsman_id AS craftsman_a, b.craftsman_id AS craftsman_b, count(*) AS shared_customers,
       count(*) / (min(a.customers + b.customers) - count(*)) AS jaccard
FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.craftsman_id < b.craftsman_id
GROUP BY 1, 2
HAVING count(*) >= 5
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE people AS MATERIALIZED (
    SELECT customer_id, customer_birthday AS birthday, nullif(trim(customer_name, ' '), '') AS name,
           translate(nullif(trim(customer_email, ' '), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM d_customer
),
links (here, there) AS MATERIALIZED (
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (name, birthday)
),
reachable (customer_id, here) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT customer_id, there FROM reachable JOIN links USING (here)
)
SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size
FROM reachable GROUP BY customer_id
"""

# DuckDB's built-in edit distance counts bytes, so check for an edit at each character position.
FUZZY_MATCHES = """
SELECT customer_a, customer_b, (x <> y)::INT AS name_distance, same_address
FROM (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
           a.customer_name AS x, b.customer_name AS y,
           coalesce(a.customer_address = b.customer_address, false) AS same_address
    FROM d_customer a
    JOIN d_customer b ON a.customer_birthday = b.customer_birthday AND a.customer_id < b.customer_id
)
WHERE x = y OR list_bool_or([
    left(x, i) = left(y, i) AND (
        substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2))
        OR substr(x, i + 1) = substr(y, i + 2)
    )
    FOR i IN range(greatest(length(x), length(y)))
])
"""

STATUS_HISTORY = """
WITH changes AS (
    SELECT source, order_id, order_status, updated_at, row_number() OVER in_time AS place
    FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND order_status IS NOT NULL
    WINDOW in_time AS (
        PARTITION BY source, order_id
        ORDER BY updated_at,
            list_position(['created', 'in progress', 'delivery', 'done'], order_status) NULLS LAST,
            order_status
    )
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER in_time
)
SELECT source, order_id, (row_number() OVER stays)::INT AS stay, order_status,
       updated_at AS entered_at, lead(updated_at) OVER stays AS left_at,
       (epoch_us(left_at) - epoch_us(entered_at)) // 1000000 AS stay_seconds
FROM changes
WINDOW stays AS (PARTITION BY source, order_id ORDER BY place)
"""

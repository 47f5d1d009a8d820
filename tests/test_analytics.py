from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from starloom.analytics import queries, sql
from starloom.model import D_CUSTOMER
from starloom.sources.sql import CUSTOMERS_BY_SOURCE
from tests.support import (
    assert_matches_sql,
    make_person,
    collect_sorted_rows,
    query_rows,
    write_tables,
)

# Sketches are exact on small inputs, so estimates are also checked on the largest dataset.
parametrize_datasets = pytest.mark.parametrize(
    "location", ["large", "hostile", "empty"], indirect=True
)


def test_alternating_name_and_email_matches_form_one_cluster(spark, tmp_path):
    customers = [
        make_person(
            "customer",
            n,
            customer_name=f" name {n // 2}",
            customer_email=f"Box{(n + 1) // 2}",
        )
        for n in range(5, 45)
    ]
    location = write_tables(
        tmp_path, {D_CUSTOMER: [*customers, make_person("customer", 1)]}
    )
    clusters = collect_sorted_rows(queries.customer_identity_clusters(spark, location))
    assert clusters == [(1, 1, 1)] + [(n, 5, 40) for n in range(5, 45)]


@parametrize_datasets
def test_quantile_rank_error_is_within_one_percent(spark, location):
    durations = defaultdict(list)
    durations_sql = "SELECT craftsman_id, order_completion_date - order_created_date AS days FROM f_order"
    for craftsman_id, duration in query_rows(
        location, f"{durations_sql} WHERE days IS NOT NULL ORDER BY days"
    ):
        durations[craftsman_id].append(duration)
        durations[None].append(duration)

    estimates = collect_sorted_rows(
        queries.approx_completion_quantiles(spark, location)
    )
    assert len(estimates) == len(durations)
    for craftsman_id, order_count, median, p90 in estimates:
        sorted_durations = durations[craftsman_id]
        assert (
            order_count == len(sorted_durations)
            and sorted_durations[0] <= median <= p90 <= sorted_durations[-1]
        )
        for quantile, estimate in ((0.5, median), (0.9, p90)):
            assert (
                bisect_left(sorted_durations, estimate)
                <= (quantile + 0.01) * order_count + 1
            )
            assert (
                bisect_right(sorted_durations, estimate)
                >= (quantile - 0.01) * order_count - 1
            )


@parametrize_datasets
def test_distinct_customer_counts_are_within_five_percent(spark, location):
    exact_counts = query_rows(
        location,
        f"""
        SELECT product_type, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([report_period, report_period[:4], 'all']) AS period
              FROM {sql.DATED_ORDERS} WHERE product_type IS NOT NULL)
        GROUP BY ALL ORDER BY ALL
        """,
    )
    assert collect_sorted_rows(queries.approx_distinct_customers(spark, location)) == [
        (*group, pytest.approx(customer_count, abs=1 + 0.05 * customer_count))
        for *group, customer_count in exact_counts
    ]


@parametrize_datasets
def test_hot_keys_appear_in_at_least_one_percent_of_fact_rows(spark, location):
    expected_sql = """
    SELECT column_name, member_id, count(*) AS approx_orders,
           (SELECT count(*) FROM f_order) AS total_orders
    FROM f_order UNPIVOT (member_id FOR column_name IN (craftsman_id, product_id, customer_id))
    GROUP BY 1, 2
    HAVING count(*) * 100 >= (SELECT count(*) FROM f_order)
    """
    assert_matches_sql(queries.approx_hot_keys(spark, location), location, expected_sql)


@parametrize_datasets
def test_customer_overlap_is_within_five_percent(spark, location):
    customers_by_source = defaultdict(set)
    for source, name, email, *_ in query_rows(location, CUSTOMERS_BY_SOURCE):
        if None not in (name, email):
            customers_by_source[source].add((name, email))

    estimates = collect_sorted_rows(
        queries.approx_source_customer_overlap(spark, location)
    )
    assert len({row[:2] for row in estimates}) == 6
    for source_a, source_b, *counts in estimates:
        a = customers_by_source[source_a]
        b = customers_by_source[source_b]
        assert counts[:3] == pytest.approx([len(a), len(b), len(a | b)], rel=0.05)
        assert counts[3] == pytest.approx(len(a & b), abs=0.05 * len(a | b))

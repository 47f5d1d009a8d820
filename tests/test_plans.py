from datetime import date

import pytest
from starloom.model import SRC1_ORDERS
from starloom.plans import queries, sql
from starloom.plans.rehearsal import simulate_nightly_run
from starloom.warehouse.star import StarSchema
from tests.support import (
    assert_matches_sql,
)


def test_both_marts_are_up_to_date_under_their_table_names_after_nightly_run(
    spark, location
):
    assert_matches_sql(
        simulate_nightly_run(spark, location, location), location, sql.MARTS_AROUND_LOAD
    )

"""Check that every plan with an equivalent SQL query returns the same rows as DuckDB."""

import pytest

from starsift.plans.catalog import PLANS, get_plan_sql
from tests.support import assert_matches_sql

PLANS_WITH_SQL = [name for name in PLANS if get_plan_sql(name)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, get_plan_sql(name))


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    result = PLANS[name](spark, empty_dir)
    if name in PLANS_WITH_SQL:
        assert_matches_sql(result, empty_dir, get_plan_sql(name))
    else:
        assert result.isEmpty()

"""Tests that plans without a reference SQL query keep their schema on empty input tables."""

import pytest
from tillstock.plans import sql
from tillstock.plans.index import all_plans

PLANS = all_plans()
PLANS_WITH_SQL = [name for name in PLANS if (sql.SQL_DIR / f"{name}.sql").exists()]


@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plan_preserves_schema_on_empty_input(spark, name, messy_dir, empty_dir):
    result, empty_input_result = (
        PLANS[name](spark, folder) for folder in (messy_dir, empty_dir)
    )
    assert result.dtypes == empty_input_result.dtypes
    assert len(empty_input_result.collect()) <= len(result.collect())

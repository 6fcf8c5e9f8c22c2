"""Physical plans: no cartesian products or row-at-a-time Python, and one scan of the fact per report."""

from __future__ import annotations

import pytest

from cardflow import entrypoints

REPORTS = [
    "totals_by_type", "totals_by_branch_state", "type_frequency", "top_customers", "months_by_value",
    "top_three_months", "branches_by_type_value", "top_healthcare_branch", "busiest_branch_per_day",
    "transactions_per_branch", "type_popularity", "type_popularity_distinct", "months_for_type",
    "months_for_type_by_value", "type_share_by_month", "top_type_by_state", "bottom_type_by_state",
    "top_type_by_month", "transactions_of_type", "customer_spend_profile", "card_monthly_statement",
    "branch_daily_activity", "zip_month_activity", "top_customers_by_state", "state_month_type_rollup",
    "branch_state_type_share", "approx_distinct_cards_by_state", "approx_value_quantiles_by_type",
    "approx_distinct_customers_by_month",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan(spark, tiny_dir, name):
    plan = _plan(getattr(entrypoints, name)(spark, tiny_dir))
    assert not [f for f in FORBIDDEN if f in plan], plan
    assert plan.count("card_txns.parquet") == 1, plan


def test_filters_reach_the_scan(spark, tiny_dir):
    plan = _plan(entrypoints.card_transactions_between(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(CREDIT_CARD_NO), EqualTo(CREDIT_CARD_NO" in plan, plan

"""Physical plans: no Python in the hot path, filters reach the scans, top-k stays partial."""

from __future__ import annotations

from itertools import pairwise

import pytest

from salescope import jobs

NO_PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
REPORTS = [
    "top_growth_customers", "dormant_customers", "customers_declining", "customers_reactivated",
    "clean_opportunities", "opportunities_due", "open_opportunities", "sample_wait_aging",
    "sales_three_year_vs_budget", "converted_products", "conversions_by_quarter", "customer_movement_classes",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in REPORTS if n != "clean_opportunities"])
def test_no_python_evaluation(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert not any(node in text for node in NO_PYTHON), text


def test_cleaning_has_no_python_and_no_global_window(spark, small):
    from salescope.operators.opportunities import clean_opportunities
    from salescope.sources.tables import Tables

    text = plan_text(clean_opportunities(Tables(spark, small).raw_opportunities))
    assert not any(node in text for node in NO_PYTHON)
    # What meets in one task are partial counts, one row from each task before, never the lines themselves.
    gathered = [after for line, after in pairwise(text.splitlines()) if "SinglePartition" in line]
    assert all("functions=[partial_" in line for line in gathered)


def test_period_filters_reach_the_ledger_scan(spark, small):
    text = plan_text(jobs.customers_declining(spark, small))
    pushed = text.split("PushedFilters: [")[1][:600]
    assert "In(movement_type" in pushed
    assert "year" in pushed and "month" in pushed


def test_only_needed_columns_are_read(spark, small):
    text = plan_text(jobs.top_growth_customers(spark, small))
    ledger_scan = [line for line in text.splitlines() if "ledger.parquet" in line or "ReadSchema" in line]
    schemas = [line.split("ReadSchema:")[1] for line in ledger_scan if "ReadSchema:" in line and "usd" in line]
    assert schemas and all("budget_usd" not in s and "salesperson" not in s for s in schemas)


def test_conversions_by_quarter_read_the_sales_once(spark, small):
    assert plan_text(jobs.conversions_by_quarter(spark, small)).count("ReadSchema") == 1


def test_global_top_k_is_take_ordered(spark, small):
    text = plan_text(jobs.top_growth_customers(spark, small))
    assert "TakeOrderedAndProject" in text

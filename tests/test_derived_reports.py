"""Contacts, cross-selling, forecasts, win scores and the refresh, each against a plain computation or its stated limit."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from math import log

import pytest
from pyspark.sql import functions as F

from salescope import config, jobs, refresh
from salescope.operators.opportunities import clean_opportunities
from salescope.period import Period
from salescope.plans import packs
from salescope.plans.churn import customer_churn_scores
from salescope.plans.cross_sell import cross_sell_candidates
from salescope.plans.forecast import sales_forecast
from salescope.plans.restatements import restated_months
from salescope.plans.win_scores import open_project_win_scores
from salescope.publishing import published_folder
from salescope.session import run_folder
from salescope.sources.tables import Tables
from salescope.workspace import Inputs
from tests.helpers import opportunity_lines, rows_of
from tests.test_plans import plan_text


def test_sales_after_contacts(spark, small):
    sales, contacts = defaultdict(list), defaultdict(list)
    for r in Tables(spark, small).ledger.where(F.col("movement_type") == config.SALE).collect():
        if r.customer is not None and r.invoice_date is not None:
            sales[r.customer].append(r)
    for r in jobs.ingest_visits(spark, small).collect():
        if r.customer is not None and r.visit_type is not None:
            contacts[r.customer].append(r)
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    in_reach = lambda sale, contact: 1 <= (sale.invoice_date - contact.visited_at.date()).days <= 90
    for customer, own in contacts.items():
        for c in own:
            row = expected[c.visit_type, c.visited_at.year]
            waits = [(s.invoice_date - c.visited_at.date()).days for s in sales[customer] if in_reach(s, c)]
            row[0] += 1
            row[1] += bool(waits)
            row[2] += min(waits, default=0)
        for s in sales[customer]:
            if before := [c for c in own if in_reach(s, c)]:
                latest = max(c.visited_at for c in before)
                credit = min(c.visit_type for c in before if c.visited_at == latest)
                expected[credit, latest.year][3] += s.kg or 0
                expected[credit, latest.year][4] += s.usd or 0
    found = jobs.sales_after_contacts(spark, small).collect()
    assert {(r.visit_type, r.year) for r in found} == expected.keys() and len(found) == len(expected)
    for r in found:
        contacts_, followed, waited, kg, usd = expected[r.visit_type, r.year]
        assert (r.contacts, r.followed, r.credited_kg, r.credited_usd) == (contacts_, followed, kg, usd)
        assert r.mean_days == (pytest.approx(waited / followed) if followed else None)


def test_cross_sell_candidates(spark, small):
    sales = Inputs(Tables(spark, small)).sales
    kg = defaultdict(lambda: defaultdict(int))
    for r in sales.collect():
        if r.customer is not None and r.product_group is not None:
            kg[r.customer][r.product_group] += r.kg or 0
    buyers = defaultdict(set)
    for customer, groups in kg.items():
        for group, total in groups.items():
            if total > 0:
                buyers[group].add(customer)
    expected = set()
    for customer, known in kg.items():
        offers = {}
        for a in sorted(g for g, total in known.items() if total > 0):
            for b in buyers.keys() - known.keys():
                both = len(buyers[a] & buyers[b])
                if both >= 2 and (rate := Fraction(both, len(buyers[a]))) > offers.get(b, (0,))[0]:
                    offers[b] = (rate, a)
        ranked = sorted((-rate, b, a) for b, (rate, a) in offers.items())[:5]
        expected |= {(customer, i, b, a, float(-rate)) for i, (rate, b, a) in enumerate(ranked, 1)}
    found = cross_sell_candidates(sales, min_buyers=2).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def test_cross_sell_offers_stay_with_their_customer(spark):
    """A customer's many offers are compared where they arise; only the groups that it bought move."""
    sales = spark.range(500_000).selectExpr(
        "CAST(id % 3001 AS string) AS customer", "CAST(id % 7 AS string) AS product_group", "CAST(1 AS decimal(18,2)) AS kg"
    )
    text = plan_text(cross_sell_candidates(sales))
    assert "BroadcastHashJoin" in text and not re.search(r"hashpartitioning\(customer#\d+, b#", text)


def test_forecast_is_not_worse_than_last_year(spark, medium):
    last = date(2025, 9, 1)
    sales = Inputs(Tables(spark, medium)).sales
    found = sales_forecast(sales, last).persist()
    monthly = defaultdict(float)
    for r in sales.where("product_group IS NOT NULL").groupBy("product_group", "month_start").agg(F.sum("kg").alias("kg")).collect():
        monthly[r.product_group, r.month_start] = float(r.kg or 0)
    tested = found.where("is_backtest").collect()
    a_year_before = [monthly[r.product_group, r.month_start.replace(year=r.month_start.year - 1)] for r in tested]
    errors = [abs(r.forecast_kg - float(r.actual_kg)) for r in tested]
    assert sum(errors) <= 1.1 * sum(abs(n - float(r.actual_kg)) for n, r in zip(a_year_before, tested, strict=True)) > 0
    assert all(float(r.actual_kg) == pytest.approx(monthly[r.product_group, r.month_start]) for r in tested)
    # What happens later changes no forecast.
    for until, is_backtest in ((last, False), (date(2024, 9, 1), True)):
        known = sales_forecast(sales.where(F.col("month_start") <= F.lit(until)), last)
        columns = ("product_group", "month_start", "forecast_kg")
        chosen = F.col("is_backtest") == F.lit(is_backtest)
        assert rows_of(known.where(chosen).select(*columns)) == rows_of(found.where(chosen).select(*columns))


def test_win_scores_beat_the_overall_share(spark, data_root):
    clean = clean_opportunities(Tables(spark, f"{data_root}/sf0.1").raw_opportunities).persist()
    as_of = config.DEFAULT_AS_OF
    found = open_project_win_scores(clean, as_of).collect()
    tested = [r for r in found if r.is_test]
    closed = [r for r in clean.where("stage IN ('won', 'canceled', 'rejected')").collect()]
    others = [r for r in closed if not as_of.replace(year=as_of.year - 1) <= r.created_at < as_of]
    assert len(tested) == len(closed) - len(others) >= 1000
    share = sum(r.stage == "won" for r in others) / len(others)
    loss = lambda odds: -sum(log(p if r.was_won else 1 - p) for r, p in zip(tested, odds, strict=True))
    assert loss([r.win_probability for r in tested]) <= 1.05 * loss([share] * len(tested))
    assert all(0 < r.win_probability < 1 for r in found)


def test_win_scores_split_at_the_given_time(spark):
    as_of = datetime(2025, 10, 1, 12)
    times = [as_of - timedelta(days=365, seconds=1), as_of - timedelta(days=365), as_of - timedelta(seconds=1), as_of]
    lines = [
        {"opportunity_id": i, "final_customer": f"C{i}", "status": "Faturado", "created_at": t} for i, t in enumerate(times)
    ]
    found = open_project_win_scores(clean_opportunities(opportunity_lines(spark, lines)), as_of)
    assert {r.opportunity_id for r in found.collect()} == {1, 2}


def test_refresh_replaces_the_whole_set_or_nothing(spark, small, monkeypatch):
    folder, tables = run_folder(spark, "test_refresh"), Tables(spark, small)
    first = rows_of(refresh.refresh_reporting_base(tables, folder))
    before = published_folder(spark, folder)
    broken = lambda visits: visits.withColumn("customer", F.raise_error(F.lit("this export is broken")).cast("string"))
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "fold_visit_types", broken)
        with pytest.raises(Exception, match="this export is broken"):
            refresh.refresh_reporting_base(tables, folder)
    assert published_folder(spark, folder) == before
    assert spark.read.parquet(f"{before}/sales").count() == jobs.sales_ledger(spark, small).count()
    assert rows_of(refresh.refresh_reporting_base(tables, folder)) == first
    after = published_folder(spark, folder)
    assert after != before
    for name in os.listdir(after.removeprefix("file:")):
        if not name.startswith("."):
            assert spark.read.parquet(f"{after}/{name}").count() == spark.read.parquet(f"{before}/{name}").count()


def test_packs_read_each_export_once(spark, small):
    """Once the shared inputs are stored, no member scans an export again, except the short supplier list."""
    inp, end = Inputs(Tables(spark, small), shared=True), date(2025, 9, 1)
    members = packs.principal_quarterly_members(inp, end) | packs.custom_members(
        inp, ["sample_status_summary", "sample_wait_aging"], Period.year_to_date(end)
    )
    for name, table in members.items():
        assert small not in plan_text(table), name
        assert not [file for file in table.inputFiles() if small in file], name
    monthly = packs.principal_monthly_members(inp, end)
    alone = packs.principal_monthly_members(Inputs(Tables(spark, small)), end)
    assert Counter({n: t.count() for n, t in monthly.items()}) == Counter({n: t.count() for n, t in alone.items()})


def test_churn_scores(spark, data_root):
    last = date(2025, 9, 1)
    sales = Inputs(Tables(spark, f"{data_root}/sf0.1")).sales.persist()
    found = customer_churn_scores(sales, last).collect()
    months, usd = defaultdict(set), defaultdict(int)
    for r in sales.where("customer IS NOT NULL").groupBy("customer", "year", "month").agg(F.sum("usd").alias("usd")).collect():
        months[r.customer].add(12 * r.year + r.month)
        usd[r.customer, 12 * r.year + r.month] = r.usd or 0
    expected = {}
    for at, is_test in ((12 * 2025 + 9, False), (12 * 2024 + 9, True)):
        for customer, own in months.items():
            if any(at - 12 < m <= at for m in own):
                stopped = not any(at < m <= at + 12 for m in own) if is_test else None
                expected[customer, is_test] = (stopped, sum(usd[customer, m] for m in range(at - 11, at + 1)))
    assert {(r.customer, r.is_test): (r.stopped, r.usd_12m) for r in found} == expected and len(found) == len(expected)
    assert all(0 < r.stop_probability < 1 for r in found)
    tested = [r for r in found if r.is_test]
    share = sum(r.stopped for r in tested) / len(tested)
    loss = lambda odds: -sum(log(p if r.stopped else 1 - p) for r, p in zip(tested, odds, strict=True))
    assert len(tested) >= 1000 and loss([r.stop_probability for r in tested]) <= 0.9 * loss([share] * len(tested))
    # Test scores know nothing of the last twelve months.
    earlier = customer_churn_scores(sales.where(F.col("month_start") <= F.lit(date(2024, 9, 1))), last).where("is_test")
    assert {r.customer: r.stop_probability for r in earlier.collect()} == pytest.approx(
        {r.customer: r.stop_probability for r in tested}
    )


def test_restated_months(spark):
    columns = "principal string, month_start date, product string, kg decimal(18,2), usd decimal(18,2)"
    june, july = date(2025, 6, 1), date(2025, 7, 1)
    amount = lambda v: None if v is None else Decimal(v)
    version = lambda *rows: spark.createDataFrame([(*r[:3], amount(r[3]), amount(r[4])) for r in rows], columns)
    before = version(("P", june, "a", 1, 10), ("P", june, "a", 1, 10), ("P", july, None, None, 5), (None, june, "b", 2, 2), ("Q", june, "c", 1, 1))
    after = version(("P", june, "a", 1, 10), ("P", july, None, None, 5), ("P", july, "a", 1, 10), (None, june, "b", 3, 2), ("Q", june, "c", 1, 1))
    assert {tuple(r) for r in restated_months(before, after).collect()} == {
        ("P", june, 0, 1, 2, 1, 20, 10), ("P", july, 1, 0, 0, 1, 5, 15), (None, june, 1, 1, 2, 3, 2, 2)
    }
    # The same amount in another column is another row, and what moves to be compared is not the rows themselves.
    moved = restated_months(version(("P", june, "a", 5, None)), version(("P", june, "a", None, 5)))
    assert [tuple(r) for r in moved.collect()] == [("P", june, 1, 1, 5, 0, 0, 5)]
    assert not re.search(r"hashpartitioning\([^)]*product#", plan_text(moved))

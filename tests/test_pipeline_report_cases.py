"""Opportunity, sample, conversion and trend reports on a few made-up lines, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salescope.operators import ledger as ledger_ops
from salescope.operators.opportunities import clean_opportunities
from salescope.operators.pricing import latest_purchase_price
from salescope.operators.visits import fold_visit_types
from salescope.period import Period
from salescope.plans import conversions, customers, pipeline, samples, trends
from tests.helpers import ledger_rows, norm, opportunity_lines, purchase_rows, visit_rows

END = dt.date(2025, 9, 1)
PERIOD = Period(dt.date(2025, 1, 1), END)
BEAUTY, INDUSTRY = "BEAUTY & HYGIENE", "INDUSTRIAL"
LUMARA, OTHER = "LUMARA BV", "OTHER"
WAITING, SENT = "02 - Aguardando estoque", "05 - Amostra Enviada"


def at(*parts: int) -> dt.datetime:
    return dt.datetime(*parts)


#: id, business unit, principal, application, product group, status, kg, value, created, due, closed, sample status, sent.
LINES = [
    (1, BEAUTY, LUMARA, "I&I - LAUNDRY", "VELTRIX 220", "Aprovado", 100, 1000, at(2025, 9, 1), at(2025, 11, 1), None, WAITING, None),
    (2, BEAUTY, LUMARA, "HAIR CARE", "PG2", "Negociação", 50, 1000, at(2025, 8, 15, 9), at(2026, 1, 1), None, WAITING, None),
    (3, BEAUTY, OTHER, "HOUSEHOLD", "VELTRIX 220", "Teste piloto", None, None, at(2025, 9, 30), at(2025, 10, 1), None, None, None),
    (4, BEAUTY, OTHER, "HAIR CARE", "PG2", "Aprovado", 100, 2000, at(2025, 10, 1), at(2025, 12, 31), None, SENT, at(2025, 8, 2)),
    (5, INDUSTRY, OTHER, "I&I", "PG2", "Faturado", 10, 5, at(2024, 5, 5), None, at(2025, 9, 30, 23), None, None),
    (6, INDUSTRY, LUMARA, "I&I", "PG2", "Faturado", 20, 7, at(2024, 9, 5), None, at(2025, 8, 31), None, None),
    (7, INDUSTRY, LUMARA, "HOUSEHOLD", "PG3", "Cancelado", 9, 9, at(2025, 2, 1), None, at(2025, 7, 10), None, None),
    (8, INDUSTRY, LUMARA, "HOUSEHOLD", "PG2", "Reprovado", 30, 9, at(2025, 2, 1), None, at(2025, 9, 2), None, None),
    (9, INDUSTRY, OTHER, "HOUSEHOLD", "PG2", "Reprovado", 30, 9, at(2024, 2, 1), None, at(2025, 1, 1), None, None),
    (10, INDUSTRY, OTHER, None, "PG2", "Reprovado", 1, 9, at(2024, 2, 1), None, at(2024, 12, 31), None, None),
    (11, "OTHER BU", None, "I&I", "VELTRIX 220", "Aprovado", 7, 70, at(2025, 9, 9), at(2025, 9, 9), None, WAITING, None),
    (12, INDUSTRY, OTHER, "HOUSEHOLD", "PG9", "Início de Projeto", 5, 50, at(2025, 3, 3), at(2025, 9, 9), None, SENT, at(2025, 10, 1)),
]


@pytest.fixture(scope="module")
def raw(spark):
    names = ("opportunity_id", "business_unit", "principal", "application", "product_group", "status", "kg", "value_usd")
    names += ("created_at", "expected_close_at", "closed_at", "sample_status", "sample_sent_at")
    rows = [dict(zip(names, line, strict=True)) for line in LINES]
    # Each line has a customer of its own, so cleaning keeps them all.
    keys = lambda i: {"project": f"P{i}", "customer": f"C{i}", "final_customer": f"C{i}", "status_reason": f"R{i}"}
    return opportunity_lines(spark, [r | keys(r["opportunity_id"]) for r in rows])


@pytest.fixture(scope="module")
def clean(raw):
    found = clean_opportunities(raw).persist()
    assert found.count() == len(LINES)
    return found


@pytest.fixture(scope="module")
def prices(spark):
    """2 USD for VELTRIX 220; PG2's latest line has no price; PG3 and PG9 were never bought."""
    return latest_purchase_price(
        purchase_rows(
            spark,
            [
                {"line_id": 1, "product_group": "VELTRIX 220", "unit_price_usd": 2},
                {"line_id": 2, "product_group": "PG2", "unit_price_usd": 3},
                {"line_id": 3, "product_group": "PG2", "purchased_at": at(2025, 2, 1)},
            ],
        )
    )


def rows(df, *columns: str) -> set:
    found = [tuple(norm(v) for v in r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


LISTED = ("bu_group", "rank", "opportunity_id", "value_usd", "kg", "n_rows")
REPRICED = ("rank", "opportunity_id", "kg", "usd", "n_rows")


def test_opportunities_due_created_and_won(clean):
    due = rows(pipeline.opportunities_due(clean, END, n=2), *LISTED)
    assert due == {
        ("BH/FF", 1, 4, 2000, 100, None),
        ("BH/FF", 2, 1, 1000, 100, None),
        ("BH/FF", None, None, 3000, 200, 3),
        ("IND/CC", 1, 12, 50, 5, None),
        ("IND/CC", None, None, 50, 5, 1),
    }
    month = Period.month(END)
    created = rows(pipeline.opportunities_created(clean, month), *LISTED)
    assert created == {("BH/FF", 1, 1, 1000, 100, None), ("BH/FF", 2, 3, None, None, None), ("BH/FF", None, None, 1000, 100, 2)}
    won = rows(pipeline.opportunities_won(clean, month), *LISTED)
    assert won == {("IND/CC", 1, 5, 5, 10, None), ("IND/CC", None, None, 5, 10, 1)}
    whole = rows(pipeline.opportunities_won(clean, PERIOD, use_period=True), *LISTED)
    assert whole == {("IND/CC", 1, 6, 7, 20, None), ("IND/CC", 2, 5, 5, 10, None), ("IND/CC", None, None, 12, 30, 2)}


def test_ties_go_to_the_lower_id(clean):
    created = pipeline.opportunities_created(clean, PERIOD, use_period=True)
    beauty = rows(created.where("bu_group = 'BH/FF' AND NOT is_total"), "rank", "opportunity_id")
    assert beauty == {(1, 1), (2, 2), (3, 3)}  # 1 and 2 have the same value; 3 has none


def test_opportunities_by_customer(clean):
    for report in (pipeline.opportunities_created, pipeline.opportunities_won):
        found = report(clean, PERIOD, use_period=True, by_customer=True)
        lines = report(clean, PERIOD, use_period=True)
        ids = {r.opportunity_id for r in lines.where("NOT is_total").collect()}
        assert {r.customer for r in found.where("NOT is_total").collect()} == {f"C{i}" for i in ids}
        totals = [rows(df.where("is_total"), "bu_group", "value_usd", "kg") for df in (found, lines)]
        assert totals[0] == totals[1] and totals[0]


def test_sample_reports(clean, raw):
    summary = rows(samples.sample_status_summary(clean, raw, PERIOD), "bu_group", "sample_status", "projects", "samples", "value_usd", "kg")
    assert summary == {
        ("BH/FF", WAITING, 2, 2, 2000, 150),
        ("BH/FF", SENT, 1, 1, 2000, 100),  # created at midnight after the end month
        ("BH/FF", None, 4, 4, 4000, 250),
        ("IND/CC", SENT, 1, 1, 50, 5),
        ("IND/CC", None, 1, 1, 50, 5),
    }
    as_of = at(2025, 10, 1)
    waits = samples.sample_wait_aging(clean, raw, PERIOD, as_of).where("projects > 0")
    # 30 days fall into the first bucket, 46 into the second; their mean is 38.
    assert rows(waits, "bu_group", "bucket", "projects", "samples", "kg", "mean_wait_days") == {
        ("BH/FF", "0-30", 1, 1, 100, None), ("BH/FF", "30-60", 1, 1, 50, None), ("BH/FF", None, 2, 2, 150, 38)
    }
    sent = samples.sample_sent_aging(clean, raw, PERIOD, as_of)
    assert sent.count() == 14
    # 60 days belong to the first bucket; a sample sent on the day itself to none.
    assert rows(sent.where("projects > 0"), "bu_group", "bucket", "projects", "kg") == {
        ("BH/FF", "0-60", 1, 100), ("BH/FF", None, 1, 100), ("IND/CC", None, 1, 5)
    }


def test_project_lists_are_repriced(clean, prices):
    opened = pipeline.projects_opened(clean, prices, PERIOD, n=2)
    assert rows(opened, *REPRICED) == {(1, 1, 100, 200, None), (2, 2, 50, 0, None), (None, None, 185, 200, 5)}
    household = pipeline.projects_opened(clean, prices, PERIOD, [LUMARA], 1)
    assert rows(household, *REPRICED) == {(1, 1, 100, 200, None), (2, 8, 30, 0, None), (None, None, 130, 200, 2)}
    rejected = pipeline.rejected_projects(clean, prices, PERIOD)
    assert rows(rejected, "rank", "opportunity_id", "kg", "status_reason", "n_rows") == {
        (1, 8, 30, "R8", None), (2, 9, 30, "R9", None), (None, None, 60, None, 2)
    }
    watched = pipeline.product_watchlist(clean, prices)
    assert rows(watched, *REPRICED) == {
        (1, 1, 100, 200, None), (2, 11, 7, 14, None), (3, 3, None, 0, None), (None, None, 107, 214, 3)
    }
    assert rows(pipeline.single_product_opportunities(clean, prices, n=1), *REPRICED) == {
        (1, 1, 100, 200, None), (None, None, 107, 214, 3)
    }
    assert rows(pipeline.actives_opened_in_month(clean, prices, END), *REPRICED) == {
        (1, 1, 100, 200, None), (None, None, 100, 200, 1)
    }
    assert pipeline.actives_opened_in_month(clean, prices, END, app_group=2).count() == 0


def test_open_opportunities(clean, prices):
    # 4 was created at the cutoff, which still counts; 11 has no principal.
    found = pipeline.open_opportunities(clean, prices, PERIOD, n=2)
    assert rows(found, *REPRICED) == {(1, 1, 100, 200, None), (2, 4, 100, 0, None), (None, None, 255, 200, 5)}
    due = pipeline.open_opportunities(clean, prices, PERIOD, [LUMARA], due_in_y=True)
    assert rows(due, *REPRICED) == {(1, 1, 100, 200, None), (None, None, 100, 200, 1)}


def test_project_counts_and_shares(clean):
    assert rows(pipeline.new_projects_yoy(clean, PERIOD), "year", "projects", "kg") == {(2024, 4, 61), (2025, 5, 185)}
    assert rows(pipeline.new_projects_yoy(clean, PERIOD, [LUMARA], 1), "year", "projects", "kg") == {(2024, 1, 20), (2025, 2, 130)}
    assert rows(pipeline.lost_projects_mix(clean, PERIOD), "status_label", "n", "share") == {("Canceled", 1, 33), ("Reproved", 2, 66)}
    mix = {r.status_label: (r.n, r.share) for r in pipeline.open_stage_mix(clean, PERIOD).collect()}
    assert mix == {
        "Approved": (2, 40), "First Steps": (1, 20), "Stability": (0, 0), "Formulations Test": (0, 0),
        "Final Tests": (1, 20), "Negociation": (1, 20),
    }
    due = {r.status_label: r.n for r in pipeline.open_stage_mix(clean, PERIOD, due_in_y=True).collect()}
    assert due["Negociation"] == 0 and sum(due.values()) == 4


SALES = [
    {"customer": "A", "product_group": "VELTRIX 220", "year": 2025, "month": 2, "kg": 10, "usd": 100, "business_unit": BEAUTY},
    {"customer": "A", "product_group": "VELTRIX 220", "year": 2025, "month": 11, "kg": 5, "usd": 50},
    {"customer": "B", "product_group": "PG2", "year": 2025, "month": 8, "kg": 15, "usd": 10, "principal": "Q"},
    {"customer": "B", "product_group": "PG2", "year": 2026, "month": 8, "kg": 1, "usd": 10, "principal": "Q2"},
    {"customer": "C", "product_group": "PG2", "year": 2025, "month": 10, "kg": None, "usd": 10},
    {"customer": "D", "product_group": "PG2", "year": 2024, "month": 3, "kg": 8, "usd": 30.5, "business_unit": BEAUTY},
    {"customer": "D", "product_group": "PG2", "year": 2025, "month": 3, "kg": -8, "usd": -3, "business_unit": BEAUTY,
     "movement_type": "D-Devolução de venda"},
    {"customer": "E", "product_group": "PG2", "year": 2024, "month": 12, "kg": 4, "usd": 30.5, "business_unit": BEAUTY},
    {"customer": "E", "product_group": "PG2", "year": 2023, "month": 1, "kg": 4, "usd": 2.5, "business_unit": BEAUTY},
    {"customer": None, "product_group": "PG2", "year": 2025, "month": 3, "kg": 1, "usd": 1},
    {"customer": "F", "year": 2025, "month": 3, "budget_kg": 10, "budget_usd": 0, "movement_type": "Meta"},
]


def test_conversions(spark, prices):
    sales = ledger_ops.sales(ledger_rows(spark, SALES))
    found = conversions.converted_products(sales, prices, PERIOD)
    assert rows(found, "rank", "customer", "kg", "usd", "n_rows") == {
        (1, "B", 16, 0, None), (2, "A", 15, 30, None), (None, None, 31, 30, 2)
    }
    chosen = conversions.converted_products(sales, prices, PERIOD, ["Q"])
    assert rows(chosen, "rank", "customer", "kg", "n_rows") == {(1, "B", 15, None), (None, None, 15, 1)}
    quarters = conversions.conversions_by_quarter(sales, PERIOD, ["PR", "Q"])
    # B bought 15 kg in a third quarter from the chosen principal and 1 kg from another one.
    assert rows(quarters, "quarter", "pairs", "lifetime_kg", "quarter_kg") == {
        (1, 1, 15, 10), (2, 0, 0, 0), (3, 1, 15, 16), (4, 1, 0, 0)
    }


def test_dormant_customers_with_contacts(spark):
    contacts = [("E", at(2025, 3, 3), "FEIRA"), ("E", at(2025, 4, 3), "CALL"), ("E", at(2025, 10, 3), "CALL"), ("D", None, "CALL")]
    visits = fold_visit_types(visit_rows(spark, [c for c in contacts if c[1]]))
    found = customers.dormant_customers(ledger_ops.sales(ledger_rows(spark, SALES)), visits, END)
    # Both sold 30.5 USD, which rounds to the even 30; the tie goes by name.
    assert rows(found, "rank", "customer", "usd_y2", "usd_y1", "calls", "visits") == {(1, "D", 0, 30, 0, 0), (2, "E", 2, 30, 1, 1)}


def test_sales_and_purchases_of_three_years(spark):
    columns = ("measure", "value_y2", "value_y1", "value_y0", "pct_vs_y1", "pct_vs_y2")
    extra = [{"year": 2023, "month": 5, "kg": 6, "usd": 0, "customer": None}]
    found = trends.sales_three_year_vs_budget(ledger_rows(spark, SALES + extra), PERIOD)
    # kg: 10 + 15 - 8 + 1 this year, 8 last year, 4 + 6 before. The budget in USD is 0, so it has no percentage.
    assert rows(found, *columns, "budget", "pct_vs_budget") == {
        ("kg", 10, 8, 18, 125, 80, 10, 80), ("usd", 2.5, 30.5, 108, 254, 4220, 0, None)
    }
    lines = [(2023, 10, 0), (2024, 20, 5), (2025, "25.50", 10), (2025, -1, None)]
    bought = purchase_rows(
        spark,
        [
            {"line_id": i, "purchased_at": at(year, 9, 30), "usd": Decimal(usd), "kg": None if kg is None else Decimal(kg)}
            for i, (year, usd, kg) in enumerate(lines)
        ],
    )
    found = trends.purchases_three_year(bought, PERIOD, budget={"usd": 12, "kg": 5})
    # 24.5 rounds to the even 24. No kg were bought two years ago, so that row has no percentages.
    assert rows(found, *columns, "pct_vs_budget") == {("usd", 10, 20, 24, 20, 140, 100), ("kg", 0, 5, 10, None, None, None)}
    single = trends.purchases_vs_budget(bought, PERIOD, budget={"usd": 12, "kg": 5})
    assert rows(single, "measure", "value_y0", "budget") == {("usd", 24, 12), ("kg", 10, 5)}

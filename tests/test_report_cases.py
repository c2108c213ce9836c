"""Hand-made cases for scalar expressions and customer, pipeline and pricing reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salescope.functions.expressions import age_days, bucket, money, pct_change, quantity, replace_chain, share
from salescope.operators import ledger as ledger_ops
from salescope.operators.names import alias_principals, shorten_customer_names, unmatched_names
from salescope.operators.pricing import latest_purchase_price, reprice
from salescope.operators.ranking import rank_all, with_total
from salescope.period import Period, created_by
from salescope.plans import customers
from salescope.plans.margins import sales_margin_at_cost
from salescope.plans.retention import customer_retention_cohorts
from salescope.plans.stages import stage_progression
from salescope.plans.trends import sales_budget_attainment_by_principal
from tests.helpers import ledger_rows, purchase_rows, visit_rows

PERIOD = Period(dt.date(2025, 1, 1), dt.date(2025, 9, 1))


def test_period_movement_classes(spark):
    # (kg in 2024, kg in 2025) per customer
    pairs = {"A": (10, 4), "B": (10, 0), "C": (10, -1), "D": (10, 15), "E": (10, 10)}
    rows = []
    for c, (a, b) in pairs.items():
        rows += [{"customer": c, "year": 2024, "month": 3, "kg": a}, {"customer": c, "year": 2025, "month": 3, "kg": b}]
    sales = ledger_ops.sales(ledger_rows(spark, rows))
    classes = {(r.customer, r["class"]) for r in customers.customer_movement_classes(sales, PERIOD).collect()}
    movement = {c for c in classes if c[1] in ("declining", "lost", "growing")}
    assert movement == {("A", "declining"), ("B", "lost"), ("D", "growing")}


def test_reactivation_needs_more_than_365_days(spark):
    rows = [
        {"customer": "R", "year": 2024, "month": 3, "kg": 1},
        {"customer": "R", "year": 2025, "month": 3, "kg": 10},
        {"customer": "R", "year": 2025, "month": 4, "kg": 20},
        {"customer": "S", "year": 2022, "month": 3, "kg": 1},
        {"customer": "S", "year": 2023, "month": 3, "kg": 1},
    ]
    sales = ledger_ops.sales(ledger_rows(spark, rows))
    # 2024-03-01 to 2025-03-01 is 365 days: not reactivated.
    assert customers.reactivated(sales, PERIOD).count() == 0
    p24 = Period(dt.date(2024, 1, 1), dt.date(2024, 9, 1))
    # 2023-03-01 to 2024-03-01 spans 29 February: 366 days.
    rows2 = [{"customer": "T", "year": 2023, "month": 3, "kg": 1}, {"customer": "T", "year": 2024, "month": 3, "kg": 10},
             {"customer": "T", "year": 2024, "month": 4, "kg": 20}]
    sales2 = ledger_ops.sales(ledger_rows(spark, rows2))
    got = customers.reactivated(sales2, p24).collect()
    assert [(r.customer, float(r.kg)) for r in got] == [("T", 30.0)]
    doubled = customers.reactivated(sales2, p24, kg_times_months=True).collect()
    assert float(doubled[0].kg) == 60.0


def test_new_customer_after_start_month(spark):
    rows = [
        {"customer": "JAN", "year": 2025, "month": 1, "kg": 5},
        {"customer": "FEB", "year": 2025, "month": 2, "kg": 7},
    ]
    sales = ledger_ops.sales(ledger_rows(spark, rows))
    assert [r.customer for r in customers.new_customers(sales, PERIOD).collect()] == ["FEB"]
    both = customers.new_customers(sales, PERIOD, include_start=True)
    assert sorted(r.customer for r in both.collect()) == ["FEB", "JAN"]


def test_cutoff_includes_midnight_of_next_month(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 10, 1, 0, 0),), (dt.datetime(2025, 10, 1, 0, 1),)], "t timestamp_ntz"
    )
    assert [r[0] for r in df.select(created_by("t", PERIOD)).collect()] == [True, False]


def test_wait_buckets_are_right_closed(spark):
    df = spark.createDataFrame([(d,) for d in (0, 1, 30, 31, 120, 121, None)], "age int")
    label, _ = bucket(F.col("age"), (0, 30, 60, 90, 120))
    assert [r[0] for r in df.select(label).collect()] == [None, "0-30", "0-30", "30-60", "90-120", "120+", None]


def test_age_days_floors(spark):
    as_of = dt.datetime(2025, 10, 1)
    df = spark.createDataFrame(
        [(dt.datetime(2025, 9, 30, 0, 0, 1),), (dt.datetime(2025, 9, 30),), (dt.datetime(2025, 10, 1, 12),)],
        "t timestamp_ntz",
    )
    assert [r[0] for r in df.select(age_days("t", as_of)).collect()] == [0, 1, -1]


def test_null_latest_price_gives_zero(spark):
    purchases = purchase_rows(
        spark,
        [
            {"line_id": 1, "purchased_at": dt.datetime(2024, 1, 1), "unit_price_usd": 5},
            {"line_id": 2, "purchased_at": dt.datetime(2025, 1, 1), "unit_price_usd": None},
            {"line_id": 3, "product_group": "OTHER", "purchased_at": dt.datetime(2025, 1, 1), "unit_price_usd": 2},
            {"line_id": 4, "product_group": "OTHER", "purchased_at": dt.datetime(2025, 1, 1), "unit_price_usd": 3},
        ],
    )
    prices = {r.product_group: r for r in latest_purchase_price(purchases).collect()}
    assert prices["PG"].unit_price_usd is None and prices["PG"].line_id == 2
    assert prices["OTHER"].line_id == 3 and prices["OTHER"].unit_price_usd == Decimal("2.0000")
    opps = spark.createDataFrame(
        [("PG", Decimal("10.00")), ("OTHER", Decimal("10.00")), ("OTHER", None), ("NONE", Decimal("1.00"))],
        "product_group string, kg decimal(18,2)",
    )
    got = [
        float(r.usd) for r in reprice(opps, latest_purchase_price(purchases)).orderBy("product_group", "kg").collect()
    ]
    assert got == [0.0, 0.0, 20.0, 0.0]


def test_shares_truncate(spark):
    df = spark.createDataFrame([(29, 100), (71, 100), (0, 0)], "n long, total long")
    assert [r[0] for r in df.select(share("n", "total")).collect()] == [28, 71, 0]


def test_money_and_quantity_text(spark):
    df = spark.createDataFrame(
        [(Decimal("1234566.50"),), (Decimal("-1234.50"),), (Decimal("0.50"),)], "v decimal(18,2)"
    )
    assert [r[0] for r in df.select(money("v")).collect()] == ["$1.234.566", "$-1.234", "$0"]
    assert [r[0] for r in df.select(quantity("v")).collect()] == ["1.234.566", "-1.234", "0"]


def test_percent_change_guard_and_zero_divisor(spark):
    df = spark.createDataFrame([(150.0, 100.0), (1.0, 0.0), (125.0, 100.0)], "a double, b double")
    got = [r[0] for r in df.select(pct_change("a", "b", F.col("b") > 0)).collect()]
    assert got == [50, None, 25]


def test_total_covers_all_rows_not_just_top(spark):
    df = spark.createDataFrame([(f"c{i:02d}", Decimal(i)) for i in range(12)], "customer string, kg decimal(28,2)")
    out = with_total(df, [F.col("kg").desc(), F.col("customer")], 10, ["customer", "kg"], ["kg"], always=True)
    lines = out.where(~F.col("is_total")).collect()
    total = out.where(F.col("is_total")).collect()
    assert len(lines) == 10 and [
        r["rank"] for r in lines
    ] == list(range(1, 11)) or sorted(r["rank"] for r in lines) == list(range(1, 11))
    assert total[0].n_rows == 12 and float(total[0].kg) == float(sum(range(12)))


def test_empty_input_still_has_total_row(spark):
    df = spark.createDataFrame([], "customer string, kg decimal(28,2)")
    out = with_total(df, [F.col("kg").desc()], 10, ["customer", "kg"], ["kg"], always=True).collect()
    assert len(out) == 1 and out[0].n_rows == 0 and float(out[0].kg) == 0.0
    assert with_total(df, [F.col("kg").desc()], 10, ["customer", "kg"], ["kg"]).count() == 0


def test_rules_chain_on_previous_output(spark):
    df = spark.createDataFrame([("AB",)], "s string")
    assert df.select(replace_chain("s", [("A", "B"), ("B", "C")])).first()[0] == "CC"
    aliases = spark.createDataFrame([(1, "A", "B"), (2, "B", "C")], "position int, from_text string, to_text string")
    principals = spark.createDataFrame([("ab",), ("x",)], "principal string")
    got = {r.principal: r.alias for r in alias_principals(principals, aliases).collect()}
    assert got == {"ab": "CC", "x": "X"}


def test_noise_removed_in_position_order_without_trim(spark):
    noise = spark.createDataFrame([(2, " LTDA"), (1, " LTDA."), (3, "GRUPO ")], "position int, text string")
    ledger = ledger_rows(spark, [{"customer": "Grupo Ação Ltda."}, {"customer": "ACME LTDA"}, {"customer": " LTDA"}])
    got = {r.customer: r.short_name for r in shorten_customer_names(ledger, noise).collect()}
    assert got == {"Grupo Ação Ltda.": "AÇÃO", "ACME LTDA": "ACME", " LTDA": ""}


def test_labels_and_display(spark):
    from salescope.functions.expressions import label, total_label
    from salescope.operators.names import display_table
    from salescope.sources.tables import project

    df = spark.createDataFrame([("Acme Ltda", "A, B", False, None), (None, None, True, 12)],
                               "customer string, products string, is_total boolean, n_rows long")
    got = [tuple(r) for r in df.select(label("customer", "products"), total_label("n_rows")).collect()]
    assert got == [("Acme Ltda: A, B", None), (None, "Total (12)")]
    noise = spark.createDataFrame([(1, " LTDA")], "position int, text string")
    shown = [r.customer for r in display_table(df, noise).collect()]
    assert shown == ["ACME: A, B", "TOTAL (12)"]
    renamed = project(df, {"products": "product_list", "customer": "name"})
    assert renamed.columns == ["product_list", "name"]


def test_won_opportunity_sales_counts_from_close_month(spark):
    from salescope.operators.opportunities import clean_opportunities
    from salescope.plans.conversions import won_opportunity_sales
    from tests.helpers import opportunity_lines

    opps = opportunity_lines(spark, [
        {"opportunity_id": 1, "customer": "C", "final_customer": "C", "project": "A", "status": "Faturado",
         "closed_at": dt.datetime(2025, 3, 20, 15, 0)},
        {"opportunity_id": 2, "customer": None, "final_customer": "D", "project": "B", "status": "Faturado",
         "closed_at": dt.datetime(2025, 3, 1)},
        {"opportunity_id": 3, "customer": "C", "final_customer": "C", "project": "E", "status": "Faturado",
         "closed_at": None},
        {"opportunity_id": 4, "customer": "C", "final_customer": "C", "project": "F", "status": "Aprovado",
         "closed_at": dt.datetime(2025, 1, 1)},
    ])
    sales = ledger_ops.sales(ledger_rows(spark, [
        {"customer": "C", "product_group": "PG", "year": 2025, "month": 2, "kg": 100, "usd": 1000},
        {"customer": "C", "product_group": "PG", "year": 2025, "month": 3, "kg": 10, "usd": 50},
        {"customer": "C", "product_group": "PG", "year": 2025, "month": 3, "kg": 5, "usd": 25},
        {"customer": "C", "product_group": "PG", "year": 2025, "month": 5, "kg": 1, "usd": 5},
        {"customer": "C", "product_group": "OTHER", "year": 2025, "month": 6, "kg": 7, "usd": 70},
    ]))
    got = {r.opportunity_id: r for r in won_opportunity_sales(clean_opportunities(opps), sales).collect()}
    assert set(got) == {1, 2}
    assert (
        got[1].sale_months, float(got[1].kg_after), float(got[1].usd_after), got[1].has_sales
    ) == (2, 16.0, 80.0, True)
    assert (got[2].sale_months, float(got[2].kg_after), got[2].has_sales) == (0, 0.0, False)


def test_reactivation_gaps_bucket_whole_months(spark):
    rows = [
        {"customer": "A", "year": 2024, "month": 12, "kg": 1}, {"customer": "A", "year": 2025, "month": 2, "kg": 4},
        {"customer": "B", "year": 2023, "month": 1, "kg": 1}, {"customer": "B", "year": 2025, "month": 3, "kg": 6},
        {"customer": "B", "year": 2025, "month": 10, "kg": 50},
        {"customer": "C", "year": 2025, "month": 1, "kg": 9},
        {"customer": "D", "year": 2022, "month": 5, "kg": 1},
    ]
    sales = ledger_ops.sales(ledger_rows(spark, rows))
    got = {r.gap_bucket: (r.customers, float(r.kg)) for r in customers.reactivation_gaps(sales, PERIOD).collect()}
    # A: 2 months away; B: 26 months away (its October sale is after the end month); C and D never return.
    assert got == {"1-3": (1, 4.0), "4-6": (0, 0.0), "7-12": (0, 0.0), "13-24": (0, 0.0), "25+": (1, 6.0)}


def test_pipeline_funnel_counts_current_stage(spark):
    from salescope.operators.opportunities import clean_opportunities
    from salescope.plans.pipeline import pipeline_funnel
    from tests.helpers import opportunity_lines

    lines = [
        {"opportunity_id": i, "project": f"P{i}", "status": s, "created_at": dt.datetime(2025, m, 5)}
        for i, (s, m) in enumerate([("Faturado", 1), ("Cancelado", 2), ("Aprovado", 3), ("Reprovado", 3),
                                    (None, 2), ("Faturado", 4), ("Aprovado", 10)], start=1)
    ]
    got = {
        r.quarter: r for r in pipeline_funnel(clean_opportunities(opportunity_lines(spark, lines)), PERIOD).collect()
    }
    q1 = got[1]
    assert (q1.created, q1.open, q1.won, q1.canceled, q1.rejected, q1.win_rate) == (5, 1, 1, 1, 1, 33)
    assert (got[2].created, got[2].won, got[2].win_rate) == (1, 1, 100)
    assert set(got) == {1, 2}


def test_ranking_every_row_keeps_every_row(spark):
    """Wide rows over many range partitions, where a second sort would cut the ranges elsewhere."""
    n = 300_000
    rows = spark.range(n).select(
        F.xxhash64("id").alias("v"), "id", F.repeat(F.md5(F.col("id").cast("string")), 8).alias("text")
    )
    ranked = rank_all(rows, [F.col("v"), F.col("id")])
    got = ranked.agg(F.count("text"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (n, n, 1, n)
    assert ranked.join(
        ranked.select((F.col("rank") + 1).alias("rank"), F.col("v").alias("before")), "rank"
    ).where("before > v").count() == 0


def test_product_lists_stop_at_the_end_month(spark):
    rows = [{"customer": "N", "year": 2025, "month": m, "kg": 5, "product_group": f"PG{m}"} for m in (2, 3, 4)]
    rows += [dict(r, customer="R") for r in rows] + [{"customer": "R", "year": 2023, "month": 1, "kg": 1}]
    sales = ledger_ops.sales(ledger_rows(spark, rows))
    until_march = Period(dt.date(2025, 1, 1), dt.date(2025, 3, 1))
    for report in (customers.customers_new, customers.customers_reactivated):
        assert [
            r.products for r in report(sales, until_march, products=True).where("NOT is_total").collect()
        ] == ["PG2, PG3"]


def test_growth_ranks_come_in_order_without_a_broadcast(spark):
    rows = [
        {"customer": f"C{i}", "year": y, "month": 1, "usd": i * (y - 2023)} for i in range(1, 15) for y in (2024, 2025)
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        contacts = visit_rows(spark, [("C1", dt.datetime(2025, 1, 5), "CALL")])
        got = customers.top_growth_customers(
            ledger_ops.sales(ledger_rows(spark, rows)), contacts, dt.date(2025, 9, 1)
        ).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(r.rank, r.customer) for r in got] == [(i, f"C{15 - i}") for i in range(1, 15)]


def test_attainment_keeps_principals_without_sales_in_the_period(spark):
    rows = [
        {"principal": "OLD", "year": 2020, "usd": 5, "kg": 5},
        {"principal": "NEW", "usd": 7, "kg": 7},
        {"principal": None, "usd": 1},
    ]
    got = {
        r.principal: float(r.usd_y0) for r in sales_budget_attainment_by_principal(
            ledger_rows(spark, rows), PERIOD
        ).collect()
    }
    assert got == {"OLD": 0.0, "NEW": 7.0}


def test_an_impossible_month_has_no_month_key(spark):
    months = {
        r.month: r.month_start for r in ledger_ops.sales(ledger_rows(spark, [{"month": 13}, {"month": 2}])).collect()
    }
    assert months == {13: None, 2: dt.date(2025, 2, 1)}


def test_period_labels():
    label = lambda a, b: Period(dt.date(2025, a, 1), dt.date(2025, b, 1)).label
    assert [label(1, 3), label(7, 9), label(1, 9), label(3, 3)] == ["Q1/2025", "Q3/2025", "YTD", "YTD"]


def test_cohorts_keep_quiet_quarters(spark):
    rows = [
        {"customer": "A", "year": 2024, "month": 2, "kg": 1},
        {"customer": "A", "year": 2024, "month": 8, "kg": 2},
        {"customer": "B", "year": 2024, "month": 3},
        {"customer": "C", "year": 2024, "month": 9, "kg": 4},
    ]
    got = customer_retention_cohorts(
        ledger_ops.sales(ledger_rows(spark, rows))
    ).orderBy("cohort_start", "quarters_since").collect()
    assert [(r.cohort_start.month, r.quarters_since, r.customers, r.active, float(r.kg), r.retention) for r in got] == [
        (1, 0, 2, 2, 1.0, 1.0), (1, 1, 2, 0, 0.0, 0.0), (1, 2, 2, 1, 2.0, 0.5), (7, 0, 1, 1, 4.0, 1.0),
    ]


def test_margin_uses_the_price_of_the_invoice_day(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    price = lambda line, d, p, group="PG": {
        "line_id": line, "purchased_at": day(d), "unit_price_usd": p, "product_group": group
    }
    purchases = purchase_rows(
        spark, [price(1, 5, Decimal("2")), price(3, 10, Decimal("9")), price(2, 10, Decimal("3")), price(4, 20, None)]
    )
    sold = lambda d: {"invoice_date": d and dt.date(2025, 1, d), "kg": 1, "usd": 10}
    sales = ledger_ops.sales(ledger_rows(spark, [sold(4), sold(5), sold(9), sold(10), sold(25), sold(None)]))
    row = sales_margin_at_cost(sales, purchases).first()
    assert (row.usd, row.costed_usd, row.cost_usd, row.uncosted_lines) == (60, 30, 7, 3)
    assert round(row.margin_pct, 6) == round(23 / 30 * 100, 6)


def test_stage_steps(spark):
    at = lambda d: dt.datetime(2025, 1, d)
    changes = [
        (1, "Negociação", at(1)),
        (1, "Negociação", at(1)),
        (1, "Aprovado", at(3)),
        (1, "Negociação", at(4)),
        (1, "Outro", at(9)),
        (2, "Aprovado", at(1)),
    ]
    lines = spark.createDataFrame([("P", 1), ("P", 1), ("P", 2), (None, 2)], "principal string, opportunity_id long")
    changes = spark.createDataFrame(changes, "opportunity_id long, status string, entered_at timestamp_ntz")
    got = {r.status: tuple(r)[3:] for r in stage_progression(lines, changes).collect()}
    assert got == {"Negociação": (2, 2, 2, 2.0), "Aprovado": (3, 0, 1, 1.0)}


def test_unmatched_names_suggest_the_same_name_in_other_spelling(spark):
    names = lambda *values: spark.createDataFrame([(v,) for v in values], "name string")
    got = unmatched_names(
        names("São  Paulo ", "SAO PAULO", "Sa\u0303o Paulo", "Rio", "Rio", None),
        names("SAO PAULO", "Sao Paulo", None),
        "x",
    ).collect()
    assert {r.name: (r.n_rows, r.suggestion) for r in got} == {
        "São  Paulo ": (1, "SAO PAULO"),
        "Sa\u0303o Paulo": (1, "SAO PAULO"),
        "Rio": (2, None),
    }

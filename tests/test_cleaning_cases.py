"""Hand-made cases for the opportunity cleaning cascade: one key per case, each on its own customer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope.operators.opportunities import clean_opportunities, dedup_rule_counts, exclude, normalize_project, prepare
from tests.helpers import opportunity_lines

JAN, FEB = dt.datetime(2025, 1, 10), dt.datetime(2025, 2, 10)

# (case, rows as (id, status, value, created), survivors' ids)
CASES = [
    (1, [(1, "Cancelado", 100, JAN), (2, "Aprovado", 0, JAN)], [2]),
    (2, [(1, "Faturado", 0, JAN), (2, "Teste em laboratório/formulação", 50, JAN)], [2]),
    (3, [(1, "Teste piloto", 99, JAN), (2, "Negociação", 10, JAN)], [2]),
    (4, [(1, "Aprovado", 10, FEB), (2, "Aprovado", 20, JAN)], [2]),
    (5, [(1, "Aprovado", 10, JAN), (2, "Aprovado", 10, FEB)], [2]),
    (6, [(1, "Aprovado", 10, JAN), (2, "Aprovado", 10, JAN)], [1]),
    (8, [(1, "Aprovado", None, FEB), (2, "Aprovado", 10, JAN)], [1]),
    (11, [(1, "Cancelado", 20, JAN), (2, None, 10, JAN)], [1]),
    (12, [(1, "Aprovado", 0, JAN), (2, "Aprovado", -5, JAN)], [2]),
]


def _case_rows(case, rows, project="P", offset=0):
    return [
        {"opportunity_id": case * 100 + offset + i, "status": s, "value_usd": v, "created_at": c,
         "customer": f"C{case}", "final_customer": f"C{case}", "project": project}
        for i, s, v, c in rows
    ]


@pytest.mark.parametrize("case,rows,survivors", CASES, ids=[f"case{c[0]}" for c in CASES])
def test_single_key_cases(spark, case, rows, survivors):
    out = clean_opportunities(opportunity_lines(spark, _case_rows(case, rows)))
    assert sorted(r.opportunity_id for r in out.collect()) == [case * 100 + s for s in survivors]


def test_null_final_customer_only_rule_six(spark):
    rows = _case_rows(7, [(1, "Cancelado", 1, JAN), (2, "Faturado", 9, FEB)])
    for r in rows:
        r["final_customer"] = None
    out = clean_opportunities(opportunity_lines(spark, rows)).collect()
    assert [r.opportunity_id for r in out] == [701]


def test_sibling_project_makes_rule_four_fire(spark):
    rows = _case_rows(9, [(1, "Aprovado", None, FEB), (2, "Aprovado", 10, JAN)])
    rows += _case_rows(9, [(1, "Aprovado", 20, JAN), (2, "Aprovado", 20, JAN)], project="SIBLING", offset=50)
    out = clean_opportunities(opportunity_lines(spark, rows))
    mine = [r.opportunity_id for r in out.where(F.col("project") == "P").collect()]
    assert mine == [902]


def test_key_of_null_values_disappears(spark):
    rows = _case_rows(10, [(1, "Aprovado", None, JAN), (2, "Aprovado", None, JAN)])
    rows += _case_rows(10, [(1, "Aprovado", 10, JAN), (2, "Aprovado", 20, JAN)], project="SIBLING", offset=50)
    out = clean_opportunities(opportunity_lines(spark, rows))
    assert out.where(F.col("project") == "P").count() == 0
    assert [r.opportunity_id for r in out.collect()] == [1052]


def test_project_names(spark):
    df = spark.createDataFrame([("abc ",), ("abc  ",), (None,), ("Ab c",)], "project string")
    got = [r[0] for r in df.select(normalize_project("project")).collect()]
    assert got == ["ABC", "ABC ", "SEM NOME", "AB C"]


def test_null_flags(spark):
    rows = [
        {"opportunity_id": 1, "is_substitute": None},
        {"opportunity_id": 2, "is_consultant": None, "project": "Q"},
        {"opportunity_id": 3, "is_substitute": "Sim", "project": "R"},
        {"opportunity_id": 4, "is_consultant": "Sim", "project": "S"},
        {"opportunity_id": 5, "customer": None, "salesperson": None, "project": "T"},
        {"opportunity_id": 6, "customer": "Centro de Aplicações", "project": "U"},
        {"opportunity_id": 7, "salesperson": "ANALISTA.TECNICO", "project": "V"},
        {"opportunity_id": 8, "product_group": None, "project": "W"},
        {"opportunity_id": 9, "product_group": "07 - OLD LINE", "project": "X"},
        {"opportunity_id": 10, "product_group": "12A - OLD LINE", "project": "Y"},
    ]
    kept = sorted(r.opportunity_id for r in prepare(opportunity_lines(spark, rows)).collect())
    assert kept == [2, 5]


def test_rule_counts_never_grow_and_end_at_clean(spark):
    rows = []
    for case, lines, _ in CASES:
        rows += _case_rows(case, lines)
    raw = opportunity_lines(spark, rows)
    counts = [r.n_rows for r in dedup_rule_counts(raw).orderBy("stage_order").collect()]
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == clean_opportunities(raw).count()
    assert counts[0] == len(rows)


def test_exact_duplicate_lines_keep_one(spark):
    rows = [{"opportunity_id": 1}, {"opportunity_id": 1}, {"opportunity_id": 1}]
    assert clean_opportunities(opportunity_lines(spark, rows)).count() == 1


def test_exclusion_keeps_unknown_status(spark):
    rows = [{"opportunity_id": 1, "status": "Aprovado "}]
    out = clean_opportunities(opportunity_lines(spark, rows)).collect()
    assert out[0].status_label == "Approved " and out[0].priority is None and out[0].stage is None

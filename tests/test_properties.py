"""Properties that hold on the real snapshots whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.operators.opportunities import clean_opportunities
from salescope.plans import customers
from salescope.sources.tables import Tables
from salescope.operators import ledger as ledger_ops
from salescope.operators.visits import fold_visit_types
from salescope.period import Period
from tests.helpers import rows_of
import datetime as dt

PERIOD = Period(dt.date(2025, 1, 1), dt.date(2025, 9, 1))


def test_cleaning_keeps_one_row_per_key(spark, medium):
    clean = clean_opportunities(Tables(spark, medium).raw_opportunities)
    dup = clean.groupBy("project", "final_customer", "product_group").count().where(F.col("count") > 1)
    assert dup.count() == 0


def test_cleaning_ignores_order_and_partitioning(spark, medium):
    raw = Tables(spark, medium).raw_opportunities
    base = rows_of(clean_opportunities(raw))
    shuffled = raw.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    assert rows_of(clean_opportunities(shuffled)) == base
    assert rows_of(clean_opportunities(raw.coalesce(1))) == base


def test_movement_tables_are_disjoint_and_totals_ignore_n(spark, medium):
    sales = ledger_ops.sales(Tables(spark, medium).ledger)
    names = {}
    for fn in (customers.customers_declining, customers.customers_lost, customers.customers_growing):
        full = fn(sales, PERIOD, n=10_000).where(~F.col("is_total"))
        names[fn.__name__] = {r.customer for r in full.collect()}
        t10 = fn(sales, PERIOD, n=10).where(F.col("is_total")).first()
        t3 = fn(sales, PERIOD, n=3).where(F.col("is_total")).first()
        assert (t10.n_rows, t10.kg) == (t3.n_rows, t3.kg) == (len(names[fn.__name__]), t10.kg)
    a, b, c = names.values()
    assert not (a & b) and not (a & c) and not (b & c)


def test_growth_delta_is_difference_of_years(spark, medium):
    t = Tables(spark, medium)
    out = customers.top_growth_customers(ledger_ops.sales(t.ledger), fold_visit_types(t.visits), PERIOD.end)
    for r in out.collect():
        assert r.delta == r.usd_y0 - r.usd_y1
    deltas = [r.delta for r in out.orderBy("rank").collect()]
    assert deltas == sorted(deltas, reverse=True)

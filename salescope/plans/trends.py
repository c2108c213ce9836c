"""Purchase and sales trends of chosen principals across three years and against budget.

Each report is a single global aggregate with one conditional sum per
(year, measure), then unpivoted to one row per measure: one scan, one
partial-plus-final aggregation, no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope import config
from salescope.functions.expressions import pct_change, round_even
from salescope.period import Period
from salescope.plans.common import DEC, principal_filter, sum_where

MEASURES = (("usd", "usd", "budget_usd"), ("kg", "kg", "budget_kg"))


def _purchases_window(purchases: DataFrame, period: Period, principals, years) -> DataFrame:
    return purchases.where(principal_filter(principals) & period.timestamps("purchased_at", years))


def _budget_lit(budget, measure: str):
    if budget is None:
        return F.lit(None).cast(DEC)
    if isinstance(budget, dict):
        v = budget.get(measure)
        return F.lit(None).cast(DEC) if v is None else F.lit(str(v)).cast(DEC)
    return F.lit(str(budget)).cast(DEC)


def purchases_vs_budget(purchases: DataFrame, period: Period, principals=None, budget=None) -> DataFrame:
    """Rounded purchased kg and USD in the period of Y, beside a given purchase budget."""
    y = period.year
    rows = _purchases_window(purchases, period, principals, [y])
    agg = rows.agg(
        round_even(F.coalesce(F.sum("kg"), F.lit(0))).alias("kg"),
        round_even(F.coalesce(F.sum("usd"), F.lit(0))).alias("usd"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("kg").alias("measure"),
                    F.col("kg").alias("value_y0"),
                    _budget_lit(budget, "kg").alias("budget"),
                ),
                F.struct(
                    F.lit("usd").alias("measure"),
                    F.col("usd").alias("value_y0"),
                    _budget_lit(budget, "usd").alias("budget"),
                ),
            )
        )
    )


def purchases_three_year(purchases: DataFrame, period: Period, principals=None, budget=None) -> DataFrame:
    """Purchased USD and kg for Y-2..Y, rounded before percentage changes against earlier years and budget."""
    y = period.year
    rows = _purchases_window(purchases, period, principals, [y - 2, y - 1, y])
    aggs = []
    for m, src, _ in MEASURES:
        for i in range(3):
            aggs.append(round_even(sum_where(F.year("purchased_at") == y - i, src)).alias(f"{m}_y{i}"))
    agg = rows.agg(*aggs)
    structs = []
    for m, _, _ in MEASURES:
        v0, v1, v2 = F.col(f"{m}_y0"), F.col(f"{m}_y1"), F.col(f"{m}_y2")
        b = _budget_lit(budget, m)
        guard = (v0 > 0) & (v1 > 0) & (v2 > 0)
        structs.append(
            F.struct(
                F.lit(m).alias("measure"), v2.alias("value_y2"), v1.alias("value_y1"), v0.alias("value_y0"),
                pct_change(v0, v1, guard).alias("pct_vs_y1"),
                pct_change(v0, v2, guard).alias("pct_vs_y2"),
                pct_change(v0, b, guard & F.coalesce(b > 0, F.lit(False))).alias("pct_vs_budget"),
            )
        )
    return agg.select(F.inline(F.array(*structs)))


def sales_three_year_vs_budget(ledger: DataFrame, period: Period, principals=None) -> DataFrame:
    """Sold kg and USD for Y-2..Y and Y's budget, with six percentage changes under a joint kg guard."""
    y = period.year
    is_sale = F.col("movement_type").isin(list(config.SALE_TYPES))
    is_budget = F.col("movement_type") == F.lit(config.BUDGET)
    rows = ledger.where(
        (is_sale | is_budget) & principal_filter(principals) & period.months("year", "month", [y - 2, y - 1, y])
    )
    aggs = []
    for m, src, bsrc in MEASURES:
        for i in range(3):
            aggs.append(sum_where(is_sale & (F.col("year") == y - i), src).alias(f"{m}_y{i}"))
        aggs.append(sum_where(is_budget & (F.col("year") == y), bsrc).alias(f"{m}_budget"))
    agg = rows.agg(*aggs)
    guard = (F.col("kg_y0") > 0) & (F.col("kg_y1") > 0) & (F.col("kg_y2") > 0) & (F.col("kg_budget") > 0)
    structs = []
    for m in ("kg", "usd"):
        v0, v1, v2, b = F.col(f"{m}_y0"), F.col(f"{m}_y1"), F.col(f"{m}_y2"), F.col(f"{m}_budget")
        structs.append(
            F.struct(
                F.lit(m).alias("measure"), v2.alias("value_y2"), v1.alias("value_y1"), v0.alias("value_y0"),
                b.alias("budget"),
                pct_change(v0, v1, guard).alias("pct_vs_y1"),
                pct_change(v0, v2, guard).alias("pct_vs_y2"),
                pct_change(v0, b, guard).alias("pct_vs_budget"),
            )
        )
    return agg.select(F.inline(F.array(*structs)))


def sales_budget_attainment_by_principal(ledger: DataFrame, period: Period) -> DataFrame:
    """Per principal: period sales of Y and Y-1 and Y's budget, with percentage changes."""
    y = period.year
    is_sale = F.col("movement_type").isin(list(config.SALE_TYPES))
    is_budget = F.col("movement_type") == F.lit(config.BUDGET)
    in_months = F.col("month").between(period.start.month, period.end.month)
    sold, sold_before = (is_sale & in_months & (F.col("year") == year) for year in (y, y - 1))
    planned = is_budget & in_months & (F.col("year") == y)
    # Principals whose rows all lie outside the period still get a row, of zeros.
    per = ledger.where(F.col("principal").isNotNull() & (is_sale | is_budget)).groupBy("principal").agg(
        sum_where(sold, "kg").alias("kg_y0"),
        sum_where(sold_before, "kg").alias("kg_y1"),
        sum_where(sold, "usd").alias("usd_y0"),
        sum_where(sold_before, "usd").alias("usd_y1"),
        sum_where(planned, "budget_kg").alias("budget_kg"),
        sum_where(planned, "budget_usd").alias("budget_usd"),
    )

    def pct(a, b):
        return pct_change(a, b, F.col(b) > 0)

    return per.select(
        "principal", "kg_y0", "kg_y1", "usd_y0", "usd_y1", "budget_kg", "budget_usd",
        pct("kg_y0", "kg_y1").alias("pct_kg_vs_y1"),
        pct("kg_y0", "budget_kg").alias("pct_kg_vs_budget"),
        pct("usd_y0", "usd_y1").alias("pct_usd_vs_y1"),
        pct("usd_y0", "budget_usd").alias("pct_usd_vs_budget"),
    )

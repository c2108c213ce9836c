"""Sales on every level from the whole company to product groups, and what changed them since last year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators import ledger as ledger_ops
from salescope.operators.parts import deal
from salescope.period import Period
from salescope.plans.common import DEC, sum_where

LEVELS = ("business_unit", "segment", "principal", "product_group")


def subtotals_by_segment(ledger: DataFrame, period: Period) -> DataFrame:
    """Sales, last year's sales and budget of the period, with subtotals on every level of :data:`LEVELS`.

    All levels below the top come from one aggregate. The top row comes by itself, as
    it is there even without any data. Amounts are summed per customer first, so few
    rows are repeated for the levels; the sales are dealt by customer before, so that no task holds more than its share.
    """
    sales, budget = ledger_ops.sales(ledger), ledger_ops.budget(ledger)
    now, before = (period.months("year", "month", [year]) for year in (period.year, period.year - 1))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(DEC)
    used = sales.where(now | before).select(*LEVELS, "customer", "year", "month", "kg", "usd")
    sold = deal(used, *LEVELS, "customer").groupBy(*LEVELS, "customer").agg(
        *(sum_where(when, c).alias(f"{c}_{y}") for when, y in ((now, "y0"), (before, "y1")) for c in ("kg", "usd")),
        F.max(now).alias("bought_now"),
    )
    planned = budget.where(now).groupBy(*LEVELS).agg(*(total(c).alias(c) for c in ("budget_kg", "budget_usd")))
    rows = sold.unionByName(planned, allowMissingColumns=True)
    measures = [
        *(total(c).alias(c) for c in ("kg_y0", "usd_y0", "kg_y1", "usd_y1", "budget_kg", "budget_usd")),
        F.countDistinct(F.when(F.col("bought_now"), F.col("customer"))).alias("customers"),
    ]
    top = rows.agg(*measures).select(F.lit(0).alias("level"), *(F.lit(None).cast("string").alias(c) for c in LEVELS), "*")
    level = sum((F.lit(1) - F.grouping(c)).cast("int") for c in LEVELS)
    below = rows.rollup(*LEVELS).agg(level.cast("int").alias("level"), *measures).where("level > 0")
    return top.unionByName(below)


def sales_change_drivers(sales: DataFrame, period: Period) -> DataFrame:
    """Per principal: its change in sales since last year by price, volume, mix, and lines gained and lost.

    A line is a customer and product group. One with kg in both years continues:
    price is its new price less the old one, at the new kg; volume is all such kg at
    the old average price, and mix the rest.
    """
    now, before = (period.months("year", "month", [year]) for year in (period.year, period.year - 1))
    lines = sales.where((now | before) & F.col("principal").isNotNull()).groupBy("principal", "customer", "product_group").agg(
        sum_where(before, "kg").alias("k0"),
        sum_where(before, "usd").alias("u0"),
        sum_where(now, "kg").alias("k1"),
        sum_where(now, "usd").alias("u1"),
    )
    stays = (F.col("k0") > 0) & (F.col("k1") > 0)
    k0, u0, k1, u1 = (F.col(c).cast("double") for c in ("k0", "u0", "k1", "u1"))
    change = F.col("u1") - F.col("u0")
    per = lines.groupBy("principal").agg(
        F.sum("u0").cast(DEC).alias("usd_y1"),
        F.sum("u1").cast(DEC).alias("usd_y0"),
        F.sum(F.when(stays, u1 - u0 * k1 / k0)).alias("price"),
        F.sum(F.when(stays, (k1 - k0) * u0 / k0)).alias("moved"),
        *(sum_where(stays, c).cast("double").alias(f"all_{c}") for c in ("k0", "u0", "k1")),
        sum_where(F.col("k0") <= 0, change).alias("gained_usd"),
        sum_where((F.col("k0") > 0) & (F.col("k1") <= 0), change).alias("lost_usd"),
    )
    volume = F.when(F.col("all_k0") > 0, (F.col("all_k1") - F.col("all_k0")) * F.col("all_u0") / F.col("all_k0"))
    cents = lambda c: F.round(F.coalesce(c, F.lit(0.0)), 2)
    return per.select(
        "principal",
        "usd_y1",
        "usd_y0",
        cents(F.col("price")).alias("price_usd"),
        cents(volume).alias("volume_usd"),
        cents(F.col("moved") - volume).alias("mix_usd"),
        F.col("gained_usd").cast(DEC).alias("gained_usd"),
        F.col("lost_usd").cast(DEC).alias("lost_usd"),
    )

"""Converted products: customer and product group pairs first sold in a period.

The pairs come from sales, not the CRM. Lifetime kg covers every sale of the
pair, after the period included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope import config
from salescope.functions.expressions import application_group
from salescope.operators.ledger import first_purchase
from salescope.operators.parts import deal
from salescope.operators.pricing import USD, reprice
from salescope.operators.ranking import with_total
from salescope.period import Period
from salescope.plans.common import DEC, Once, alone, principal_filter


def _chosen(principals=None, segment_group=None) -> Column:
    return application_group("segment", segment_group) & principal_filter(principals)


def _pairs(sales: DataFrame, principals=None, segment_group=None) -> DataFrame:
    return first_purchase(sales.where(_chosen(principals, segment_group))).withColumnRenamed("lifetime_kg", "kg")


def pairs_of_year(sales: DataFrame, year: int, principals=None, segment_group=None) -> DataFrame:
    """Pairs first sold in one year, with their first month and lifetime kg."""
    return _pairs(sales, principals, segment_group).where(F.year("first_month") == year)


def converted_products(
    sales: DataFrame, latest_price: DataFrame, period: Period, principals=None, segment_group=None,
    n: int = config.DEFAULT_N, once: Once = alone,
) -> DataFrame:
    """Pairs first sold in the period of the start year, lifetime kg repriced, top N by kg, with total."""
    pairs = once(pairs_of_year, sales, period.start.year, principals, segment_group)
    p = Period(period.start, period.end)
    first = pairs.where(p.dates("first_month", [period.start.year]))
    priced = reprice(first, latest_price)
    order = [F.col("kg").desc_nulls_last(), F.col("customer").asc(), F.col("product_group").asc()]
    cols = ["customer", "product_group", "kg", "usd"]
    out = with_total(priced, order, n, columns=cols, measures=["kg", "usd"], types={"kg": DEC, "usd": USD})
    return out.select("rank", "is_total", *cols, "n_rows")


def conversions_by_quarter(sales: DataFrame, period: Period, principals=None, segment_group=None) -> DataFrame:
    """Pairs first sold in the start year, per quarter of the first month: count, lifetime kg and
    the kg the same customer and product group bought in that quarter of any year (all principals).

    One pass over the sales gives all of it, so no pair meets its own sales in a join."""
    chosen = _chosen(principals, segment_group)
    by_quarter = [F.sum(F.when(F.quarter("month_start") == q, F.col("kg"))).alias(f"kg_q{q}") for q in range(1, 5)]
    sold = sales.where(F.col("customer").isNotNull() & F.col("product_group").isNotNull())
    pairs = (
        deal(sold, "customer", "product_group")
        .groupBy("customer", "product_group")
        .agg(
            F.min(F.when(chosen, F.col("month_start"))).alias("first_month"),
            F.sum(F.when(chosen, F.col("kg"))).alias("kg"),
            *by_quarter,
        )
        .where(F.year("first_month") == period.start.year)
        .withColumn("quarter", F.quarter("first_month"))
    )
    quarter_kg = F.element_at(F.array(*[f"kg_q{q}" for q in range(1, 5)]), F.col("quarter"))
    per = pairs.withColumn("quarter_kg", quarter_kg).groupBy("quarter").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("kg").alias("lifetime_kg"),
        F.sum("quarter_kg").alias("quarter_kg"),
    )
    quarters = sales.sparkSession.createDataFrame([(q,) for q in range(1, 5)], "quarter int")
    return quarters.join(per, "quarter", "left").select(
        F.col("quarter").cast("int"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.col("lifetime_kg"), F.lit(0)).cast(DEC).alias("lifetime_kg"),
        F.coalesce(F.col("quarter_kg"), F.lit(0)).cast(DEC).alias("quarter_kg"),
    ).orderBy("quarter")


def won_opportunity_sales(clean: DataFrame, sales: DataFrame) -> DataFrame:
    """Per won opportunity: what its customer bought of its product group from the close month on.

    Checks whether invoiced CRM projects turned into ledger sales. A sale
    counts when the ledger customer and product group equal the
    opportunity's and its month is on or after the month of ``closed_at``;
    every principal counts. Won rows without a close time are left out.

    Hot pairs stay bounded: opportunities are reduced to distinct
    (customer, product group, close month) before meeting the monthly sales,
    so both sides hold at most one row per month for a pair; the result is
    joined back onto the opportunities.
    """
    won = clean.where((F.col("stage") == F.lit("won")) & F.col("closed_at").isNotNull()).withColumn(
        "close_month", F.trunc(F.col("closed_at").cast("date"), "month")
    )
    monthly = (
        sales.where(F.col("customer").isNotNull() & F.col("product_group").isNotNull())
        .groupBy("customer", "product_group", "month_start")
        .agg(F.sum("kg").alias("_kg"), F.sum("usd").alias("_usd"))
    )
    closes = won.where(F.col("customer").isNotNull()).select("customer", "product_group", "close_month").distinct()
    after = (
        closes.join(monthly, ["customer", "product_group"])
        .where(F.col("month_start") >= F.col("close_month"))
        .groupBy("customer", "product_group", "close_month")
        .agg(
            F.count(F.lit(1)).alias("sale_months"),
            F.sum("_kg").alias("kg_after"),
            F.sum("_usd").alias("usd_after"),
        )
    )
    joined = won.join(after, ["customer", "product_group", "close_month"], "left")
    return joined.select(
        "opportunity_id", "project", "final_customer", "product_group", "customer", "closed_at",
        F.coalesce(F.col("sale_months"), F.lit(0)).cast("long").alias("sale_months"),
        F.coalesce(F.col("kg_after"), F.lit(0)).cast(DEC).alias("kg_after"),
        F.coalesce(F.col("usd_after"), F.lit(0)).cast(DEC).alias("usd_after"),
        (F.coalesce(F.col("sale_months"), F.lit(0)) > 0).alias("has_sales"),
    )

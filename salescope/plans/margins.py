"""Gross margin of sales at the purchase price that applied when they were invoiced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.pricing import USD
from salescope.plans.common import DEC


def prices_on_days(days: DataFrame, purchases: DataFrame) -> DataFrame:
    """``days`` (product_group, day) with the unit price of the last purchase up to that day.

    The price is the last line's even when NULL; ties on the time go to the
    lowest line id. Days without an earlier purchase drop out. Both sides hold at
    most one row per product group and day, so walking through a group's days in
    order stays short however many lines it has.
    """
    latest = F.max_by(F.struct("unit_price_usd"), F.struct("purchased_at", -F.col("line_id"))).alias("price")
    bought = purchases.where(F.col("product_group").isNotNull())
    bought = bought.groupBy("product_group", F.to_date("purchased_at").alias("day")).agg(latest)
    asked = days.select("product_group", "day").distinct().withColumn("asked", F.lit(True))
    both = asked.join(bought, ["product_group", "day"], "full")
    known = F.last("price", ignorenulls=True).over(Window.partitionBy("product_group").orderBy("day"))
    priced = both.withColumn("price", known).where(F.col("asked") & F.col("price").isNotNull())
    return priced.select("product_group", "day", "price.unit_price_usd")


def sales_margin_at_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per principal, product group and month: sales, their cost and the margin of the lines that have one.

    Lines without an invoice date, an earlier purchase or a price are counted as
    uncosted; no older price steps in.
    """
    named = sales.where(F.col("principal").isNotNull() & F.col("product_group").isNotNull())
    keys = ["principal", "product_group", "month_start"]
    daily = named.groupBy(*keys, F.col("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("kg").alias("kg"), F.sum("usd").alias("usd")
    )
    priced = daily.join(prices_on_days(daily.where("day IS NOT NULL"), purchases), ["product_group", "day"], "left")
    has_cost = F.col("unit_price_usd").isNotNull()
    total = lambda value, kind: F.coalesce(F.sum(value), F.lit(0)).cast(kind)
    per = priced.groupBy(*keys).agg(
        total(F.col("kg"), DEC).alias("kg"),
        total(F.col("usd"), DEC).alias("usd"),
        total(F.when(has_cost, F.col("usd")), DEC).alias("costed_usd"),
        total(
            (F.col("kg").cast("decimal(24,2)") * F.col("unit_price_usd").cast("decimal(13,4)")), USD
        ).alias("cost_usd"),
        total(F.when(~has_cost, F.col("lines")), "long").alias("uncosted_lines"),
    )
    margin = (F.col("costed_usd") - F.col("cost_usd")).cast("double") / F.col("costed_usd").cast("double") * 100
    return per.select(
        *keys,
        "kg",
        "usd",
        "costed_usd",
        "cost_usd",
        F.when(F.col("costed_usd") > 0, margin).alias("margin_pct"),
        "uncosted_lines",
    )

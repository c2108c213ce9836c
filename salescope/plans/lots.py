"""What each purchased lot earned when goods are sold in the order they were bought.

Per product group, lots and sales days lie one after another on a line of kg. A
lot pays for the stretch of that line that it covers. Positions come from running
sums over days first and within a day afterwards. Lots meet the sales they overlap
in equal sections of the line, so no product group has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope import config
from salescope.plans.common import DEC

#: Sections that a product group's line is cut into.
SECTIONS = 1000
PURCHASE = "C-Compra"


def hundredths(kg: str) -> Column:
    return (F.col(kg) * 100).cast("long")


def running_before(amount: str, order: list[str], *keys: str) -> Column:
    """Sum of ``amount`` in the rows before this one, per ``keys``."""
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(before), F.lit(0))


def lot_positions(purchases: DataFrame) -> DataFrame:
    """Lots with start and end on their product group's line, in hundredths of a kg."""
    lots = purchases.where(
        (F.col("movement_type") == PURCHASE) & F.col("product_group").isNotNull() & (F.col("kg") > 0)
    ).select("product_group", "line_id", "purchased_at", "usd", hundredths("kg").alias("size"))
    lots = lots.withColumn("day", F.to_date("purchased_at"))
    days = lots.groupBy("product_group", "day").agg(F.sum("size").alias("size"))
    days = days.select("product_group", "day", running_before("size", ["day"], "product_group").alias("offset"))
    within = running_before("size", ["purchased_at", "line_id"], "product_group", "day")
    placed = lots.withColumn("within", within).join(days, ["product_group", "day"])
    start = F.col("offset") + F.col("within")
    return placed.select(
        "product_group", "line_id", "purchased_at", "usd", start.alias("start"), (start + F.col("size")).alias("end")
    )


def sales_positions(ledger: DataFrame) -> DataFrame:
    """Each day's sales with start and end on the same line, and their average price per kg."""
    sold = ledger.where(
        (F.col("movement_type") == config.SALE)
        & F.col("invoice_date").isNotNull()
        & F.col("product_group").isNotNull()
        & (F.col("kg") > 0)
    )
    days = sold.groupBy("product_group", F.col("invoice_date").alias("day")).agg(
        F.sum(hundredths("kg")).alias("size"), F.coalesce(F.sum("usd"), F.lit(0)).cast("double").alias("usd")
    )
    start = running_before("size", ["day"], "product_group")
    return days.select(
        "product_group",
        start.alias("start"),
        (start + F.col("size")).alias("end"),
        (F.col("usd") / F.col("size")).alias("price"),
    )


def margin_by_purchase_lot(ledger: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per lot: kg bought, sold and left, revenue, cost and margin of what was sold.

    What a product group sold beyond all its lots is one more row, without a lot.
    """
    lots, days = lot_positions(purchases), sales_positions(ledger)
    bought = lots.groupBy("product_group").agg(F.max("end").alias("bought"))
    sold = days.groupBy("product_group").agg(F.max("end").alias("sold"))
    lines = bought.join(sold, "product_group", "full").select(
        "product_group", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("bought", "sold"))
    )
    section = F.floor(F.greatest("bought", "sold") / SECTIONS) + 1
    beyond = lines.where("sold > bought").select(
        "product_group",
        F.lit(None).cast("long").alias("line_id"),
        F.lit(None).cast(lots.schema["purchased_at"].dataType).alias("purchased_at"),
        F.lit(None).cast(lots.schema["usd"].dataType).alias("usd"),
        F.col("bought").alias("start"),
        F.col("sold").alias("end"),
    )
    lines = lines.select("product_group", section.alias("width"))

    def in_sections(ranges: DataFrame) -> DataFrame:
        """Each range once for every section it reaches into, cut to that section."""
        first, last = F.expr("start div width"), F.expr("(end - 1) div width")
        cut = ranges.join(lines, "product_group").withColumn("section", F.explode(F.sequence(first, last)))
        low = F.col("section") * F.col("width")
        return cut.withColumns({"low": F.greatest("start", low), "high": F.least("end", low + F.col("width"))})

    every = lots.union(beyond)
    cut_lots = in_sections(every).select("product_group", "line_id", "section", "low", "high")
    cut_days = in_sections(days).select(
        "product_group", "section", F.col("low").alias("from"), F.col("high").alias("to"), "price"
    )
    met = cut_lots.join(cut_days, ["product_group", "section"]).where("low < to AND from < high")
    shared = F.least("high", "to") - F.greatest("low", "from")
    earned = met.groupBy("product_group", F.col("line_id").alias("lot")).agg(
        F.sum(shared).alias("sold"), F.sum(shared * F.col("price")).alias("revenue")
    )
    found = every.join(earned.withColumnRenamed("product_group", "_group"), (
        (every["product_group"] == F.col("_group")) & every["line_id"].eqNullSafe(F.col("lot"))
    ), "left")
    kg = lambda c: (c / F.lit(100).cast("decimal(3,0)")).cast(DEC)
    is_lot, size = F.col("line_id").isNotNull(), (F.col("end") - F.col("start")).cast("decimal(20,0)")
    out = F.coalesce("sold", F.lit(0)).cast("decimal(20,0)")
    nothing = F.lit(0).cast("decimal(20,0)")
    rows = found.select(
        "product_group",
        "line_id",
        "purchased_at",
        kg(F.when(is_lot, size).otherwise(nothing)).alias("bought_kg"),
        kg(out).alias("sold_kg"),
        kg(F.when(is_lot, size - out).otherwise(nothing)).alias("left_kg"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue_usd"),
        F.when(is_lot, F.col("usd").cast("double") * out.cast("double") / size.cast("double")).alias("cost_usd"),
    )
    return rows.withColumn("margin_usd", F.col("revenue_usd") - F.col("cost_usd"))

"""Latest purchase price per product group, and repricing at that cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USD = "decimal(38,6)"


def latest_purchase_price(purchases: DataFrame) -> DataFrame:
    """Unit price of each product group's most recent line (ties: lowest line id).

    The price is the chosen line's even when NULL. Expressed as a ``max_by``
    aggregate, so each map task pre-aggregates its product groups before the
    shuffle and a product group with a huge number of lines costs no more than
    a small one.
    """
    order = F.struct(F.col("purchased_at"), (-F.col("line_id")).alias("neg_line_id"))
    picked = F.max_by(F.struct("unit_price_usd", "purchased_at", "line_id"), order)
    return (
        purchases.where(F.col("product_group").isNotNull())
        .groupBy("product_group")
        .agg(picked.alias("p"))
        .select("product_group", "p.unit_price_usd", "p.purchased_at", "p.line_id")
    )


def reprice(df: DataFrame, latest_price: DataFrame, kg_col: str = "kg", out_col: str = "usd") -> DataFrame:
    """Value = kg x latest unit price of the product group; 0 when kg, group or price is missing.

    The price table has one row per product group. Spark broadcasts it when its
    measured size allows and otherwise splits the partitions of hot groups.
    """
    prices = latest_price.select(F.col("product_group").alias("_pg"), F.col("unit_price_usd").alias("_price"))
    joined = df.join(prices, F.col("product_group") == F.col("_pg"), "left")
    value = F.coalesce((F.col(kg_col) * F.col("_price")).cast(USD), F.lit(0).cast(USD))
    return joined.withColumn(out_col, value).drop("_pg", "_price")

"""Views of the ERP ledger: sales, budget targets and per-customer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope import config
from salescope.functions.expressions import month_key
from salescope.operators.parts import deal


def with_month_key(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("month_start", month_key("year", "month"))


def sales(ledger: DataFrame) -> DataFrame:
    """Sales and returns; returns are relabelled as sales and keep their sign."""
    return with_month_key(
        ledger.where(F.col("movement_type").isin(list(config.SALE_TYPES))).withColumn(
            "movement_type", F.lit(config.SALE)
        )
    )


def budget(ledger: DataFrame) -> DataFrame:
    """Budget target rows."""
    return with_month_key(ledger.where(F.col("movement_type") == F.lit(config.BUDGET)))


def data_freshness(sales_df: DataFrame) -> DataFrame:
    """One row: the latest invoice date among sales."""
    return sales_df.agg(F.max("invoice_date").alias("latest_invoice_date"))


def first_purchase(sales_df: DataFrame, keys=("customer", "product_group")) -> DataFrame:
    """First sale month and lifetime kg per key (NULL keys dropped).

    Few sales share a customer and product group, so they are dealt by key before they are summed.
    """
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        deal(sales_df.where(cond), *keys)
        .groupBy(*keys)
        .agg(
            F.min("month_start").alias("first_month"),
            F.coalesce(F.sum("kg"), F.lit(0).cast("decimal(28,2)")).alias("lifetime_kg"),
        )
    )


def lifetime_totals(sales_df: DataFrame) -> DataFrame:
    """Exact lifetime USD and kg per non-NULL customer."""
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        sales_df.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.coalesce(F.sum("usd"), zero).alias("usd"), F.coalesce(F.sum("kg"), zero).alias("kg"))
    )


MONTHLY_KEYS = ("movement_type", "year", "month", "business_unit", "customer", "product_group", "principal", "segment")
AMOUNTS = ("kg", "usd", "budget_kg", "budget_usd")


def monthly_sums(ledger: DataFrame) -> DataFrame:
    """Sales, returns and budget summed per month and everything that reports group or filter by.

    Amounts keep the ledger's types, so a report gives the same result on these
    rows as on the ledger itself. Few rows share a group, so they are dealt by group
    before they are summed: a task then holds the sums of its groups only.
    """
    used = ledger.where(F.col("movement_type").isin([*config.SALE_TYPES, config.BUDGET]))
    dealt = deal(used.select(*MONTHLY_KEYS, *AMOUNTS), *MONTHLY_KEYS)
    return _summed(dealt, MONTHLY_KEYS)


def principal_months(ledger: DataFrame) -> DataFrame:
    """The ledger summed per month and principal: a few rows for reports that need neither customers nor products."""
    return _summed(ledger, ("movement_type", "year", "month", "principal"))


def _summed(ledger: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return ledger.groupBy(*keys).agg(*[F.sum(a).cast(ledger.schema[a].dataType).alias(a) for a in AMOUNTS])

"""How long customers keep buying after their first quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.plans.common import DEC


def customer_retention_cohorts(sales: DataFrame) -> DataFrame:
    """Per quarter of first sale and each quarter since: customers still buying, and how much.

    Sales shrink to one row per customer and quarter before anything else, so
    a customer's history is at most as long as the ledger has quarters. Quarters
    in which nobody of a cohort buys have zeros.
    """
    quarter = F.trunc("month_start", "quarter").alias("quarter_start")
    active = sales.where(F.col("customer").isNotNull() & F.col("month_start").isNotNull())
    active = active.groupBy("customer", quarter).agg(F.sum("kg").alias("kg"), F.sum("usd").alias("usd"))
    first = F.min("quarter_start").over(Window.partitionBy("customer"))
    per = active.withColumn("cohort_start", first).groupBy("cohort_start", "quarter_start").agg(
        F.count(F.lit(1)).alias("active"), F.sum("kg").alias("kg"), F.sum("usd").alias("usd")
    )
    last = per.agg(F.max("quarter_start")).scalar()
    cohorts = per.where("quarter_start = cohort_start").select(
        "cohort_start", F.col("active").alias("customers"), last.alias("last")
    )
    quarters = F.posexplode(
        F.sequence("cohort_start", "last", F.expr("INTERVAL 3 MONTHS"))
    ).alias("quarters_since", "quarter_start")
    grid = cohorts.select("cohort_start", "customers", quarters)
    number = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    out = grid.join(per, ["cohort_start", "quarter_start"], "left")
    return out.select(
        "cohort_start", "quarters_since", "quarter_start", "customers",
        number("active", "long"), number("kg", DEC), number("usd", DEC),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"),
    )

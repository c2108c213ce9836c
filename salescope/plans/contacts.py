"""Which customer contacts are followed by sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope import config
from salescope.plans.common import DEC

DAYS = 90


def sales_after_contacts(contacts: DataFrame, ledger: DataFrame, days: int = DAYS) -> DataFrame:
    """Per contact type and year: contacts, how many a sale follows within ``days`` days, and what they sold.

    A sale is credited to the latest contact it follows, of the lowest type on a
    tie. Contacts and sales shrink to one row per customer and day before they
    meet, so a customer's time line is no longer than the exports have days.
    """
    contacts = contacts.where(F.col("customer").isNotNull() & F.col("visit_type").isNotNull())
    contacts = contacts.withColumn("day", F.unix_date(F.col("visited_at").cast("date")))
    sold = ledger.where(
        (F.col("movement_type") == config.SALE) & F.col("customer").isNotNull() & F.col("invoice_date").isNotNull()
    )
    sold = sold.groupBy("customer", F.unix_date("invoice_date").alias("day")).agg(
        F.sum("kg").alias("kg"), F.sum("usd").alias("usd"), F.lit(True).alias("sold")
    )

    latest = F.max("visited_at").over(Window.partitionBy("customer", "day"))
    best = contacts.withColumn("latest", latest).where(F.col("visited_at") == F.col("latest"))
    best = best.groupBy("customer", "day").agg(
        F.struct(F.min("visit_type").alias("visit_type"), F.year(F.max("visited_at")).alias("year")).alias("contact")
    )
    line = Window.partitionBy("customer").orderBy("day")
    both = best.join(sold, ["customer", "day"], "full").select(
        "*",
        F.last("contact", ignorenulls=True).over(line.rangeBetween(-days, -1)).alias("credit"),
        F.min(F.when(F.col("sold"), F.col("day"))).over(line.rangeBetween(1, days)).alias("next_sale"),
    )
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(DEC).alias(f"credited_{c}")
    credited = both.where(
        F.col("sold") & F.col("credit").isNotNull()
    ).groupBy("credit.visit_type", "credit.year").agg(amount("kg"), amount("usd"))

    following = both.where(F.col("contact").isNotNull()).select(
        "customer", "day", (F.col("next_sale") - F.col("day")).alias("wait")
    )
    counted = contacts.groupBy(
        "customer", "day", "visit_type", F.year("visited_at").alias("year")
    ).agg(F.count(F.lit(1)).alias("n"))
    per = counted.join(following, ["customer", "day"]).groupBy("visit_type", "year").agg(
        F.sum("n").alias("contacts"),
        F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0)).alias("followed"),
        F.sum(F.col("n") * F.col("wait")).alias("waited"),
    )
    none = F.lit(0).cast(DEC)
    return per.join(credited, ["visit_type", "year"], "left").select(
        "visit_type", "year", "contacts", "followed",
        F.when(F.col("followed") > 0, F.col("waited") / F.col("followed")).alias("mean_days"),
        F.coalesce("credited_kg", none).alias("credited_kg"), F.coalesce("credited_usd", none).alias("credited_usd"),
    )

"""Chance that an active customer buys nothing in the next twelve months, from how alike ones went on."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.period import add_months
from salescope.plans.common import DEC, sum_where

#: Customers that share their last purchase's age count as this many of a group, and all customers as many of those.
PRIOR = 20.0
#: How many earlier points in time are learned from, and the months between two of them.
SNAPSHOTS, APART = 8, 3


def month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def states_at(months: DataFrame, points: list[date], name: str) -> DataFrame:
    """Each customer active at each of ``points``: months since its last sale, months with sales of the last twelve, and whether it stopped.

    ``months`` holds one sorted array of month numbers per customer.
    """
    at = F.explode(F.array(*[F.lit(p.year * 12 + p.month) for p in points]))
    rows = months.select("customer", "months", at.alias("at"))
    rows = rows.withColumn("recent", F.filter("months", lambda m: (m > F.col("at") - 12) & (m <= F.col("at"))))
    later = F.exists("months", lambda m: (m > F.col("at")) & (m <= F.col("at") + 12))
    return rows.where(F.size("recent") > 0).select(
        "customer", (F.col("at") - F.array_max("recent")).alias("age"), F.size("recent").alias("busy"), (~later).alias(name)
    )


def stop_scores(months: DataFrame, at: date) -> DataFrame:
    """Every customer active at ``at`` with the chance that it stops, learned from what had happened until then."""
    points = [add_months(at, -12 - APART * k) for k in range(SNAPSHOTS)]
    learned = states_at(months, points, "ended").withColumn("ended", F.col("ended").cast("double"))
    counts = lambda *by: learned.groupBy(*by).agg(F.sum("ended").alias("ended"), F.count(F.lit(1)).alias("n"))
    overall = learned.agg((F.coalesce(F.sum("ended"), F.lit(0)) + 1) / (F.count(F.lit(1)) + 2)).scalar()
    drawn = lambda c, towards: (F.coalesce(f"{c}.ended", F.lit(0)) + PRIOR * towards) / (F.coalesce(f"{c}.n", F.lit(0)) + PRIOR)
    rows = states_at(months, [at], "stopped").withColumn("share", overall).alias("p")
    joined = rows.join(counts("age").alias("one"), F.col("p.age") == F.col("one.age"), "left").join(
        counts("age", "busy").alias("two"), (F.col("p.age") == F.col("two.age")) & (F.col("p.busy") == F.col("two.busy")), "left"
    )
    return joined.select("p.customer", "p.stopped", drawn("two", drawn("one", F.col("share"))).alias("stop_probability"))


def customer_churn_scores(sales: DataFrame, last: date) -> DataFrame:
    """Customers active in ``last`` with their chance to stop, and as a test those of a year before with what they did.

    Scores of both use only sales up to their own month.
    """
    known = sales.where(F.col("customer").isNotNull() & F.col("month_start").isNotNull())
    found = []
    for at, is_test in ((last, False), (add_months(last, -12), True)):
        until = known.where(F.col("month_start") <= F.lit(last))
        in_year = (F.col("month_start") > F.lit(add_months(at, -12))) & (F.col("month_start") <= F.lit(at))
        months = until.groupBy("customer").agg(
            F.collect_set(month_number(F.col("month_start"))).alias("months"), sum_where(in_year, "usd").alias("usd_12m")
        )
        scored = stop_scores(months, at).join(months.select("customer", F.col("usd_12m").cast(DEC).alias("usd_12m")), "customer")
        stopped = F.col("stopped") if is_test else F.lit(None).cast("boolean")
        found.append(
            scored.select("customer", F.lit(is_test).alias("is_test"), stopped.alias("stopped"), "usd_12m", "stop_probability")
        )
    return found[0].unionByName(found[1])

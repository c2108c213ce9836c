"""Chance of being won for each open project, from how similar closed ones ended."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.period import ts_lit

#: How many projects with the overall share a group's own projects are mixed with.
PRIOR = 50.0


def open_project_win_scores(clean: DataFrame, as_of: datetime, prior: float = PRIOR) -> DataFrame:
    """Win probability and expected value of open projects, and of the closed ones of the last twelve months as a test.

    The probability is the share won among earlier closed projects of the same
    principal and application, drawn towards the share of the principal and that
    towards the overall share, each as if ``prior`` projects had it. Only facts
    known when a project is created are used, and no test project is learned from.
    """
    closed = F.col("stage").isin("won", "canceled", "rejected")
    year_before = ts_lit(as_of) - F.expr("interval 12 months")
    recent = (F.col("created_at") >= year_before) & (F.col("created_at") < ts_lit(as_of))
    won = (F.col("stage") == "won").cast("double")
    learned = clean.where(closed & ~recent)
    counts = lambda *by: learned.groupBy(*by).agg(F.sum(won).alias("won"), F.count(F.lit(1)).alias("n"))
    overall = learned.agg(((F.coalesce(F.sum(won), F.lit(0)) + 1) / (F.count(F.lit(1)) + 2)).alias("share")).scalar()
    drawn = lambda c, towards: (
        F.coalesce(f"{c}.won", F.lit(0)) + prior * towards
    ) / (F.coalesce(f"{c}.n", F.lit(0)) + prior)

    rows = clean.where((F.col("stage") == "open") | (closed & recent)).withColumn("share", overall).alias("p")
    by_principal, by_both = counts("principal").alias("one"), counts("principal", "application").alias("two")
    same = lambda other, *keys: [F.col(f"p.{k}").eqNullSafe(F.col(f"{other}.{k}")) for k in keys]
    joined = rows.join(by_principal, same("one", "principal"), "left").join(
        by_both, same("two", "principal", "application"), "left"
    )
    chance = drawn("two", drawn("one", F.col("share")))
    is_test = F.col("p.stage") != "open"
    return joined.select(
        "p.project", "p.final_customer", "p.product_group", "p.opportunity_id", is_test.alias("is_test"),
        F.when(is_test, F.col("p.stage") == "won").alias("was_won"), chance.alias("win_probability"),
        (F.coalesce("p.value_usd", F.lit(0)).cast("double") * chance).alias("expected_usd"),
    )

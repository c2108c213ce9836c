"""Open projects as they stood at past month ends.

A project is in one status from the month of a step to that of its next one. Each
such span is counted where it begins and taken off where it ends, so running sums over
months give every month's figures without a row per project and month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope import config
from salescope.functions.expressions import status_priority
from salescope.plans.common import DEC


def status_spans(changes: DataFrame) -> DataFrame:
    """Per opportunity the status at each month end where it may differ: since, until (exclusive) and was_open before."""
    known = changes.where(F.col("status").isin([name for name, _, _ in config.STATUSES]))
    monthly = known.groupBy("opportunity_id", F.trunc("entered_at", "month").alias("since")).agg(
        F.max_by("status", F.struct("entered_at", status_priority("status"))).alias("status")
    )
    order = Window.partitionBy("opportunity_id").orderBy("since")
    is_open = F.col("status").isin(list(config.OPEN_STATUSES))
    return monthly.select(
        "*",
        F.lead("since").over(order).alias("until"),
        F.coalesce(F.lag(is_open).over(order), F.lit(False)).alias("was_open"),
    ).where(is_open)


def pipeline_at_month_ends(clean: DataFrame, changes: DataFrame, first: date, last: date) -> DataFrame:
    """Per principal, month and open status: projects in it at the month's end, those new in the pipeline, kg and value."""
    amounts = [F.coalesce(F.sum(c), F.lit(0)).cast(DEC).alias(c) for c in ("kg", "value_usd")]
    projects = clean.where(F.col("principal").isNotNull()).groupBy("principal", "opportunity_id").agg(
        F.count(F.lit(1)).alias("projects"), *amounts
    )
    spans = status_spans(changes).join(projects, "opportunity_id")
    measures = ["projects", "kg", "value_usd"]
    begun = spans.where(F.col("since") <= F.lit(last)).select(
        "principal",
        "status",
        F.greatest("since", F.lit(first)).alias("month_start"),
        *measures,
        F.when(~F.col("was_open") & (F.col("since") >= F.lit(first)), F.col("projects")).otherwise(F.lit(0)).alias("new_projects"),
    )
    ended = spans.where(F.col("until") <= F.lit(last)).select(
        "principal",
        "status",
        F.greatest("until", F.lit(first)).alias("month_start"),
        *((-F.col(c)).alias(c) for c in measures),
        F.lit(0).alias("new_projects"),
    )
    steps = begun.unionByName(ended).groupBy("principal", "status", "month_start").agg(
        *(F.sum(c).alias(c) for c in [*measures, "new_projects"])
    )
    order = Window.partitionBy("principal", "status").orderBy("month_start")
    running = steps.select(
        "principal",
        "status",
        "month_start",
        "new_projects",
        *(F.sum(c).over(order).alias(c) for c in measures),
        F.coalesce(F.add_months(F.lead("month_start").over(order), -1), F.lit(last)).alias("_until"),
    ).where("projects > 0")
    month = F.explode(F.sequence("month_start", "_until", F.expr("interval 1 month"))).alias("_month")
    return running.select("*", month).select(
        "principal",
        F.col("_month").alias("month_start"),
        "status",
        "projects",
        F.when(F.col("_month") == F.col("month_start"), F.col("new_projects")).otherwise(F.lit(0)).cast("long").alias("new_projects"),
        F.col("kg").cast(DEC).alias("kg"),
        F.col("value_usd").cast(DEC).alias("value_usd"),
    )

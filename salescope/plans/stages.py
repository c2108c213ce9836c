"""How projects move through the CRM statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope import config
from salescope.functions.expressions import status_priority


def status_steps(changes: DataFrame) -> DataFrame:
    """Per opportunity and status: whether it went further, is the last one, and the time spent in it.

    Steps run by time, ties by ascending priority; unknown status texts and
    repeated rows are ignored. ``waits`` counts the steps that have a next one and
    ``waited`` sums their microseconds.
    """
    steps = changes.where(F.col("status").isin([name for name, _, _ in config.STATUSES]))
    steps = steps.select(
        "opportunity_id", "status", "entered_at"
    ).distinct().withColumn("priority", status_priority("status"))
    order = Window.partitionBy("opportunity_id").orderBy("entered_at", "priority")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    upcoming = F.lead("entered_at").over(order)
    walked = steps.select(
        "*",
        F.row_number().over(order).alias("place"),
        F.coalesce(F.max("priority").over(later) > F.col("priority"), F.lit(False)).alias("further"),
        upcoming.isNull().alias("last"),
        F.timestamp_diff("MICROSECOND", F.col("entered_at"), upcoming).alias("wait"),
    )
    return walked.groupBy("opportunity_id", "status", "priority").agg(
        F.min_by("further", "place").cast("int").alias("advanced"),
        F.max("last").cast("int").alias("here_now"),
        F.count("wait").alias("waits"),
        F.coalesce(F.sum("wait"), F.lit(0)).alias("waited"),
    )


def stage_progression(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Per principal and status: projects that entered it, went further or sit there, and the mean days they stay."""
    projects = clean.where(
        F.col("principal").isNotNull()
    ).groupBy("principal", "opportunity_id").agg(F.count(F.lit(1)).alias("n"))
    per = projects.join(status_steps(changes), "opportunity_id").groupBy("principal", "status", "priority").agg(
        F.sum("n").alias("entered"),
        F.sum(F.col("n") * F.col("advanced")).alias("advanced"),
        F.sum(F.col("n") * F.col("here_now")).alias("here_now"),
        F.sum(F.col("n") * F.col("waits")).alias("waits"),
        F.sum((F.col("n") * F.col("waited")).cast("decimal(38,0)")).alias("waited"),
    )
    days = F.when(F.col("waits") > 0, F.col("waited").cast("double") / F.col("waits") / 86_400_000_000)
    return per.select("principal", "status", "priority", "entered", "advanced", "here_now", days.alias("mean_days"))

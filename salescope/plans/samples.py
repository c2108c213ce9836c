"""Sample reports: open projects per sample status and the age of pending samples.

Each report puts two sides together: cleaned projects (one per key) and raw
CRM lines (every line counts as a sample). Both sides are aggregated per
(BU group, category) before they meet, so the join is between two small
grouped results laid on a fixed grid of groups and categories.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope import config
from salescope.functions.expressions import age_days, bucket, bucket_labels
from salescope.period import Period, created_by
from salescope.plans.common import DEC, with_bu_group

SUMMARY_COLUMNS = ["bu_group", "sample_status", "is_total", "projects", "samples", "value_usd", "kg"]


def clean_side(clean: DataFrame, period: Period) -> DataFrame:
    """Cleaned open projects created up to the cutoff, with their BU group."""
    return with_bu_group(clean.where((F.col("stage") == F.lit("open")) & created_by("created_at", period)))


def raw_side(raw: DataFrame, period: Period) -> DataFrame:
    """Raw lines in an open status created up to the cutoff, with no exclusion or de-duplication."""
    return with_bu_group(raw.where(F.col("status").isin(list(config.OPEN_STATUSES)) & created_by("created_at", period)))


def _clean_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum("value_usd"), F.lit(0)).cast(DEC).alias("value_usd"),
        F.coalesce(F.sum("kg"), F.lit(0)).cast(DEC).alias("kg"),
    ]


def _groups(spark) -> DataFrame:
    return spark.createDataFrame([(g,) for g, _ in config.BU_GROUPS], "bu_group string")


def sample_status_summary(clean: DataFrame, raw: DataFrame, period: Period) -> DataFrame:
    """Per BU group and sample status: projects, raw sample lines, value and kg, plus group totals."""
    c = clean_side(clean, period)
    r = raw_side(raw, period)
    per_status = c.where(F.col("sample_status").isNotNull()).groupBy("bu_group", "sample_status").agg(*_clean_measures())
    raw_status = r.groupBy("bu_group", "sample_status").agg(F.count(F.lit(1)).alias("samples"))
    lines = per_status.join(raw_status, ["bu_group", "sample_status"], "left").select(
        "bu_group", "sample_status", F.lit(False).alias("is_total"), "projects",
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"), "value_usd", "kg",
    )
    clean_tot = c.groupBy("bu_group").agg(*_clean_measures())
    raw_tot = r.groupBy("bu_group").agg(F.count(F.lit(1)).alias("samples"))
    totals = (
        _groups(clean.sparkSession)
        .join(clean_tot, "bu_group", "left")
        .join(raw_tot, "bu_group", "left")
        .select(
            "bu_group", F.lit(None).cast("string").alias("sample_status"), F.lit(True).alias("is_total"),
            F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("projects"),
            F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
            F.coalesce(F.col("value_usd"), F.lit(0)).cast(DEC).alias("value_usd"),
            F.coalesce(F.col("kg"), F.lit(0)).cast(DEC).alias("kg"),
        )
    )
    return lines.select(*SUMMARY_COLUMNS).unionByName(totals.select(*SUMMARY_COLUMNS))


def _aging(
    clean: DataFrame, raw: DataFrame, period: Period, statuses, age_col: str, as_of: datetime, edges, mean: bool
) -> DataFrame:
    spark = clean.sparkSession
    label, order = bucket(F.col("age"), edges)
    c = (
        clean_side(clean, period)
        .where(F.col("sample_status").isin(list(statuses)))
        .withColumn("age", age_days(age_col, as_of))
        .withColumn("bucket_order", order)
    )
    r = (
        raw_side(raw, period)
        .where(F.col("sample_status").isin(list(statuses)))
        .withColumn("age", age_days(age_col, as_of))
        .withColumn("bucket_order", order)
    )
    grid = spark.createDataFrame(
        [(g, name, i) for g, _ in config.BU_GROUPS for name, i in bucket_labels(edges)],
        "bu_group string, bucket string, bucket_order int",
    )
    c_b = c.where(F.col("bucket_order").isNotNull()).groupBy("bu_group", "bucket_order").agg(*_clean_measures())
    r_b = r.where(F.col("bucket_order").isNotNull()).groupBy("bu_group", "bucket_order").agg(
        F.count(F.lit(1)).alias("samples")
    )
    lines = grid.join(c_b, ["bu_group", "bucket_order"], "left").join(r_b, ["bu_group", "bucket_order"], "left")
    lines = lines.select(
        "bu_group", "bucket", F.col("bucket_order").cast("int"), F.lit(False).alias("is_total"),
        F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("projects"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
        F.coalesce(F.col("value_usd"), F.lit(0)).cast(DEC).alias("value_usd"),
        F.coalesce(F.col("kg"), F.lit(0)).cast(DEC).alias("kg"),
        F.lit(None).cast("long").alias("mean_wait_days"),
    )
    c_t = c.groupBy("bu_group").agg(*_clean_measures())
    r_t = r.groupBy("bu_group").agg(
        F.count(F.lit(1)).alias("samples"), F.bround(F.avg("age"), 0).cast("long").alias("mean_wait_days")
    )
    totals = _groups(spark).join(c_t, "bu_group", "left").join(r_t, "bu_group", "left").select(
        "bu_group", F.lit(None).cast("string").alias("bucket"), F.lit(None).cast("int").alias("bucket_order"),
        F.lit(True).alias("is_total"),
        F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("projects"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
        F.coalesce(F.col("value_usd"), F.lit(0)).cast(DEC).alias("value_usd"),
        F.coalesce(F.col("kg"), F.lit(0)).cast(DEC).alias("kg"),
        F.col("mean_wait_days"),
    )
    out = lines.unionByName(totals)
    cols = ["bu_group", "bucket", "bucket_order", "is_total", "projects", "samples", "value_usd", "kg"]
    if mean:
        cols.append("mean_wait_days")
    return out.select(*cols)


def sample_wait_aging(clean: DataFrame, raw: DataFrame, period: Period, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per BU group, projects awaiting sample stock by days since creation, with mean raw-line wait."""
    return _aging(
        clean, raw, period, [config.SAMPLE_AWAITING_STOCK], "created_at", as_of, config.WAIT_BUCKET_EDGES, True
    )


def sample_sent_aging(clean: DataFrame, raw: DataFrame, period: Period, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Per BU group, projects whose sample was sent, by days since the sample was invoiced."""
    return _aging(clean, raw, period, config.SAMPLE_SENT, "sample_sent_at", as_of, config.SENT_BUCKET_EDGES, False)


def approx_sample_wait_quantiles(
    clean: DataFrame, period: Period, as_of: datetime = config.DEFAULT_AS_OF, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of wait days for sample stock, per BU group.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    groups are summarised map-side and never gathered whole.
    """
    c = clean_side(clean, period).where(F.col("sample_status") == F.lit(config.SAMPLE_AWAITING_STOCK))
    c = c.withColumn("age", age_days("created_at", as_of))
    return c.groupBy("bu_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age", 0.5, accuracy).cast("double").alias("p50_days"),
        F.percentile_approx("age", 0.9, accuracy).cast("double").alias("p90_days"),
    )

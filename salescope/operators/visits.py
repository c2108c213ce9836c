"""Customer contact log: type folding and year-to-date call and visit counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope import config
from salescope.functions.expressions import replace_chain
from salescope.period import add_months, ts_lit


def fold_visit_types(visits: DataFrame) -> DataFrame:
    """Account reviews count as calls; fairs and workshops as visits."""
    return visits.withColumn("visit_type", replace_chain("visit_type", config.VISIT_TYPE_FOLDS))


def visit_counts(folded: DataFrame, end: date) -> DataFrame:
    """Calls and visits per customer from January to the end month of its year."""
    lo = date(end.year, 1, 1)
    hi = add_months(date(end.year, end.month, 1), 1)
    contacts = folded.where(
        F.col("customer").isNotNull() & (F.col("visited_at") >= ts_lit(lo)) & (F.col("visited_at") < ts_lit(hi))
    )
    return contacts.groupBy("customer").agg(
        F.count_if(F.col("visit_type") == F.lit(config.CALL)).alias("calls"),
        F.count_if(F.col("visit_type") == F.lit(config.VISIT)).alias("visits"),
    )


def with_visit_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join of contact counts onto a customer table, 0 when there are none."""
    return (
        df.join(counts, on="customer", how="left")
        .withColumn("calls", F.coalesce(F.col("calls"), F.lit(0).cast("long")))
        .withColumn("visits", F.coalesce(F.col("visits"), F.lit(0).cast("long")))
    )

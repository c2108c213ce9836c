"""Which published sales figures a newer export has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.parts import deal
from salescope.plans.common import sum_where


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per principal and month the sales lines that only one of two versions holds, with both versions' sums.

    Versions are compared as collections of whole rows: NULL equals NULL, and a row
    that one version repeats more often differs by the surplus. A line that moved to
    another month is removed there and added here. Months without a difference have no row.

    Rows are told apart by a fingerprint of 128 bits over all columns, so only that and the month
    move between tasks; the sums are added up where the rows are read.
    """
    both = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    month = ["principal", "month_start"]
    # A hash passes over NULLs, so which columns are NULL goes into it too.
    content = [*(F.col(c) for c in before.columns), *(F.col(c).isNull() for c in before.columns)]
    prints = both.select(*month, "_side", *(F.xxhash64(F.lit(i), *content).alias(f"_print{i}") for i in (1, 2)))
    # Few rows repeat within a task, so they are counted only after they have moved.
    lines = deal(prints, "_print1", "_print2").groupBy(*month, "_print1", "_print2").agg(F.sum("_side").alias("_surplus"))
    changed = lines.where("_surplus <> 0").groupBy(*month).agg(
        sum_where(F.col("_surplus") > 0, "_surplus", "long").alias("lines_added"),
        sum_where(F.col("_surplus") < 0, -F.col("_surplus"), "long").alias("lines_removed"),
    )
    sums = both.groupBy(*month).agg(
        *(sum_where(F.col("_side") == side, c).alias(f"{c}_{name}") for c in ("kg", "usd") for side, name in ((-1, "before"), (1, "after")))
    )
    same_month = changed["principal"].eqNullSafe(sums["principal"]) & changed["month_start"].eqNullSafe(sums["month_start"])
    return changed.join(sums, same_month).select(changed["*"], *sums.columns[len(month):])

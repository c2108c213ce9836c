"""Left join for results that are grouped by the join key afterwards.

Spark splits the oversized partitions of a skewed join by itself, but not when a
later aggregate relies on the join's partitioning by key. This join then spreads
the hot keys: their left rows go to as many tasks as there are shuffle
partitions, and only their right rows are copied for each. Other keys join as
usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than this share of all rows, so there are at most 100.
HOT_SHARE = 0.01


def hot_keys(rows: DataFrame, on: Sequence[str], share: float = HOT_SHARE) -> Column:
    """Hashes of the keys holding more than ``share`` of ``rows``, as a scalar subquery of bounded size.

    Counts are approximate; a key missed or added changes where rows go, not the result.
    """
    hashes = rows.select(F.xxhash64(*on).alias("h"))
    top = F.expr(f"approx_top_k(h, {int(1 / share)}, {int(100 / share)})")
    hot = F.filter("top", lambda x: x["count"] > share * F.col("n"))
    return hashes.agg(
        top.alias("top"), F.count(F.lit(1)).alias("n")
    ).select(F.transform(hot, lambda x: x["item"])).scalar()


def spread_left_join(left: DataFrame, right: DataFrame, on: Sequence[str], share: float = HOT_SHARE) -> DataFrame:
    """``left`` left-joined to ``right`` (at most one row per key) on the columns ``on``, hot keys spread."""
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.array_contains("_hot", F.xxhash64(*on))
    hot_left, hot_right = (side.withColumn("_hot", hot_keys(left, on, share)) for side in (left, right))
    place = F.pmod(F.xxhash64(*left.columns), F.lit(tasks))
    placed = hot_left.withColumn("_place", F.when(hot, place).otherwise(F.lit(0)).cast("int")).drop("_hot")
    last = F.when(hot, F.lit(tasks - 1)).otherwise(F.lit(0))
    copied = hot_right.withColumn("_place", F.explode(F.sequence(F.lit(0), last))).drop("_hot")
    return placed.join(copied, [*on, "_place"], "left").drop("_place")

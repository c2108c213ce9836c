"""Dealing rows by key before they are grouped.

Where few rows share a group, summing them where they are read saves little and
holds nearly every row of a task in memory. Dealt by key first, each task holds
the groups of one small part, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Parts for each shuffle partition; Spark doesn't merge parts whose number is given.
PARTS = 2


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with all rows of one key in one of many small parts."""
    return rows.repartition(PARTS * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)

"""A set of 64-bit hashes as bits, small enough to send to every task.

A member always passes; another hash passes with a small chance. Operators use
it to leave most rows where they are and to check the rest exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits for each member, and the most bits (32 MB) whatever the number of members.
BITS_PER_MEMBER, MOST_BITS = 24, 1 << 28


def bit_filter(hashes: DataFrame, column: str, n: int) -> np.ndarray:
    """The filter over a long column that holds about ``n`` different values.

    Each 64-bit word of the filter is one row of a grouped aggregate, so what
    reaches the driver is bounded by the filter's own size.
    """
    bits = 1 << min(max(n * BITS_PER_MEMBER, 1 << 16).bit_length(), MOST_BITS.bit_length() - 1)
    place = F.shiftrightunsigned(F.col(column), 64 - (bits.bit_length() - 1))
    rows = hashes.where(F.col(column).isNotNull()).select(place.alias("place")).selectExpr(
        "shiftright(place, 6) AS word", "shiftleft(1L, cast(place & 63 AS int)) AS bit"
    )
    words = rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    found = np.zeros(bits // 64, np.uint64)
    found[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return found


def may_hold(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned hashes may be a member."""
    place = hashes >> np.uint64(64 - (len(found) * 64).bit_length() + 1)
    return (found[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def may_be_member(spark: SparkSession, found: np.ndarray, hashes: Column) -> Column:
    """:func:`may_hold` as a column condition on long hashes; the filter is sent along as a single value."""
    bits = spark.createDataFrame([(found.view(np.int64).tolist(),)], "bits array<long>").scalar()
    place = F.shiftrightunsigned(hashes, 64 - (len(found) * 64).bit_length() + 1)
    word = F.get(bits, F.shiftright(place, 6).cast("int"))
    return word.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))) != 0

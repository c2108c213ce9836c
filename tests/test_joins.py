"""Left joins with spread hot keys return exactly the rows of a plain left join."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.operators.joins import hot_keys, spread_left_join
from tests.helpers import rows_of


def sides(spark):
    """One hot key holding most rows, a few cold keys, a key with no match, NULL keys and repeated rows."""
    left = spark.range(0, 2000).select(
        F.when(F.col("id") % 10 < 8, F.lit("HOT")).when(F.col("id") % 10 == 8, F.lit(None))
        .otherwise(F.concat(F.lit("K"), (F.col("id") % 70).cast("string"))).alias("k"),
        (F.col("id") % 3).alias("v"),
    )
    left = left.unionByName(left.limit(50))
    right = spark.createDataFrame([("HOT", 1.5), ("K19", 2.0), ("K29", 3.0), ("UNUSED", 9.0)], "k string, price double")
    return left, right


def test_equals_a_plain_join(spark):
    left, right = sides(spark)
    got = spread_left_join(left, right, ["k"], share=0.05)
    assert got.columns == ["k", "v", "price"]
    assert rows_of(got) == rows_of(left.join(right, "k", "left"))
    assert spread_left_join(left.limit(0), right, ["k"]).count() == 0


def test_only_hot_keys_are_copied(spark):
    left, _ = sides(spark)
    hot = set(spark.range(1).select(hot_keys(left, ["k"], 0.05)).first()[0])
    hashes = {r.k: r.h for r in left.select("k", F.xxhash64("k").alias("h")).distinct().collect()}
    assert hot == {hashes["HOT"], hashes[None]}

"""Product groups that customers don't buy yet but buyers of their products do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.parts import deal
from salescope.operators.ranking import rank_all
from salescope.session import stored

MIN_BUYERS = 5


def cross_sell_candidates(sales: DataFrame, n: int = 5, min_buyers: int = MIN_BUYERS) -> DataFrame:
    """Per customer, the ``n`` never-bought product groups with the highest purchase rate among buyers of one it buys.

    The rate of b given a is the share of a's buyers that also buy b, used when
    at least ``min_buyers`` buy both. Sales shrink to one row per customer and
    product group first. A customer that has bought m product groups then needs only
    the first ``n`` + m entries of each group's list, best first: at most m of them
    are known to it, and whatever comes later has ``n`` better offers before it.
    """
    known = sales.where(F.col("customer").isNotNull() & F.col("product_group").isNotNull())
    pairs = known.groupBy("customer", "product_group").agg((F.coalesce(F.sum("kg"), F.lit(0)) > 0).alias("buys"))
    bought = pairs.where("buys").select("customer", F.col("product_group").alias("a"))
    buyers = bought.groupBy("a").agg(F.count(F.lit(1)).alias("buyers"))
    together = bought.join(
        bought.withColumnRenamed("a", "b"), "customer"
    ).where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    rates = together.where(F.col("both") >= min_buyers).join(buyers, "a").select(
        "a", "b", (F.col("both") / F.col("buyers")).alias("rate")
    )
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("rate"), "b"))
    # By rank, the best offer of several is the one with the lowest number: the highest rate, then the lowest name.
    listed = rank_all(rates.withColumn("place", place), [F.desc("rate"), F.col("a"), F.col("b")])
    # Each group also leads to itself, in place 0, which marks what a customer has bought before.
    itself = pairs.select(F.col("product_group").alias("a")).distinct().withColumns({"b": F.col("a"), "place": F.lit(0)})
    lists = stored(listed.unionByName(itself, allowMissingColumns=True), "cross_sell_lists")
    # Rows are dealt by customer once. Where the lists are small enough to go to all tasks, offers stay where they arise.
    sized = deal(pairs, "customer").withColumn("m", F.count(F.lit(1)).over(Window.partitionBy("customer")))
    reached = (F.col("place") == 0) | (F.col("buys") & (F.col("place") <= F.col("m") + n))
    offers = sized.join(lists, (F.col("product_group") == F.col("a")) & reached).groupBy("customer", "b").agg(
        F.min("rank").alias("rank"), F.count_if(F.col("place") == 0).alias("known")
    )
    fresh = offers.where("known = 0").select("customer", "rank").join(lists.where("place > 0"), "rank")
    place = F.row_number().over(Window.partitionBy("customer").orderBy(F.desc("rate"), "b")).alias("rank")
    ranked = fresh.select(
        "customer", place, F.col("b").alias("product_group"), F.col("a").alias("because_of"), F.col("rate").alias("confidence")
    )
    return ranked.where(F.col("rank") <= n)

"""Top-k tables with an appended total row.

The lines are ranked with ``orderBy().limit()`` (planned as a
``TakeOrderedAndProject``: each task keeps its own k best rows) or, per
segment, ``row_number() <= k`` (planned with a partial ``WindowGroupLimit``
before the shuffle). The total row is a separate global aggregate over all
qualifying rows, so it covers every row, not just the k shown, and never
needs the rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import cut_lineage


def _order(by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in by]


def top_k(df: DataFrame, by: Sequence[Column | str], k: int | None, per: Sequence[str] = ()) -> DataFrame:
    """Rows ranked 1..k by ``by`` (a full tie-break is the caller's job); ``k`` None keeps all."""
    order = _order(by)
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
        return ranked if k is None else ranked.where(F.col("rank") <= k)
    if k is None:
        return rank_all(df, order)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


_LOW_BITS = (1 << 33) - 1


def rank_all(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """1-based position of every row in a total order, without moving all rows to one task.

    The rows are range-partitioned, sorted within partitions and numbered there
    by ``monotonically_increasing_id``. That frame is stored before it is read
    twice, since a second sort could cut the ranges elsewhere: once for the
    count of each partition, one row each, and once for the rows, whose position
    is their partition's offset plus their number within it.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ided = cut_lineage(sorted_df.withColumn("_mid", F.monotonically_increasing_id()))
    ided = ided.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = ided.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).select("_pid", "_off")
    ranked = ided.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(
        "rank", (F.col("_off") + F.col("_idx") + 1).cast("int")
    ).drop("_mid", "_pid", "_idx", "_off")


def totals(df: DataFrame, measures: Sequence[str], per: Sequence[str] = (), count_name: str = "n_rows") -> DataFrame:
    """Row count and sums of the measures; one row even on empty input when ``per`` is empty."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for m in measures:
        aggs.append(F.sum(m).alias(m))
    out = df.groupBy(*per).agg(*aggs) if per else df.agg(*aggs)
    for m in measures:
        out = out.withColumn(m, F.coalesce(F.col(m), F.lit(0).cast(df.schema[m].dataType)))
    return out


def with_total(
    df: DataFrame,
    by: Sequence[Column | str],
    k: int | None,
    columns: Sequence[str],
    measures: Sequence[str],
    per: Sequence[str] = (),
    always: bool = False,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Top-k lines followed by total rows carrying ``n_rows`` and summed measures.

    ``always`` gives a total row even when nothing qualifies (only without
    ``per``). Text columns are NULL on total rows, as are ``rank`` and ids.
    ``types`` casts output columns so lines and totals share one schema.
    """
    types = dict(types or {})
    lines = top_k(df, by, k, per).withColumn("is_total", F.lit(False)).withColumn(
        "n_rows", F.lit(None).cast("long")
    )
    tot = totals(df, measures, per)
    if not per and not always:
        # A global aggregate returns one row even on empty input; keep it only when rows qualified.
        tot = tot.where(F.col("n_rows") > 0)
    tot = tot.withColumn("is_total", F.lit(True)).withColumn("rank", F.lit(None).cast("int"))
    out_cols = list(per) + ["rank", "is_total"] + [c for c in columns if c not in per] + ["n_rows"]
    schema = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    schema.update(types)

    def shape(frame: DataFrame) -> DataFrame:
        sel = []
        for c in out_cols:
            if c in ("rank",):
                sel.append(F.col(c).cast("int").alias(c))
            elif c == "is_total":
                sel.append(F.col(c))
            elif c == "n_rows":
                sel.append(F.col(c).cast("long").alias(c))
            elif c in frame.columns:
                sel.append(F.col(c).cast(schema[c]).alias(c) if c in schema else F.col(c))
            else:
                sel.append(F.lit(None).cast(schema.get(c, "string")).alias(c))
        return frame.select(*sel)

    return shape(lines).unionByName(shape(tot))

"""How regularly customers buy: orders that are overdue, and lasting changes of their monthly volume."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope import config

#: Orders that show a rhythm, and days after which a customer counts as lost instead of late.
FEWEST_ORDERS, LOST_AFTER = 4, 365
#: Months that a customer must have been known, and that a period must last.
FEWEST_MONTHS, SHORTEST = 12, 3
SHIFT_COLUMNS = ["customer", "first", "start", "n_months", "mean_kg", "change_kg"]
SHIFT_TYPES = (pa.string(), pa.date32(), pa.int32(), pa.int32(), pa.float64(), pa.float64())


def reorders_due(ledger: DataFrame, as_of: date) -> DataFrame:
    """Customers and product groups whose next order is late by their own usual interval."""
    sold = ledger.where(
        (F.col("movement_type") == config.SALE)
        & (F.col("kg") > 0)
        & (F.col("invoice_date") < F.lit(as_of))
        & F.col("customer").isNotNull()
        & F.col("product_group").isNotNull()
    )
    keys = ["customer", "product_group"]
    orders = sold.groupBy(*keys, "invoice_date").agg(F.sum("kg").alias("kg"))
    gap = F.date_diff("invoice_date", F.lag("invoice_date").over(Window.partitionBy(*keys).orderBy("invoice_date")))
    per = orders.withColumn("gap", gap).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("invoice_date").alias("last_order"),
        F.median("gap").alias("usual_days"),
        F.median(F.col("kg").cast("double")).alias("usual_kg"),
    )
    since = F.date_diff(F.lit(as_of), F.col("last_order"))
    late = per.where((F.col("orders") >= FEWEST_ORDERS) & (since > F.col("usual_days")) & (since <= LOST_AFTER))
    return late.select(
        *keys, "orders", "last_order", "usual_days", (since - F.col("usual_days")).alias("days_late"), "usual_kg"
    )


def level_periods(kg: np.ndarray) -> list[int]:
    """First months of the periods with the least squared distance to their means plus a penalty for each further one.

    The penalty grows with how much successive months differ anyway. Equal costs
    go to fewer periods, then to the earlier start.
    """
    n = len(kg)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (kg, kg**2))
    penalty = np.log(n) * np.mean(np.diff(kg) ** 2)
    same = 1e-9 * (squares[-1] + 1)
    costs, starts = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    costs[0] = -penalty
    for end in range(SHORTEST, n + 1):
        first = np.arange(end - SHORTEST + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        cost = costs[first] + penalty + np.maximum(spread, 0)
        cheapest = np.flatnonzero(cost <= cost.min() + same)
        starts[end] = min(([*starts[i], int(i)] for i in cheapest), key=lambda s: (len(s), s))
        costs[end] = cost[starts[end][-1]]
    return starts[n]


def sales_level_shifts(sales: DataFrame, until: date) -> DataFrame:
    """Per customer the periods of steady monthly kg up to the month ``until``, and how far each lies from the last.

    Only monthly sums reach the search, so a customer's list has one entry for
    each month since its first, however many sales it has.
    """
    known = sales.where(F.col("customer").isNotNull() & (F.col("month_start") <= F.lit(until)))
    monthly = known.groupBy("customer", "month_start").agg(F.coalesce(F.sum("kg"), F.lit(0)).cast("double").alias("kg"))
    series = monthly.groupBy("customer").agg(
        F.min("month_start").alias("first"), F.map_from_entries(F.collect_list(F.struct("month_start", "kg"))).alias("kg")
    )
    months = F.sequence("first", F.lit(until), F.expr("interval 1 month"))
    filled = F.transform(months, lambda m: F.coalesce(F.try_element_at("kg", m), F.lit(0.0)))
    series = series.select("customer", "first", filled.alias("kg")).where(F.size("kg") >= FEWEST_MONTHS)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for customer, first, values in zip(*batch.columns, strict=True):
                kg = values.values.to_numpy()
                starts, before = level_periods(kg), None
                for start, end in zip(starts, [*starts[1:], len(kg)], strict=True):
                    mean = float(kg[start:end].mean())
                    change = None if before is None else mean - before
                    rows.append((customer.as_py(), first.as_py(), start, end - start, mean, change))
                    before = mean
            if rows:
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), SHIFT_TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, SHIFT_COLUMNS)

    kinds = ("string", "date", "int", "int", "double", "double")
    found = series.mapInArrow(split, ", ".join(map(" ".join, zip(SHIFT_COLUMNS, kinds, strict=True))))
    return found.select(
        "customer", F.add_months("first", F.col("start")).alias("period_start"), "n_months", "mean_kg", "change_kg"
    )

"""Helpers shared by report plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.expressions import bu_group, sorted_join

DEC = "decimal(28,2)"


#: Gives ``build(*args)``. A report takes the tables that other reports start from as well through such a function.
Once = Callable[..., DataFrame]


def alone(build: Callable[..., DataFrame], *args) -> DataFrame:
    """Builds the table for one report only; :meth:`salescope.workspace.Inputs.once` shares it."""
    return build(*args)


def zero() -> Column:
    return F.lit(0).cast(DEC)


def principal_filter(principals: Iterable[str] | None, column: str = "principal") -> Column:
    """Membership in the chosen principals; ``None`` means every principal (NULL excluded).

    A Column is taken as the predicate itself, e.g. a name prefix for a fixed set.
    """
    if isinstance(principals, Column):
        return F.coalesce(principals, F.lit(False))
    if principals is None:
        return F.col(column).isNotNull()
    return F.col(column).isin(sorted(set(principals)))


def sum_where(cond: Column, value: str | Column, dtype: str = DEC) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(cond, v)), F.lit(0).cast(dtype))


def with_bu_group(df: DataFrame, column: str = "business_unit") -> DataFrame:
    """Adds ``bu_group``; rows in no group drop out."""
    return df.withColumn("bu_group", bu_group(column)).where(F.col("bu_group").isNotNull())


def product_lists(sales_df: DataFrame, customers: DataFrame, where: Column, sep: str = ", ") -> DataFrame:
    """Distinct product groups each listed customer bought under ``where``, sorted and joined.

    Only the customers of ``customers`` (a top-k result, so at most k rows) are
    looked up: the sales are semi-joined to them first and de-duplicated per
    (customer, product group) before the strings are gathered.
    """
    keys = customers.select("customer").distinct()
    pairs = (
        sales_df.where(where & F.col("product_group").isNotNull())
        .join(keys, "customer", "left_semi")
        .select("customer", "product_group")
        .distinct()
    )
    return pairs.groupBy("customer").agg(sorted_join("product_group", sep).alias("products"))


def with_application_groups(df: DataFrame, column: str = "application", groups=None) -> DataFrame:
    """One row per (row, application group it matches), the group id in ``app_group``.

    Groups may overlap, so a row can appear under several groups; rows in no
    group drop out. Reports grouped by ``app_group`` then cover every group in
    one scan instead of one run per group.
    """
    from salescope import config
    from salescope.functions.expressions import contains_any

    groups = groups or config.APPLICATION_GROUPS
    matches = F.array(*[F.when(contains_any(column, pats), F.lit(gid)) for gid, pats in sorted(groups.items())])
    return df.withColumn("app_group", F.explode(F.filter(matches, lambda g: g.isNotNull())))

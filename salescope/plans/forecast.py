"""Monthly forecast of sold kg per product group, with a backtest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.period import add_months
from salescope.plans.common import DEC, sum_where, zero

#: Weights of the last twelve months' mean and of the same month one and two years earlier.
LEVEL, ONE_YEAR, TWO_YEARS = 0.5, 0.25, 0.25


def forecast_after(monthly: DataFrame, last: date) -> DataFrame:
    """Forecast kg of the twelve months after ``last`` for every product group with rows until then."""
    age = F.months_between(F.lit(last), "month_start").cast("int")
    kg = lambda months: sum_where(months, "kg").cast("double")
    ahead = [
        F.struct(
            F.lit(add_months(last, i)).alias("month_start"),
            (
                LEVEL * kg(age < 12) / 12 + ONE_YEAR * kg(age == 12 - i) + TWO_YEARS * kg(age == 24 - i)
            ).alias("forecast_kg"),
        )
        for i in range(1, 13)
    ]
    known = monthly.where(F.col("month_start") <= F.lit(last))
    return known.groupBy("product_group").agg(F.array(*ahead).alias("ahead")).select("product_group", F.inline("ahead"))


def sales_forecast(sales: DataFrame, last: date) -> DataFrame:
    """Twelve forecast months after ``last``, and the twelve up to it as they would have been forecast a year before."""
    named = sales.where(F.col("product_group").isNotNull() & F.col("month_start").isNotNull())
    monthly = named.groupBy("product_group", "month_start").agg(F.coalesce(F.sum("kg"), zero()).cast(DEC).alias("kg"))
    backtest = forecast_after(monthly, add_months(last, -12)).join(monthly, ["product_group", "month_start"], "left")
    actual = F.coalesce("kg", zero()).cast(DEC)
    columns = lambda is_backtest, kg: (
        "product_group", "month_start", F.lit(is_backtest).alias("is_backtest"), kg.alias("actual_kg"), "forecast_kg"
    )
    ahead = forecast_after(monthly, last).select(*columns(False, F.lit(None).cast(DEC)))
    return ahead.unionByName(backtest.select(*columns(True, actual)))

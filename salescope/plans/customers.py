"""Customer reports: growth and decline rankings, dormant, declining, lost, growing,
reactivated and new customers, and their combined classification.

Every report is one grouped aggregate over the sales with conditional sums
(one column per year), never a pivot with data-dependent columns; filters on
(year, month) reach the Parquet scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope import config
from salescope.functions.expressions import round_even
from salescope.operators.ranking import top_k, with_total
from salescope.operators.visits import visit_counts, with_visit_counts
from salescope.period import Period
from salescope.plans.common import (
    DEC, Once, alone, principal_filter, product_lists, sum_where, with_bu_group, zero,
)

CUSTOMER_COLUMNS = ["customer", "kg", "products"]


def _yearly_usd(sales: DataFrame, year: int, n_years: int, end_month: int | None, per=("customer",)) -> DataFrame:
    """Rounded USD per key for years year-n_years+1..year (offsets 0..), months 1..end_month."""
    years = [year - i for i in range(n_years)]
    cond = F.col("customer").isNotNull() & F.col("year").isin(years)
    if end_month is not None:
        cond = cond & (F.col("month") <= end_month)
    aggs = [round_even(sum_where(F.col("year") == year - i, "usd")).alias(f"usd_y{i}") for i in range(n_years)]
    return sales.where(cond).groupBy(*per).agg(*aggs)


def usd_change(sales: DataFrame, end: date) -> DataFrame:
    """USD to date of five years per customer, and the change since last year."""
    return _yearly_usd(sales, end.year, 5, end.month).withColumn("delta", F.col("usd_y0") - F.col("usd_y1"))


def _growth_table(
    sales: DataFrame, visits_folded: DataFrame, end: date, n: int, ascending: bool, once: Once
) -> DataFrame:
    per = once(usd_change, sales, end)
    order = [F.col("delta").asc() if ascending else F.col("delta").desc(), F.col("customer").asc()]
    top = top_k(per, order, n)
    out = with_visit_counts(top, once(visit_counts, visits_folded, end))
    return out.select(
        "rank", "customer", "usd_y4", "usd_y3", "usd_y2", "usd_y1", "usd_y0", "delta", "calls", "visits"
    ).orderBy("rank")


def top_growth_customers(
    sales: DataFrame, visits_folded: DataFrame, end: date, n: int = config.GROWTH_N, once: Once = alone
) -> DataFrame:
    """Customers whose year-to-date USD grew most against the prior year, with five years and contacts."""
    return _growth_table(sales, visits_folded, end, n, ascending=False, once=once)


def top_decline_customers(
    sales: DataFrame, visits_folded: DataFrame, end: date, n: int = config.GROWTH_N, once: Once = alone
) -> DataFrame:
    """Customers whose year-to-date USD fell most against the prior year."""
    return _growth_table(sales, visits_folded, end, n, ascending=True, once=once)


def dormant_customers(
    sales: DataFrame, visits_folded: DataFrame, end: date, n: int = config.DEFAULT_N, ytd: bool = False,
    once: Once = alone,
) -> DataFrame:
    """Per BU group, customers with USD last year and none this year (whole years unless ``ytd``)."""
    y = end.year
    grouped = with_bu_group(sales)
    per = _yearly_usd(grouped, y, 6, end.month if ytd else None, per=("bu_group", "customer"))
    kept = per.where((F.col("usd_y0") <= 0) & (F.col("usd_y1") > 0))
    top = top_k(kept, [F.col("usd_y1").desc(), F.col("customer").asc()], n, per=["bu_group"])
    out = with_visit_counts(top, once(visit_counts, visits_folded, end))
    return out.select(
        "bu_group", "rank", "customer", "usd_y5", "usd_y4", "usd_y3", "usd_y2", "usd_y1", "calls", "visits"
    )


# -- period customer movement ---------------------------------------------------------------


def _period_sales(sales: DataFrame, principals) -> DataFrame:
    return sales.where(principal_filter(principals) & F.col("customer").isNotNull())


def period_kg(sales: DataFrame, period: Period, principals=None) -> DataFrame:
    """kg_y1, kg_y0 and delta per customer over the period months of Y-1 and Y."""
    y = period.year
    s = _period_sales(sales, principals).where(period.months("year", "month", [y - 1, y]))
    per = s.groupBy("customer").agg(
        sum_where(F.col("year") == y - 1, "kg").alias("kg_y1"),
        sum_where(F.col("year") == y, "kg").alias("kg_y0"),
    )
    return per.withColumn("delta", (F.col("kg_y0") - F.col("kg_y1")).cast(DEC))


def declining(sales: DataFrame, period: Period, principals=None, once: Once = alone) -> DataFrame:
    per = once(period_kg, sales, period, principals)
    return per.where((F.col("kg_y1") > 0) & (F.col("kg_y0") > 0) & (F.col("delta") < 0)).select(
        "customer", F.col("delta").alias("kg")
    )


def lost(sales: DataFrame, period: Period, principals=None, once: Once = alone) -> DataFrame:
    per = once(period_kg, sales, period, principals)
    return per.where((F.col("kg_y1") > 0) & (F.col("kg_y0") == 0)).select("customer", F.col("delta").alias("kg"))


def growing(sales: DataFrame, period: Period, principals=None, once: Once = alone) -> DataFrame:
    per = once(period_kg, sales, period, principals)
    return per.where((F.col("kg_y1") > 0) & (F.col("kg_y0") > 0) & (F.col("delta") > 0)).select(
        "customer", F.col("delta").alias("kg")
    )


def activity_span(sales: DataFrame, period: Period, principals=None, kg_times_months: bool = False) -> DataFrame:
    """Per customer over sales up to the end month: first month in Y, last month before Y, kg in Y.

    Also the first month and the kg of all these sales.
    """
    y = period.year
    s = _period_sales(sales, principals).where(
        (F.col("year") < y) | ((F.col("year") == y) & (F.col("month") <= period.end.month))
    )
    in_y = F.col("year") == y
    kg = sum_where(in_y, "kg")
    per = s.groupBy("customer").agg(
        F.min(F.when(in_y, F.col("month_start"))).alias("first_in_y"),
        F.max(F.when(~in_y, F.col("month_start"))).alias("last_before_y"),
        kg.alias("kg"),
        F.min("month_start").alias("first_month"),
        F.coalesce(F.sum("kg"), zero()).alias("kg_all"),
        F.count_distinct(F.when(in_y, F.col("month_start"))).alias("_months"),
    )
    if kg_times_months:
        # The source system's figure counts kg in Y once per active month of Y.
        per = per.withColumn("kg", (F.col("kg") * F.col("_months")).cast(DEC))
    return per.drop("_months")


def reactivated(
    sales: DataFrame, period: Period, principals=None, kg_times_months: bool = False, once: Once = alone
) -> DataFrame:
    span = once(activity_span, sales, period, principals, kg_times_months)
    keep = (
        F.col("first_in_y").isNotNull()
        & F.col("last_before_y").isNotNull()
        & (F.col("first_in_y") >= F.lit(period.start))
        & (F.datediff(F.col("first_in_y"), F.col("last_before_y")) > 365)
    )
    return span.where(keep).select("customer", "kg")


def new_customers(
    sales: DataFrame, period: Period, principals=None, include_start: bool = False, once: Once = alone
) -> DataFrame:
    span = once(activity_span, sales, period, principals, False)
    start = F.lit(period.start)
    keep = (F.col("first_month") >= start) if include_start else (F.col("first_month") > start)
    return span.where(keep).select("customer", F.col("kg_all").alias("kg"))


def _customer_table(
    rows: DataFrame,
    sales: DataFrame,
    n: int,
    descending: bool,
    products: bool | DataFrame,
    product_window,
) -> DataFrame:
    """Top N and total; ``products`` adds the product groups bought, from ``sales`` or from the sales given there."""
    order = [F.col("kg").desc() if descending else F.col("kg").asc(), F.col("customer").asc()]
    out = with_total(
        rows.withColumn("products", F.lit(None).cast("string")),
        order,
        n,
        columns=CUSTOMER_COLUMNS,
        measures=["kg"],
        always=True,
        types={"kg": DEC, "products": "string"},
    )
    if products:
        lines = out.where(~F.col("is_total"))
        lists = product_lists(products if isinstance(products, DataFrame) else sales, lines, product_window)
        with_lists = lines.drop("products").join(lists, "customer", "left")
        out = with_lists.select(*out.columns).unionByName(out.where(F.col("is_total")))
    return out.select("rank", "is_total", "customer", "kg", "n_rows", "products")


def recent_sales(sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Sales of a few ``customers`` since the year before ``year``: all that their product lists are made from."""
    return sales.where(F.col("year") >= year - 1).join(customers.distinct(), "customer", "left_semi")


def _window_y(period: Period, principals):
    y = period.year
    return principal_filter(principals) & period.months("year", "month", [y])


def _up_to_end(period: Period, principals):
    y = period.year
    return principal_filter(principals) & (F.col("year") == y) & (F.col("month") <= period.end.month)


def customers_declining(
    sales, period: Period, principals=None, n=config.DEFAULT_N, products=False, once: Once = alone
):
    """Customers whose period kg fell from last year while staying positive; N most negative, total."""
    rows = declining(sales, period, principals, once)
    return _customer_table(rows, sales, n, False, products, _window_y(period, principals))


def customers_lost(sales, period: Period, principals=None, n=config.DEFAULT_N, products=False, once: Once = alone):
    """Customers with period kg last year and exactly none this year; N largest losses, total."""
    window = principal_filter(principals) & (F.col("year") == period.year - 1)
    return _customer_table(lost(sales, period, principals, once), sales, n, False, products, window)


def customers_growing(sales, period: Period, principals=None, n=config.DEFAULT_N, products=False, once: Once = alone):
    """Customers whose positive period kg grew from last year; N largest gains, total."""
    rows = growing(sales, period, principals, once)
    return _customer_table(rows, sales, n, True, products, _window_y(period, principals))


def customers_reactivated(
    sales, period: Period, principals=None, n=config.DEFAULT_N, products=False, kg_times_months=False,
    once: Once = alone,
):
    """Customers buying again in Y after more than 365 days without sales; N by kg in Y, total."""
    window = _up_to_end(period, principals)
    rows = reactivated(sales, period, principals, kg_times_months, once)
    return _customer_table(rows, sales, n, True, products, window)


def customers_new(
    sales, period: Period, principals=None, n=config.DEFAULT_N, products=False, include_start=False, once: Once = alone
):
    """Customers whose first-ever sale is after the period start; N by kg, total."""
    window = _up_to_end(period, principals)
    rows = new_customers(sales, period, principals, include_start, once)
    return _customer_table(rows, sales, n, True, products, window)


def customer_movement_classes(sales: DataFrame, period: Period, principals=None) -> DataFrame:
    """Every customer's movement classes in one pass over the sales.

    One grouped aggregate yields the period sums of Y-1 and Y, the first month in
    Y, the last month before Y and the first-ever month; each class is then a
    predicate on that row, and ``explode`` emits one row per class met.
    """
    y = period.year
    s = _period_sales(sales, principals).where(
        (F.col("year") < y) | ((F.col("year") == y) & (F.col("month") <= period.end.month))
    )
    in_months = F.col("month").between(period.start.month, period.end.month)
    in_y = F.col("year") == y
    per = s.groupBy("customer").agg(
        sum_where((F.col("year") == y - 1) & in_months, "kg").alias("kg_y1"),
        sum_where(in_y & in_months, "kg").alias("kg_y0"),
        sum_where(in_y, "kg").alias("kg_in_y"),
        F.coalesce(F.sum("kg"), zero()).alias("kg_all"),
        F.min(F.when(in_y, F.col("month_start"))).alias("first_in_y"),
        F.max(F.when(~in_y, F.col("month_start"))).alias("last_before_y"),
        F.min("month_start").alias("first_month"),
        F.count_if((F.col("year") >= y - 1) & in_months).alias("_n_period"),
    )
    delta = (F.col("kg_y0") - F.col("kg_y1")).cast(DEC)
    has_period = F.col("_n_period") > 0
    classes = F.array(
        F.when(has_period & (F.col("kg_y1") > 0) & (F.col("kg_y0") > 0) & (delta < 0),
               F.struct(F.lit("declining").alias("class"), delta.alias("kg"))),
        F.when(has_period & (F.col("kg_y1") > 0) & (F.col("kg_y0") == 0),
               F.struct(F.lit("lost").alias("class"), delta.alias("kg"))),
        F.when(has_period & (F.col("kg_y1") > 0) & (F.col("kg_y0") > 0) & (delta > 0),
               F.struct(F.lit("growing").alias("class"), delta.alias("kg"))),
        F.when(
            F.col("first_in_y").isNotNull() & F.col("last_before_y").isNotNull()
            & (F.col("first_in_y") >= F.lit(period.start))
            & (F.datediff("first_in_y", "last_before_y") > 365),
            F.struct(F.lit("reactivated").alias("class"), F.col("kg_in_y").cast(DEC).alias("kg")),
        ),
        F.when(F.col("first_month") > F.lit(period.start),
               F.struct(F.lit("new").alias("class"), F.col("kg_all").cast(DEC).alias("kg"))),
    )
    exploded = per.select("customer", F.explode(F.filter(classes, lambda c: c.isNotNull())).alias("c"))
    return exploded.select("customer", F.col("c.class").alias("class"), F.col("c.kg").alias("kg"))


# Gap buckets in whole months between a customer's last month with sales before the year and its first
# month in the year: (label, lowest gap, highest gap or None for open-ended).
GAP_BUCKETS = (("1-3", 1, 3), ("4-6", 4, 6), ("7-12", 7, 12), ("13-24", 13, 24), ("25+", 25, None))


def reactivation_gaps(sales: DataFrame, period: Period, principals=None) -> DataFrame:
    """Per principal and gap bucket: customers buying in Y after a gap, and their kg in Y.

    For each (principal, customer) with sales both before Y and in Y up to the
    end month, the gap is the number of whole months from the last month with
    sales before Y to the first month in Y. The report shows how long
    customers stay away before returning, which is what the reactivation rule's
    365-day threshold cuts. All buckets appear for every principal with a
    returning customer, zeros included.
    """
    y = period.year
    s = _period_sales(sales, principals).where(
        (F.col("year") < y) | ((F.col("year") == y) & (F.col("month") <= period.end.month))
    )
    in_y = F.col("year") == y
    per = s.groupBy("principal", "customer").agg(
        F.min(F.when(in_y, F.col("month_start"))).alias("first_in_y"),
        F.max(F.when(~in_y, F.col("month_start"))).alias("last_before_y"),
        sum_where(in_y, "kg").alias("kg"),
    )
    gap = F.months_between("first_in_y", "last_before_y").cast("int")
    returning = per.where(F.col("first_in_y").isNotNull() & F.col("last_before_y").isNotNull()).withColumn("gap", gap)
    label = None
    order = None
    for i, (name, lo, hi) in enumerate(GAP_BUCKETS, start=1):
        cond = F.col("gap") >= lo if hi is None else F.col("gap").between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    counted = (
        returning.withColumn("bucket_order", order)
        .groupBy("principal", "bucket_order")
        .agg(F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("kg"), zero()).alias("kg"))
    )
    buckets = F.array(*[
        F.struct(F.lit(name).alias("gap_bucket"), F.lit(i).alias("bucket_order"))
        for i, (name, _, _) in enumerate(GAP_BUCKETS, start=1)
    ])
    grid = counted.select("principal").distinct().select("principal", F.inline(buckets))
    return (
        grid.join(counted, ["principal", "bucket_order"], "left")
        .select(
            "principal", "gap_bucket", F.col("bucket_order").cast("int"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
            F.coalesce(F.col("kg"), zero()).cast(DEC).alias("kg"),
        )
    )

"""Report packs: several reports over shared inputs, written together.

A pack builds its member tables from one ``Inputs`` whose cleaned
opportunities, latest prices and monthly ledger sums are stored once, writes
every member with ``write_report_pack`` and reports the written row counts.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope import config
from salescope.operators.ledger import principal_months
from salescope.period import Period
from salescope.plans import conversions, customers, pipeline, samples, trends
from salescope.plans.common import Once, alone, principal_filter
from salescope.plans.pipeline import active_principals
from salescope.publishing import publish, published_folder
from salescope.workspace import Inputs


def management_members(inp: Inputs, end: date, n: int = config.DEFAULT_N) -> dict[str, DataFrame]:
    month = Period.month(end)
    out = {
        "top_growth_customers": customers.top_growth_customers(inp.sales, inp.visits, end, once=inp.once),
        "top_decline_customers": customers.top_decline_customers(inp.sales, inp.visits, end, once=inp.once),
        "dormant_customers": customers.dormant_customers(inp.sales, inp.visits, end, n, once=inp.once),
    }
    for by_customer, suffix in ((False, "_lines"), (True, "_by_customer")):
        out["opportunities_due" + suffix] = pipeline.opportunities_due(inp.clean, end, n, by_customer, inp.once)
        out["opportunities_created" + suffix] = pipeline.opportunities_created(
            inp.clean, month, n, False, by_customer, inp.once
        )
        out["opportunities_won" + suffix] = pipeline.opportunities_won(
            inp.clean, month, n, False, by_customer, inp.once
        )
    return out


def principal_quarterly_members(
    inp: Inputs, end: date, principals=None, n: int = config.DEFAULT_N, as_of: datetime = config.DEFAULT_AS_OF,
    purchase_budget=None,
) -> dict[str, DataFrame]:
    quarter = Period.quarter_ending(end)
    period = Period.year_to_date(end)
    c, lp, s = inp.clean, inp.latest_price, inp.sales
    movements = {
        "customers_declining": customers.customers_declining,
        "customers_lost": customers.customers_lost,
        "customers_growing": customers.customers_growing,
        "customers_reactivated": customers.customers_reactivated,
        "customers_new": customers.customers_new,
    }
    # One pass over the sales finds those of all customers that the five reports show.
    shown = [report(s, period, principals, n, once=inp.once).select("customer") for report in movements.values()]
    recent = inp.once(customers.recent_sales, s, reduce(DataFrame.union, shown), period.year) if inp.shared else True
    return {
        "purchases_three_year": trends.purchases_three_year(inp.purchases, quarter, principals, purchase_budget),
        "sales_three_year_vs_budget": trends.sales_three_year_vs_budget(inp.ledger, quarter, principals),
        "new_projects_yoy": pipeline.new_projects_yoy(c, quarter, principals),
        "projects_opened": pipeline.projects_opened(c, lp, quarter, principals, None, n),
        "lost_projects_mix": pipeline.lost_projects_mix(c, quarter, principals),
        "rejected_projects": pipeline.rejected_projects(c, lp, quarter, principals, None, n),
        "converted_products": conversions.converted_products(s, lp, quarter, principals, None, n),
        "purchases_vs_budget": trends.purchases_vs_budget(inp.purchases, period, principals, purchase_budget),
        **{
            name: report(s, period, principals, n, products=recent, once=inp.once)
            for name, report in movements.items()
        },
        "open_opportunities_full": pipeline.open_opportunities(c, lp, period, principals, False, None, n),
        "open_opportunities_due": pipeline.open_opportunities(c, lp, period, principals, True, None, n),
        "open_stage_mix_full": pipeline.open_stage_mix(c, period, principals, False),
        "open_stage_mix_due": pipeline.open_stage_mix(c, period, principals, True),
    }


def principal_monthly_members(
    inp: Inputs, end: date, n: int = config.DEFAULT_N, principals=None
) -> dict[str, DataFrame]:
    period = Period.year_to_date(end)
    chosen = active_principals() if principals is None else principals
    c, lp, s = inp.clean, inp.latest_price, inp.sales
    out = {"sales_three_year_vs_budget": trends.sales_three_year_vs_budget(inp.ledger, period, chosen)}
    for g in (1, 2):
        sfx = f"_g{g}"
        out["new_projects_yoy" + sfx] = pipeline.new_projects_yoy(c, period, chosen, g)
        out["open_opportunities" + sfx] = pipeline.open_opportunities(c, lp, period, chosen, True, g, n)
        out["open_stage_mix" + sfx] = pipeline.open_stage_mix(c, period, chosen, True)
        out["projects_opened" + sfx] = pipeline.projects_opened(c, lp, period, chosen, g, n)
        out["lost_projects_mix" + sfx] = pipeline.lost_projects_mix(c, period, chosen, g)
        out["rejected_projects" + sfx] = pipeline.rejected_projects(c, lp, period, chosen, g, n)
        out["converted_products" + sfx] = conversions.converted_products(s, lp, period, chosen, g, n)
        out["conversions_by_quarter" + sfx] = conversions.conversions_by_quarter(s, period, chosen, g)
        out["actives_opened_in_month" + sfx] = pipeline.actives_opened_in_month(c, lp, end, principals, g, n)
        out["single_product_opportunities" + sfx] = pipeline.single_product_opportunities(
            c, lp, config.SINGLE_PRODUCT_GROUP, g, n
        )
    return out


MANIFEST_SCHEMA = (
    "table_name string, n_rows bigint, period_start date, period_end date, principals array<string>, "
    "created_at timestamp_ntz"
)

MANIFEST = "_manifest"

# Reports a custom pack can select, in the fixed order they run and are listed.
CUSTOM_ORDER = (
    "top_growth_customers", "top_decline_customers", "dormant_customers",
    "opportunities_due", "opportunities_due_by_customer", "opportunities_created", "opportunities_created_by_customer",
    "opportunities_won", "opportunities_won_by_customer",
    "sample_status_summary", "sample_wait_aging", "sample_sent_aging",
    "purchases_vs_budget", "purchases_three_year", "sales_three_year_vs_budget",
    "customers_declining", "customers_lost", "customers_growing", "customers_reactivated", "customers_new",
    "new_projects_yoy", "open_opportunities", "open_stage_mix", "projects_opened", "lost_projects_mix",
    "rejected_projects", "converted_products", "conversions_by_quarter",
    "product_watchlist", "actives_opened_in_month", "single_product_opportunities",
)


def custom_members(
    inp: Inputs, selection: Iterable[str], period: Period, principals=None, n: int = config.DEFAULT_N,
    as_of: datetime = config.DEFAULT_AS_OF, products: bool = False, due_in_y: bool = False, app_group=None,
    purchase_budget=None, once: Once = alone,
) -> dict[str, DataFrame]:
    """The chosen reports with one set of parameters, in the fixed order of ``CUSTOM_ORDER``.

    With ``inp.once``, reports that start from the same table of a shared input compute it once.
    """
    chosen = set(selection)
    unknown = chosen - set(CUSTOM_ORDER)
    if unknown:
        raise ValueError(f"unknown reports: {sorted(unknown)}")
    end = period.end
    build = {
        "top_growth_customers": lambda: customers.top_growth_customers(inp.sales, inp.visits, end, once=once),
        "top_decline_customers": lambda: customers.top_decline_customers(inp.sales, inp.visits, end, once=once),
        "dormant_customers": lambda: customers.dormant_customers(inp.sales, inp.visits, end, n, once=once),
        "opportunities_due": lambda: pipeline.opportunities_due(inp.clean, end, n, once=once),
        "opportunities_due_by_customer": lambda: pipeline.opportunities_due(
            inp.clean, end, n, by_customer=True, once=once
        ),
        "opportunities_created": lambda: pipeline.opportunities_created(inp.clean, period, n, once=once),
        "opportunities_created_by_customer": lambda: pipeline.opportunities_created(
            inp.clean, period, n, by_customer=True, once=once
        ),
        "opportunities_won": lambda: pipeline.opportunities_won(inp.clean, period, n, once=once),
        "opportunities_won_by_customer": lambda: pipeline.opportunities_won(
            inp.clean, period, n, by_customer=True, once=once
        ),
        "sample_status_summary": lambda: samples.sample_status_summary(inp.clean, inp.raw, period),
        "sample_wait_aging": lambda: samples.sample_wait_aging(inp.clean, inp.raw, period, as_of),
        "sample_sent_aging": lambda: samples.sample_sent_aging(inp.clean, inp.raw, period, as_of),
        "purchases_vs_budget": lambda: trends.purchases_vs_budget(
            inp.purchases, period, principals, purchase_budget
        ),
        "purchases_three_year": lambda: trends.purchases_three_year(
            inp.purchases, period, principals, purchase_budget
        ),
        "sales_three_year_vs_budget": lambda: trends.sales_three_year_vs_budget(
            inp.ledger if once is alone else once(principal_months, inp.ledger), period, principals
        ),
        "customers_declining": lambda: customers.customers_declining(
            inp.sales, period, principals, n, products, once=once
        ),
        "customers_lost": lambda: customers.customers_lost(
            inp.sales, period, principals, n, products, once=once
        ),
        "customers_growing": lambda: customers.customers_growing(
            inp.sales, period, principals, n, products, once=once
        ),
        "customers_reactivated": lambda: customers.customers_reactivated(
            inp.sales, period, principals, n, products, once=once
        ),
        "customers_new": lambda: customers.customers_new(
            inp.sales, period, principals, n, products, once=once
        ),
        "new_projects_yoy": lambda: pipeline.new_projects_yoy(inp.clean, period, principals, app_group),
        "open_opportunities": lambda: pipeline.open_opportunities(
            inp.clean, inp.latest_price, period, principals, due_in_y, app_group, n
        ),
        "open_stage_mix": lambda: pipeline.open_stage_mix(inp.clean, period, principals, due_in_y),
        "projects_opened": lambda: pipeline.projects_opened(
            inp.clean, inp.latest_price, period, principals, app_group, n
        ),
        "lost_projects_mix": lambda: pipeline.lost_projects_mix(inp.clean, period, principals, app_group),
        "rejected_projects": lambda: pipeline.rejected_projects(
            inp.clean, inp.latest_price, period, principals, app_group, n
        ),
        "converted_products": lambda: conversions.converted_products(
            inp.sales, inp.latest_price, period, principals, app_group, n, once
        ),
        "conversions_by_quarter": lambda: conversions.conversions_by_quarter(inp.sales, period, principals, app_group),
        "product_watchlist": lambda: pipeline.product_watchlist(inp.clean, inp.latest_price),
        "actives_opened_in_month": lambda: pipeline.actives_opened_in_month(
            inp.clean, inp.latest_price, end, None, app_group or 1, n
        ),
        "single_product_opportunities": lambda: pipeline.single_product_opportunities(
            inp.clean, inp.latest_price, config.SINGLE_PRODUCT_GROUP, app_group or 1, n
        ),
    }
    return {name: build[name]() for name in CUSTOM_ORDER if name in chosen}


def chosen_principals(inp: Inputs, principals=None) -> list[str]:
    """The principals a choice stands for, sorted: those given, or those of the supplier list that it selects."""
    if principals is not None and not isinstance(principals, Column):
        return sorted(set(principals))
    listed = inp.tables.principals.where(principal_filter(principals)).select("principal").distinct()
    return sorted(r.principal for r in listed.collect())


def write_report_pack(
    spark: SparkSession, members: dict[
        str,
        DataFrame,
    ], path: str, period: Period, principals: list[str], fmt: str = "parquet"
) -> DataFrame:
    """Write every member table under its name, with a manifest beside them, as the new content of ``path``.

    The tables of an earlier run are replaced as a set (see :mod:`salescope.publishing`).
    Returns the manifest.
    """
    created_at = datetime.now()
    describe = lambda counts: spark.createDataFrame(
        [(name, n, period.start, period.end, principals, created_at) for name, n in counts.items()], MANIFEST_SCHEMA
    )
    publish(spark, path, members, fmt, describe)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{published_folder(spark, path)}/{MANIFEST}")


def run_custom_pack(
    inp: Inputs, selection: Iterable[str], period: Period, path: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Write the chosen reports as a pack; returns (position, member, n_rows) in the fixed report order."""
    members = custom_members(inp, selection, period, **options)
    manifest = write_report_pack(
        inp.spark, members, path, period, chosen_principals(inp, options.get("principals")), fmt
    )
    return member_counts(manifest, order=list(members))


def member_counts(manifest: DataFrame, order: list[str] | None = None) -> DataFrame:
    """(member, n_rows) from a written pack's manifest; with ``order`` also a 1-based position."""
    out = manifest.select(F.col("table_name").alias("member"), "n_rows")
    if order is None:
        return out
    pos = F.array_position(F.lit(order), F.col("member")).cast("int")
    return out.select(pos.alias("position"), "member", "n_rows")


# Reports of the whole period or of the quarter that closes it.
EITHER_WINDOW = (
    "purchases_vs_budget", "purchases_three_year", "sales_three_year_vs_budget", "new_projects_yoy", "projects_opened",
    "lost_projects_mix", "rejected_projects", "converted_products",
)
PERIOD_ONLY = ("customers_declining", "customers_lost", "customers_growing", "customers_reactivated", "customers_new")
# Reports whose dates follow from the end month, and for two of them whether only opportunities due this year count.
NO_WINDOW = (
    "top_growth_customers", "top_decline_customers", "dormant_customers", "opportunities_due", "opportunities_created",
    "opportunities_won", "opportunities_due_by_customer", "opportunities_created_by_customer",
    "opportunities_won_by_customer", "sample_status_summary", "sample_wait_aging", "sample_sent_aging",
    "open_opportunities_full", "open_opportunities_due", "open_stage_mix_full", "open_stage_mix_due",
)
WINDOWED = (
    *((name, window) for name in EITHER_WINDOW for window in ("period", "quarter")),
    *((name, "period") for name in PERIOD_ONLY),
    *((name, "none") for name in NO_WINDOW),
)


def windowed_members(
    inp: Inputs, chosen: Iterable[tuple[str, str]], period: Period, **options
) -> dict[tuple[str, str], DataFrame]:
    """The chosen (report, window) pairs; the window is 'period', its closing 'quarter', or 'none'."""
    chosen = set(chosen)
    if unknown := chosen - set(WINDOWED):
        raise ValueError(f"unknown reports: {sorted(unknown)}")
    out = {}
    for name, window in WINDOWED:
        if (name, window) in chosen:
            report = name.removesuffix("_full") if name.endswith("_full") else name
            due = name in ("open_opportunities_due", "open_stage_mix_due")
            report = name.removesuffix("_due") if due else report
            dates = Period.quarter_ending(period.end) if window == "quarter" else period
            out[name, window] = custom_members(inp, [report], dates, due_in_y=due, once=inp.once, **options)[report]
    return out


def run_windowed_pack(
    inp: Inputs, period: Period, path: str, chosen: Iterable[tuple[str, str]] = WINDOWED, **options
) -> DataFrame:
    """Write the chosen reports, both windows of one side by side; returns (member, window, n_rows)."""
    members = windowed_members(inp, chosen, period, **options)
    named = {f"{name}.{window}": table for (name, window), table in members.items()}
    manifest = write_report_pack(inp.spark, named, path, period, chosen_principals(inp, options.get("principals")))
    parts = F.split("table_name", r"\.")
    return manifest.select(parts[0].alias("member"), parts[1].alias("window"), "n_rows")


PACKS = ("pack_management", "pack_principal_quarterly", "pack_principal_monthly")


def pack_members(
    inp: Inputs, pack: str, end: date, principals=None, n: int = config.DEFAULT_N,
    as_of: datetime = config.DEFAULT_AS_OF,
) -> tuple[dict[str, DataFrame], Period]:
    """The member tables of a named pack and the period its manifest records."""
    if pack == "pack_management":
        return management_members(inp, end, n), Period.month(end)
    if pack == "pack_principal_quarterly":
        return principal_quarterly_members(inp, end, principals, n, as_of), Period.year_to_date(end)
    if pack == "pack_principal_monthly":
        return principal_monthly_members(inp, end, n, principals), Period.year_to_date(end)
    raise ValueError(f"unknown pack {pack!r}; expected one of {PACKS}")


def run_pack(
    inp: Inputs, pack: str, end: date, path: str, principals=None, n: int = config.DEFAULT_N,
    as_of: datetime = config.DEFAULT_AS_OF, fmt: str = "parquet",
) -> DataFrame:
    """Build a named pack over shared inputs and write it with its manifest; returns the manifest."""
    members, period = pack_members(inp, pack, end, principals, n, as_of)
    if pack == "pack_principal_monthly" and principals is None:
        principals = active_principals()
    return write_report_pack(inp.spark, members, path, period, chosen_principals(inp, principals), fmt)

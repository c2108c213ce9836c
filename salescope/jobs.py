"""Runnable jobs: each takes a session and a snapshot folder and returns a DataFrame.

A snapshot folder holds one Parquet export per table (``ledger.parquet``,
``raw_opportunities.parquet``, ...). Jobs run their report with the default
parameters of ``salescope.config``: the period January..September 2025, its
quarter July..September, all principals, N = 10 and sample ages measured at
2025-10-01. Jobs that store tables write under a fresh folder inside the
cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope import config, refresh
from salescope.operators import ledger as ledger_ops
from salescope.operators import names
from salescope.operators import opportunities as opp
from salescope.operators.pricing import latest_purchase_price as _latest_price
from salescope.operators.visits import visit_counts as _visit_counts
from salescope.period import Period
from salescope.plans import (
    buying_rhythm,
    churn,
    contacts,
    conversions,
    cross_sell,
    customers,
    drilldown,
    forecast,
    lots,
    margins,
    packs,
    pipeline,
    pipeline_history,
    retention,
    samples,
    stages,
    trends,
    win_scores,
)
from salescope.session import run_folder, ship_package, snapshot_folder
from salescope.sources import ingest
from salescope.sources.tables import Tables
from salescope.workspace import Inputs

PERIOD = Period(config.DEFAULT_START, config.DEFAULT_END)
QUARTER = Period.quarter_ending(config.DEFAULT_END)
END = config.DEFAULT_END


def _inputs(spark: SparkSession, base_dir: str, shared: bool = False) -> Inputs:
    return Inputs(Tables(spark, base_dir), shared=shared)


# -- ingestion ---------------------------------------------------------------------------------


def ingest_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    out = snapshot_folder(spark, base_dir)
    return ingest.ingest_ledger(spark, f"{base_dir}/ledger.parquet", f"{out}/ledger", f"{out}/ledger_quarantine")


def ingest_opportunities(spark: SparkSession, base_dir: str) -> DataFrame:
    out = snapshot_folder(spark, base_dir)
    return ingest.ingest_opportunities(spark, f"{base_dir}/raw_opportunities.parquet", f"{out}/raw_opportunities")


def ingest_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    out = snapshot_folder(spark, base_dir)
    return ingest.ingest_purchases(spark, f"{base_dir}/purchases.parquet", f"{out}/purchases")


def ingest_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    out = snapshot_folder(spark, base_dir)
    return ingest.ingest_visits(spark, f"{base_dir}/visits.parquet", f"{out}/visits")


# -- base views --------------------------------------------------------------------------------


def sales_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.sales(Tables(spark, base_dir).ledger)


def budget_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.budget(Tables(spark, base_dir).ledger)


def status_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return opp.status_lookup(Tables(spark, base_dir).raw_opportunities)


def clean_opportunities(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'clean_opportunities')}/opportunities"
    opp.clean_opportunities(Tables(spark, base_dir).raw_opportunities).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedup_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return opp.dedup_rule_counts(Tables(spark, base_dir).raw_opportunities)


def latest_purchase_price(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'latest_purchase_price')}/latest_price"
    _latest_price(Tables(spark, base_dir).purchases).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def principal_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The principal list is a fixed dimension (one row per supplier), so one ordered window is fine."""
    p = Tables(spark, base_dir).principals.select("principal").where(F.col("principal").isNotNull()).distinct()
    return p.select(F.row_number().over(Window.orderBy("principal")).cast("int").alias("position"), "principal")


def data_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.data_freshness(ledger_ops.sales(Tables(spark, base_dir).ledger))


def shorten_customer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return names.shorten_customer_names(t.ledger, t.name_noise)


def alias_principals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return names.alias_principals(t.principals, t.principal_aliases)


def format_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return names.format_values(ledger_ops.lifetime_totals(ledger_ops.sales(Tables(spark, base_dir).ledger)))


def display_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-growth report as display text: shortened customer names and money columns formatted."""
    inp = _inputs(spark, base_dir)
    report = customers.top_growth_customers(inp.sales, inp.visits, END)
    money_cols = ["usd_y4", "usd_y3", "usd_y2", "usd_y1", "usd_y0", "delta"]
    return names.display_table(report, inp.tables.name_noise, inp.tables.principal_aliases, money_columns=money_cols)


def customer_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_ops.first_purchase(ledger_ops.sales(Tables(spark, base_dir).ledger))


def visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _visit_counts(_inputs(spark, base_dir).visits, END)


# -- customer reports --------------------------------------------------------------------------


def customer_movement_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_movement_classes(_inputs(spark, base_dir).sales, PERIOD)


def sales_budget_attainment_by_principal(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.sales_budget_attainment_by_principal(Tables(spark, base_dir).ledger, PERIOD)


def top_growth_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return customers.top_growth_customers(inp.sales, inp.visits, END)


def top_decline_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return customers.top_decline_customers(inp.sales, inp.visits, END)


def dormant_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return customers.dormant_customers(inp.sales, inp.visits, END)


def reactivation_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per principal, customers returning in 2025 by months away since their last earlier sale."""
    return customers.reactivation_gaps(_inputs(spark, base_dir).sales, PERIOD)


def customers_declining(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customers_declining(_inputs(spark, base_dir).sales, PERIOD)


def customers_lost(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customers_lost(_inputs(spark, base_dir).sales, PERIOD)


def customers_growing(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customers_growing(_inputs(spark, base_dir).sales, PERIOD)


def customers_reactivated(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customers_reactivated(_inputs(spark, base_dir).sales, PERIOD)


def customers_new(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customers_new(_inputs(spark, base_dir).sales, PERIOD)


# -- pipeline reports --------------------------------------------------------------------------


def opportunities_due(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline.opportunities_due(_inputs(spark, base_dir).clean, END)


def opportunities_due_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline.opportunities_due(_inputs(spark, base_dir).clean, END, by_customer=True)


def opportunities_created(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline.opportunities_created(_inputs(spark, base_dir).clean, PERIOD)


def opportunities_won(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline.opportunities_won(_inputs(spark, base_dir).clean, PERIOD)


def opportunities_created_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline.opportunities_created(_inputs(spark, base_dir).clean, PERIOD, by_customer=True)


def opportunities_won_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline.opportunities_won(_inputs(spark, base_dir).clean, PERIOD, by_customer=True)


def new_projects_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline.new_projects_yoy(_inputs(spark, base_dir).clean, PERIOD)


def pipeline_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per principal and quarter of 2025 (to September): projects created and their current stage."""
    return pipeline.pipeline_funnel(_inputs(spark, base_dir).clean, PERIOD)


def open_opportunities(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return pipeline.open_opportunities(inp.clean, inp.latest_price, PERIOD)


def open_stage_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline.open_stage_mix(_inputs(spark, base_dir).clean, PERIOD)


def projects_opened(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return pipeline.projects_opened(inp.clean, inp.latest_price, PERIOD)


def lost_projects_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return pipeline.lost_projects_mix(_inputs(spark, base_dir).clean, PERIOD)


def rejected_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return pipeline.rejected_projects(inp.clean, inp.latest_price, PERIOD)


def product_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return pipeline.product_watchlist(inp.clean, inp.latest_price)


def actives_opened_in_month(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return pipeline.actives_opened_in_month(inp.clean, inp.latest_price, END)


def single_product_opportunities(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return pipeline.single_product_opportunities(inp.clean, inp.latest_price)


# -- samples -----------------------------------------------------------------------------------


def sample_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return samples.sample_status_summary(inp.clean, inp.raw, PERIOD)


def sample_wait_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return samples.sample_wait_aging(inp.clean, inp.raw, PERIOD)


def sample_sent_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return samples.sample_sent_aging(inp.clean, inp.raw, PERIOD)


def approx_sample_wait_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return samples.approx_sample_wait_quantiles(_inputs(spark, base_dir).clean, PERIOD)


# -- trends and conversions --------------------------------------------------------------------


def purchases_vs_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.purchases_vs_budget(Tables(spark, base_dir).purchases, PERIOD)


def purchases_three_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.purchases_three_year(Tables(spark, base_dir).purchases, PERIOD)


def sales_three_year_vs_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.sales_three_year_vs_budget(Tables(spark, base_dir).ledger, PERIOD)


def converted_products(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = _inputs(spark, base_dir)
    return conversions.converted_products(inp.sales, inp.latest_price, PERIOD)


def conversions_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversions.conversions_by_quarter(_inputs(spark, base_dir).sales, PERIOD)


def won_opportunity_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per won cleaned opportunity, the kg and USD its customer bought of its product group from the close month on."""
    inp = _inputs(spark, base_dir)
    return conversions.won_opportunity_sales(inp.clean, inp.sales)


def approx_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buying customers per principal and month (HyperLogLog++, 2% error)."""
    s = ledger_ops.sales(Tables(spark, base_dir).ledger)
    return (
        s.where(F.col("principal").isNotNull() & F.col("customer").isNotNull())
        .groupBy("principal", "month_start")
        .agg(F.approx_count_distinct("customer", 0.02).cast("double").alias("customers_est"))
    )


def customer_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per quarter of first sale: customers still buying in each later quarter, and how much."""
    return retention.customer_retention_cohorts(_inputs(spark, base_dir).sales)


def sales_margin_at_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margin per principal, product group and month at the purchase price of each invoice day."""
    inp = _inputs(spark, base_dir)
    return margins.sales_margin_at_cost(inp.sales, inp.tables.purchases)


def stage_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per principal and CRM status: projects that entered it, went further or sit there, and how long they stay."""
    inp = _inputs(spark, base_dir)
    return stages.stage_progression(inp.clean, inp.tables.status_changes)


def sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly kg of every product group for the twelve months after September 2025, with a backtest."""
    return forecast.sales_forecast(_inputs(spark, base_dir).sales, END)


def sales_after_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contact type and year: contacts, how many a sale follows within 90 days, and what they sold."""
    inp = _inputs(spark, base_dir)
    return contacts.sales_after_contacts(inp.visits, inp.ledger)


def cross_sell_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, five product groups it has never bought that buyers of its products buy most often."""
    return cross_sell.cross_sell_candidates(_inputs(spark, base_dir).sales)


def open_project_win_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance of being won and expected value of every open project, with last year's closed ones as a test."""
    return win_scores.open_project_win_scores(_inputs(spark, base_dir).clean, config.DEFAULT_AS_OF)


def refresh_reporting_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the tables that every report reads; returns their row counts."""
    return refresh.refresh_reporting_base(Tables(spark, base_dir), f"{snapshot_folder(spark, base_dir)}/reporting_base")


def unmatched_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names in each export that the reports' joins miss, with the spelling that was probably meant."""
    t = Tables(spark, base_dir)
    customers_sold = ledger_ops.sales(t.ledger).select("customer")
    checks = {
        "raw_opportunities.product_group": (t.raw_opportunities, t.purchases.select("product_group")),
        "raw_opportunities.customer": (t.raw_opportunities, customers_sold),
        "visits.customer": (t.visits, customers_sold),
        "ledger.principal": (t.ledger, t.principals),
        "raw_opportunities.principal": (t.raw_opportunities, t.principals),
        "purchases.principal": (t.purchases, t.principals),
    }
    found = (
        names.unmatched_names(checked.select(source.split(".")[1]), known, source)
        for source, (checked, known) in checks.items()
    )
    return reduce(DataFrame.unionByName, found)


def margin_by_purchase_lot(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each purchased lot earned, and what is left of it, with goods sold in the order they were bought."""
    t = Tables(spark, base_dir)
    return lots.margin_by_purchase_lot(t.ledger, t.purchases)


def pipeline_at_month_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open projects per principal and status at every month end from January 2019 on."""
    inp = _inputs(spark, base_dir)
    return pipeline_history.pipeline_at_month_ends(inp.clean, inp.tables.status_changes, config.HISTORY_START, END)


def subtotals_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, last year's and budget, with subtotals from the whole company down to product groups."""
    return drilldown.subtotals_by_segment(Tables(spark, base_dir).ledger, PERIOD)


def sales_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each principal's change in sales since last year by price, volume, mix, and business gained and lost."""
    return drilldown.sales_change_drivers(_inputs(spark, base_dir).sales, PERIOD)


def reorders_due(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers that should have reordered a product group by now, by their own rhythm."""
    return buying_rhythm.reorders_due(Tables(spark, base_dir).ledger, config.DEFAULT_AS_OF.date())


def customer_churn_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each active customer buys nothing in the next twelve months, with last year's as a test."""
    return churn.customer_churn_scores(_inputs(spark, base_dir).sales, END)


def sales_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of steady monthly kg of every customer, and by how much each differs from the one before."""
    ship_package(spark)
    return buying_rhythm.sales_level_shifts(_inputs(spark, base_dir).sales, END)


# -- packs -------------------------------------------------------------------------------------


def _pack(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A named pack's manifest, written under a fresh run folder."""
    return packs.run_pack(_inputs(spark, base_dir, shared=True), name, END, run_folder(spark, name))


def pack_management(spark: SparkSession, base_dir: str) -> DataFrame:
    return packs.member_counts(_pack(spark, base_dir, "pack_management"))


def pack_principal_quarterly(spark: SparkSession, base_dir: str) -> DataFrame:
    return packs.member_counts(_pack(spark, base_dir, "pack_principal_quarterly"))


def pack_principal_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return packs.member_counts(_pack(spark, base_dir, "pack_principal_monthly"))


def pack_period_and_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report over the whole period and, where that makes sense, over its closing quarter as well."""
    inp = _inputs(spark, base_dir, shared=True)
    return packs.run_windowed_pack(inp, PERIOD, run_folder(spark, "pack_period_and_quarter"))


CUSTOM_SELECTION = (
    "top_growth_customers", "opportunities_due", "sample_status_summary", "sales_three_year_vs_budget",
    "customers_growing", "open_opportunities", "converted_products",
)


def pack_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    """A custom pack of seven reports over January..September 2025, in the fixed report order."""
    inp = _inputs(spark, base_dir, shared=True)
    return packs.run_custom_pack(inp, CUSTOM_SELECTION, PERIOD, run_folder(spark, "pack_custom"))


def write_report_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """The management pack written as Parquet under a fresh run folder; returns its manifest."""
    return _pack(spark, base_dir, "pack_management")

"""Opportunity pipeline reports over the cleaned CRM table.

Management reports rank per BU group; principal reports filter on the chosen
principals and optionally on an application group. Repriced reports value
each line at the latest purchase cost of its product group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope import config
from salescope.functions.expressions import application_group, share, sorted_join, truncate
from salescope.operators.pricing import USD, reprice
from salescope.operators.ranking import top_k, with_total
from salescope.period import Period, created_by, in_year
from salescope.plans.common import DEC, Once, alone, principal_filter, with_bu_group

def _line_order(measure: str) -> list:
    """Largest ``measure`` first (NULL last), then the opportunity id, then the rest of the key as tie-break."""
    return [
        F.col(measure).desc_nulls_last(),
        F.col("opportunity_id").asc(),
        F.col("project").asc(),
        F.col("final_customer").asc_nulls_first(),
        F.col("product_group").asc(),
    ]


def _not_canceled() -> Column:
    return ~F.col("status").eqNullSafe(F.lit(config.CANCELED))


def _open() -> Column:
    return F.col("stage") == F.lit("open")


def _management_lines(rows: DataFrame, n: int, with_close: bool) -> DataFrame:
    cols = ["principal", "customer", "product_group", "project"]
    if with_close:
        cols.append("expected_close_at")
    cols += ["value_usd", "kg", "opportunity_id"]
    out = with_total(
        with_bu_group(rows),
        _line_order("value_usd"),
        n,
        columns=cols,
        measures=["value_usd", "kg"],
        per=["bu_group"],
        types={"value_usd": DEC, "kg": DEC},
    )
    return out.select("bu_group", "rank", "is_total", *cols[:-3], "value_usd", "kg", "n_rows", "opportunity_id")


def _management_by_customer(rows: DataFrame, n: int, with_close: bool = False) -> DataFrame:
    """Roll-up per (BU group, customer) with joined principals, product groups and projects.

    Customers are ranked on their sums first; the text lists are then built
    only for the N kept per group, all three in one pass over their lines, so
    no list is gathered for a customer that is not shown.
    The n_rows of the total counts lines before the roll-up, NULL customers
    included; its sums cover lines with a customer only. ``with_close`` adds the
    latest expected close of each customer's lines.
    """
    grouped = with_bu_group(rows)
    named = grouped.where(F.col("customer").isNotNull())
    per = named.groupBy("bu_group", "customer").agg(
        F.coalesce(F.sum("value_usd"), F.lit(0).cast(DEC)).alias("value_usd"),
        F.coalesce(F.sum("kg"), F.lit(0).cast(DEC)).alias("kg"),
        F.max("expected_close_at").alias("expected_close_at"),
    )
    top = top_k(per, [F.col("value_usd").desc(), F.col("customer").asc()], n, per=["bu_group"])
    texts = named.select("bu_group", "customer", "principal", "product_group", "project")
    lines = (
        texts.join(top, ["bu_group", "customer"])
        .groupBy(*top.columns)
        .agg(
            sorted_join("principal", ", ").alias("principals"),
            sorted_join("product_group", ", ").alias("product_groups"),
            sorted_join("project", "/ ").alias("projects"),
        )
        .select(
            "bu_group", F.col("rank").cast("int"), F.lit(False).alias("is_total"), "customer",
            "principals", "product_groups", "projects", "expected_close_at",
            F.col("value_usd").cast(DEC), F.col("kg").cast(DEC), F.lit(None).cast("long").alias("n_rows"),
        )
    )
    has_customer = F.col("customer").isNotNull()
    tot = (
        grouped.groupBy("bu_group")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.when(has_customer, F.col("value_usd"))).alias("value_usd"),
            F.sum(F.when(has_customer, F.col("kg"))).alias("kg"),
        )
        .select(
            "bu_group",
            F.lit(None).cast("int").alias("rank"),
            F.lit(True).alias("is_total"),
            F.lit(None).cast("string").alias("customer"),
            F.lit(None).cast("string").alias("principals"),
            F.lit(None).cast("string").alias("product_groups"),
            F.lit(None).cast("string").alias("projects"),
            F.lit(None).cast("timestamp_ntz").alias("expected_close_at"),
            F.coalesce(F.col("value_usd"), F.lit(0)).cast(DEC).alias("value_usd"),
            F.coalesce(F.col("kg"), F.lit(0)).cast(DEC).alias("kg"),
            F.col("n_rows").cast("long"),
        )
    )
    out = lines.unionByName(tot)
    return out if with_close else out.drop("expected_close_at")


def due_rows(clean: DataFrame, end: date) -> DataFrame:
    return clean.where(_open() & in_year("expected_close_at", end.year))


def created_rows(clean: DataFrame, period: Period, use_period: bool = False) -> DataFrame:
    p = period if use_period else Period.month(period.end)
    return clean.where(p.timestamps("created_at", [p.year]))


def won_rows(clean: DataFrame, period: Period, use_period: bool = False) -> DataFrame:
    p = period if use_period else Period.month(period.end)
    return clean.where((F.col("stage") == F.lit("won")) & p.timestamps("closed_at", [p.year]))


def opportunities_due(
    clean: DataFrame, end: date, n: int = config.DEFAULT_N, by_customer: bool = False, once: Once = alone
) -> DataFrame:
    """Per BU group, open opportunities expected to close in the end month's year."""
    rows = once(due_rows, clean, end)
    return _management_by_customer(rows, n) if by_customer else _management_lines(rows, n, with_close=True)


def opportunities_created(
    clean: DataFrame, period: Period, n: int = config.DEFAULT_N, use_period: bool = False, by_customer: bool = False,
    once: Once = alone,
) -> DataFrame:
    """Per BU group, opportunities of any status created in the end month (or the period)."""
    rows = once(created_rows, clean, period, use_period)
    return _management_by_customer(
        rows, n, with_close=True
    ) if by_customer else _management_lines(rows, n, with_close=True)


def opportunities_won(
    clean: DataFrame, period: Period, n: int = config.DEFAULT_N, use_period: bool = False, by_customer: bool = False,
    once: Once = alone,
) -> DataFrame:
    """Per BU group, won opportunities closed in the end month (or the period)."""
    rows = once(won_rows, clean, period, use_period)
    return _management_by_customer(rows, n) if by_customer else _management_lines(rows, n, with_close=False)


# -- principal reports ------------------------------------------------------------------------


def new_projects_yoy(clean: DataFrame, period: Period, principals=None, app_group=None) -> DataFrame:
    """Count and truncated kg of non-canceled projects created in the period, Y-1 and Y."""
    y = period.year
    rows = clean.where(
        principal_filter(principals)
        & _not_canceled()
        & application_group("application", app_group)
        & period.timestamps("created_at", [y - 1, y])
    )
    per = rows.groupBy(F.year("created_at").alias("year")).agg(
        F.count(F.lit(1)).alias("projects"), F.sum("kg").alias("kg")
    )
    years = clean.sparkSession.createDataFrame([(y - 1,), (y,)], "year int")
    return (
        years.join(per, "year", "left")
        .select(
            F.col("year").cast("int"),
            F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("projects"),
            truncate(F.coalesce(F.col("kg"), F.lit(0))).alias("kg"),
        )
    )


def open_rows(clean: DataFrame, period: Period, principals=None, due_in_y: bool = False, app_group=None) -> DataFrame:
    cond = _open() & principal_filter(principals) & created_by("created_at", period) & application_group(
        "application", app_group
    )
    if due_in_y:
        cond = cond & in_year("expected_close_at", period.year)
    return clean.where(cond)


def _repriced_table(rows: DataFrame, latest_price: DataFrame, n: int | None, cols: list[str]) -> DataFrame:
    priced = reprice(rows, latest_price)
    out = with_total(
        priced, _line_order("kg"), n, columns=cols, measures=["kg", "usd"], types={"kg": DEC, "usd": USD}
    )
    return out


def open_opportunities(
    clean: DataFrame, latest_price: DataFrame, period: Period, principals=None, due_in_y: bool = False,
    app_group=None, n: int = config.DEFAULT_N,
) -> DataFrame:
    """Open opportunities up to the cutoff, repriced at latest cost, top N by kg, with total."""
    rows = open_rows(clean, period, principals, due_in_y, app_group)
    cols = ["opportunity_id", "customer", "product_group", "project", "kg", "usd", "expected_close_at"]
    out = _repriced_table(rows, latest_price, n, cols)
    return out.select("rank", "is_total", *cols, "n_rows")


def open_stage_mix(clean: DataFrame, period: Period, principals=None, due_in_y: bool = False) -> DataFrame:
    """Share of each open stage label among the principals' opportunities (no cutoff)."""
    cond = principal_filter(principals) & F.col("status_label").isin(list(config.OPEN_LABELS))
    if due_in_y:
        cond = cond & in_year("expected_close_at", period.year)
    return _label_shares(clean.where(cond), config.OPEN_LABELS)


def _label_shares(rows: DataFrame, labels) -> DataFrame:
    counts = rows.groupBy("status_label").agg(F.count(F.lit(1)).alias("n"))
    spark = rows.sparkSession
    cats = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "status_label string, _order int")
    joined = cats.join(counts, "status_label", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    total = F.sum("n").over(Window.partitionBy())
    return joined.withColumn("share", share(F.col("n"), total)).orderBy("_order").select("status_label", "n", "share")


def projects_opened(
    clean: DataFrame, latest_price: DataFrame, period: Period, principals=None, app_group=None,
    n: int = config.DEFAULT_N,
) -> DataFrame:
    """Non-canceled projects created in the period of Y, repriced, top N by kg, with total."""
    rows = clean.where(
        principal_filter(principals)
        & _not_canceled()
        & application_group("application", app_group)
        & period.timestamps("created_at", [period.year])
    )
    cols = ["opportunity_id", "customer", "product_group", "project", "status_label", "kg", "usd", "expected_close_at"]
    out = _repriced_table(rows, latest_price, n, cols)
    return out.select("rank", "is_total", *cols, "n_rows")


def lost_rows(clean: DataFrame, period: Period, principals=None, app_group=None) -> DataFrame:
    return clean.where(
        principal_filter(principals)
        & F.col("status").isin([config.CANCELED, config.REJECTED])
        & application_group("application", app_group)
        & period.timestamps("closed_at", [period.year])
    )


def lost_projects_mix(clean: DataFrame, period: Period, principals=None, app_group=None) -> DataFrame:
    """Count and share of canceled and rejected projects closed in the period."""
    return _label_shares(lost_rows(clean, period, principals, app_group), config.LOST_LABELS)


def rejected_projects(
    clean: DataFrame, latest_price: DataFrame, period: Period, principals=None, app_group=None,
    n: int = config.DEFAULT_N,
) -> DataFrame:
    """Rejected projects closed in the period with reasons, repriced, top N by kg, with total."""
    rows = lost_rows(clean, period, principals, app_group).where(F.col("status") == F.lit(config.REJECTED))
    cols = ["opportunity_id", "customer", "product_group", "kg", "usd", "status_reason"]
    out = _repriced_table(rows, latest_price, n, cols)
    return out.select("rank", "is_total", *cols, "n_rows")


def product_watchlist(
    clean: DataFrame, latest_price: DataFrame, products=config.WATCHED_PRODUCT_GROUPS, by_product: bool = False
) -> DataFrame:
    """Open opportunities for watched product groups in household and I&I applications, all rows."""
    rows = clean.where(
        _open() & F.col("product_group").isin(list(products)) & application_group("application", 1)
    )
    if by_product:
        priced = reprice(rows, latest_price)
        per = priced.groupBy("product_group").agg(
            sorted_join("project", "/ ").alias("project"),
            F.sum("kg").cast(DEC).alias("kg"),
            F.sum("usd").cast(USD).alias("usd"),
            F.max("expected_close_at").alias("expected_close_at"),
        )
        out = with_total(
            per, [F.col("kg").desc_nulls_last(), F.col("product_group").asc()], None,
            columns=["product_group", "project", "kg", "usd", "expected_close_at"], measures=["kg", "usd"],
            always=True, types={"kg": DEC, "usd": USD},
        )
        return out.select("rank", "is_total", "product_group", "project", "kg", "usd", "expected_close_at", "n_rows")
    cols = ["opportunity_id", "product_group", "project", "kg", "usd", "expected_close_at"]
    priced = reprice(rows, latest_price)
    out = with_total(priced, _line_order("kg"), None, columns=cols, measures=["kg", "usd"], always=True,
                     types={"kg": DEC, "usd": USD})
    return out.select("rank", "is_total", *cols, "n_rows")


def active_principals(column: str = "principal", prefix: str = config.ACTIVE_PRINCIPAL_PREFIX) -> Column:
    return F.col(column).startswith(prefix)


def actives_opened_in_month(
    clean: DataFrame, latest_price: DataFrame, end: date, principals=None, app_group=1, n: int = config.DEFAULT_N
) -> DataFrame:
    """Non-canceled projects of the fixed principal set and one application group created in the end month."""
    month = Period.month(end)
    base = clean.where(active_principals()) if principals is None else clean
    return projects_opened(base, latest_price, month, principals, app_group, n)


def single_product_opportunities(
    clean: DataFrame, latest_price: DataFrame, product: str = config.SINGLE_PRODUCT_GROUP, app_group=1,
    n: int = config.DEFAULT_N,
) -> DataFrame:
    """Open opportunities for one product group in one application group, no date or principal filter."""
    rows = clean.where(
        _open() & (F.col("product_group") == F.lit(product)) & application_group("application", app_group)
    )
    cols = ["opportunity_id", "customer", "product_group", "project", "status_label", "kg", "usd", "expected_close_at"]
    out = _repriced_table(rows, latest_price, n, cols)
    return out.select("rank", "is_total", *cols, "n_rows")


def pipeline_funnel(clean: DataFrame, period: Period, principals=None) -> DataFrame:
    """Per principal and quarter of creation in Y: projects created and where they stand now.

    Counts the cleaned opportunities created in the period's year up to the
    end month by their current stage: still open, won, canceled, rejected
    (NULL or unknown status in none of them). win_rate is won over all closed
    projects (won, canceled, rejected) as a truncated percentage, NULL when none
    is closed. One grouped aggregate; quarters without projects are absent.
    """
    ytd = Period.year_to_date(period.end)
    rows = clean.where(principal_filter(principals) & ytd.timestamps("created_at", [ytd.year]))
    per = rows.groupBy("principal", F.quarter("created_at").alias("quarter")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(F.col("stage") == "open").alias("open"),
        F.count_if(F.col("stage") == "won").alias("won"),
        F.count_if(F.col("stage") == "canceled").alias("canceled"),
        F.count_if(F.col("stage") == "rejected").alias("rejected"),
    )
    closed = F.col("won") + F.col("canceled") + F.col("rejected")
    return per.select(
        "principal", F.col("quarter").cast("int"), "created", "open", "won", "canceled", "rejected",
        F.when(closed > 0, (F.col("won").cast("double") / closed.cast("double") * 100).cast("int")).alias("win_rate"),
    )

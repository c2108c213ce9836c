"""Report packs equal their members run alone; ingestion reruns replace; CSV exports read like Parquet."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salescope import jobs
from salescope.operators.ledger import monthly_sums
from salescope.operators.opportunities import clean_opportunities
from salescope.plans import packs
from salescope.period import Period
from salescope.plans.pipeline import open_stage_mix, opportunities_created, opportunities_due
from salescope.plans.trends import sales_three_year_vs_budget
from salescope.sources import ingest
from salescope.publishing import published_folder
from salescope.session import run_folder
from salescope.sources.schemas import SCHEMAS
from salescope.sources.tables import Tables, read_csv_export, read_table
from salescope.workspace import Inputs
from tests.helpers import opportunity_lines, rows_of
from tests.test_plans import plan_text

END = dt.date(2025, 9, 1)


def test_management_pack_counts_equal_members(spark, small):
    counts = {r.member: r.n_rows for r in jobs.pack_management(spark, small).collect()}
    alone = packs.management_members(Inputs(Tables(spark, small)), END)
    assert counts == {name: df.count() for name, df in alone.items()}


def test_custom_pack_keeps_fixed_order(spark, small):
    out = jobs.pack_custom(spark, small).orderBy("position").collect()
    names = [r.member for r in out]
    assert names == [n for n in packs.CUSTOM_ORDER if n in set(jobs.CUSTOM_SELECTION)]
    inp = Inputs(Tables(spark, small))
    empty = packs.custom_members(inp, [], Period.year_to_date(END))
    assert empty == {}


def test_written_pack_and_manifest(spark):
    """A rerun replaces the whole set; line breaks in texts don't add to the counts."""
    folder = run_folder(spark, "test_pack")
    tables = {
        n: spark.createDataFrame([(n, "two\nlines"), (n, None)], "a string, b string") for n in ("first", "second")
    }
    for fmt, members in (("parquet", tables), ("csv", {"second": tables["second"]})):
        manifest = packs.write_report_pack(spark, members, folder, Period.month(END), ["A", "B"], fmt).collect()
        assert {r.table_name: r.n_rows for r in manifest} == {name: 2 for name in members}
        assert all(r.principals == ["A", "B"] and r.period_start == r.period_end == END for r in manifest)
        current = published_folder(spark, folder)
        assert sorted(
            n for n in os.listdir(current.removeprefix("file:")) if not n.startswith(".")
        ) == sorted(["_manifest", *members])
    assert packs.write_report_pack(spark, {}, folder, Period.month(END), []).count() == 0


def test_manifest_lists_the_principals_a_choice_stands_for(spark, small):
    inp = Inputs(Tables(spark, small))
    everyone = sorted(r.principal for r in inp.tables.principals.collect())
    assert packs.chosen_principals(inp) == everyone
    assert packs.chosen_principals(inp, ["B", "A", "B"]) == ["A", "B"]
    assert packs.chosen_principals(inp, packs.active_principals()) == [p for p in everyone if p.startswith("LUMARA")]


def test_members_on_monthly_sums_equal_reports_on_the_ledger(spark, small):
    """Sales reports give the same rows and types on the stored monthly sums as on the ledger itself."""
    shared, alone = (Inputs(Tables(spark, small), shared=flag) for flag in (True, False))
    alone.clean, alone.latest_price = shared.clean, shared.latest_price
    options = {"principals": ["LUMARA BV"], "products": True, "app_group": 1}
    sales_reports = [
        (name, window)
        for name, window in packs.WINDOWED
        if name.startswith(("top_", "dormant", "customers_", "sales_", "converted"))
    ]
    period = Period.year_to_date(END)
    members, expected = (packs.windowed_members(inp, sales_reports, period, **options) for inp in (shared, alone))
    assert list(members) == sales_reports
    for name, table in members.items():
        assert table.dtypes == expected[name].dtypes, name
        assert rows_of(table) == rows_of(expected[name]), name


def test_windows_are_kept_apart(spark, small):
    inp = Inputs(Tables(spark, small), shared=True)
    chosen = [("sales_three_year_vs_budget", "period"), ("sales_three_year_vs_budget", "quarter")]
    chosen += [("open_stage_mix_full", "none"), ("open_stage_mix_due", "none")]
    whole, quarter, full, due = (rows_of(t) for t in packs.windowed_members(inp, chosen, Period.year_to_date(END)).values())
    assert quarter == rows_of(sales_three_year_vs_budget(inp.ledger, Period.quarter_ending(END))) != whole
    assert full == rows_of(open_stage_mix(inp.clean, Period.year_to_date(END))) and full != due
    counts = packs.run_windowed_pack(inp, Period.year_to_date(END), run_folder(spark, "test_pack"), chosen).collect()
    assert sorted((r.member, r.window) for r in counts) == sorted(chosen)


def test_inputs_are_built_only_when_used(spark, small):
    inp = Inputs(Tables(spark, small), shared=True)
    packs.custom_members(inp, ["customers_growing"], Period.year_to_date(END))
    assert "clean" not in vars(inp) and "latest_price" not in vars(inp)


def test_reports_read_only_what_they_need_of_shared_inputs(spark, small):
    inp = Inputs(Tables(spark, small), shared=True)
    text = plan_text(sales_three_year_vs_budget(inp.ledger, Period.year_to_date(END)))
    schemas = [part.splitlines()[0] for part in text.split("ReadSchema: ")[1:]]
    assert schemas and all("customer" not in schema for schema in schemas)


def test_ingest_rerun_replaces(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{small}/ledger.parquet"
    first = ingest.ingest_ledger(spark, src, f"{folder}/ledger", f"{folder}/bad").count()
    second = ingest.ingest_ledger(spark, src, f"{folder}/ledger", f"{folder}/bad").count()
    assert first == second == spark.read.parquet(src).where("movement_type IS NOT NULL").count()


def test_quarantine_gets_invalid_rows(spark):
    from tests.helpers import ledger_rows

    rows = ledger_rows(spark, [{"month": 13}, {"year": 1800}, {"movement_type": None}, {"month": 5}])
    valid, bad = ingest.split_ledger(rows)
    assert valid.count() == 1
    assert sorted(r.reason for r in bad.collect()) == ["invalid month", "invalid year", "null movement_type"]


@pytest.mark.parametrize("table", sorted(SCHEMAS))
def test_csv_export_reads_like_parquet(spark, small, table):
    """Exports with a leading unnamed index column and whole numbers written as floats, as the exporting tool does."""
    folder = run_folder(spark, "test_csv")
    rows = read_table(spark, f"{small}/{table}.parquet", table)
    whole = [f.name for f in rows.schema if f.dataType.typeName() in ("integer", "long")]
    exported = rows.withColumns({c: F.concat(F.col(c).cast("string"), F.lit(".0")) for c in whole})
    exported = exported.select(F.monotonically_increasing_id().cast("string").alias(""), "*")
    exported.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{folder}/{table}.csv")
    assert rows_of(read_csv_export(spark, f"{folder}/{table}.csv", table)) == rows_of(rows)


def test_approximate_distinct_customers_within_five_percent(spark, medium):
    est = jobs.approx_active_customers(spark, medium)
    sales = jobs.sales_ledger(spark, medium).where("principal IS NOT NULL AND customer IS NOT NULL")
    exact = sales.groupBy("principal", "month_start").agg(F.count_distinct("customer").alias("exact"))
    joined = est.join(exact, ["principal", "month_start"], "full").collect()
    assert all(r.exact is not None and r.customers_est is not None for r in joined)
    within = sum(abs(r.customers_est - r.exact) <= 0.05 * r.exact for r in joined)
    assert within >= 0.95 * len(joined)


def test_approximate_wait_quantiles_within_one_percent_of_rank(spark, medium):
    from salescope.functions.expressions import age_days
    from salescope.plans import samples
    from salescope import config

    inp = Inputs(Tables(spark, medium))
    period = Period.year_to_date(END)
    got = {r.bu_group: r for r in jobs.approx_sample_wait_quantiles(spark, medium).collect()}
    side = samples.clean_side(inp.clean, period).where(F.col("sample_status") == config.SAMPLE_AWAITING_STOCK)
    ages = side.select("bu_group", age_days("created_at", config.DEFAULT_AS_OF).alias("age")).collect()
    for group, r in got.items():
        values = sorted(a.age for a in ages if a.bu_group == group)
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_empty_custom_selection_gives_no_rows(spark, small):
    inp = Inputs(Tables(spark, small))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = packs.run_custom_pack(inp, [], Period.year_to_date(END), folder)
    assert out.count() == 0 and out.columns == ["position", "member", "n_rows"]


def test_application_groups_overlap_and_drop(spark):
    from salescope.plans.common import with_application_groups

    df = spark.createDataFrame(
        [("I&I - LAUNDRY",), ("HAIR CARE - SHAMPOO",), ("HOUSEHOLD - HAIR CARE",), ("FOOD",), (None,)],
        "application string",
    )
    got = sorted((r.application, r.app_group) for r in with_application_groups(df).collect())
    assert got == [("HAIR CARE - SHAMPOO", 2), ("HOUSEHOLD - HAIR CARE", 1), ("HOUSEHOLD - HAIR CARE", 2),
                   ("I&I - LAUNDRY", 1)]


def test_stored_ledger_has_few_files_for_each_year(spark, small):
    """However many tasks read the export, a year's rows come together before they are written."""
    folder = run_folder(spark, "test_ingest")
    Tables(spark, small).ledger.repartition(12).write.parquet(f"{folder}/ledger.parquet")
    stored = ingest.ingest_ledger(spark, f"{folder}/ledger.parquet", f"{folder}/stored", f"{folder}/bad")
    assert len(stored.inputFiles()) == stored.select("year").distinct().count()


def assert_dealt_before_summed(df):
    """Rows are dealt by group into parts of a given number before any task sums them."""
    lines = plan_text(df).splitlines()
    dealt = next(i for i, line in enumerate(lines) if "REPARTITION_BY_NUM" in line)
    assert all(i < dealt for i, line in enumerate(lines) if "HashAggregate" in line)


def test_monthly_sums_hold_one_part_of_the_groups(spark, small):
    assert_dealt_before_summed(monthly_sums(Tables(spark, small).ledger))


def test_first_purchases_hold_one_part_of_the_pairs(spark, small):
    assert_dealt_before_summed(jobs.customer_first_purchase(spark, small))


def test_conversions_hold_one_part_of_the_pairs(spark, small):
    assert "REPARTITION_BY_NUM" in plan_text(jobs.conversions_by_quarter(spark, small))


def test_subtotals_hold_one_part_of_the_customers(spark, small):
    assert "REPARTITION_BY_NUM" in plan_text(jobs.subtotals_by_segment(spark, small))


def scans(df) -> int:
    return plan_text(df).count("ReadSchema")


def test_reports_that_start_from_the_same_table_build_it_once(spark, small):
    """Members of one pack read small tables that were made in one pass; the ledger's sums are not read for each."""
    inp = Inputs(Tables(spark, small), shared=True)
    chosen = [(name, "period") for name in packs.PERIOD_ONLY]
    chosen += [("top_growth_customers", "none"), ("top_decline_customers", "none")]
    both = ("converted_products", "sales_three_year_vs_budget")
    chosen += [(name, window) for name in both for window in ("period", "quarter")]
    members = packs.windowed_members(inp, chosen, Period.year_to_date(END))
    sums = set(inp.ledger.inputFiles())
    assert all(not sums & set(table.inputFiles()) for table in members.values())


def test_shared_tables_are_kept_apart_by_what_they_are_built_from(spark, small):
    inp = Inputs(Tables(spark, small), shared=True)
    rows = spark.range(3)
    first = inp.once(added, rows, 1, F.col("id") > 0)
    assert inp.once(added, rows, 2, F.col("id") > 0) is not first
    chosen = F.col("id") > 1
    assert inp.once(added, rows, 1, chosen) is inp.once(added, rows, 1, chosen) is not first


def added(rows, add, chosen):
    return rows.where(chosen).select(F.col("id") + add)


def test_product_lists_of_a_pack_look_at_the_sales_once(spark, small):
    shared, alone = (Inputs(Tables(spark, small), shared=flag) for flag in (True, False))
    alone.clean, alone.latest_price = shared.clean, shared.latest_price
    members, expected = (packs.principal_quarterly_members(inp, END) for inp in (shared, alone))
    sums = set(shared.ledger.inputFiles())
    for name in packs.PERIOD_ONLY:
        assert not sums & set(members[name].inputFiles()), name
        assert members[name].dtypes == expected[name].dtypes
        assert rows_of(members[name]) == rows_of(expected[name]), name


def test_customer_roll_up_reads_its_lines_three_times(spark, small):
    """Once to rank customers, once for the texts of those shown and once for the totals."""
    clean = Inputs(Tables(spark, small), shared=True).clean
    assert scans(opportunities_due(clean, END, by_customer=True)) == 3


def test_customer_roll_up_keeps_missing_texts_and_customers(spark):
    lines = [
        {"opportunity_id": 1, "project": "B", "customer": "X", "principal": None},
        {"opportunity_id": 2, "project": "A", "customer": "X", "principal": None},
        {"opportunity_id": 3, "project": "A", "customer": None, "final_customer": "Y"},
        {"opportunity_id": 4, "project": "C", "customer": "Z", "value_usd": None},
    ]
    created = {"created_at": dt.datetime(2025, 9, 2)}
    clean = clean_opportunities(opportunity_lines(spark, [line | created for line in lines]))
    rows = opportunities_created(clean, Period.month(END), by_customer=True).collect()
    shown = {r.customer: (r.rank, r.principals, r.projects, r.value_usd) for r in rows if not r.is_total}
    assert shown == {"X": (1, "", "A/ B", 20), "Z": (2, "PR", "C", 0)}
    assert [(r.n_rows, r.value_usd, r.kg) for r in rows if r.is_total] == [(4, 20, 3)]


def test_cleaning_reads_the_lines_twice(spark, small):
    """Once to decide the rules for each key and once to apply the decisions, beside the count of hot keys."""
    cleaned = clean_opportunities(Tables(spark, small).raw_opportunities)
    cleaned.collect()
    final = plan_text(cleaned).split("Initial Plan")[0]
    assert final.count("ReadSchema") == 2

"""Streaming jobs: the final tables equal the batch results after deliveries in waves, with restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from salescope.config import DEFAULT_AS_OF
from salescope.operators.opportunities import clean_opportunities
from salescope.sources.tables import Tables
from salescope.streaming import clean_opportunities as clean_stream
from salescope.session import run_folder
from salescope.sources.schemas import STATUS_CHANGES
from salescope.streaming import ledger_totals, stalled_projects
from tests.helpers import opportunity_lines, rows_of
from tests.test_plans import plan_text


def _deliver(df, folder, waves):
    wave = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(waves))
    for i in range(waves):
        df.where(wave == i).repartition(2).write.mode("append").parquet(folder)
        yield i


def test_month_totals_survive_restarts(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ledger = Tables(spark, small).ledger
    for _ in _deliver(ledger, f"{root}/source", 3):
        q = ledger_totals.start_month_totals(spark, f"{root}/source", f"{root}/totals", f"{root}/ckpt", 1)
        q.awaitTermination()
    # A restart with nothing new changes nothing.
    ledger_totals.start_month_totals(spark, f"{root}/source", f"{root}/totals", f"{root}/ckpt", 1).awaitTermination()
    got = rows_of(ledger_totals.read_month_totals(spark, f"{root}/totals"))
    expected = rows_of(ledger_totals.month_totals(ledger).select("principal", "month_start", "kg", "usd", "lines"))
    assert got == expected


def test_clean_table_matches_batch_cleaning(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = Tables(spark, small).raw_opportunities
    for _ in _deliver(raw, f"{root}/source", 3):
        q = clean_stream.start_clean_opportunities(
            spark, f"{root}/source", f"{root}/tables", f"{root}/ckpt", 1, buckets=8
        )
        q.awaitTermination()
    cols = clean_stream.STREAM_COLUMNS
    got = rows_of(clean_stream.read_clean_opportunities(spark, f"{root}/tables"))
    assert got == rows_of(clean_opportunities(raw).select(*cols))


def test_rerun_of_a_batch_does_not_store_lines_twice(spark, small):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = Tables(spark, small).raw_opportunities
    for _ in range(2):
        clean_stream.process_batch(spark, raw, 0, root, 8, clean_stream.DEFAULT_RULES)
    stored = spark.read.parquet(f"{root}/raw")
    assert stored.count() == raw.count()
    got = rows_of(clean_stream.read_clean_opportunities(spark, root))
    assert got == rows_of(clean_opportunities(raw).select(*clean_stream.STREAM_COLUMNS))


def test_month_totals_survive_a_stop_at_any_write(spark):
    """A batch that stopped after an empty table folder, or with a month missing, ends right when it runs again."""
    root = f"{run_folder(spark, 'test_totals')}"
    rows = [("A", dt.date(2025, 1, 1), 1), ("B", dt.date(2025, 1, 1), 2), ("B", dt.date(2025, 2, 1), 3)]
    totals = lambda rows: spark.createDataFrame(rows, "principal string, month_start date, lines long").selectExpr(
        "principal", "month_start", "CAST(lines AS decimal(28,2)) AS kg", "CAST(0 AS decimal(28,2)) AS usd", "lines"
    )
    os.makedirs(f"{root.removeprefix('file:')}/months")
    ledger_totals.merge_month_totals(spark, totals(rows), 0, root)
    assert {
        (r.principal, r.month_start, r.lines) for r in ledger_totals.read_month_totals(spark, root).collect()
    } == set(rows)
    changed = ("A", dt.date(2025, 1, 1), 9)
    totals([changed]).write.mode("overwrite").parquet(f"{root}/log/batch_id=1")
    empty = totals([]).drop("month_start")
    empty.write.mode("overwrite").parquet(f"{root}/months/month_start=2025-01-01")
    ledger_totals.merge_month_totals(spark, totals([changed]), 1, root)
    got = {(r.principal, r.month_start, r.lines) for r in ledger_totals.read_month_totals(spark, root).collect()}
    assert got == {changed, *rows[1:]}


def test_a_batch_leaves_other_scopes_alone(spark):
    root = run_folder(spark, "test_clean")
    line = lambda i, customer, status: {"opportunity_id": i, "final_customer": customer, "status": status}
    first = opportunity_lines(spark, [line(1, "A", "Aprovado"), line(2, "B", "Aprovado"), line(3, None, "Aprovado")])
    second = opportunity_lines(spark, [line(4, "A", "Faturado")])
    for batch, lines in enumerate((first, second)):
        clean_stream.process_batch(spark, lines, batch, root, 1, clean_stream.DEFAULT_RULES)
    got = rows_of(clean_stream.read_clean_opportunities(spark, root))
    assert got == rows_of(clean_opportunities(first.union(second)).select(*clean_stream.STREAM_COLUMNS))
    logged = spark.read.parquet(f"{root}/log").where("batch_id = 1").select("final_customer").distinct().collect()
    assert [r.final_customer for r in logged] == ["A"]


def test_stored_lines_stay_in_place_to_find_the_affected_ones(spark):
    """However many scopes a batch touches, their slots go to the lines and not the lines to them."""
    lines = opportunity_lines(spark, [{"opportunity_id": i, "final_customer": str(i)} for i in range(3)])
    stored = lines.withColumns({"batch_id": F.lit(0), "scope_bucket": clean_stream.scope_bucket(8)})
    stored = clean_stream.with_slot(stored, 8)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        affected = stored.join(clean_stream.touched_slots(stored, 0), clean_stream.SLOT, "left_semi")
        assert "SortMergeJoin" not in plan_text(affected) and affected.count() == 3
    finally:
        spark.conf.set(threshold, before)


def status_changes(spark, rows):
    start = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, status, None if day is None else start + dt.timedelta(days=day)) for i, status, day in rows], STATUS_CHANGES
    )


def test_stalled_projects_follow_late_changes(spark):
    """Alerts after each delivery of made-up changes, as of day 300 with a patience of 100 days."""
    root = run_folder(spark, "test_stalled")
    start = dt.datetime(2025, 1, 1)
    deliveries = [
        (
            [(1, "Aprovado", 0), (2, "Aprovado", 0), (3, "Faturado", 0), (4, "Negociação", 200), (5, "Aprovado", 199)],
            {(1, "Aprovado", 0, None), (2, "Aprovado", 0, None), (5, "Aprovado", 199, None)},
        ),
        # 1 moved on in time and stalls later, 2 only repeats its status, 5 was cancelled after 100 days exactly.
        (
            [(1, "Negociação", 50), (1, "Faturado", 250), (2, "Aprovado", 90), (5, "Cancelado", 299), (2, "Aprovado", 0)],
            {(1, "Negociação", 50, 250), (2, "Aprovado", 0, None)},
        ),
        ([(2, "unknown", 10), (None, "Aprovado", 0), (6, "Aprovado", None), (6, "Aprovado", 301), (2, None, 20)], None),
        # At one time, the lower priority comes first, so 7 stalls in the higher one. 2 was approved again on day 90.
        (
            [(7, "Aprovado", 10), (7, "Teste piloto", 10), (2, "Reprovado", 60)],
            {(1, "Negociação", 50, 250), (2, "Aprovado", 90, None), (7, "Aprovado", 10, None)},
        ),
        ([], None),
    ]
    day = lambda time: None if time is None else (time - start).days
    valid = set()
    for rows, expected in deliveries:
        status_changes(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/source")
        stalled_projects.start_stalled_projects(
            spark, f"{root}/source", f"{root}/alerts", f"{root}/checkpoint",
            start + dt.timedelta(days=300), dt.timedelta(days=100),
        ).awaitTermination()
        found = stalled_projects.read_stalled_projects(spark, f"{root}/alerts").collect()
        valid = valid if expected is None else expected
        assert len(found) == len(valid)
        assert {(r.opportunity_id, r.status, day(r.entered_at), day(r.moved_at)) for r in found} == valid
        assert all(r.alert_at - r.entered_at == dt.timedelta(days=100) for r in found)
    # Each change of an opportunity's alerts was reported once.
    reports = spark.read.parquet(f"{root}/alerts").groupBy("opportunity_id").agg(F.max("version"), F.count("*"))
    assert {tuple(r) for r in reports.collect()} == {(1, 2, 2), (2, 2, 2), (5, 2, 2), (7, 1, 1)}


def test_a_stall_is_reported_when_its_time_comes(spark):
    """Without any new change, a timer reports the project; no alert is due when the change arrives."""
    root = run_folder(spark, "test_stalled")
    entered = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    spark.createDataFrame([(1, "Aprovado", entered)], STATUS_CHANGES).write.parquet(f"{root}/source")
    query = stalled_projects.start_stalled_projects(
        spark, f"{root}/source", f"{root}/alerts", f"{root}/checkpoint", patience=dt.timedelta(seconds=20), interval="1 second"
    )
    try:
        until = time.monotonic() + 90
        found = []
        while not found and time.monotonic() < until and query.isActive:
            time.sleep(1)
            if query.lastProgress:
                found = stalled_projects.read_stalled_projects(spark, f"{root}/alerts").collect()
    finally:
        query.stop()
    assert [(r.opportunity_id, r.entered_at, r.moved_at) for r in found] == [(1, entered, None)]


def test_stalled_projects_share_state_and_python_calls(spark):
    """Opportunities are worked out by bucket, so state rows and calls don't grow with their number."""
    root = run_folder(spark, "test_stalled")
    status_changes(spark, [(i, "Aprovado", i % 4 * 90) for i in range(400)]).write.parquet(f"{root}/source")
    query = stalled_projects.start_stalled_projects(
        spark, f"{root}/source", f"{root}/alerts", f"{root}/checkpoint",
        dt.datetime(2025, 1, 1) + dt.timedelta(days=300), dt.timedelta(days=100), buckets=5,
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 5
    found = stalled_projects.read_stalled_projects(spark, f"{root}/alerts").collect()
    assert sorted(r.opportunity_id for r in found) == [i for i in range(400) if i % 4 < 3]

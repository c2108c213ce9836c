"""Reports on lots, past month ends, subtotals and buying rhythm, each against a plain row-by-row computation."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations, pairwise
from math import log
from statistics import median

import pytest

from salescope import config, jobs
from salescope.plans.buying_rhythm import level_periods
from salescope.sources.tables import Tables

SNAPSHOTS = pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
PRIORITY = {name: priority for name, priority, _ in config.STATUSES}


def near(value):
    return None if value is None else pytest.approx(float(value), abs=0.011, rel=1e-9)


def ledger_of(spark, folder, *kinds):
    return [r for r in Tables(spark, folder).ledger.collect() if r.movement_type in kinds]


@SNAPSHOTS
def test_margin_by_purchase_lot(spark, data_root, snapshot):
    folder = f"{data_root}/{snapshot}"
    days, lots = defaultdict(lambda: defaultdict(lambda: [0, 0.0])), defaultdict(list)
    for r in ledger_of(spark, folder, config.SALE):
        if r.invoice_date and r.product_group is not None and (r.kg or 0) > 0:
            day = days[r.product_group][r.invoice_date]
            day[0] += int(r.kg * 100)
            day[1] += float(r.usd or 0)
    for r in Tables(spark, folder).purchases.collect():
        if r.movement_type == "C-Compra" and r.product_group is not None and r.kg > 0:
            lots[r.product_group].append(r)
    expected = {}
    for group in days.keys() | lots.keys():
        queue = [[r.line_id, int(r.kg * 100), int(r.kg * 100), float(r.usd), 0, 0.0] for r in sorted(
            lots[group], key=lambda r: (r.purchased_at, r.line_id)
        )]
        queue.append([None, 0, 1 << 60, 0.0, 0, 0.0])
        at = 0
        for _, (kg, usd) in sorted(days[group].items()):
            price = usd / kg
            while kg:
                taken = min(kg, queue[at][2])
                for k, change in ((2, -taken), (4, taken), (5, taken * price)):
                    queue[at][k] += change
                kg -= taken
                at += queue[at][2] == 0
        for line, bought, _, usd, sold, revenue in queue:
            if line is not None or sold:
                cost = None if line is None else usd * sold / bought
                left = bought - sold if line is not None else 0
                expected[group, line] = (bought / 100, sold / 100, left / 100, revenue, cost)
    rows = jobs.margin_by_purchase_lot(spark, folder).collect()
    assert {(r.product_group, r.line_id) for r in rows} == expected.keys() and len(rows) == len(expected)
    for r in rows:
        bought, sold, left, revenue, cost = expected[r.product_group, r.line_id]
        assert (float(r.bought_kg), float(r.sold_kg), float(r.left_kg)) == (bought, sold, left)
        assert (r.revenue_usd, r.cost_usd) == (near(revenue), near(cost))
        assert r.margin_usd == near(None if cost is None else revenue - cost)


@SNAPSHOTS
def test_pipeline_at_month_ends(spark, data_root, snapshot):
    folder = f"{data_root}/{snapshot}"
    steps = defaultdict(list)
    for r in Tables(spark, folder).status_changes.collect():
        if r.status in PRIORITY:
            steps[r.opportunity_id].append((r.entered_at, PRIORITY[r.status], r.status))
    months = [date(2018 + m // 12, m % 12 + 1, 1) for m in range(11, 93)]
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for p in jobs.clean_opportunities(spark, folder).collect():
        if p.principal is None:
            continue
        own, before = sorted(steps[p.opportunity_id]), None
        for month, following in pairwise(months):
            ends = datetime(following.year + following.month // 12, following.month % 12 + 1, 1)
            opens = datetime(following.year, following.month, 1)
            now = max((s for s in own if s[0] < ends), default=(0, 0, None))[2]
            before = max((s for s in own if s[0] < opens), default=(0, 0, None))[2]
            if now in config.OPEN_STATUSES:
                row = expected[p.principal, following, now]
                for k, v in enumerate((1, before not in config.OPEN_STATUSES, p.kg or 0, p.value_usd or 0)):
                    row[k] += v
    rows = jobs.pipeline_at_month_ends(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    found = {(r.principal, r.month_start, r.status): [r.projects, r.new_projects, r.kg, r.value_usd] for r in rows}
    assert found == expected


@SNAPSHOTS
def test_subtotals_by_segment(spark, data_root, snapshot):
    folder = f"{data_root}/{snapshot}"
    expected, buyers = defaultdict(lambda: [0] * 6), defaultdict(set)
    for r in ledger_of(spark, folder, *config.SALE_TYPES, config.BUDGET):
        is_budget = r.movement_type == config.BUDGET
        if not 1 <= r.month <= 9 or r.year not in ((2025,) if is_budget else (2024, 2025)):
            continue
        path = (r.business_unit, r.segment, r.principal, r.product_group)
        for level in range(5):
            key = (level, *path[:level], *[None] * (4 - level))
            at = 4 if is_budget else 2 * (2025 - r.year)
            amounts = (r.budget_kg, r.budget_usd) if is_budget else (r.kg, r.usd)
            for k, value in enumerate(amounts):
                expected[key][at + k] += value or 0
            if at == 0 and r.customer is not None:
                buyers[key].add(r.customer)
    rows = jobs.subtotals_by_segment(spark, folder).collect()
    assert Counter(tuple(r) for r in rows) == Counter((*k, *v, len(buyers[k])) for k, v in expected.items())
    nothing = Tables(spark, folder).ledger.where("false")
    assert [tuple(r)[5:] for r in jobs.drilldown.subtotals_by_segment(nothing, jobs.PERIOD).collect()] == [(0,) * 7]


@SNAPSHOTS
def test_sales_change_drivers(spark, data_root, snapshot):
    folder = f"{data_root}/{snapshot}"
    lines = defaultdict(lambda: defaultdict(lambda: [0, 0, 0, 0]))
    for r in ledger_of(spark, folder, *config.SALE_TYPES):
        if r.principal is not None and r.year in (2024, 2025) and r.month <= 9:
            line = lines[r.principal][r.customer, r.product_group]
            line[2 * (r.year - 2024)] += r.kg or 0
            line[2 * (r.year - 2024) + 1] += r.usd or 0
    rows = jobs.sales_change_drivers(spark, folder).collect()
    assert {r.principal for r in rows} == lines.keys() and len(rows) == len(lines)
    for r in rows:
        own = list(lines[r.principal].values())
        kept = [line for line in own if line[0] > 0 and line[2] > 0]
        k0, u0, k1 = (sum(line[i] for line in kept) for i in range(3))
        volume = (k1 - k0) * u0 / k0 if kept else 0
        mix = sum((b - a) * u / a for a, u, b, _ in kept) - volume
        assert (r.price_usd, r.volume_usd, r.mix_usd) == (
            near(sum(v - u * b / a for a, u, b, v in kept)), near(volume), near(mix)
        )
        assert r.gained_usd == sum(v - u for a, u, _, v in own if a <= 0)
        assert r.lost_usd == sum(v - u for a, u, b, v in own if a > 0 >= b)
        assert (r.usd_y1, r.usd_y0) == (sum(line[1] for line in own), sum(line[3] for line in own))


@SNAPSHOTS
def test_reorders_due(spark, data_root, snapshot):
    folder = f"{data_root}/{snapshot}"
    orders, as_of = defaultdict(lambda: defaultdict(int)), date(2025, 10, 1)
    for r in ledger_of(spark, folder, config.SALE):
        if (r.kg or 0) > 0 and r.invoice_date and r.invoice_date < as_of and None not in (r.customer, r.product_group):
            orders[r.customer, r.product_group][r.invoice_date] += r.kg
    expected = set()
    for key, days in orders.items():
        if len(days) >= 4:
            usual = median((b - a).days for a, b in pairwise(sorted(days)))
            since = (as_of - max(days)).days
            if usual < since <= 365:
                expected.add((*key, len(days), max(days), usual, since - usual, round(float(median(days.values())), 4)))
    rows = jobs.reorders_due(spark, folder).collect()
    assert {(*r[:6], round(r.usual_kg, 4)) for r in rows} == expected and len(rows) == len(expected) > 0


def test_level_periods_are_the_cheapest_split():
    import numpy as np

    generator = np.random.default_rng(5)
    series = [np.repeat(generator.integers(0, 9, 3), 4).astype(float) + generator.normal(0, s, 12) for s in (0, 0.5, 2)]
    for kg in [*series, np.zeros(12), np.arange(13.0), np.repeat([5.0, 0, 5], 4)]:
        n = len(kg)
        penalty = log(n) * np.mean(np.diff(kg) ** 2)
        splits = []
        for k in range(n // 3):
            for cuts in combinations(range(3, n - 2), k):
                edges = [0, *cuts, n]
                if all(b - a >= 3 for a, b in pairwise(edges)):
                    cost = sum(((kg[a:b] - kg[a:b].mean()) ** 2).sum() for a, b in pairwise(edges)) + k * penalty
                    splits.append((round(cost, 6), k, [0, *cuts]))
        assert level_periods(kg) == min(splits)[2]


def test_sales_level_shifts(spark, small):
    monthly = defaultdict(lambda: defaultdict(float))
    for r in ledger_of(spark, small, *config.SALE_TYPES):
        if r.customer is not None and (r.year, r.month) <= (2025, 9):
            monthly[r.customer][12 * r.year + r.month - 1] += float(r.kg or 0)
    found = defaultdict(list)
    for r in jobs.sales_level_shifts(spark, small).orderBy("customer", "period_start").collect():
        found[r.customer].append(r)
    last = 12 * 2025 + 8
    assert found.keys() == {c for c, m in monthly.items() if last - min(m) >= 11}
    for customer, periods in found.items():
        own, before = monthly[customer], None
        first = min(own)
        assert periods[0].period_start == date(first // 12, first % 12 + 1, 1)
        assert sum(p.n_months for p in periods) == last - first + 1
        for p in periods:
            kg = [own.get(first + k, 0.0) for k in range(p.n_months)]
            assert p.mean_kg == near(sum(kg) / len(kg))
            assert p.change_kg == (None if before is None else near(p.mean_kg - before))
            first, before = first + p.n_months, p.mean_kg

"""Scalar column expressions shared by the reports.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope import config
from salescope.period import ts_lit


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(year: str | Column, month: str | Column) -> Column:
    """First day of (year, month), using the full four-digit year; NULL where that is no month."""
    return F.when(col(month).between(1, 12) & col(year).between(1, 9999), F.make_date(col(year), col(month), F.lit(1)))


def replace_chain(c: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Ordered literal substring replacements; each acts on the result of the one before."""
    out = col(c)
    for src, dst in rules:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def replace_with_rules(c: str | Column, rules: Column, from_field: str, to_field: str | None) -> Column:
    """Apply an array<struct> of ordered rules to a string column.

    ``rules`` is an array column (for instance a scalar subquery over a rule
    table) already sorted in rule order. ``to_field`` None deletes the text.
    """

    def step(acc: Column, rule: Column) -> Column:
        target = F.lit("") if to_field is None else rule[to_field]
        return F.replace(acc, rule[from_field], target)

    return F.aggregate(rules, col(c), step)


def one_of(c: str | Column, values: Iterable[str] | None) -> Column:
    """Membership in a list; ``None`` means no filter."""
    if values is None:
        return F.lit(True)
    return col(c).isin(list(values))


def contains_any(c: str | Column, patterns: Sequence[str]) -> Column:
    """Case-sensitive literal containment of any pattern; NULL matches nothing."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | col(c).contains(F.lit(p))
    return F.coalesce(cond, F.lit(False))


def application_group(c: str | Column, group: int | Sequence[str] | None) -> Column:
    if group is None:
        return F.lit(True)
    patterns = config.APPLICATION_GROUPS[group] if isinstance(group, int) else tuple(group)
    return contains_any(c, patterns)


def bu_group(c: str | Column, groups=config.BU_GROUPS) -> Column:
    """Name of the BU group a business unit belongs to, NULL when in none."""
    expr = None
    for name, units in groups:
        cond = col(c).isin(list(units))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def yes_no(c: str | Column) -> Column:
    """Exactly 'Sim' gives true, exactly 'Não' false, anything else NULL."""
    return F.when(col(c) == F.lit(config.YES), F.lit(True)).when(col(c) == F.lit(config.NO), F.lit(False))


def _lookup(c: str | Column, mapping: dict) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col(c))


def status_priority(c: str | Column) -> Column:
    return _lookup(c, {s: p for s, p, _ in config.STATUSES}).cast("int")


def status_stage(c: str | Column) -> Column:
    return _lookup(c, {s: stage for s, _, stage in config.STATUSES})


def status_label(c: str | Column) -> Column:
    return replace_chain(c, config.STATUS_LABELS)


def age_days(c: str | Column, as_of: datetime) -> Column:
    """Whole days from a timestamp to ``as_of``, floored."""
    micros = F.timestamp_diff("MICROSECOND", col(c), ts_lit(as_of))
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def bucket(c: str | Column, edges: Sequence[int]) -> tuple[Column, Column]:
    """Right-closed bins over ``edges``; the last bin is open. Values <= edges[0] or NULL get none.

    Returns (label, order) columns; order is 1-based.
    """
    label = None
    order = None
    x = col(c)
    for i in range(len(edges)):
        lo = edges[i]
        if i + 1 < len(edges):
            hi = edges[i + 1]
            cond = (x > lo) & (x <= hi)
            name = f"{lo}-{hi}"
        else:
            cond = x > lo
            name = f"{lo}+"
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i + 1)) if order is None else order.when(cond, F.lit(i + 1))
    return label, order


def bucket_labels(edges: Sequence[int]) -> list[tuple[str, int]]:
    out = []
    for i in range(len(edges)):
        if i + 1 < len(edges):
            out.append((f"{edges[i]}-{edges[i + 1]}", i + 1))
        else:
            out.append((f"{edges[i]}+", i + 1))
    return out


def round_even(c: str | Column) -> Column:
    """Half-to-even rounding to an integer, as a bigint."""
    return F.bround(col(c), 0).cast("long")


def truncate(c: str | Column) -> Column:
    """Truncation toward zero to an integer."""
    return col(c).cast("long")


def pct_change(a: str | Column, b: str | Column, guard: Column | None = None) -> Column:
    """round_half_even((a / b - 1) * 100) in double precision; NULL on a zero divisor or failed guard."""
    ratio = F.try_divide(col(a).cast("double"), col(b).cast("double"))
    value = F.bround((ratio - F.lit(1.0)) * F.lit(100.0), 0).cast("long")
    return value if guard is None else F.when(guard, value)


def share(n: str | Column, total: str | Column) -> Column:
    """trunc(n / total * 100) in double precision; 0 when the total is 0."""
    pct = col(n).cast("double") / col(total).cast("double") * F.lit(100.0)
    return F.when(col(total) > 0, pct.cast("int")).otherwise(F.lit(0))


def grouped_number(c: str | Column) -> Column:
    """Integer text with '.' as thousands separator, after half-to-even rounding."""
    rounded = F.bround(col(c), 0)
    return F.translate(F.format_number(rounded, 0), ",", ".")


def money(c: str | Column) -> Column:
    """Display money: '$' ahead of the sign, no decimals, '.' for thousands."""
    return F.concat(F.lit("$"), grouped_number(c))


def quantity(c: str | Column) -> Column:
    return grouped_number(c)


def day_text(c: str | Column) -> Column:
    return F.date_format(col(c), "dd/MM/yyyy")


def fill_zero(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.fillna(0, subset=list(measures))


def sorted_join(values: Column, sep: str) -> Column:
    """Distinct non-NULL strings of an aggregate, sorted ascending and joined."""
    return F.array_join(F.array_sort(F.collect_set(values)), sep)


def label(*parts: str | Column, sep: str = ": ") -> Column:
    """Parts joined by ``sep``, e.g. "customer: products"; a NULL part makes the label NULL."""
    return _strict_join(sep, [col(p) for p in parts])


def _strict_join(sep: str, parts: list[Column]) -> Column:
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit(sep), p)
    return out


def total_label(n: str | Column, word: str = "Total") -> Column:
    """The label of a total row: "Total (n)"; NULL when n is NULL."""
    return F.when(col(n).isNotNull(), F.format_string(f"{word} (%d)", col(n)))

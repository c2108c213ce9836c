"""Derived inputs shared by the reports of one snapshot.

``Inputs`` builds the sales and budget views, the cleaned opportunities, the
latest-price table and the folded contact log once per snapshot, each when a
report first asks for it. With ``shared=True`` (report packs) they are stored as tables, as are the
CRM lines and purchases, so each export is read once however many reports use it, and a report
reads only the columns and rows of them that it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame

from salescope import config
from salescope.operators import ledger as ledger_ops
from salescope.operators.opportunities import clean_opportunities
from salescope.operators.pricing import latest_purchase_price
from salescope.operators.visits import fold_visit_types
from salescope.session import has_shared_root, materialize, stored
from salescope.sources.tables import Tables


def _same(a, b) -> bool:
    """Whether two arguments are equal; tables and columns are only if they are one object."""
    return a is b or not isinstance(a, (Column, DataFrame)) and not isinstance(b, (Column, DataFrame)) and a == b


class Inputs:
    def __init__(self, tables: Tables, rules: config.CleaningRules = config.DEFAULT_RULES, shared: bool = False):
        self.tables = tables
        self.rules = rules
        self.shared = shared
        self.spark = tables.spark
        self._built: list[tuple[tuple, DataFrame]] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.shared:
            return df
        return stored(df, "inputs") if has_shared_root(self.spark) else materialize(df)

    def once(self, build: Callable[..., DataFrame], *args) -> DataFrame:
        """``build(*args)``, stored with shared inputs, so that all reports which ask for it compute it once."""
        if not self.shared:
            return build(*args)
        asked = (build, *args)
        for known, table in self._built:
            if len(known) == len(asked) and all(_same(a, b) for a, b in zip(known, asked)):
                return table
        table = self._keep(build(*args))
        self._built.append((asked, table))
        return table

    @cached_property
    def sales(self) -> DataFrame:
        return ledger_ops.sales(self.ledger)

    @cached_property
    def budget(self) -> DataFrame:
        return ledger_ops.budget(self.ledger)

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger; shared reports get its monthly sums, which are all they use."""
        return self._keep(ledger_ops.monthly_sums(self.tables.ledger)) if self.shared else self.tables.ledger

    @cached_property
    def raw(self) -> DataFrame:
        return self._keep(self.tables.raw_opportunities)

    @cached_property
    def purchases(self) -> DataFrame:
        return self._keep(self.tables.purchases)

    @cached_property
    def clean(self) -> DataFrame:
        return self._keep(clean_opportunities(self.raw, self.rules))

    @cached_property
    def latest_price(self) -> DataFrame:
        return self._keep(latest_purchase_price(self.purchases))

    @cached_property
    def visits(self) -> DataFrame:
        return self._keep(fold_visit_types(self.tables.visits))

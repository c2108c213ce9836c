"""Load all exports of a snapshot and publish the tables that every report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators import ledger as ledger_ops
from salescope.operators.opportunities import clean_opportunities, typed_opportunities
from salescope.operators.pricing import latest_purchase_price
from salescope.operators.visits import fold_visit_types
from salescope.publishing import publish
from salescope.sources.ingest import split_ledger
from salescope.sources.schemas import SCHEMAS
from salescope.sources.tables import Tables

EXPORTS = ("ledger", "raw_opportunities", "purchases", "visits", "principals")


def check_schema(tables: Tables, name: str) -> None:
    """Refuse an export that lacks a column or holds another type than its schema says."""
    found = dict(tables.spark.read.parquet(tables.path(name)).dtypes)
    wrong = {f.name: found.get(f.name) for f in SCHEMAS[name] if found.get(f.name) != f.dataType.simpleString()}
    if wrong:
        raise ValueError(f"{name} has unexpected columns: {wrong}")


def refresh_reporting_base(tables: Tables, path: str) -> DataFrame:
    """Publish nine tables and the quarantined ledger rows together; returns each table's row counts.

    Everything is checked and written before readers see any of it (see
    :mod:`salescope.publishing`), so a failed run leaves the earlier set in place.
    """
    for name in EXPORTS:
        check_schema(tables, name)
    ledger, refused = split_ledger(tables.ledger)
    raw, purchases = tables.raw_opportunities, tables.purchases
    built = {
        "ledger": ("ledger", ledger),
        "sales": ("ledger", ledger_ops.sales(ledger)),
        "budget": ("ledger", ledger_ops.budget(ledger)),
        "raw_opportunities": ("raw_opportunities", typed_opportunities(raw)),
        "opportunities": ("raw_opportunities", clean_opportunities(raw)),
        "purchases": ("purchases", purchases),
        "latest_price": ("purchases", latest_purchase_price(purchases)),
        "visits": ("visits", fold_visit_types(tables.visits)),
        "principals": ("principals", tables.principals.where(F.col("principal").isNotNull()).distinct()),
    }
    written = publish(
        tables.spark, path, {name: table for name, (_, table) in built.items()} | {"ledger_quarantine": refused}
    )
    read = {name: getattr(tables, name).count() for name in EXPORTS}
    refused_rows = {"ledger": written["ledger_quarantine"]}
    rows = [(name, read[export], refused_rows.get(name, 0), written[name]) for name, (export, _) in built.items()]
    return tables.spark.createDataFrame(
        rows, "table_name string, rows_read long, rows_quarantined long, rows_published long"
    )

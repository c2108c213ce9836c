"""Building small typed tables for tests and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from salescope.sources.schemas import LEDGER, RAW_OPPORTUNITIES, PURCHASES, VISITS

TABLES = (
    "ledger",
    "raw_opportunities",
    "status_changes",
    "purchases",
    "visits",
    "principals",
    "name_noise",
    "principal_aliases",
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 4)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def opportunity_lines(spark, rows: list[dict]):
    """Raw CRM lines from partial dicts; unspecified columns take neutral defaults that pass every exclusion."""
    base = {
        "opportunity_id": None, "project": "P", "customer": "C", "final_customer": "C", "product_group": "PG",
        "principal": "PR", "business_unit": "INDUSTRIAL", "application": "I&I - LAUNDRY", "salesperson": "S",
        "is_substitute": "Não", "is_consultant": "Não", "status": "Aprovado", "status_reason": None,
        "sample_status": None, "kg": decimal.Decimal("1.00"), "value_usd": decimal.Decimal("10.00"),
        "created_at": dt.datetime(2025, 1, 1), "expected_close_at": None, "closed_at": None, "sample_sent_at": None,
    }
    data = []
    for r in rows:
        full = dict(base, **r)
        for k in ("kg", "value_usd"):
            if full[k] is not None and not isinstance(full[k], decimal.Decimal):
                full[k] = decimal.Decimal(str(full[k])).quantize(decimal.Decimal("0.01"))
        data.append(tuple(full[f.name] for f in RAW_OPPORTUNITIES.fields))
    return spark.createDataFrame(data, RAW_OPPORTUNITIES)


def ledger_rows(spark, rows: list[dict]):
    base = {
        "movement_type": "V-Venda", "year": 2025, "month": 1, "invoice_date": None, "business_unit": "INDUSTRIAL",
        "customer": "C", "salesperson": "S", "product": "X", "product_group": "PG", "principal": "PR",
        "segment": "HOUSEHOLD/I&I", "kg": None, "usd": None, "budget_kg": None, "budget_usd": None,
    }
    data = []
    for r in rows:
        full = dict(base, **r)
        for k in ("kg", "usd", "budget_kg", "budget_usd"):
            if full[k] is not None and not isinstance(full[k], decimal.Decimal):
                full[k] = decimal.Decimal(str(full[k])).quantize(decimal.Decimal("0.01"))
        data.append(tuple(full[f.name] for f in LEDGER.fields))
    return spark.createDataFrame(data, LEDGER)


def purchase_rows(spark, rows: list[dict]):
    base = {
        "line_id": None, "purchased_at": dt.datetime(2025, 1, 1), "movement_type": "C-Compra", "group_name": "G",
        "product_code": "X", "product_group": "PG", "principal": "PR", "kg": decimal.Decimal("1.00"),
        "unit_price_usd": None, "usd": decimal.Decimal("1.00"),
    }
    data = []
    for r in rows:
        full = dict(base, **r)
        if full["unit_price_usd"] is not None and not isinstance(full["unit_price_usd"], decimal.Decimal):
            full["unit_price_usd"] = decimal.Decimal(str(full["unit_price_usd"])).quantize(decimal.Decimal("0.0001"))
        data.append(tuple(full[f.name] for f in PURCHASES.fields))
    return spark.createDataFrame(data, PURCHASES)


def visit_rows(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, VISITS)

"""Fixed schemas of the exports. Tables are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
PRICE = DecimalType(18, 4)


def _struct(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEDGER = _struct(
    ("movement_type", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("invoice_date", DateType()),
    ("business_unit", StringType()),
    ("customer", StringType()),
    ("salesperson", StringType()),
    ("product", StringType()),
    ("product_group", StringType()),
    ("principal", StringType()),
    ("segment", StringType()),
    ("kg", MONEY),
    ("usd", MONEY),
    ("budget_kg", MONEY),
    ("budget_usd", MONEY),
)

RAW_OPPORTUNITIES = _struct(
    ("opportunity_id", LongType()),
    ("project", StringType()),
    ("customer", StringType()),
    ("final_customer", StringType()),
    ("product_group", StringType()),
    ("principal", StringType()),
    ("business_unit", StringType()),
    ("application", StringType()),
    ("salesperson", StringType()),
    ("is_substitute", StringType()),
    ("is_consultant", StringType()),
    ("status", StringType()),
    ("status_reason", StringType()),
    ("sample_status", StringType()),
    ("kg", MONEY),
    ("value_usd", MONEY),
    ("created_at", TimestampNTZType()),
    ("expected_close_at", TimestampNTZType()),
    ("closed_at", TimestampNTZType()),
    ("sample_sent_at", TimestampNTZType()),
)

# Typed opportunity lines: the yes/no text columns become booleans.
OPPORTUNITIES = StructType(
    [
        StructField(f.name, BooleanType() if f.name in ("is_substitute", "is_consultant") else f.dataType, True)
        for f in RAW_OPPORTUNITIES.fields
    ]
)

STATUS_CHANGES = _struct(
    ("opportunity_id", LongType()),
    ("status", StringType()),
    ("entered_at", TimestampNTZType()),
)

PURCHASES = _struct(
    ("line_id", LongType()),
    ("purchased_at", TimestampNTZType()),
    ("movement_type", StringType()),
    ("group_name", StringType()),
    ("product_code", StringType()),
    ("product_group", StringType()),
    ("principal", StringType()),
    ("kg", MONEY),
    ("unit_price_usd", PRICE),
    ("usd", MONEY),
)

VISITS = _struct(
    ("customer", StringType()),
    ("visited_at", TimestampNTZType()),
    ("visit_type", StringType()),
)

PRINCIPALS = _struct(("principal", StringType()))

NAME_NOISE = _struct(("position", IntegerType()), ("text", StringType()))

PRINCIPAL_ALIASES = _struct(
    ("position", IntegerType()),
    ("from_text", StringType()),
    ("to_text", StringType()),
)

SCHEMAS = {
    "ledger": LEDGER,
    "raw_opportunities": RAW_OPPORTUNITIES,
    "status_changes": STATUS_CHANGES,
    "purchases": PURCHASES,
    "visits": VISITS,
    "principals": PRINCIPALS,
    "name_noise": NAME_NOISE,
    "principal_aliases": PRINCIPAL_ALIASES,
}

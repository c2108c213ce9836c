"""Ingestion jobs: read an export with its fixed schema, validate, and store it.

Writes use ``mode("overwrite")`` on the target folder, so rerunning a job
after a failure replaces the table instead of appending a second copy, and
applying a job twice to one export gives the same stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from salescope.functions.expressions import month_key
from salescope.operators.opportunities import typed_opportunities
from salescope.operators.visits import fold_visit_types
from salescope.sources import schemas
from salescope.sources.tables import read_table

LEDGER_COLUMNS = [f.name for f in schemas.LEDGER.fields] + ["month_start"]
# The stored ledger: the export's columns and the month key (year comes back as the partition column).
STORED_LEDGER = StructType(schemas.LEDGER.fields + [StructField("month_start", DateType())])


def ledger_reasons() -> F.Column:
    """Why a ledger row cannot be stored, NULL when it can."""
    return (
        F.when(F.col("movement_type").isNull(), F.lit("null movement_type"))
        .when(F.col("year").isNull() | ~F.col("year").between(1900, 2100), F.lit("invalid year"))
        .when(F.col("month").isNull() | ~F.col("month").between(1, 12), F.lit("invalid month"))
    )


def split_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows with their month key, and quarantined rows with a reason."""
    flagged = ledger.withColumn("_reason", ledger_reasons())
    valid = flagged.where(F.col("_reason").isNull()).drop("_reason").withColumn(
        "month_start", month_key("year", "month")
    )
    bad = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid.select(*LEDGER_COLUMNS), bad


def ingest_ledger(
    spark: SparkSession, source: str, target: str, quarantine: str, fmt: str = "parquet"
) -> DataFrame:
    """Store the ledger partitioned by year and its rejected rows beside it; returns the stored table."""
    valid, bad = split_ledger(read_table(spark, source, "ledger", fmt))
    # Few files for each year, and no task sorts more than its share of one.
    valid.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(target)
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(STORED_LEDGER).parquet(target).select(*LEDGER_COLUMNS)


def ingest_opportunities(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Store the CRM lines typed, duplicates included."""
    typed_opportunities(read_table(spark, source, "raw_opportunities", fmt)).write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.OPPORTUNITIES).parquet(target)


def ingest_purchases(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Store every purchase line, returns included."""
    read_table(spark, source, "purchases", fmt).write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.PURCHASES).parquet(target)


def ingest_visits(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Store the contact log with contact types folded into calls and visits."""
    fold_visit_types(read_table(spark, source, "visits", fmt)).write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.VISITS).parquet(target)

"""Monthly sales per principal, kept current while ledger export files arrive.

The stream reads new Parquet files from a folder, keeps running sums per
(principal, month) in Spark's state store and, after every micro-batch, appends
the groups that changed to a log. The result table is partitioned by month; the
months a batch touches are rebuilt from the log, taking each principal's latest
batch. The table itself is never read, so a stop at any moment loses nothing:
the batch runs again and rewrites its part of the log and its months.

No watermark is set: the exports may re-send any old month, and the state is
bounded by the number of (principal, month) groups, not by the rows.

Restarts: the checkpoint folder records which files each batch read and the
state after it. A batch that runs again after a failure writes the same
absolute totals, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope import config
from salescope.functions.expressions import month_key
from salescope.sources.schemas import LEDGER

KEYS = ["principal", "month_start"]
DEC = "decimal(28,2)"
TOTALS = f"principal string, kg {DEC}, usd {DEC}, lines long, month_start date"
LOGGED = f"{TOTALS}, batch_id long"


def month_totals(ledger: DataFrame) -> DataFrame:
    """Sales kg, USD and line count per principal and month; works on batch and streaming frames alike."""
    sales = ledger.where(F.col("movement_type").isin(list(config.SALE_TYPES)) & F.col("principal").isNotNull())
    return (
        sales.withColumn("month_start", month_key("year", "month"))
        .groupBy(*KEYS)
        .agg(
            F.coalesce(F.sum("kg"), F.lit(0)).cast(DEC).alias("kg"),
            F.coalesce(F.sum("usd"), F.lit(0)).cast(DEC).alias("usd"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def merge_month_totals(spark: SparkSession, updated: DataFrame, batch_id: int, target: str) -> None:
    """Log the changed (principal, month) rows of a batch and rebuild the months they touch."""
    changed = updated.select(*KEYS, "kg", "usd", "lines").hint("rebalance")  # few files for each batch
    changed.write.mode("overwrite").parquet(f"{target}/log/batch_id={batch_id}")
    log = spark.read.schema(LOGGED).parquet(f"{target}/log")
    touched = log.where(F.col("batch_id") == batch_id).select("month_start").distinct()
    latest = F.max_by(F.struct("kg", "usd", "lines"), "batch_id").alias("latest")
    months = log.join(touched, "month_start", "left_semi").groupBy(*KEYS).agg(latest).select(*KEYS, "latest.*")
    (
        months.hint("rebalance", "month_start")  # few files for each month
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_start")
        .parquet(f"{target}/months")
    )


def start_month_totals(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the ledger files in ``source`` into the tables under ``target``."""
    reader = spark.readStream.schema(LEDGER)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = month_totals(reader.parquet(source))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_month_totals(batch.sparkSession, batch, batch_id, target)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_month_totals(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TOTALS).parquet(f"{target}/months").select(
        "principal", "month_start", "kg", "usd", "lines"
    )

"""The cleaned opportunity table, kept current as CRM export lines arrive.

Every cleaning rule looks at whole groups: rules 1-3, 5 and 6 at the lines of
one key K = (project, final customer, product group), rule 4 at the lines of
one scope (final customer, product group), which contains its keys. The
cleaned rows of a scope therefore depend only on the raw lines of that scope,
and a new line can change or remove earlier survivors of its scope only.

All stored tables are partitioned by ``scope_bucket``, a hash of the scope into
a fixed number of buckets. Buckets consist of slots, which hold a few scopes each.
Each micro-batch

1. appends its lines to the raw table (one folder per batch id, overwritten if
   the batch runs again after a failure, so lines are never stored twice);
2. cleans the stored lines of just the slots it touches, and logs their
   cleaned rows under the batch id;
3. rebuilds the buckets of these slots in the cleaned table from the log, each
   scope as its latest batch left it (dynamic partition overwrite).

Cleaning work grows with the slots a batch touches, not with the table. Their
number is limited, so every task can hold the touched ones, and no stored line
moves just to find out whether it is affected. No step reads a table that it
overwrites, so a batch can stop anywhere and run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from salescope.config import DEFAULT_RULES, CleaningRules
from salescope.operators.opportunities import SCOPE, clean_opportunities
from salescope.sources.schemas import RAW_OPPORTUNITIES

DEFAULT_BUCKETS = 64
SLOTS_PER_BUCKET = 4096
SLOT = ["scope_bucket", "slot"]
# Stored raw lines: the export's columns plus the two partition columns of the folder layout.
STORED_RAW = StructType(
    RAW_OPPORTUNITIES.fields + [StructField("batch_id", LongType()), StructField("scope_bucket", IntegerType())]
)
STREAM_COLUMNS = [
    "opportunity_id", "project", "final_customer", "product_group", "status_label", "value_usd", "created_at",
]


def scope_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col("final_customer"), F.col("product_group")), F.lit(buckets)).cast("int")


def with_slot(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("slot", scope_bucket(buckets * SLOTS_PER_BUCKET))


def touched_slots(stored: DataFrame, batch_id: int) -> DataFrame:
    return F.broadcast(stored.where(F.col("batch_id") == batch_id).select(*SLOT).distinct())


def process_batch(
    spark: SparkSession, lines: DataFrame, batch_id: int, root: str, buckets: int, rules: CleaningRules
) -> None:
    """Store one batch of raw lines, re-clean the slots it touches and rebuild their buckets."""
    raw, log, clean = (f"{root}/{name}" for name in ("raw", "log", "clean"))
    part = f"batch_id={batch_id}"
    tagged = lines.withColumn("scope_bucket", scope_bucket(buckets))
    by_bucket(tagged).mode("overwrite").parquet(f"{raw}/{part}")

    stored = with_slot(spark.read.schema(STORED_RAW).parquet(raw), buckets)
    touched = touched_slots(stored, batch_id)
    affected = stored.join(touched, SLOT, "left_semi").select(*RAW_OPPORTUNITIES.names)
    cleaned = clean_opportunities(affected, rules).withColumn("scope_bucket", scope_bucket(buckets))
    by_bucket(cleaned).mode("overwrite").parquet(f"{log}/{part}")

    # Cleaning leaves at least one row of every key it has seen, so a scope's latest batch is its whole state.
    # That is this batch for the slots it touches; only the other slots of their buckets need a search.
    with_batch = StructType([*cleaned.schema, StructField("batch_id", LongType())])
    logged = with_slot(spark.read.schema(with_batch).parquet(log), buckets)
    this_batch = F.col("batch_id") == batch_id
    others = logged.where(~this_batch).join(touched.select("scope_bucket").distinct(), "scope_bucket", "left_semi")
    others = others.join(touched, SLOT, "left_anti")
    latest = others.groupBy("scope_bucket", *SCOPE).agg(F.max("batch_id").alias("latest"))
    kept = others.join(latest, same_scope(others, latest) & (F.col("batch_id") == F.col("latest")), "left_semi")
    current = logged.where(this_batch).unionByName(kept)
    by_bucket(current.drop("batch_id", "slot")).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(clean)


def by_bucket(rows: DataFrame) -> DataFrameWriter:
    """Writes one folder per bucket, in few files; Spark splits the files of large buckets."""
    return rows.hint("rebalance", "scope_bucket").write.partitionBy("scope_bucket")


def same_scope(a: DataFrame, b: DataFrame) -> Column:
    """Equal scopes, NULL like any value."""
    same = a["scope_bucket"] == b["scope_bucket"]
    for c in SCOPE:
        same = same & a[c].eqNullSafe(b[c])
    return same


def start_clean_opportunities(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
    rules: CleaningRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of raw CRM files in ``source``; the stored tables live under ``root``."""
    reader = spark.readStream.schema(RAW_OPPORTUNITIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source)

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch.sparkSession, batch, batch_id, root, buckets, rules)

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_opportunities(spark: SparkSession, root: str, columns=None) -> DataFrame:
    df = spark.read.parquet(f"{root}/clean").drop("scope_bucket")
    return df.select(*(columns or STREAM_COLUMNS))

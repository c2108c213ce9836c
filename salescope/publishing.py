"""Publishing several tables together.

Each run writes its tables into a new folder of the target and then adds one row
naming that folder to the target's list of versions. Readers take the latest
version, so they see either all tables of a run or all of the run before, and a
rerun replaces the whole set, whichever tables it holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version string, published_at timestamp"


def publish(
    spark: SparkSession,
    path: str,
    tables: dict[str, DataFrame],
    fmt: str = "parquet",
    describe: Callable[[dict[str, int]], DataFrame] | None = None,
) -> dict[str, int]:
    """Write all tables as the target's new version; returns the number of rows written to each.

    ``describe`` turns these numbers into a manifest, stored beside the tables as ``_manifest``.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown format {fmt!r}")
    version = uuid.uuid4().hex
    counts = {}
    for name, table in tables.items():
        written = Observation()
        rows = table.observe(written, F.count(F.lit(1)).alias("n_rows"))
        rows.write.option("header", True).format(fmt).save(f"{path}/{version}/{name}")
        counts[name] = written.get["n_rows"]
    if describe is not None:
        describe(counts).write.parquet(f"{path}/{version}/_manifest")
    row = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    row.write.mode("append").parquet(f"{path}/versions")
    return counts


def published_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the tables of the latest version."""
    latest = spark.read.schema(VERSIONS).parquet(f"{path}/versions").agg(F.max_by("version", "published_at")).first()[0]
    return f"{path}/{latest}"

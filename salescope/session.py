"""Session helpers: shared folders for job output and lineage cuts."""

from __future__ import annotations

import hashlib
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def has_shared_root(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the shared root."""
    return f"{shared_root(spark)}/salescope/{name}/{uuid.uuid4().hex}"


def snapshot_folder(spark: SparkSession, snapshot: str) -> str:
    """The folder for tables stored from one snapshot, the same for every run, so that a rerun replaces them."""
    return f"{shared_root(spark)}/salescope/snapshots/{hashlib.sha256(snapshot.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the shared checkpoint folder (required, not optional).

    Used before overwriting a table the data was read from. The data is cached
    while the checkpoint is written, so it is computed once.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage of a shared input so later reports and executor losses do not recompute it.

    Uses a reliable checkpoint in the shared checkpoint folder when one is set;
    otherwise keeps the data in memory and on disk, recomputable from lineage.
    """
    spark = df.sparkSession
    if not has_shared_root(spark):
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    return cut_lineage(df)


def stored(df: DataFrame, name: str = "tables") -> DataFrame:
    """``df`` written as a table of its own in the shared folder, and read back.

    Cuts lineage as :func:`materialize` does, but Spark also learns the table's
    size, so it sends small ones to all tasks and joins large ones by a shuffle.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, as ``--py-files`` would; once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)

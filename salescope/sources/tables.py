"""Reading the exports with their fixed schemas.

``Tables`` opens each export lazily from one folder, so a report only scans
the tables it uses. Parquet is the default; CSV exports are read as text,
selected by header name and cast, because the exports carry an unnamed index
column and missing-value tokens that a positional schema would misread.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.sources.schemas import SCHEMAS

MISSING_TOKENS = ("", "NA", "NaN", "nan", "NaT", "None", "null", "NULL")


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one export with the table's fixed schema."""
    schema = SCHEMAS[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv_export(spark, path, table)
    raise ValueError(f"unknown format {fmt!r}")


def read_csv_export(spark: SparkSession, path: str, table: str, multiline: bool = False) -> DataFrame:
    """Read a headed CSV export as text, keep the schema's columns by name, null missing tokens, cast.

    ``multiline`` is for exports whose texts hold line breaks; such files can't be split over tasks.
    """
    schema = SCHEMAS[table]
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        c = F.when(c.isin(list(MISSING_TOKENS)), F.lit(None)).otherwise(c)
        if field.dataType.typeName() in ("integer", "long"):
            # Exports may write whole numbers as floats ("3.0"), which ANSI casts reject; decimals keep large ids exact.
            c = c.cast("decimal(38,6)")
        cols.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep, order and rename columns in one ``select``: ``{source name: output name}``."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


class Tables:
    """The eight exports of one snapshot folder, opened on first use."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.fmt = fmt

    def path(self, table: str) -> str:
        suffix = "parquet" if self.fmt == "parquet" else self.fmt
        return f"{self.base_dir}/{table}.{suffix}"

    def _read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table), table, self.fmt)

    @cached_property
    def ledger(self) -> DataFrame:
        return self._read("ledger")

    @cached_property
    def raw_opportunities(self) -> DataFrame:
        return self._read("raw_opportunities")

    @cached_property
    def status_changes(self) -> DataFrame:
        return self._read("status_changes")

    @cached_property
    def purchases(self) -> DataFrame:
        return self._read("purchases")

    @cached_property
    def visits(self) -> DataFrame:
        return self._read("visits")

    @cached_property
    def principals(self) -> DataFrame:
        return self._read("principals")

    @cached_property
    def name_noise(self) -> DataFrame:
        return self._read("name_noise")

    @cached_property
    def principal_aliases(self) -> DataFrame:
        return self._read("principal_aliases")

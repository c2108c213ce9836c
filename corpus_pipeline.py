"""Turn a table of raw documents into tokenised training data.

Each stage takes the documents that the one before it kept, reads what else it
needs from the tables' folder, and returns documents with unchanged columns; the
last one returns their tokens. :func:`run` stores every stage's result, so a
failure later on doesn't repeat earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import byte_bpe, near_duplicates, quality_classifier, quality_rules, source_mixing
from salescope.llm.jobs import rank_file, table
from salescope.session import run_folder, ship_package


def with_row(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole row, so that columns a stage adds can't replace the documents' own."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that meet the base rules and read like trusted ones."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return quality_rules.apply_quality_rules(with_row(docs), trusted).where("kept").select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on what is left of the trusted ones, scores 0.5 or more."""
    model = quality_classifier.train_quality_model(docs, table(spark, folder, "labels").where("quality = 1"))
    return quality_classifier.score_quality(
        with_row(docs), model, keep_text=False
    ).where("score >= 0.5").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    ship_package(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of all sources in the proportions of the mix, some repeatedly."""
    return source_mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    ship_package(spark)
    return byte_bpe.encode_documents(docs, rank_file()).drop("decoded")


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("source_mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    target = run_folder(spark, "corpus_pipeline")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs

"""Each corpus operator as a job of ``(spark, folder)`` with its production parameters.

A folder holds one Parquet table per name, such as ``documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (
    byte_bpe,
    contamination,
    embedding_duplicates,
    language_id,
    license_scan,
    merkle_manifest,
    near_duplicates,
    phrases,
    quality_classifier,
    quality_rules,
    source_mixing,
    token_attribution,
    warc_archive,
)
from salescope.session import run_folder, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, with this package made available to the workers that will handle its rows."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The vocabulary's rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def filter_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of every document and whether the rules keep it."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    measured = quality_rules.apply_quality_rules(table(spark, folder, "documents"), trusted)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "trust_score"
    )


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return source_mixing.mix_sources(table(spark, folder, "documents"))


def encode_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    encoded = byte_bpe.encode_documents(table(spark, folder, "documents"), rank_file())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def in_fold(parts: int, fold: int) -> Column:
    """Whether a document belongs to one of ``parts`` folds, by its id's checksum; a NULL id belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a classifier that never saw the held-out fold's labels."""
    documents, held_out = table(spark, folder, "documents"), in_fold(4, 2)
    trusted = table(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out)
    model = quality_classifier.train_quality_model(documents, trusted)
    scored = quality_classifier.score_quality(documents.select("doc_id", "text"), model, keep_text=False)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fold."""
    documents, held_out = table(spark, folder, "documents"), in_fold(3, 1)
    trees = language_id.learn_languages(documents.where(~held_out))
    found = language_id.identify_languages(documents.select("doc_id", "text"), trees, keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and the one to keep of each."""
    return near_duplicates.find_near_duplicates(table(spark, folder, "documents"))


def find_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector among all vectors with a cosine of at least 0.9."""
    return embedding_duplicates.find_duplicate_vectors(table(spark, folder, "embeddings"))


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_scan.scan_licenses(table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)


def count_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once as a whole."""
    return token_attribution.count_section_tokens(table(spark, folder, "documents"), rank_file())


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives that hold each payload once, and list the records read back."""
    target = run_folder(spark, "page_archives")
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    warc_archive.write_archives(pages, target, written_at="2025-01-01T00:00:00Z")
    records = warc_archive.resolve_revisits(warc_archive.read_archives(spark, target))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def verify_document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the root of all, each seventh one after a change to its length column."""
    changed = F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(1)).otherwise(F.lit(0))
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    digest = lambda n_chars: merkle_manifest.record_digest(*(n_chars if c == "n_chars" else F.col(c) for c in fields))
    leaves = table(spark, folder, "documents").select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), digest(changed).alias("received")
    )
    proved = merkle_manifest.build_manifest(leaves, "leaf", "lang", ["doc_id"])
    folded = proved.withColumn("folded_root", merkle_manifest.fold_proof(F.col("received"), F.col("proof")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(merkle_manifest.proof_text(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def mine_document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of two to four words of each language."""
    return phrases.mine_phrases(table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of ten words of some benchmark item, and those items."""
    found = contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

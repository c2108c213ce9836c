"""Rule-based document filter with a hashed n-gram log-likelihood ratio verdict.

A document passes when it meets two base rules (enough words, not mostly
repeated passages) and its n-grams look more like trusted documents than like
the raw corpus. Every n-gram of one and two tokens is hashed to one of a fixed
number of buckets; bucket counts over trusted documents and over the whole
corpus give two multinomials, and a document's score is the mean log ratio of
the two over its n-grams.

Everything is built-in column functions. The corpus counts combine on the map
side into at most ``buckets`` rows per task, so neither a hot source nor a long
document loads one task. The finished model is one row of ``buckets`` numbers,
read as a scalar subquery, so scoring is a plain scan without a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.words import let, words
from salescope.session import stored

TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8
#: Ids of trusted documents up to this number are sent to all tasks.
MOST_BROADCAST = 1_000_000


def neighbours(items: Column, step: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each item with the one ``step`` places later; ``items`` must be cheap to read again."""
    n = F.greatest(F.size(items) - step, F.lit(0))
    return F.zip_with(F.slice(items, F.lit(1), n), F.slice(items, F.lit(1 + step), n), combine)


def repeated_words(word_list: Column, window: int = WINDOW) -> Column:
    """Number of words inside a window of ``window`` words whose content occurs at least twice.

    All occurrences count, the first included; a word in several such windows counts once.
    """

    def covered(windows: Column) -> Column:
        by_content = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twin = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            kept = F.filter(s, lambda x, k: twin(x, k - 1) | twin(x, k + 1))
            return F.sort_array(F.transform(kept, lambda x: x["i"]))

        spans = lambda p: F.transform(
            p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))
        )
        total = lambda lengths: F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x)
        return total(let(let(by_content, positions), spans))

    # Hashes of ever longer runs, each from two shorter ones that lie next to each other or overlap.
    joined = lambda step: lambda h: neighbours(h, step, lambda a, b: F.xxhash64(a, b))
    windows, size = F.transform(word_list, lambda w: F.xxhash64(w)), 1
    while size < window:
        step = min(size, window - size)
        windows, size = let(windows, joined(step)), size + step
    return let(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w))
    )


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    A NULL text measures like an empty one: zero everywhere.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("_words", words(F.col(text)))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
        }
    ).drop("_words")


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Bucket numbers of every token and every pair of neighbouring tokens.

    All pairs of one token with itself share a bucket, so stuttering text is
    recognised whatever word it repeats.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    pair = lambda a, b: F.when(a == b, F.lit(0)).otherwise(F.xxhash64(a, b))
    grams = let(F.transform(tokens, lambda t: F.xxhash64(t)), lambda h: F.concat(h, neighbours(h, 1, pair)))
    return F.transform(grams, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def ngram_rows(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """``docs`` without the text, one row for each number ``b`` in its :func:`ngram_buckets`.

    Tokens become rows before they are hashed, which Spark compiles, unlike functions on arrays.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    listed = docs.withColumn("_tokens", tokens).drop(text)
    after = F.slice("_tokens", F.lit(2), F.greatest(F.size("_tokens"), F.lit(1)))
    others = [c for c in listed.columns if c != "_tokens"]
    zipped = F.arrays_zip(F.col("_tokens").alias("token"), after.alias("following"))
    rows = listed.select(*others, F.inline(zipped)).select(
        *others, F.xxhash64("token").alias("a"), F.when(F.col("following").isNotNull(), F.xxhash64("following")).alias("b")
    )
    pair = F.when(F.col("a") == F.col("b"), F.lit(0)).when(F.col("b").isNotNull(), F.xxhash64("a", "b"))
    grams = rows.select(*others, F.explode(F.array("a", pair)).alias("gram")).where("gram IS NOT NULL")
    return grams.select(*others, F.pmod("gram", F.lit(buckets)).cast("int").alias("b"))


def trusted_ratio_model(
    docs: DataFrame,
    trusted: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    buckets: int = 1 << 16,
    smoothing: float = 50.0,
) -> DataFrame:
    """One row, column ``ratios``: the log ratio of trusted to raw frequency for each bucket.

    Raw counts cover every document, trusted counts all documents whose id is in
    ``trusted``. Raw counts are scaled to the trusted
    total and both get ``smoothing`` added, so rare buckets stay near zero.
    Without trusted documents all ratios are zero.
    """
    ids = trusted.select(F.col(doc_id).alias("_trusted")).where("_trusted IS NOT NULL").distinct()
    ids = stored(ids, "trusted_ids")
    if ids.count() <= MOST_BROADCAST:
        ids = F.broadcast(ids)  # more are joined by a shuffle, with the same result
    marked = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(
        ids, F.col("_id") == F.col("_trusted"), "left"
    )
    grams = ngram_rows(marked.select(F.col("_trusted").isNotNull().cast("long").alias("t"), "_text"), "_text", buckets)
    counts = grams.groupBy("b").agg(F.count(F.lit(1)).alias("raw"), F.sum("t").alias("trusted"))
    zeros = docs.sparkSession.range(buckets).select(
        F.col("id").cast("int").alias("b"), F.lit(0).alias("raw"), F.lit(0).alias("trusted")
    )
    filled = counts.unionByName(zeros).groupBy("b").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
    row = filled.agg(
        F.sum("raw").alias("n_raw"),
        F.sum("trusted").alias("n_trusted"),
        F.sort_array(F.collect_list(F.struct("b", "raw", "trusted"))).alias("counts"),
    )
    scale = F.col("n_trusted") / F.greatest(F.col("n_raw"), F.lit(1))
    ratio = lambda c: F.log((c["trusted"] + smoothing) / (c["raw"] * F.col("_scale") + smoothing))
    return row.withColumn("_scale", scale).select(F.transform("counts", ratio).alias("ratios"))


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    buckets: int = 1 << 16,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    threshold: float = -0.1,
) -> DataFrame:
    """``docs`` with the text measures, base_failed, trust_score and kept.

    base_failed: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated passages. kept: not
    base_failed and the mean log ratio reaches ``threshold``. A text without
    any token scores 0. Repeated rows each get their own, equal, verdict.
    """
    model = trusted_ratio_model(docs, trusted, doc_id, text, buckets)
    total = lambda grams: F.aggregate(
        grams, F.lit(0.0), lambda a, b: a + F.get("_ratios", b)
    ) / F.greatest(F.size(grams), F.lit(1))
    measured = text_measures(docs, text).withColumn("_ratios", model.scalar())
    measured = measured.withColumn("trust_score", let(ngram_buckets(F.col(text), buckets), total)).drop("_ratios")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("trust_score") >= threshold)
    )

"""Mix document sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. A budget of two and a half times a source's
size takes every document twice and then a weighted sample worth the remaining
half. The sample follows Efraimidis and Spirakis: every document draws an
exponential key divided by its quality weight, and documents are taken in key
order until the budget is filled. The draw is a hash of the document, so a rerun
or a recomputed task takes the same documents.

No source is ever sorted. Its keys fall into fixed cells; words are summed over
groups of cells and then over the cells of the one group in which the budget
ends. Only the keys and sizes of the last cell are ordered. What comes out is one key for each source at which its sample ends, so choosing the
documents is a comparison made where their texts are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.words import WORD, word_count
from salescope.session import materialize

#: Each source's keys fall into 2 ** (2 * CELL_BITS) cells, which are summed in groups of 2 ** CELL_BITS.
CELL_BITS = 12
#: Sources up to this number are sent to all tasks, one short row each; more are joined by a shuffle.
MOST_BROADCAST = 100_000


def symbol_free_weight(text: Column) -> Column:
    """Quality weight in (0, 1]: 1 for plain prose, less the more markup and symbol characters a word has."""
    whole = F.coalesce(text, F.lit(""))
    return 1.0 / (1.0 + F.regexp_count(whole, F.lit(r"[#*$%&|<>!]")) / (1.0 + F.length(whole) / 6.0))


def sampling_key(doc_id: Column, text: Column, quality: Column | None = None) -> Column:
    """An exponential draw, fixed by id and text, divided by the quality weight; NULL and 0 weigh next to nothing."""
    draw = F.xxhash64(doc_id, text).bitwiseAND(F.lit((1 << 52) - 1))
    weight = symbol_free_weight(text) if quality is None else F.coalesce(quality.cast("double"), F.lit(0.0))
    return -F.log((draw + F.lit(0.5)) / F.lit(float(1 << 52))) / F.greatest(weight, F.lit(1e-9))


def cell_of(key: Column) -> Column:
    """The cell of a sampling key. 1 - exp(-key) maps keys onto 0..1, so cells hold similar numbers of documents."""
    cells = 1 << (2 * CELL_BITS)
    return F.least(F.floor((1 - F.exp(-key)) * cells), F.lit(cells - 1)).cast("int")


def source_targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Adds ``target`` words to one row per source (source, source_size, weight).

    The total of all sizes is shared by weight. No target exceeds ``max_epochs``
    times its source's size; what it can't take is shared again among the rest.
    The fixed point of that rule is ``least(cap, level * weight)`` with one
    common level, found by walking the sources in the order they reach their cap.
    """
    capped = sources.withColumn("_cap", F.col("source_size") * F.lit(max_epochs))
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = capped.withColumn("_level", left / open_weight)
    level = F.max("_level").over(everything)
    target = F.least(F.col("_cap").cast("double"), level * F.col("weight"))
    return leveled.withColumn("target", target).drop("_cap", "_level")


def join_sources(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's one row in ``per_source``; rows of other sources go."""
    per_source = materialize(per_source.withColumnRenamed("source", "_s"))
    if per_source.count() <= MOST_BROADCAST:
        per_source = F.broadcast(per_source)  # else Spark would move all rows before it knows how small this side is
    return rows.join(per_source, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")


def sample_ends(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where each source's sample ends: all cells before ``end_cell``, and in that cell all keys below ``end_key``.

    ``sized`` has source, size, key and cell of every document, ``budgets`` the
    words ``rest`` to sample from each source. Sources that are taken whole have no row.
    """
    # The budget that is left at the start of the part in which it ends; the first part is the whole source.
    ends = budgets.select("source", F.col("rest").alias("left"), F.lit(0).alias("end"))
    for bits in (CELL_BITS, 0):
        inside = join_sources(sized, ends).where(F.shiftright("cell", bits + CELL_BITS) == F.col("end"))
        parts = inside.groupBy("source", "left", F.shiftright("cell", bits).alias("part")).agg(F.sum("size").alias("words"))
        before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("left") - F.coalesce(F.sum("words").over(before), F.lit(0))
        ending = parts.withColumn("left", left).where("words > left")
        ends = ending.groupBy("source").agg(F.min_by("left", "part").alias("left"), F.min("part").alias("end"))
    last = join_sources(sized, ends).where("cell = end")
    last = last.groupBy("source", "left", "end", "key").agg(F.sum("size").alias("size"))  # repeated rows share a key
    before = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2
    left_out = last.withColumn("out", middle >= F.col("left"))
    return left_out.groupBy("source").agg(
        F.first("end").alias("end_cell"), F.min(F.when(F.col("out"), F.col("key"))).alias("end_key")
    )


def mixing_plan(sized: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """One row per source: its size and target, its complete epochs, and where the sample of the rest ends."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(w) for w in weights]), F.pmod(turn, F.lit(len(weights))))
    targets = source_targets(sources.withColumn("weight", weight), max_epochs).drop("weight")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    budgets = targets.withColumn("epochs", epochs.cast("int"))
    budgets = materialize(budgets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    ends = sample_ends(sized, budgets).withColumnRenamed("source", "_e")
    return budgets.join(ends, F.col("source").eqNullSafe(F.col("_e")), "left").drop("_e", "rest")


def copies(has_words: Column) -> Column:
    """How often the mix holds a document, from its key and cell and its source's plan."""
    sampled = (F.col("cell") < F.col("end_cell")) | (
        (F.col("cell") == F.col("end_cell")) & F.coalesce(F.col("key") < F.col("end_key"), F.lit(True))
    )
    return F.col("epochs") + (F.coalesce(sampled, F.lit(True)) & has_words).cast("int")


def sized_documents(docs: DataFrame, doc_id: str, text: str, source: str, quality: Column | None) -> DataFrame:
    """Id, source, size, sampling key and cell of every document, stored."""
    key = sampling_key(F.col(doc_id), F.col(text), quality)
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), key.alias("key")
    )
    return materialize(sized.withColumn("cell", cell_of(F.col("key"))))


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    max_epochs: int = 3,
    quality: Column | None = None,
) -> DataFrame:
    """One row per document: its id, size, source_size, target, copies and taken words.

    Sources in code-point order, NULL last as a source of its own, take the
    ``weights`` in turn. ``copies`` is how often the mix holds the document and
    ``taken`` the words that makes. ``quality`` is a column of ``docs``, such as a
    classifier's score: where only a part of a source is taken, a document of twice
    the quality is chosen twice as readily. By default it is the share of plain
    words. A document without words has size 0 and is copied with every complete
    epoch. Repeated rows draw the same key and are sampled together. Rows without
    an id draw by their text. An empty table gives no rows.
    """
    sized = sized_documents(docs, doc_id, text, source, quality)
    mixed = join_sources(sized, mixing_plan(sized, weights, max_epochs)).withColumn("copies", copies(F.col("size") > 0))
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", "copies", taken)


def mixed_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    max_epochs: int = 3,
    quality: Column | None = None,
) -> DataFrame:
    """The rows of ``docs`` that make up the mix of :func:`mix_sources`, each repeated as often as the mix takes it.

    Texts stay where they are read: sources join as one small row each.
    """
    plan = mixing_plan(sized_documents(docs, doc_id, text, source, quality), weights, max_epochs)
    key = sampling_key(F.col(doc_id), F.col(text), quality)
    has_words = F.coalesce(F.col(text).rlike(WORD), F.lit(False))
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source).alias("source"), key.alias("key"), has_words.alias("has_words")
    ).withColumn("cell", cell_of(F.col("key")))
    mixed = join_sources(rows, plan).withColumn("copies", copies(F.col("has_words"))).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")

"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts holds how often each byte followed
each context of up to three bytes in the learning texts. The cost of a byte is
its code length after the longest context the tree knows; a byte never seen
there pays for an escape and is looked up after the next shorter context, down
to equal odds for all bytes. A text belongs to the language that codes it in the
fewest bits. The statistics are frozen, so costs are exact sums of table entries
and a text's result doesn't depend on other texts.

Learning counts four-byte strings with Spark and keeps the most frequent
contexts of each language, so a model has a fixed size. Scoring reads each text
once in Arrow batches without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.batches import ROWS, map_texts
from salescope.session import materialize

ORDER = 3
#: Texts are joined with this many line ends, so each starts after the same context.
GAP = b"\n" * ORDER
#: Byte positions scored at a time.
POSITIONS = 1 << 19
#: Four-byte strings kept for each language, and for all together.
MAX_GRAMS, ALL_GRAMS = 1 << 16, 1 << 22
#: Contexts kept for all languages together, at 4 kB each.
ALL_CONTEXTS = 1 << 15
#: Language names up to this number are sent to all tasks; more are joined by a shuffle.
MOST_BROADCAST = 10_000


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case bytes of all texts after one another, and where each starts; the last entry is the end."""
    parts = [t.lower().encode() + GAP for t in texts]
    starts = np.cumsum([ORDER, *map(len, parts)])
    return np.frombuffer(GAP + b"".join(parts), np.uint8), starts


def gram_codes(data: np.ndarray) -> np.ndarray:
    """Each byte after the first three with these, as one number; the byte itself is lowest."""
    wide = data.astype(np.uint32)
    return (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]


@dataclass(frozen=True)
class ContextTree:
    """Frozen statistics of one language.

    ``longer[node, byte]`` is the context one byte longer into the past. Nodes
    come twice: from the second half on, the context has ended and stays as it
    is. ``bits[node, byte]`` is the code length of the byte after the context.
    """

    longer: np.ndarray
    bits: np.ndarray

    @staticmethod
    def of(codes: np.ndarray, counts: np.ndarray, max_contexts: int) -> ContextTree:
        """The tree of the most frequent contexts in counted four-byte strings, as :func:`gram_codes` has them."""
        levels = []
        for order in range(ORDER + 1):
            grams, at = np.unique(codes & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            contexts, row = np.unique(grams >> np.uint32(8), return_inverse=True)
            table = np.zeros((len(contexts), 256), np.float32)
            table[row, grams & np.uint32(255)] = np.bincount(at, counts)
            levels.append((contexts, table, table.sum(1)))
        # A context is never more frequent than its shorter ones, so the most frequent ones form a tree.
        totals = np.sort(np.concatenate([total for *_, total in levels]))[::-1]
        least = max(2, totals[max_contexts] + 1 if len(totals) > max_contexts else 0)

        stays = np.arange(max_contexts, dtype=np.int32) + max_contexts
        longer = np.tile(stays, 2)[:, None].repeat(256, 1)
        odds = np.full((max_contexts, 256), 1 / 256)
        odds[0] = with_escape(levels[0][1][0], odds[0])
        nodes, size = {0: 0}, 1
        for order in range(1, ORDER + 1):
            contexts, table, total = levels[order]
            shorter, nodes = nodes, {}
            for i in np.flatnonzero(total >= least):
                key = int(contexts[i])
                oldest, rest = divmod(key, 1 << 8 * (order - 1))
                odds[size] = with_escape(table[i], odds[shorter[rest]])
                longer[shorter[rest], oldest] = nodes[key] = size
                size += 1
        return ContextTree(longer, -np.log2(np.vstack([odds, odds])).astype(np.float32))

    def cost(self, data: np.ndarray) -> np.ndarray:
        """Bits of every byte after the first three."""
        longer, bits = self.longer.ravel(), self.bits.ravel()
        end = len(data)
        node = longer[data[ORDER - 1 : end - 1]]
        for back in range(2, ORDER + 1):
            node = longer[(node << 8) | data[ORDER - back : end - back]]
        return bits[(node << 8) | data[ORDER:]]


def with_escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Odds of each byte: its share of the counts, or the escape's share times its odds after the shorter context."""
    kinds = np.count_nonzero(counts)
    if not kinds:
        return shorter
    return np.where(counts > 0, counts, kinds * shorter) / (counts.sum() + kinds)


def learn_languages(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    doc_id: str = "doc_id",
    sample: int = 2_000,
    max_contexts: int = 2_048,
) -> dict[str, ContextTree]:
    """A context tree for each language among ``labelled`` texts.

    About ``sample`` texts of each language are read, chosen by a hash of the id
    and text. Rows whose text or language is NULL teach nothing. With very many
    languages each keeps fewer contexts, so that all models together stay small.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(doc_id).alias("id"))
    known = known.dropna(subset=["text", "lang"])
    shares = known.groupBy("lang").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("share"))
    shares = materialize(shares)
    languages = max(shares.count(), 1)
    if languages <= MOST_BROADCAST:
        shares = F.broadcast(shares)  # else Spark would move all texts before it knows how small this side is
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) / F.lit(1 << 20)
    chosen = known.join(shares, "lang").where(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                texts: dict[str, list[str]] = {}
                for name, value in zip(*(c.slice(at, ROWS).to_pylist() for c in batch.columns), strict=True):
                    texts.setdefault(name, []).append(value)
                for name, values in texts.items():
                    codes, counts = np.unique(gram_codes(joined(values)[0]), return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [name] * len(codes), "code": codes.astype(np.int64), "n": counts}
                    )

    grams = chosen.mapInArrow(
        count, "lang string, code long, n long"
    ).groupBy("lang", "code").agg(F.sum("n").alias("n"))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    most = min(MAX_GRAMS, max(ALL_GRAMS // languages, 1))
    grams = grams.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= most).toPandas()
    max_contexts = min(max_contexts, max(ALL_CONTEXTS // languages, 1))
    return {
        name: ContextTree.of(rows["code"].to_numpy(np.uint32), rows["n"].to_numpy(), max_contexts)
        for name, rows in grams.groupby("lang", sort=True)
    }


def bits_of_texts(texts: list[str], trees: list[ContextTree]) -> np.ndarray:
    """Code length of each text (row) under each tree (column). Long texts are summed in pieces."""
    data, starts = joined(texts)
    total = np.zeros((len(texts), len(trees)))
    for at in range(ORDER, len(data), POSITIONS):
        piece = data[at - ORDER : at + POSITIONS]
        inside = np.clip(starts - at, 0, len(piece) - ORDER)
        for column, tree in enumerate(trees):
            running = np.concatenate([[0.0], np.cumsum(tree.cost(piece), dtype=np.float64)])
            total[:, column] += np.diff(running[inside])
    return total


def identify_languages(
    docs: DataFrame, trees: dict[str, ContextTree], text: str = "text", keep_text: bool = True
) -> DataFrame:
    """``docs`` with lang_pred and score, the odds of that language among the known ones.

    lang_pred is ``und`` with score 0 where the text is NULL or has no letter,
    and everywhere if no language is known. Equal code lengths go to the name
    that sorts first.
    """
    names, models = list(trees), list(trees.values())

    def run(texts: list[str | None]) -> list[pa.Array]:
        if not names:
            return [pa.array(["und"] * len(texts)), pa.array([0.0] * len(texts))]
        bits = bits_of_texts([t or "" for t in texts], models)
        best = bits.argmin(1)
        odds = 1 / np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -1000, 0)).sum(1)
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        return [
            pa.array([names[b] if k else "und" for b, k in zip(best, known, strict=True)]),
            pa.array(np.where(known, odds, 0.0)),
        ]

    return map_texts(docs, text, run, "lang_pred string, score double", keep_text)

"""Positive-unlabelled text quality classifier.

Only trusted documents are known to be good; everything else is unlabelled web
text, good and bad mixed. A linear model on character-class and repetition
features is trained by minimising the non-negative unbiased risk (Kiryo et al.,
2017): the loss of calling unlabelled text bad, less the part of it that good
text must cause, never below zero. That needs the share of good documents among
the unlabelled ones, which is estimated from how much rarer unlabelled documents
are than trusted ones among those that look best.

Training starts from bounded samples. The share of good documents is counted over
all documents. The slope of the unlabelled text's risk is summed over all of them
too, and corrects the sample's own (Jordan et al., 2019), so that rare kinds of junk
count as often as they occur. Each such pass, and scoring, reads every whole text
once, in Arrow batches without a shuffle of texts.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.batches import ROWS, map_texts


def byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: lower, upper, digit, other letters, space, line end, and each ASCII mark by itself."""
    classes = np.full(256, 3, np.int32)
    classes[:128] = 4
    for first, last, kind in (("a", "z", 0), ("A", "Z", 1), ("0", "9", 2), ("\n", "\n", 5)):
        classes[ord(first) : ord(last) + 1] = kind
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    classes[marks] = np.arange(6, 6 + len(marks))
    return classes


CLASSES = byte_classes()
KINDS = int(CLASSES.max()) + 1
REPETITION = 5
WIDTH = KINDS * KINDS + REPETITION
#: Parts of one that sums over all documents are counted in.
FRACTIONS = 1 << 20
#: How often the slope over all documents corrects the sample's.
ROUNDS = 2


def repetition(text: str) -> list[float]:
    """Shares of repeated words, stuttered words and repeated lines, word length and text length."""
    words = text.split()
    n = max(len(words), 1)
    lines = text.split("\n")
    return [
        1 - len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        min(len(text) / n / 20, 2),
        np.log1p(n) / 10,
    ]


def features(texts: list[str]) -> np.ndarray:
    """One row per text: square roots of the shares of neighbouring byte classes, then repetition."""
    out = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(out, texts, strict=True):
        kinds = CLASSES[np.frombuffer(text.encode(), np.uint8)]
        pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
        row[: KINDS * KINDS] = np.sqrt(pairs / max(len(kinds) - 1, 1))
        row[KINDS * KINDS :] = repetition(text)
    return out


@dataclass(frozen=True)
class LinearModel:
    """Weights over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((rows - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def minimise(
    good: np.ndarray,
    mixed: np.ndarray,
    prior: float,
    steps: int = 400,
    decay: float = 1e-2,
    start: np.ndarray | None = None,
    shift: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative risk under the logistic loss, by Adam.

    ``shift`` is added to the slope of the risk of ``mixed``.
    """
    w, m, v = (np.zeros(good.shape[1] + 1, np.float32) for _ in range(3))
    w = w if start is None else start.astype(np.float32)
    for step in range(1, steps + 1):
        z_good, z_mixed = (np.clip(rows @ w[:-1] + w[-1], -30, 30) for rows in (good, mixed))
        p_good, p_mixed = (1 / (1 + np.exp(-z)) for z in (z_good, z_mixed))
        excess = np.log1p(np.exp(z_mixed)).mean() - prior * np.log1p(np.exp(z_good)).mean()
        slopes = [(prior * (p_good - 1) / len(good), good)]
        if excess > 0:
            slopes += [(-prior * p_good / len(good), good), (p_mixed / len(mixed), mixed)]
        gradient = decay * w if shift is None or excess <= 0 else decay * w + shift
        for slope, rows in slopes:
            gradient[:-1] += slope @ rows
            gradient[-1] += slope.sum()
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        w = w - 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def score_cuts(good: np.ndarray) -> np.ndarray:
    """Scores at which good and mixed rows are compared."""
    return np.quantile(good, np.linspace(0.02, 0.9, 45))


def estimated_prior(good: np.ndarray, mixed: np.ndarray, times: np.ndarray | None = None) -> float:
    """Share of good rows in ``mixed`` from scores of held-back rows; each mixed score counts ``times``.

    Above a score that no bad row reaches, mixed rows are rarer than good ones
    by exactly that share, so the least ratio over all cuts estimates it. Each
    ratio gets an allowance for small counts.
    """
    times = np.ones(len(mixed)) if times is None else times
    cuts = score_cuts(good)
    above_good = np.array([(good >= c).mean() for c in cuts])
    above_mixed = np.array([times[mixed >= c].sum() for c in cuts]) / times.sum()
    slack = np.sqrt(1 / len(good)) + np.sqrt(1 / times.sum())
    best = np.argmin((above_mixed + slack) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.05, 0.98))


def half_models(good: np.ndarray, mixed: np.ndarray, splits: int = 3) -> list[tuple[np.ndarray, float, np.ndarray]]:
    """Weights and bias learned from random halves, and the scores of the good rows in the other half."""
    generator = np.random.default_rng(0)
    found = []
    for _ in range(splits):
        halves = [np.array_split(generator.permutation(len(rows)), 2) for rows in (good, mixed)]
        for learn, score in ((0, 1), (1, 0)):
            w, b = minimise(good[halves[0][learn]], mixed[halves[1][learn]], 0.5, steps=150)
            found.append((w, b, good[halves[0][score]] @ w + b))
    return found


def score_counts(
    docs: DataFrame, text: str, models: list[tuple[np.ndarray, float, np.ndarray]], mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """For each model (row), how many of all ``docs`` score below the first cut, from each cut to the next, and above."""
    weights, bias = np.stack([w for w, _, _ in models], 1), np.array([b for _, b, _ in models], np.float32)
    cuts = [score_cuts(good) for _, _, good in models]
    width = len(cuts[0]) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(cuts), width), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = features([t or "" for t in batch.column(0).slice(at, ROWS).to_pylist()])
                scores = (rows - mean) / scale @ weights + bias
                for own, edges, column in zip(total, cuts, scores.T, strict=True):
                    own += np.bincount(np.searchsorted(edges, column, "right"), minlength=width)
        yield pa.RecordBatch.from_pydict({"part": np.arange(total.size), "n": total.ravel()})

    sums = docs.select(text).mapInArrow(count, "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).collect()
    return np.array([r.n for r in sorted(sums, key=lambda r: r.part)]).reshape(len(cuts), width)


def counted_prior(
    docs: DataFrame, text: str, good: np.ndarray, mixed: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> float:
    """The mean estimate over models of random halves, each from the scores of all ``docs``.

    An allowance for the sample's size is added: a share set too high spares
    good text, one set too low rejects some.
    """
    models = half_models(good, mixed)
    counts = score_counts(docs, text, models, mean, scale)
    found = [
        estimated_prior(scores, np.append(-np.inf, score_cuts(scores)), times)
        for (_, _, scores), times in zip(models, counts, strict=True)
    ]
    return min(float(np.mean(found)) + len(mixed) ** -0.5, 0.98)


def slope_over_all(
    docs: DataFrame, text: str, w: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """The slope of the mean loss of calling a document bad, over all ``docs``, at the weights and bias ``w``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(w)), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = (features([t or "" for t in batch.column(0).slice(at, ROWS).to_pylist()]) - mean) / scale
                p = 1 / (1 + np.exp(-np.clip(rows @ w[:-1] + w[-1], -30, 30)))
                total += np.append(p @ rows, p.sum())
                n += len(rows)
        # Whole numbers have the same sum in any order.
        sums = np.append(np.rint(total * FRACTIONS), n).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"part": np.arange(len(sums)), "total": sums})

    sums = docs.select(text).mapInArrow(add, "part long, total long").groupBy("part").agg(
        F.sum(F.col("total").cast("decimal(38)")).alias("total")
    ).collect()
    found = np.array([float(r.total) for r in sorted(sums, key=lambda r: r.part)])
    return found[:-1] / FRACTIONS / max(found[-1], 1)


def slope_of_sample(mixed: np.ndarray, w: np.ndarray) -> np.ndarray:
    """What :func:`slope_over_all` is for the sampled feature rows."""
    p = 1 / (1 + np.exp(-np.clip(mixed @ w[:-1] + w[-1], -30, 30)))
    return np.append(p @ mixed, p.sum()) / len(mixed)


def sample_features(docs: DataFrame, ids: DataFrame, limit: int, doc_id: str, text: str) -> np.ndarray:
    """Feature rows of the documents in ``ids``, at most ``limit`` ids chosen by a hash."""
    chosen = ids.select(F.col(doc_id).alias("_chosen")).where("_chosen IS NOT NULL").distinct()
    chosen = chosen.orderBy(F.xxhash64("_chosen"), "_chosen").limit(limit)
    rows = docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("_chosen"), "left_semi").select(text)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                found = features([t or "" for t in batch.column(0).slice(at, ROWS).to_pylist()])
                # Most shares are zero, so only the others travel.
                places = [np.flatnonzero(r).astype(np.uint16) for r in found]
                values = [r[p].tobytes() for r, p in zip(found, places, strict=True)]
                yield pa.RecordBatch.from_pydict({"places": [p.tobytes() for p in places], "shares": values})

    found = rows.mapInArrow(measure, "places binary, shares binary").limit(limit).collect()
    out = np.zeros((len(found), WIDTH), np.float32)
    for row, r in zip(out, found, strict=True):
        row[np.frombuffer(r.places, np.uint16)] = np.frombuffer(r.shares, np.float32)
    return out


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    sample: int = 5_000,
    prior: float | None = None,
) -> LinearModel:
    """Learn from the documents whose id is in ``trusted`` and from unlabelled ones.

    ``sample`` bounds the trusted documents, and the unlabelled ones that training
    starts from; it is then corrected with all of them. ``prior`` is the share of
    good documents among all, estimated from all of them if not given. Repeated
    rows each count. With fewer than two documents in either group nothing can be
    learned and every text scores 0.5.
    """
    good = sample_features(docs, trusted, sample, doc_id, text)
    mixed = sample_features(docs, docs, sample, doc_id, text)
    if min(len(good), len(mixed)) < 2:
        none = np.zeros(WIDTH, np.float32)
        return LinearModel(none, none + 1, none, 0.0, 0.5)
    rows = np.vstack([good, mixed])
    n_good = len(good)
    del good, mixed
    mean, scale = rows.mean(0), rows.std(0) + np.float32(0.01)
    rows -= mean
    rows /= scale
    good, mixed = rows[:n_good], rows[n_good:]
    if prior is None:
        prior = counted_prior(docs, text, good, mixed, mean, scale)
    w = np.append(*minimise(good, mixed, prior))
    for _ in range(ROUNDS):
        shift = slope_over_all(docs, text, w, mean, scale) - slope_of_sample(mixed, w)
        w = np.append(*minimise(good, mixed, prior, steps=150, start=w, shift=shift.astype(np.float32)))
    return LinearModel(mean, scale, w[:-1].astype(np.float32), float(w[-1]), prior)


def score_quality(docs: DataFrame, model: LinearModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, 0 to 1: how likely the whole text is good. NULL scores like an empty text."""

    def run(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array(model.score(features([t or "" for t in texts])), pa.float64())]

    return map_texts(docs, text, run, "score double", keep_text)

"""A quality classifier of lookup tables: a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin, each bin has a score, and the scores
add up; some pairs of features have a table of their own. The tables are learnt by
cyclic boosting: one feature after another gets a shallow tree on what is still
unexplained, at a small rate, round after round. Afterwards the trees are only their
sums per bin, so scoring is one addition per table and every score can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.measures import Measures
from starledger.sources.workdir import materialize

# The model is fitted on this many labelled rows at most, taken in the order of a hash of their ids.
FIT_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, SHRINK = 150, 0.1, 5.0

FEATURES = ("words", "word_length", "repeated", "repeated_lines", "symbols", "capitals", "variety", "stops", "digits", "lines")


def features(text: str | None) -> tuple[float, ...]:
    """The model's view of a whole text, in the order of :data:`FEATURES`; all zero without words."""
    m = Measures(text)
    n = m.n_words
    if not n:
        return (0.0,) * len(FEATURES)
    chars = m.word_chars
    return (
        float(np.log1p(n)),
        chars / n,
        m.n_repeat_words / n,
        m.n_dup_lines / len(m.lines),
        m.n_symbols / n,
        m.n_capitals / chars,
        m.n_different_words / n**0.7,
        m.count(b".,;:!?") / n,
        m.count(b"0123456789") / chars,
        len(m.lines) / n,
    )


class Tables(NamedTuple):
    """Bin edges and scores per feature, and scores per pair of features over coarser bins."""

    start: float
    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        for column, edges, table in zip(x.T, self.edges, self.single, strict=True):
            total += table[np.searchsorted(edges, column)]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i]), np.searchsorted(self.coarse[j], x[:, j])]
        return 1 / (1 + np.exp(-total))


def _leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + SHRINK)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + SHRINK)


def _line_tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Scores per bin from the best cut of the bins, and the best cuts of both halves."""
    out = np.full(len(slope), _leaf(slope.sum(), weight.sum()))
    if depth and len(slope) > 1:
        left, heavy = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        cut = 1 + int(np.argmax(_gain(left, heavy) + _gain(slope.sum() - left, weight.sum() - heavy)))
        out[:cut], out[cut:] = _line_tree(slope[:cut], weight[:cut], depth - 1), _line_tree(slope[cut:], weight[cut:], depth - 1)
    return out


def _plane_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Scores per cell from the best cut of both features at once, and what it gains."""
    sums = [np.pad(t.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for t in (slope, weight)]
    quarters = [(s[1:-1, 1:-1], s[1:-1, -1:] - s[1:-1, 1:-1], s[-1:, 1:-1] - s[1:-1, 1:-1], s[-1, -1] - s[1:-1, -1:] - s[-1:, 1:-1] + s[1:-1, 1:-1]) for s in sums]
    if not quarters[0][0].size:
        return np.zeros_like(slope), 0.0
    gains = sum(_gain(a, b) for a, b in zip(*quarters, strict=True))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    values = [_leaf(a[i, j], b[i, j]) for a, b in zip(*quarters, strict=True)]
    out = np.empty_like(slope)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return out, float(gains[i, j])


def fit(x: np.ndarray, y: np.ndarray) -> Tables:
    """Learn the tables from features ``x`` and labels ``y`` (0 or 1). Without rows, every score is a half."""
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    edges, coarse = cuts(BINS), cuts(PAIR_BINS)
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    single, pairs = [np.zeros(len(e) + 1) for e in edges], {}
    total = np.full(len(y), start)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    bins = [np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)]
    for _ in range(ROUNDS):
        for place, table in zip(bins, single, strict=True):
            tree = RATE * _line_tree(*(np.bincount(place, v, len(table)) for v in unexplained()))
            table += tree
            total += tree[place]

    rough = [np.searchsorted(e, c) for e, c in zip(coarse, x.T, strict=True)]

    def plane(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        cell = rough[i] * shape[1] + rough[j]
        return _plane_tree(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in unexplained()))

    chosen = sorted(combinations(range(x.shape[1]), 2), key=lambda pair: -plane(*pair)[1])[:PAIRS]
    for _ in range(ROUNDS):
        for i, j in chosen:
            tree = RATE * plane(i, j)[0]
            pairs[i, j] = pairs.get((i, j), 0) + tree
            total += tree[rough[i], rough[j]]
    return Tables(start, edges, coarse, single, pairs)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", fit_rows: int = FIT_ROWS
) -> DataFrame:
    """Score whole texts by a model fitted on ``labels`` (``id_col``, ``label_col`` 0 or 1).

    Returns ``id_col``, ``held_out`` and ``score`` per row of ``docs``. A fifth of all ids (by the CRC-32 of the id as
    text) is held out: their labels are never learnt from, so they measure the model. At most ``fit_rows`` labelled
    rows are fetched to fit the tables; the texts themselves are read once.

    Null and empty texts are scored as texts without words. Rows without an id count as not held out;
    labels without a value or a document are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc", "x"])

    measured = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(measure, "doc long, x array<double>")
    held_out = F.coalesce(F.crc32(F.col("doc").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    measured = materialize(measured.withColumn("held_out", held_out), "features")
    known = labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("double").alias("y")).where("y in (0, 1)")
    sample = measured.where("not held_out").join(known, "doc").orderBy(F.xxhash64("doc"), "y").select("x", "y").limit(fit_rows).toArrow()
    tables = fit(_matrix(sample["x"].combine_chunks()), sample["y"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(tables.scores(_matrix(batch.column(2))))], names=["doc", "held_out", "score"])

    scored = measured.select("doc", "held_out", "x").mapInArrow(score, "doc long, held_out boolean, score double")
    return scored.withColumnRenamed("doc", id_col)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))

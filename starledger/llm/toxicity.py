"""Toxicity scores by weak supervision.

Many imperfect voters (:mod:`votes`) look at each text. A generative label model estimates how often
each of them speaks up in toxic and in clean texts, and which of them say the same thing and must not count
twice. Labels given by people are one more voter, so a wrong one can be outvoted, and texts without a
label take part too. The model's belief in each text being toxic then trains a linear classifier, which scores every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.votes import Voters, beginnings
from starledger.sources.workdir import materialize

# Models are fitted on at most this many labelled texts and half as many others, in the order of a hash of their ids.
FIT_ROWS = 20_000
# Word beginnings learnt as voters, and how many toxic texts must hold one.
LEARNT, SUPPORT = 300, 3
# How often people's labels are wrong, from which correlation on two voters count as one, and what a text without a label counts.
LABEL_ERROR, SAME, UNLABELLED = 0.01, 0.4, 0.1
ROUNDS, RIDGE = 25, 1.0


def correlated(votes: np.ndarray, belief: np.ndarray) -> list[np.ndarray]:
    """Groups of voters that agree more than the texts' being toxic explains; each voter is in one group."""
    expected = belief[:, None] * np.average(votes, axis=0, weights=belief + 1e-9) + (1 - belief)[:, None] * np.average(votes, axis=0, weights=1 - belief + 1e-9)
    rest = votes - expected
    spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
    near = (rest.T @ rest) / np.outer(spread, spread) > SAME
    left, groups = set(range(votes.shape[1])), []
    while left:
        group, reached = [], [left.pop()]
        while reached:
            at = reached.pop()
            group.append(at)
            more = left.intersection(np.flatnonzero(near[at]).tolist())
            left -= more
            reached.extend(more)
        groups.append(np.array(sorted(group)))
    return groups


def text_weights(given: np.ndarray) -> np.ndarray:
    """How much each text counts, by its ``given`` label (NaN: none): alike if there are no labels at all."""
    unlabelled = np.isnan(given)
    return np.where(unlabelled & ~unlabelled.all(), UNLABELLED, 1.0)


def label_model(votes: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic, from ``votes`` (texts by voters, 0 or 1) and ``given`` labels (NaN: none).

    Expectation and maximisation in turn, from the given labels on. A group of correlated voters has one vote: that
    of its most accurate member that speaks up. A silent voter abstains, since an insult in one language says nothing
    about a text in another; only the silence of all is a sign of a clean text.
    """
    if not len(votes):
        return np.zeros(0)
    known, weight = ~np.isnan(given), text_weights(given)
    people = np.where(known, np.where(given == 1, 1, -1) * np.log((1 - LABEL_ERROR) / LABEL_ERROR), 0.0)
    spoken = votes.any(axis=1)
    if known.any():
        belief, taught = np.nan_to_num(given), known.astype(float)
    else:
        belief, taught = np.where(spoken, 0.8, 0.02), np.ones(len(votes))
    toxic, clean = belief * taught, (1 - belief) * taught
    ratio = (toxic @ votes + 0.1) / (clean @ votes + 1)
    groups = correlated(votes[taught > 0], belief[taught > 0])
    # cast[:, g]: 0 when group g is silent, or 1 + the place of its most accurate voter that speaks up.
    cast = np.zeros((len(votes), len(groups) + 1), dtype=np.int64)
    for g, group in enumerate(groups):
        for place, voter in enumerate(group[np.argsort(ratio[group])]):
            cast[votes[:, voter] > 0, g] = place + 1
    cast[:, -1] = ~spoken
    for _ in range(ROUNDS):
        size = toxic.sum() + 1, clean.sum() + 1
        total = people + np.log(size[0] / size[1])
        for column in cast.T:
            speak = [(np.bincount(column, share) + 0.1) / n for share, n in zip((toxic, clean), size, strict=True)]
            total += np.where(column > 0, np.log(speak[0] / speak[1])[column], 0)
        belief = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        toxic, clean = belief * weight, (1 - belief) * weight
    return belief


def fit_linear(x: np.ndarray, belief: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression of ``belief`` (0 to 1) on ``x``, whose first column is constant; rows count by ``weight``."""
    slopes, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE)
    ridge[0] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ slopes, -30, 30)))
        change = x.T @ (weight * (belief - p)) - ridge * slopes
        slopes += np.linalg.solve((x.T * (weight * p * (1 - p) + 1e-6)) @ x + np.diag(ridge), change)
    return slopes


def _dense(words: np.ndarray, places: pa.Array, times: pa.Array, voters: int) -> np.ndarray:
    """One row per text: a constant, the text's length, and how often each voter speaks up; all but the first as logarithms."""
    x = np.zeros((len(words), voters + 2))
    x[:, 0], x[:, 1] = 1, np.log1p(words) / 10
    rows = np.repeat(np.arange(len(words)), places.value_lengths().to_numpy(zero_copy_only=False))
    x[rows, places.flatten().to_numpy() + 2] = np.log1p(times.flatten().to_numpy())
    return x


def learn_beginnings(labelled: DataFrame) -> list[bytes]:
    """Word beginnings far more frequent in toxic texts than in clean ones, from ``labelled`` (text, toxic 0 or 1)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic in (0, 1):
                found = Counter(b for text, y in zip(*map(pa.Array.to_pylist, batch.columns), strict=True) if y == toxic for b in beginnings(text))
                columns = [pa.array(list(found), pa.binary()), pa.array([toxic] * len(found), pa.int32()), pa.array(list(found.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "toxic", "n"])

    labelled = materialize(labelled.select("text", F.col("toxic").cast("int")), "labelled_texts")
    size = {row["toxic"]: row["n"] for row in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    parts = labelled.mapInArrow(count, "part binary, toxic int, n long").groupBy("part")
    parts = parts.agg(F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.lit(0)).alias("t"), F.coalesce(F.sum(F.when(F.col("toxic") == 0, F.col("n"))), F.lit(0)).alias("c"))
    ratio = F.log((F.col("t") + 0.5) / (size.get(1, 0) + 1)) - F.log((F.col("c") + 0.5) / (size.get(0, 0) + 1))
    telling = parts.where((F.col("t") >= SUPPORT) & (F.col("t") >= size.get(1, 0) / 200)).withColumn("ratio", ratio).where("ratio > 1.5")
    # Of beginnings found in the same number of texts, such as "scu" and "scum", the shortest stands for all.
    same = telling.groupBy(F.substring("part", 1, 3).alias("_first"), "t", "c").agg(F.min(F.struct(F.length("part"), "part")).alias("m"), F.max("ratio").alias("ratio"))
    return [bytes(row["part"]) for row in same.orderBy(F.desc(F.col("t") * F.col("ratio")), "m.part").select("m.part").limit(LEARNT).collect()]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", fit_rows: int = FIT_ROWS
) -> DataFrame:
    """Score whole texts by a classifier trained on what voters and ``labels`` (``id_col``, ``label_col`` 0 or 1) make of them.

    Returns ``id_col``, ``held_out`` and ``score`` per row of ``docs``. A fifth of all ids (by the CRC-32 of the id as
    text) is held out: nothing is learnt from them. Up to ``fit_rows`` labelled texts, and half as many
    without a label, take part in the fit; only their votes are fetched.

    Null and empty texts are scored as texts without words. Rows without an id count as not held out;
    labels without a value or a document are ignored. Without any labels, the word lists and patterns decide.
    """
    held_out = F.coalesce(F.crc32(F.col("doc").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("doc"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)").where(~held_out)
    # At most fit_rows pairs of numbers, so they can always be broadcast.
    known = materialize(known.groupBy("doc").agg(F.min("toxic").alias("toxic")).orderBy(F.xxhash64("doc")).limit(fit_rows), "labels")
    voters = Voters(learn_beginnings(texts.join(F.broadcast(known), "doc")))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [voters.votes(text.as_py()) for text in batch.column(1)]
            words = pa.array([n for n, _ in found], pa.int64())
            places, times = (pa.array([list(part(v)) for _, v in found], pa.list_(pa.int32())) for part in (dict.keys, dict.values))
            yield pa.RecordBatch.from_arrays([batch.column(0), words, places, times], names=["doc", "words", "places", "times"])

    voted = texts.mapInArrow(vote, "doc long, words long, places array<int>, times array<int>").withColumn("held_out", held_out)
    voted = materialize(voted, "votes")
    joined = voted.where("not held_out").join(F.broadcast(known), "doc", "left")
    pick = lambda rows, n: rows.orderBy(F.xxhash64("doc"), "words").limit(n)
    sample = pick(joined.where("toxic is not null"), fit_rows).unionByName(pick(joined.where("toxic is null"), fit_rows // 2))
    table = sample.select("words", "places", "times", F.col("toxic").cast("double")).toArrow().combine_chunks()
    columns = [table[name].combine_chunks() for name in ("words", "places", "times")]
    x = _dense(columns[0].to_numpy(), *columns[1:], len(voters.names))
    given = table["toxic"].to_numpy(zero_copy_only=False).astype(float)
    slopes = fit_linear(x, label_model((x[:, 2:] > 0).astype(float), given), text_weights(given))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _dense(batch.column(2).to_numpy(), batch.column(3), batch.column(4), len(voters.names)) @ slopes
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["doc", "held_out", "score"])

    scored = voted.select("doc", "held_out", "words", "places", "times").mapInArrow(score, "doc long, held_out boolean, score double")
    return scored.withColumnRenamed("doc", id_col)

"""Phrases whose words stand together far more often than chance, mined from a dictionary of text chunks.

Repeated text is counted once: a corpus is parsed into different chunks and their frequencies (:mod:`chunks`), and
phrases inside a chunk count as often as the chunk occurs. A frequent phrase has only frequent parts, so longer phrases are
looked for only where words, and then pairs of words, are frequent. What is frequent is first counted by
shortened hashes, which cost little to shuffle, and handed to the tasks as a bitmap of fixed size: it may let a rare phrase
through but never stops a frequent one, and the last count compares the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.chunks import Words, dictionary, joined, portions, words_of
from starledger.sources.workdir import materialize

LEAST, TOP, LONGEST = 100, 2_000, 5
# A bitmap has 2**25 bits (4 MB), whatever the size of the corpus. Hashes are counted by their first 40 bits.
BITS, COUNTED = 25, 40


class Frequent:
    """A bitmap over the first bits of hashes."""

    def __init__(self, cells: np.ndarray, bits: np.ndarray) -> None:
        self.words = np.zeros(1 << (BITS - 6), dtype=np.uint64)
        self.words[cells] = bits.view(np.uint64)

    def has(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> np.uint64(64 - BITS)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def bitmap(counted: DataFrame, least: int) -> Frequent:
    """The codes in ``counted`` (code, n) that occur ``least`` times; at most ``2**(BITS - 6)`` rows are fetched."""
    place = F.shiftright("code", COUNTED - BITS)
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    rows = counted.where(F.col("n") >= least).select(place.alias("place")).groupBy(F.expr("place div 64").alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    return Frequent(rows["cell"].to_numpy(), rows["bits"].to_numpy())


def _phrases(words: Words, own: np.ndarray, group: np.ndarray, longest: int, known: list[Frequent]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, index of the first word, code) of the phrases of up to ``longest`` words that a chunk owns.

    ``known`` has the frequent words, then pairs, then longer phrases, as far as they are counted; only what is made of them is returned.
    """
    n = len(words.start)
    place = np.arange(n) - np.searchsorted(words.text, words.text)
    start, code = np.arange(n), joined(group[words.text], words.code)
    single = code
    if known:
        keep = known[0].has(code)
        start, code = start[keep], code[keep]
    owned = place < own[words.text]
    yield 1, start[owned[start]], code[owned[start]]
    pairs = np.zeros(n, dtype=bool)
    for length in range(2, longest + 1):
        last = start + length - 1
        fits = last < n
        start, code, last = start[fits], code[fits], last[fits]
        fits = words.piece[last] == words.piece[start]
        fits &= pairs[last - 1] if length > 2 else known[0].has(single[last]) if known else True
        start, code = start[fits], joined(code[fits], words.code[last[fits]])
        if len(known) > min(length - 1, 2):
            keep = known[min(length - 1, 2)].has(code)
            start, code = start[keep], code[keep]
        if length == 2:
            pairs[start] = True
        yield length, start[owned[start]], code[owned[start]]


def _counter(lengths: range, known: list[Frequent], with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts phrases of ``lengths`` words in (grp, chunk, own, n) rows: by code, or with their text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, chunks, owns, times = batch.columns
            for portion in portions(zip(chunks.to_pylist(), range(len(batch)), strict=True)):
                rows = np.array([row for _, row in portion])
                words = words_of([chunk for chunk, _ in portion])
                names = groups.take(pa.array(rows)).to_pylist()
                codes = {name: xxhash.xxh64_intdigest(name) for name in set(names)}
                group = np.array([codes[name] for name in names], dtype=np.uint64)
                weight = times.to_numpy()[rows]
                for length, start, code in _phrases(words, owns.to_numpy()[rows], group, lengths.stop - 1, known):
                    if length not in lengths or not len(start):
                        continue
                    order = np.argsort(code)
                    code, start = code[order], start[order]
                    new = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
                    n = np.add.reduceat(weight[words.text[start]], new)
                    start, last = start[new], start[new] + length - 1
                    if with_text:
                        slices = [words.data[a:b] for a, b in zip(words.start[start].tolist(), words.end[last].tolist(), strict=True)]
                        phrases = pa.array([b" ".join(s.split()).decode() if b"  " in s else s.decode() for s in slices], pa.string())
                        columns = {"grp": groups.take(pa.array(rows[words.text[start]])), "phrase": phrases}
                    else:
                        columns = {"code": pa.array((code[new] >> np.uint64(64 - COUNTED)).view(np.int64))}
                    yield pa.RecordBatch.from_pydict(columns | {"n": pa.array(n)})

    return count


def count_phrases(docs: DataFrame, group_col: str = "lang", text_col: str = "text", least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``grp``, ``phrase``, ``a`` of each phrase of up to ``longest`` words that occurs ``least`` times in its group, and
    ``grp``, ``n``, the number of all words of each group."""
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.coalesce(text_col, F.lit("")).alias("text"))
    parsed = texts.mapInArrow(lambda batches: dictionary(batches, longest - 1), "grp string, chunk binary, own int, n long")
    chunks = materialize(parsed.groupBy("grp", "chunk", "own").agg(F.sum("n").alias("n")), "chunks")
    totals = chunks.groupBy("grp").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    known: list[Frequent] = []
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        codes = chunks.mapInArrow(_counter(lengths, list(known), False), "code long, n long")
        known.append(bitmap(codes.groupBy("code").agg(F.sum("n").alias("n")), least))
    found = chunks.mapInArrow(_counter(range(1, longest + 1), known, True), "grp string, phrase string, n long")
    counted = found.groupBy("grp", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    return materialize(counted, "phrases"), totals


def find_collocations(
    docs: DataFrame, group_col: str = "lang", text_col: str = "text", least: int = LEAST, top: int = TOP, longest: int = LONGEST
) -> DataFrame:
    """The ``top`` phrases of each group (a language) by how much more often their words meet than chance would have it.

    Words are lower-cased (A-Z) and separated by blanks; phrases do not cross punctuation or line ends. A phrase of 2 to ``longest`` words
    that occurs ``least`` times is scored at its weakest cut into two parts: ``a`` occurrences against the parts' ``l``
    and ``r``, among ``n`` words, in thousandths, rounded down. One that occurs only inside a longer one is left out.

    Returns ``group_col``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. Null texts have no words, and
    rows without a group belong to ``und``. Repeated rows count each time.
    """
    phrases, totals = count_phrases(docs, group_col, text_col, least, longest)
    words = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = words.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("grp", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    cuts = cuts.join(phrases.select("grp", F.col("phrase").alias("first"), F.col("a").alias("l")), ["grp", "first"])
    cuts = cuts.join(phrases.select("grp", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["grp", "rest"]).join(totals, "grp")
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumn("together", whole("a") * whole("n") * F.lit(1000).cast("decimal(4,0)")).withColumn("apart", whole("l") * whole("r"))
    weakest = F.min(F.struct(F.expr("together div apart").alias("score"), "cut", "l", "r", "n")).alias("w")
    scored = cuts.groupBy("grp", "phrase", "a").agg(weakest)

    # Parts of longer phrases, with the most occurrences of a phrase that holds them.
    spans = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> array_join(slice(words, i, k), ' '))))")
    inside = words.where("size > 2").select("grp", F.explode(spans).alias("phrase"), F.col("a").alias("held")).groupBy("grp", "phrase").agg(F.max("held").alias("held"))
    kept = scored.join(inside, ["grp", "phrase"], "left").where("held is null or held < a")
    best = Window.partitionBy("grp").orderBy(F.desc("w.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select(F.col("grp").alias(group_col), "rank", "phrase", "a", "w.l", "w.r", "w.n", "w.score")

"""Quality rules applied as a short-circuit cascade.

A document is dropped as soon as one rule rejects it. Which rule comes first does
not change what is kept, only how long it takes, so the order is planned: on a
sample, each rule's time and its share of rejections are measured, and the
rules that reject most per second run first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.measures import Measures

# Texts that the order is planned on, and the longest text among them.
SAMPLE_ROWS, SAMPLE_CHARS = 400, 100_000


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measures], bool]


def too_short(m: Measures) -> bool:
    return m.n_words < 50


def repeats_itself(m: Measures) -> bool:
    """Over half of the words lie in three-word windows that occur again."""
    return 100 * m.n_repeat_words > 50 * m.n_words


def repeats_lines(m: Measures) -> bool:
    """Over 30 % of the lines were there before, and more than a header or two."""
    return m.n_dup_lines > 2 and 10 * m.n_dup_lines > 3 * len(m.lines)


def full_of_symbols(m: Measures) -> bool:
    """More than one symbol for ten words: markup, tables, noise."""
    return 10 * m.n_symbols > m.n_words


def odd_word_length(m: Measures) -> bool:
    """Words of under 2 or over 12 characters on average."""
    return not 2 * m.n_words <= m.word_chars <= 12 * m.n_words


def shouts(m: Measures) -> bool:
    """Over 30 % capitals."""
    return 10 * m.n_capitals > 3 * m.word_chars


def few_different_words(m: Measures) -> bool:
    """Far fewer different words than a text of this length has; their number grows with about the 0.7th power of the length."""
    return 2 * m.n_different_words < m.n_words**0.7


BASE = (Rule("too_short", too_short), Rule("repeats_itself", repeats_itself))
RULES = (
    *BASE,
    Rule("repeats_lines", repeats_lines),
    Rule("full_of_symbols", full_of_symbols),
    Rule("odd_word_length", odd_word_length),
    Rule("shouts", shouts),
    Rule("few_different_words", few_different_words),
)
#: What can be reported of each text beside the verdict.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rejected(text: str | None, rules: Sequence[Rule]) -> bool:
    measures = Measures(text)
    return any(rule.rejects(measures) for rule in rules)


def planned(texts: Sequence[str | None], rules: Sequence[Rule]) -> list[Rule]:
    """``rules`` by rejections per second on ``texts``, best first."""
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        hits = sum(rule.rejects(Measures(text)) for text in texts)
        worth[rule.name] = hits / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def plan_cascade(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Order ``rules`` on up to ``SAMPLE_ROWS`` texts; the order never changes a verdict."""
    texts = docs.select(F.col(text_col).alias("text")).where(F.length("text") <= SAMPLE_CHARS).take(SAMPLE_ROWS)
    return planned([row["text"] for row in texts], rules)


def keep_by_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` whose whole text no rule rejects, with all their columns.

    A null text has no words, so it is rejected as an empty one is. Each row is judged by itself.
    """
    order = plan_cascade(docs, text_col, rules)

    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        return pa.array([not rejected(text.as_py(), order) for text in texts], pa.bool_())

    return docs.where(kept(F.col(text_col)))


def judge_by_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: ``id_col``, the figures in :data:`MEASURES`, and whether it is ``kept``.

    The cascade reuses the figures that are reported anyway. Null ids and repeated rows stay as they are.
    """
    order = plan_cascade(docs, text_col, rules)
    names = [id_col, *MEASURES, "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                measures = Measures(text.as_py())
                rows.append((*(getattr(measures, name) for name in MEASURES), not any(rule.rejects(measures) for rule in order)))
            columns = zip(*rows, strict=True) if rows else [[]] * (len(names) - 1)
            kinds = [pa.int64()] * len(MEASURES) + [pa.bool_()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)

    schema = ", ".join([f"`{id_col}` long", *(f"{name} long" for name in MEASURES), "kept boolean"])
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(judge, schema)

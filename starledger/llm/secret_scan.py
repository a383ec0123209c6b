"""Finding and masking credentials in texts.

Three patterns find what looks like a key by itself: values assigned to a
credential's name, access key ids and long hexadecimal numbers. Values that
follow a credential's name in another form, or that are too short for the
pattern, count as secrets when guessing them would take long
(:mod:`guesses`); placeholders such as ``password=changeme`` are left alone.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.guesses import guess_bits

NAMES = "password|passwd|secret|token|api_?key"


class Kind(NamedTuple):
    name: str
    pattern: re.Pattern
    group: int
    least: int  # characters


KINDS = (
    Kind("assign", re.compile(rf"""({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    Kind("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    Kind("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
# A whole name, what may stand between, and a value without white space. The value is only looked at, so that it can be a name too.
CONTEXT = re.compile(
    r"""(?<![A-Za-z0-9_-])([A-Za-z0-9_-]+)["']?(?:\x20*(?::=|=>|->|={1,3}|:)\x20*|\x20+(?i:is|was)\x20+)["'`]?(?=([^\s"'`<>]+))""",
    re.ASCII,
)
# A credential's word in a name (DB_PASSWORD, secretKey, AWS_SECRET_ACCESS_KEY), at its end or before another part of the name.
CREDENTIAL = re.compile(rf"(?i:{NAMES}|pwd|passphrase|passcode|credentials?)(?![a-z])", re.ASCII)
# Guesses that a value must withstand to count as a secret: about eight random characters.
SECRET_BITS = 26.0
# Texts without a match of this hold no secret, and are not sent to Python.
SUSPECT = rf"(?i:{NAMES}|pwd|passphrase|passcode|credential)|AKIA|[0-9a-f]{{16}}"
SPANS = "array<struct<kind: string, start: long, end: long>>"


def reads_as_words(value: str) -> bool:
    """Whether ``value`` is a word (``the password was forgotten``) or a name in code (``os.environ``), not a secret."""
    parts = [part for part in re.split(r"[._(\[]", value) if part]
    return all(
        part.isalpha() and (part.islower() or part.istitle() or part.isupper()) and (not part.isascii() or guess_bits(part) < SECRET_BITS)
        for part in parts
    )


def secret_spans(text: str, with_names: bool = False) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, in code points, by start and then in the order of the kinds.

    A value that the ``assign`` pattern finds stands alone, or, ``with_names``, together with the name it is assigned to.
    """
    matches = [(k, m) for k in KINDS for m in k.pattern.finditer(text) if len(m[k.group]) >= k.least]
    taken = sorted(m.span(k.group) for k, m in matches)
    spans = [(k.name, *m.span(0 if with_names else k.group)) for k, m in matches]
    starts, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    for match in CONTEXT.finditer(text):
        if not CREDENTIAL.search(match[1]):
            continue
        start, end = match.span(2)
        end -= len(match[2]) - len(match[2].rstrip(".,;:!?)]}"))
        before = bisect_right(starts, start)
        if before and reach[before - 1] >= end:
            continue  # a pattern has found all of it
        value = text[start:end]
        if not reads_as_words(value) and guess_bits(value) >= SECRET_BITS:
            spans.append(("guess", start, end))
    order = [k.name for k in KINDS] + ["guess"]
    return sorted(spans, key=lambda s: (s[1], order.index(s[0])))


def masked(text: str) -> str:
    """``text`` with each secret replaced by the name of its kind in brackets; overlapping ones are masked together."""
    parts, at = [], 0
    for kind, start, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _suspects(text_col: str) -> Column:
    return F.when(F.col(text_col).rlike(SUSPECT), F.col(text_col))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_names: bool = False) -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, its secrets (kind, start, end in code points).

    Whole texts are searched; null and empty ones hold none. Null ids and repeated rows stay as they are. ``with_names`` is as
    in :func:`secret_spans`.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t, with_names)] if t else [] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return docs.select(F.col(id_col), scan(_suspects(text_col)).alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` masked; all other text and columns stay as they are."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else masked(t) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text_col, F.coalesce(mask(_suspects(text_col)), F.col(text_col)))

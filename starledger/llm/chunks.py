"""Cutting texts into chunks that repeat where the text repeats, and the words inside them.

A chunk ends where the words themselves say so: after each run of words whose hash falls on a fixed
value. Copies of a passage are therefore cut alike wherever they stand, and a corpus becomes a
dictionary of different chunks with the number of times each occurs (prefix-free parsing). Neighbouring chunks share
their border words, so that every short phrase lies whole in one of them; it belongs to the chunk that owns its first word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starledger.llm.anchors import Hashes, mix

# One run of words in this many ends a chunk.
CHUNK_WORDS = 64
# Bytes of text that are worked on together.
PORTION = 2 << 20
_LOWER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9))
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """All words of some texts, as parallel arrays, and the bytes they lie in."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray  # index of the word's text
    piece: np.ndarray  # words of one piece, between two marks, have the same number
    code: np.ndarray  # hash of the word


def plain(text: str) -> bytes:
    """``text`` with A-Z lower-cased, blanks between words, and a line end for each mark that parts two pieces."""
    return text.encode().translate(_LOWER)


def words_of(texts: list[bytes]) -> Words:
    """The words of :func:`plain` texts."""
    data = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data, dtype=np.uint8)
    mark = raw == 10
    space = mark | (raw == 32)
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    ends = np.cumsum([len(text) + 1 for text in texts])
    return Words(data, start, end, np.searchsorted(ends, start, side="right"), np.cumsum(mark, dtype=np.int32)[start], Hashes(raw).of(start, end))


def joined(before: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Hash of a phrase from that of all its words but the last, and of the last."""
    return mix(before * _STEP + code)


def portions(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows in lists whose first fields, :func:`plain` texts, hold about :data:`PORTION` bytes together.

    A longer text is dealt out in rows of its own, parted at marks, which no phrase crosses.
    """
    held, size = [], 0
    for text, *others in rows:
        at = 0
        while at <= len(text):
            mark = text.find(b"\n", at + PORTION) if len(text) - at > PORTION else -1
            until = len(text) if mark < 0 else mark
            held.append((text[at:until], *others))
            size += until - at + 1
            at = until + 1
            if size >= PORTION:
                yield held
                held, size = [], 0
    if held:
        yield held


def chunks_of(texts: list[bytes], shared: int) -> Iterator[tuple[int, bytes, int]]:
    """(index of the text, chunk, number of its first words that it owns) for all words of :func:`plain` texts.

    A chunk goes on for ``shared`` words into the next one of the same text.
    """
    words = words_of(texts)
    n = len(words.start)
    if not n:
        return
    run = words.code
    for later in range(1, shared):
        run = joined(run[: n - later], words.code[later:]) if n > later else run[:0]
    first = np.ones(n, dtype=bool)
    first[1:] = words.text[1:] != words.text[:-1]
    limit = np.searchsorted(words.text, words.text, side="right")
    begins = first.copy()
    trigger = np.flatnonzero(run % np.uint64(CHUNK_WORDS) == 0)
    # A run of words that reaches into the next text is none.
    begins[trigger[trigger + shared <= limit[trigger]]] = True
    at = np.flatnonzero(begins)
    until = np.append(at[1:], n)
    last = np.minimum(until + shared, limit[at]) - 1
    for text, a, b, own in zip(words.text[at].tolist(), words.start[at].tolist(), words.end[last].tolist(), (until - at).tolist(), strict=True):
        yield text, words.data[a:b], own


def dictionary(batches: Iterable[pa.RecordBatch], shared: int) -> Iterator[pa.RecordBatch]:
    """Chunks of (group, text) rows as (group, chunk, own, n), with equal ones of a portion counted together."""
    for batch in batches:
        rows = ((plain(text), group) for group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        for portion in portions(rows):
            found = Counter((portion[text][1], chunk, own) for text, chunk, own in chunks_of([text for text, _ in portion], shared))
            groups, chunks, owns = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(groups, pa.string()), pa.array(chunks, pa.binary()), pa.array(owns, pa.int32()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["grp", "chunk", "own", "n"])

"""Removal of long passages that already occur earlier in a corpus.

Every stretch of ``length`` bytes that also starts earlier (in an earlier
document, or earlier in the same one) is removed, whatever surrounds it;
overlapping stretches count, and all are judged on the texts as given.

Windows of ``length`` bytes are grouped by hashes, not by sorting suffixes; equal
64-bit hashes count as equal bytes. Only the first window of each group stays.
Three steps narrow the groups down:

1. the window's anchor gram (:mod:`anchors`). Neighbouring windows share it, so
   one record stands for about 35 windows, and an anchor seen once is done;
2. the hash of the run of windows around the anchor. In a copied passage these
   runs are equal, and all but the first are removed as a whole;
3. the hashes of the windows themselves, only for anchors whose runs still differ, which
   happens where a copied passage begins or ends.

Copies within one task are settled there, so a passage that thousands of
documents share reaches the shuffle once per task, not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.anchors import Hashes, segments
from starledger.sources.workdir import materialize

# Bytes hashed at once (arrays of eight times that size), and bytes whose copies are settled within the task.
CHUNK = 1 << 20
COMBINE = 1 << 25

RUNS = "key long, content long, doc long, start int, end int, settled boolean"
FOUND = "key long, doc long, start int, end int"
WINDOWS = "key long, doc long, start int, bytes binary"
RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: int, end: int>>"


def _table(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in schema.split(", ")])


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching stretches of a document as one; given in any order."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    # Shifting each document by more than any length lets one running maximum serve all of them.
    rank = np.cumsum(np.append(False, doc[1:] != doc[:-1])) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + rank)
    new = np.append(True, start[1:] + rank[1:] > reach[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], start[first], reach[last] - rank[last]


def _runs_of(ids: list[int], texts: list[bytes], length: int) -> pa.RecordBatch:
    """Anchored runs of ``texts``, copies among them already settled."""
    parts, i = [], 0
    while i < len(texts):
        j, size = i, 0
        while j < len(texts) and size < CHUNK:
            size += len(texts[j])
            j += 1
        found = segments(texts[i:j], length)
        parts.append(found._replace(doc=found.doc + i))
        i = j
    doc, start, windows, key, content = (np.concatenate(c) for c in zip(*parts, strict=True))
    doc = np.array(ids, dtype=np.int64)[doc]
    end = start + windows + length - 1
    order = np.lexsort((start, doc, content, key))
    key, content, doc, start, end = key[order], content[order], doc[order], start[order], end[order]
    first = np.ones(len(key), dtype=bool)
    first[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
    leader = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
    copy = ~first & ((doc != doc[leader]) | (start != start[leader]))
    done = _merged(doc[copy], start[copy], end[copy])
    own = [c[first] for c in (key, content, doc, start, end)]
    # Settled stretches are dealt out by their place; nothing meets them before the last step.
    spread = done[0] * 31 + done[1]
    columns = [np.concatenate(c) for c in zip(own, [spread, spread, *done], strict=True)]
    settled = np.arange(len(columns[0])) >= len(own[0])
    return _table(RUNS, *columns[:3], columns[3].astype(np.int32), columns[4].astype(np.int32), settled)


def _scan(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    ids: list[int] = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        for doc, data in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            if data and len(data) >= length:
                ids.append(doc)
                texts.append(data)
                size += len(data)
                if size >= COMBINE:
                    yield _runs_of(ids, texts, length)
                    ids, texts, size = [], [], 0
    if texts:
        yield _runs_of(ids, texts, length)


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by anchor, content and place: copies to remove (no key), and runs to compare by window.

    The latter are the first run of each content, where an anchor has several contents.
    Only the last such run is remembered from batch to batch.
    """
    held = None  # key, content, doc, start, end of the last first run; whether it was given out
    for batch in batches:
        key, content, doc, start, end = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[:5])
        settled = batch.column(5).to_numpy(zero_copy_only=False)
        done = [doc[settled], start[settled], end[settled]]
        rows = [c[~settled] for c in (key, content, doc, start, end)]
        given = False
        if held:
            rows = [np.append(h, c) for h, c in zip(held[0], rows, strict=True)]
            given = held[1]
        key, content, doc, start, end = rows
        keys, copies = [], np.zeros(len(key), dtype=bool)
        if len(key):
            first = np.ones(len(key), dtype=bool)
            first[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
            leader = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
            copies = ~first & ((doc != doc[leader]) | (start != start[leader]))
            firsts = np.flatnonzero(first)
            same = key[firsts[1:]] == key[firsts[:-1]]
            open_ = np.append(False, same) | np.append(same, False)
            if given:
                open_[0] = False
            keys = firsts[open_]
            last = firsts[-1]
            held = ([c[last] for c in rows], bool(open_[-1]) or (given and len(firsts) == 1))
        done = _merged(*(np.append(a, b[copies]) for a, b in zip(done, (doc, start, end), strict=True)))
        out = [np.append(a, b[keys]) if len(keys) else a for a, b in zip(done, (doc, start, end), strict=True)]
        names = np.append(np.zeros(len(done[0]), dtype=np.int64), key[keys] if len(keys) else [])
        none = np.arange(len(names)) < len(done[0])
        yield _table(FOUND, pa.array(names.astype(np.int64), mask=none), out[0], out[1].astype(np.int32), out[2].astype(np.int32))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs still to compare. Columns: doc, text, runs."""
    for batch in batches:
        keys, docs, starts, pieces = [], [], [], []
        for doc, text, runs in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            data = text or b""
            for run in runs:
                keys.append(run["key"])
                docs.append(doc)
                starts.append(run["start"])
                pieces.append(data[run["start"] : run["end"]])
        yield _table(WINDOWS, pa.array(keys, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(pieces, pa.binary()))


def _compare_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From runs sorted by anchor and place: the windows that an earlier run of the same anchor holds."""
    current, seen = None, np.zeros(0, dtype=np.uint64)
    for batch in batches:
        key, doc, start = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[:3])
        pieces = batch.column(3).to_pylist()
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        windows = np.maximum(sizes - length + 1, 0)
        row = np.repeat(np.arange(len(pieces)), windows)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        code = Hashes(np.frombuffer(b"".join(pieces), dtype=np.uint8)).every(length)[np.repeat(np.cumsum(sizes) - sizes, windows) + offset]
        order = np.lexsort((np.arange(len(row)), code, key[row]))
        after, before = order[1:], order[:-1]
        repeated = np.zeros(len(row), dtype=bool)
        repeated[after] = (code[after] == code[before]) & (key[row[after]] == key[row[before]])
        if len(key):
            if current == key[0]:
                head = key[row] == key[0]
                repeated[head] |= np.isin(code[head], seen)
            tail = np.unique(code[key[row] == key[-1]])
            seen = np.union1d(seen, tail) if current == key[-1] else tail
            current = key[-1]
        at = start[row[repeated]] + offset[repeated]
        done = _merged(doc[row[repeated]], at, at + length)
        yield _table(FOUND, pa.nulls(len(done[0]), pa.int64()), done[0], done[1].astype(np.int32), done[2].astype(np.int32))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns: doc, text, spans. Adds what :data:`RESULT` lists, and the spans and text that remain."""
    for batch in batches:
        rows: list[tuple] = []
        for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            data = text or b""
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], min(s["end"], len(data))) for s in spans or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                elif start < end:
                    merged.append([start, end])
            kept, at = hashlib.sha256(), 0
            for start, end in merged:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append((len(data), sum(e - s for s, e in merged), len(merged), kept.hexdigest(), [{"start": s, "end": e} for s, e in merged]))
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), spans_type)
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Remove each byte inside a ``length``-byte stretch that also starts earlier in the corpus.

    Returns one row per document: ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept_sha256`` (of the UTF-8 bytes left, joined)
    and ``spans`` (the removed runs as byte offsets, end exclusive). "Earlier"
    means a smaller id, or a smaller offset in the same document.

    A null text counts as empty; texts shorter than ``length`` are never
    changed. Equal rows (same id, same text) get equal results and do not count as
    copies of each other; different texts under one id are taken as versions of
    one document, so a stretch removed from one is removed at that place in all.
    Rows without an id have no place in the order: they keep their whole text, and no other row loses any by them.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    text, unplaced = rows.where("doc is not null"), rows.where("doc is null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = text.mapInArrow(lambda b: _scan(b, length), RUNS)
    runs = runs.repartition(parts, "key").sortWithinPartitions("key", "content", "doc", "start")
    found = materialize(runs.mapInArrow(_compare_runs, FOUND), "repeated_runs")
    open_runs = found.where("key is not null").groupBy("doc").agg(F.collect_list(F.struct("key", "start", "end")).alias("runs"))
    windows = text.join(open_runs.hint("shuffle_hash"), "doc").select("doc", "text", "runs").mapInArrow(_cut, WINDOWS)
    windows = windows.repartition(parts, "key").sortWithinPartitions("key", "doc", "start")
    copies = found.where("key is null").unionByName(windows.mapInArrow(lambda b: _compare_windows(b, length), FOUND))
    spans = copies.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    judged = text.join(spans.hint("shuffle_hash"), "doc", "left").select("doc", "text", "spans")
    whole = unplaced.withColumn("spans", F.lit(None).cast("array<struct<start: int, end: int>>"))
    # Joined after the removal: a union before it keeps Spark from using the shuffled texts for both joins.
    judged, whole = (part.mapInArrow(_remove, f"doc long, {RESULT}") for part in (judged, whole))
    return judged.unionByName(whole).withColumnRenamed("doc", id_col)

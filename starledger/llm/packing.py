"""Packing tokenized documents into training sequences of fixed length.

Documents longer than a sequence are cut from their end, so that all pieces but
the first fill a sequence alone. The rest is packed by bounded-space best fit:
each piece goes to the open sequence that it fills best; when too many
sequences are open, the fullest closes. Open sequences are found in a bitset
keyed by free space, so placing a piece costs one shift and one lookup.

Pieces carry their token ids all the way, and :func:`join_sequences` puts them
together, so that nothing needs to be tokenized again for training.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.tokens import ByteBpe, tokenizer_dir
from starledger.sources.workdir import materialize

SEQUENCE = 2048
OPEN_SEQUENCES = 1 << 16
# Pieces packed by one task: enough that the few sequences left half full at its end do not count.
PIECES_PER_TASK = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"
SEQUENCES = "sequence_id long, ids array<int>, pieces array<struct<doc_id: long, piece: int, start: long, length: long>>"
# Ids are carried as little-endian numbers of two bytes, which hold the whole vocabulary and halve what is stored and moved.
ID = np.dtype("<u2")


def cut(n_tokens: int, limit: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n_tokens`` tokens: all ``limit`` long, but for the first."""
    head = n_tokens % limit or limit
    return [(0, head), *((start, limit) for start in range(head, n_tokens, limit))]


def _tokenize(batches: Iterator[pa.RecordBatch], limit: int, end_id: int, folder: str | None) -> Iterator[pa.RecordBatch]:
    tokenizer = ByteBpe(tokenizer_dir(folder))
    end = end_id.to_bytes(ID.itemsize, "little")
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.frombuffer(tokenizer.ids(text.as_py() or ""), "<u4").astype(ID).tobytes() + end
            for piece, (start, length) in enumerate(cut(len(ids) // ID.itemsize, limit)):
                rows.append((doc, piece, start, length, ids[ID.itemsize * start : ID.itemsize * (start + length)]))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[f.split()[0] for f in PIECES.split(", ")])


def token_pieces(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SEQUENCE, end_id: int = 0, folder: str | None = None
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut those over ``limit`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 16-bit numbers). A null text is empty: one piece
    holding ``end_id``. Repeated rows give repeated pieces.
    """
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(lambda b: _tokenize(b, limit, end_id, folder), PIECES)


class BestFit:
    """Online best-fit packing into sequences of ``capacity``, at most ``most_open`` open at a time."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.spaces = 0  # bit f is set if an open sequence has f places free
        self.n_open = self.n_made = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that gets a piece of this length, and the piece's offset there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.n_made
            self.n_made += 1
        left = space - length
        if left:
            if self.n_open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - space


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, most_open: int) -> Iterator[pa.RecordBatch]:
    packer = BestFit(capacity, most_open)
    base = TaskContext.get().partitionId() << 40
    for batch in batches:
        placed = [packer.place(n) for n in batch.column("length").to_pylist()]
        yield batch.append_column("sequence_id", pa.array([base + s for s, _ in placed], pa.int64())).append_column("offset", pa.array([o for _, o in placed], pa.int64()))


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Place ``pieces`` (as from :func:`token_pieces`) in sequences of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset``; offsets in a sequence are gapless from 0.
    Pieces are dealt out at random in equal shares, and each share is packed longest first,
    which leaves the short ones to fill what is left. The order is fixed, so a task that runs
    again packs alike.
    """
    stored = materialize(pieces, "pieces")
    tasks = -(-stored.count() // PIECES_PER_TASK) or 1
    dealt = stored.repartition(tasks, F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids")
    return dealt.mapInArrow(lambda b: _pack(b, capacity, most_open), f"{PIECES}, sequence_id long, offset long")


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences from pieces sorted by sequence and offset; the last one of a batch waits for the next batch."""

    def joined(rows: pa.RecordBatch) -> pa.RecordBatch:
        sequence = rows.column("sequence_id").to_numpy()
        first = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
        bounds = np.append(first, len(rows)).astype(np.int32)
        tokens = np.append(0, np.cumsum(rows.column("length").to_numpy()))[bounds].astype(np.int32)
        ids = np.frombuffer(b"".join(rows.column("ids").to_pylist()), ID).astype(np.int32)
        names = ["doc_id", "piece", "start", "length"]
        pieces = pa.StructArray.from_arrays([rows.column(name) for name in names], names=names)
        lists = [pa.ListArray.from_arrays(at, values) for at, values in ((tokens, pa.array(ids)), (bounds, pieces))]
        return pa.RecordBatch.from_arrays([pa.array(sequence[first]), *lists], names=["sequence_id", "ids", "pieces"])

    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.concat_batches([held, batch]) if held else batch
        sequence = rows.column("sequence_id").to_numpy()
        last = int(np.searchsorted(sequence, sequence[-1]))
        if last:
            yield joined(rows.slice(0, last))
        held = rows.slice(last)
    if held:
        yield joined(held)


def join_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences that :func:`pack_best_fit` has laid out; ``packed`` must come straight from it.

    Returns one row per sequence: ``sequence_id``, ``ids`` (its token ids) and ``pieces``, what it is made
    of in order. Each task of the packing holds whole sequences, so no piece moves again.
    """
    return packed.sortWithinPartitions("sequence_id", "offset").mapInArrow(_join, SEQUENCES)

"""CSV records that hold line breaks, read by many tasks from one file.

Where a record begins depends on every quote before it, so such a file is usually left to one task. Here Spark
splits it at line ends like any text. A first pass counts the quotes of each split, which tells for every split whether it begins
inside a quoted field. A second pass then puts lines together to records in all splits at once; only the
pieces of records that lie across a border are brought together afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Records handed on at once.
BATCH = 20_000
# A piece that continues a record comes before one that begins a record in the same split.
CONTINUES, BEGINS, WHOLE = 0, 1, 2


def _records(lines: Iterator[tuple[str, int, bool, bytes]], header: list[str], encoding: str) -> Iterator[tuple[str, int, int, bytes]]:
    """(file, block, kind, text) of each record or piece of one, from (file, block, whether it begins inside quotes, line)."""
    place, inside, kind, held, headed = None, False, WHOLE, [], False

    def piece(kind: int) -> tuple[str, int, int, bytes]:
        return (*place, kind, b"\n".join(held))

    for file, block, opened, line in lines:
        if (file, block) != place:
            if held:
                yield piece(BEGINS if kind == WHOLE else kind)
            place, inside, held, headed = (file, block), opened, [], block > 0
            kind = CONTINUES if opened else WHOLE
        held.append(line)
        inside ^= line.count(b'"') % 2 == 1
        if inside:
            continue
        if not headed:
            headed = True
            found = next(csv.reader([piece(kind)[3].decode(encoding).rstrip("\r")]), [])
            if found != header:
                raise ValueError(f"{file} has another header than the first file: {found}")
        elif kind == CONTINUES or held[0].strip(b"\r") or len(held) > 1:
            yield piece(kind)
        held, kind = [], WHOLE
    if held:
        yield piece(BEGINS if kind == WHOLE else kind)


def read_csv_records(spark: SparkSession, path: str, header: list[str], encoding: str) -> DataFrame:
    """The records of the CSV files at ``path`` as text, one per row (``record``), without their ``header``.

    Every file must begin with that header. The encoding must keep ASCII characters as single bytes.
    """
    where = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    lines = spark.read.option("lineSep", "\n").text(path).select(*where, F.col("value").cast("binary").alias("line"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quotes: dict[tuple[str, int], int] = {}
        for batch in batches:
            for file, block, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                quotes[file, block] = quotes.get((file, block), 0) + line.count(b'"')
        rows = [(*place, n % 2) for place, n in quotes.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int32()))], names=["file", "block", "odd"])

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.mapInArrow(count, "file string, block long, odd int").withColumn("opened", F.coalesce(F.sum("odd").over(before) % 2 == 1, F.lit(False)))
    # One row per split of the input, so a petabyte has some millions of them.
    placed = lines.join(F.broadcast(splits.drop("odd")), ["file", "block"]).select("file", "block", "opened", "line")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        held = []
        for record in _records(rows, header, encoding):
            held.append(record)
            if len(held) == BATCH:
                yield table(held)
                held = []
        yield table(held)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"file": pa.string(), "block": pa.int64(), "kind": pa.int32(), "record": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())], names=list(kinds))

    found = placed.mapInArrow(join, "file string, block long, kind int, record binary")
    in_order = Window.partitionBy("file").orderBy("block", "kind")
    pieces = found.where(F.col("kind") < WHOLE).withColumn("number", F.sum("kind").over(in_order))
    parts = F.sort_array(F.collect_list(F.struct("block", "kind", F.hex("record").alias("part"))))
    mended = pieces.groupBy("file", "number").agg(F.unhex(F.array_join(F.transform(parts, lambda p: p["part"]), "0A")).alias("record"))
    text = F.decode("record", encoding)
    return found.where(F.col("kind") == WHOLE).select("record").unionByName(mended.select("record")).select(F.regexp_replace(text, "\r$", "").alias("record"))

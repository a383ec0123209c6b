"""Raw CSV exports kept whole, one file per row, turned into one table of order lines.

Export tools differ in column order, quoting, line ends and whether they write a
discount. Each file is split into records where it lies, columns are matched by header
name, and Spark types the values; a record that cannot be typed is set aside with
the reason instead of failing the load.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.columns import pad_postal_code, parse_us_date
from starledger.schemas import CLEAN_EXTRACT_SCHEMA, CSV_HEADER, EXTRACT_COLUMNS, POSTAL_CODE_WIDTH

# Records handed on at once, so a very large file is not held twice.
BATCH_RECORDS = 20_000
NAMES = [CSV_HEADER[h] for h in CSV_HEADER]


def _records(content: bytes) -> Iterator[tuple[list[str | None], list[str] | None]]:
    """Values of each record in the order of the extract's columns, None where a field is empty.

    A record of another length than the header has no values; its fields come second, as they were written.
    """
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    rows = csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding="latin-1", newline=""))
    header = next(rows, [])
    places = [header.index(h) if h in header else None for h in CSV_HEADER]
    for row in rows:
        if not row:
            continue
        if len(row) != len(header):
            yield [None] * len(places), row
            continue
        yield [("0" if h == "Discount" else None) if p is None else row[p] or None for h, p in zip(CSV_HEADER, places, strict=True)], None


def read_records(files: DataFrame) -> DataFrame:
    """One row of text per record of ``files`` (``file_id``, ``content``), named like the extract's columns.

    ``fields`` holds all values of a record that does not fit its header, and is null otherwise.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column(0), batch.column(1), strict=True):
                held: list[tuple] = []
                for record in _records(content.as_py() or b""):
                    held.append(record)
                    if len(held) == BATCH_RECORDS:
                        yield table(file_id.as_py(), held)
                        held = []
                yield table(file_id.as_py(), held)

    def table(file_id: int, records: list[tuple]) -> pa.RecordBatch:
        columns = zip(*(values for values, _ in records), strict=True) if records else [[]] * len(NAMES)
        arrays = [pa.array([file_id] * len(records), pa.int64()), *(pa.array(c, pa.string()) for c in columns), pa.array([fields for _, fields in records], pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(arrays, names=["file_id", *NAMES, "fields"])

    return files.select("file_id", "content").mapInArrow(split, ", ".join(["file_id long", *(f"{n} string" for n in NAMES), "fields array<string>"]))


def typed_records(records: DataFrame) -> DataFrame:
    """Clean lines from text records, with ``reasons``: the columns whose text could not be read."""
    values: dict[str, Column] = {}
    for field in CLEAN_EXTRACT_SCHEMA.fields:
        name = field.name
        if name in ("order_date", "ship_date"):
            values[name] = parse_us_date(name)
        elif name == "postal_code":
            code = pad_postal_code(name)
            values[name] = F.when(F.length(code) == POSTAL_CODE_WIDTH, code)
        else:
            values[name] = F.col(name).try_cast(field.dataType)
    unread = [F.when(F.col(n).isNotNull() & v.isNull(), F.lit(n)) for n, v in values.items()]
    unread.append(F.when(F.col("fields").isNotNull(), F.lit("record")))
    return records.select("file_id", *[values[n].alias(n) for n in EXTRACT_COLUMNS], F.array_compact(F.array(*unread)).alias("reasons"), F.struct(*NAMES, "fields").alias("record"))

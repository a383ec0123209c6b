"""Export files of several tools give the same clean lines. All order lines here are made up."""

import csv
import datetime as dt
import io
from decimal import Decimal

from starledger.plans.load_jobs import ingest_export_files
from starledger.schemas import CSV_HEADER

HEADER = list(CSV_HEADER)
ROW = ["1", "O-1", "1/3/2020", "01/05/2020", "First Class", "C-1", " Zoé ", "Consumer", "United States", "Boston", "MA", "2108",
       "East", "P-1", "Furniture", "Tables", 'Oak, 48"\nTable\r\n', "200.5", "2", "0.2", "-40.125"]


def export(rows, header=HEADER, **style) -> bytearray:
    out = io.StringIO(newline="")
    csv.writer(out, **style).writerows([header, *rows])
    return bytearray(out.getvalue().encode("latin-1"))


def test_order_quoting_and_line_ends_do_not_matter(spark, tmp_path):
    turned = HEADER[::-1]
    no_discount = [h for h in HEADER if h != "Discount"]
    bad = [dict(zip(HEADER, ROW, strict=True)) | change for change in ({"Order Date": "13/45/2020"}, {"Postal Code": "123456"}, {"Sales": "n/a"})]
    empty = dict(zip(HEADER, ROW, strict=True)) | {"Ship Date": "", "Postal Code": "", "Discount": ""}
    files = [
        (1, "a.csv", export([ROW, ROW], lineterminator="\n")),
        (2, "b.csv", export([ROW[::-1]], turned, quoting=csv.QUOTE_ALL)),
        (3, "c.csv", export([[v for h, v in zip(HEADER, ROW, strict=True) if h != "Discount"]], no_discount)),
        (4, "d.csv", export([])),
        (5, "e.csv", export([list(r.values()) for r in bad] + [ROW[:4]])),
        (6, "f.csv", export([list(empty.values())], quoting=csv.QUOTE_ALL)),
        (7, "g.csv", bytearray()),
    ]
    spark.createDataFrame(files, "file_id long, file_name string, content binary").write.parquet(str(tmp_path / "export_files.parquet"))
    lines = {}
    for row in ingest_export_files(spark, str(tmp_path), str(tmp_path / "out")).collect():
        lines.setdefault(row["file_id"], []).append(row.asDict())
    assert {k: len(v) for k, v in lines.items()} == {1: 2, 2: 1, 3: 1, 6: 1}
    first = lines[1][0] | {"file_id": 2}
    assert lines[2] == [first]
    assert (first["customer_name"], first["product_name"], first["postal_code"]) == (" Zoé ", ROW[16], "02108")
    assert (first["order_date"], first["sales"]) == (dt.date(2020, 1, 3), Decimal("200.5"))
    assert lines[3][0]["discount"] == 0 and lines[3][0]["profit"] == first["profit"]
    assert [lines[6][0][c] for c in ("ship_date", "postal_code", "discount")] == [None, None, None]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected.parquet")).collect()
    assert sorted(r["reasons"][0] for r in rejected) == ["order_date", "postal_code", "record", "sales"]
    assert {r["file_id"] for r in rejected} == {5}

"""The clean CSV keeps text exactly: empty strings, nulls, blanks, quotes and accents."""

import csv
import datetime as dt
from decimal import Decimal

import pytest

from starledger.operators.cleaning import clean_lines
from starledger.schemas import CLEAN_EXTRACT_SCHEMA, CSV_HEADER
from starledger.sources.extract import read_clean_csv, read_raw_csv, write_clean_csv


def test_round_trip_keeps_empty_null_and_blanks(spark, tmp_path):
    # An order line made up for the test.
    base = [1, "O-1", dt.date(2020, 1, 3), None, "", "C-1", "Zoé \r\n \r ", "Consumer", "United States", "Boston ", "MA",
            "02108", "East", "P-1", "Furniture", "Tables", 'Oak Table, 48" Round', Decimal("200.005"), 2, None,
            Decimal("-40.125")]
    second = list(base)
    second[0], second[6], second[9], second[16] = 2, None, "", 'Table\n\n"Oak"\r'
    df = spark.createDataFrame([tuple(base), tuple(second)], CLEAN_EXTRACT_SCHEMA)
    write_clean_csv(df, str(tmp_path / "clean.csv"))
    back = read_clean_csv(spark, str(tmp_path / "clean.csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def swapped(line: list[str]) -> list[str]:
    """Discount and Profit, the two columns before the last one, in the other order."""
    return [*line[:-2], line[-1], line[-2]]


def write_export(path, header, rows):
    with open(path, "w", encoding="latin-1", newline="") as out:
        csv.writer(out).writerows([header, *rows])


def test_columns_are_found_by_name(spark, tmp_path):
    # An order line made up for the test.
    row = ["1", "O-1", "1/3/2020", "1/5/2020", "First Class", "C-1", "Zoé", "Consumer", "United States", "Boston", "MA", "2108",
           "East", "P-1", "Furniture", "Tables", "Oak\nTable", "200.5", "2", "0.2", "-40.125"]
    header = list(CSV_HEADER)
    write_export(tmp_path / "a.csv", header, [row])
    write_export(tmp_path / "b.csv", swapped(header), [swapped(row)])
    write_export(tmp_path / "c.csv", [*header[:19], header[20]], [[*row[:19], row[20]]])
    a, b, c = (clean_lines(read_raw_csv(spark, str(tmp_path / f"{n}.csv"))).first() for n in "abc")
    assert a == b and (a["discount"], a["profit"], a["product_name"]) == (Decimal("0.2"), Decimal("-40.125"), "Oak\nTable")
    assert c["discount"] == 0 and c["profit"] == a["profit"]
    with pytest.raises(ValueError, match="Profit"):
        write_export(tmp_path / "d.csv", header[:20], [row[:20]])
        read_raw_csv(spark, str(tmp_path / "d.csv"))


def test_files_of_one_folder_must_agree(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    row = ["1"] * 21
    write_export(folder / "a.csv", list(CSV_HEADER), [row])
    write_export(folder / "b.csv", swapped(list(CSV_HEADER)), [row])
    with pytest.raises(Exception, match="header"):
        read_raw_csv(spark, str(folder)).collect()


def test_a_file_is_split_inside_quoted_fields(spark, tmp_path):
    # Order lines made up for the test: names with line breaks, quotes and commas of many lengths.
    names = ["Lamp", 'a "b"\nc', "\n\n", "x\r\ny", ",\n" * 90, "É" * 40, '"', "line\n" * 200, " "]
    rows = [[str(i), f"O-{i}", "1/3/2020", "", "First Class", "C-1", "Zoé", "Consumer", "US", "Boston", "MA", "2108",
             "East", "P-1", "Furniture", "Tables", names[i % len(names)], "1.5", "2", "0.2", "3"] for i in range(150)]
    folder = tmp_path / "exports"
    folder.mkdir()
    write_export(folder / "a.csv", list(CSV_HEADER), rows[:100])
    write_export(folder / "b.csv", list(CSV_HEADER), rows[100:])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("300", "5000", old):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            lines = read_raw_csv(spark, str(folder))
            got = {r["row_id"]: r for r in lines.collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        assert len(got) == 150
        assert all(got[i]["product_name"] == names[i % len(names)] and got[i]["customer_name"] == "Zoé" and got[i]["ship_date"] is None for i in range(150))

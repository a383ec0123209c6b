"""Streaming jobs resume after a stop without losing or repeating lines."""

import pytest

from starledger.operators.cleaning import clean_lines
from starledger.streaming import extract_stream
from tests.oracle import run_sql


def split_extract(spark, data_dir, landing, parts):
    """Write the whole extract as ``parts`` files, as a sequence of arriving exports would be."""
    extract = spark.read.parquet(f"{data_dir}/order_extract.parquet")
    extract.repartition(parts).write.parquet(f"{landing}/all")
    return extract


def landing_files(landing):
    import glob

    return sorted(glob.glob(f"{landing}/all/*.parquet"))


def test_clean_stream_restart_gives_batch_result(spark, data_root, tmp_path):
    src = str(data_root / "sf0.001")
    staged = tmp_path / "staged"
    extract = split_extract(spark, src, staged, 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    files = landing_files(staged)
    for i, f in enumerate(files[:2]):
        (landing / f"lines-{i}.parquet").write_bytes(open(f, "rb").read())
    schema = extract.schema
    lines = extract_stream.read_line_stream(spark, str(landing), "*.parquet", schema, max_files_per_trigger=1)
    extract_stream.stream_clean_lines(lines, str(tmp_path / "clean"), str(tmp_path / "ck")).awaitTermination()
    for i, f in enumerate(files[2:], start=2):
        (landing / f"lines-{i}.parquet").write_bytes(open(f, "rb").read())
    # A second run on the same checkpoint picks up only the new files.
    lines = extract_stream.read_line_stream(spark, str(landing), "*.parquet", schema, max_files_per_trigger=1)
    extract_stream.stream_clean_lines(lines, str(tmp_path / "clean"), str(tmp_path / "ck")).awaitTermination()
    # And a third run finds nothing new.
    lines = extract_stream.read_line_stream(spark, str(landing), "*.parquet", schema)
    extract_stream.stream_clean_lines(lines, str(tmp_path / "clean"), str(tmp_path / "ck")).awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "clean"))
    batch = clean_lines(extract)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_monthly_stream_counts_late_lines_once(spark, data_root, tmp_path):
    src = str(data_root / "sf0.001")
    staged = tmp_path / "staged"
    extract = split_extract(spark, src, staged, 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    files = landing_files(staged)
    target, ck = str(tmp_path / "monthly"), str(tmp_path / "ck")
    for i, f in enumerate(files):
        (landing / f"lines-{i}.parquet").write_bytes(open(f, "rb").read())
        lines = extract_stream.read_line_stream(spark, str(landing), "*.parquet", extract.schema)
        extract_stream.stream_monthly_totals(lines, target, ck).awaitTermination()
    got = sorted(tuple(r) for r in extract_stream.read_monthly_totals(spark, target).collect())
    _, expected = run_sql("stream_monthly_revenue", src)
    assert got == sorted(tuple(r) for r in expected)


def test_clean_stream_from_latin1_csv_exports(spark, tmp_path):
    from tests.fixtures import ROWS, write_raw_csv

    landing = tmp_path / "exports"
    landing.mkdir()
    write_raw_csv(landing, ROWS[:5], "export-1.csv")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "clean")
    extract_stream.stream_clean_lines(extract_stream.read_csv_stream(spark, str(landing)), out, ck).awaitTermination()
    write_raw_csv(landing, ROWS[5:], "export-2.csv")
    extract_stream.stream_clean_lines(extract_stream.read_csv_stream(spark, str(landing)), out, ck).awaitTermination()
    clean = spark.read.parquet(out)
    assert sorted(r["row_id"] for r in clean.collect()) == list(range(1, 13))
    first = clean.where("row_id = 1").first()
    assert first["customer_name"] == "Zoé Marin" and first["postal_code"] == "02108"


def test_stream_refuses_what_the_batch_job_refuses(spark, tmp_path):
    from tests.fixtures import ROWS, write_raw_csv

    landing = tmp_path / "exports"
    landing.mkdir()
    write_raw_csv(landing, ROWS[:5], "export-1.csv")
    ck, out = str(tmp_path / "ck"), str(tmp_path / "clean")

    def run():
        extract_stream.stream_clean_lines(extract_stream.read_csv_stream(spark, str(landing)), out, ck).awaitTermination()

    run()
    # Deliberately corrupted for the test: there is no month 13.
    text = (landing / "export-1.csv").read_text(encoding="latin-1").splitlines()
    date = text[1].split(",")[2]
    (landing / "export-2.csv").write_text("\n".join([text[0], text[1].replace(date, "13/45/2020", 1)]) + "\n", encoding="latin-1")
    with pytest.raises(Exception, match="13/45/2020"):
        run()
    assert spark.read.parquet(out).count() == 5
    write_raw_csv(landing, ROWS[5:], "export-2.csv")
    run()
    assert sorted(r["row_id"] for r in spark.read.parquet(out).collect()) == list(range(1, 13))

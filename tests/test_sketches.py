"""Sketches agree with exact figures, whether read at once or merged from parts."""

from collections import Counter

import pytest

from starledger.operators.sketches import describe_sketches, merge_sketches, sketch_columns
from starledger.plans import extract_jobs


@pytest.mark.parametrize("parts", [1, 3])
def test_close_to_exact_figures(spark, data_root, tmp_path, parts):
    lines = extract_jobs.read_extract(spark, str(data_root / "sf0.01")).select("row_id", "segment", "sales", "customer_id", "city")
    for part in range(parts):
        sketch_columns(lines.where(f"row_id % {parts} = {part}")).write.mode("append").parquet(str(tmp_path / "sketches"))
    got = {r["column_name"]: r for r in describe_sketches(merge_sketches(spark.read.parquet(str(tmp_path / "sketches")))).collect()}
    rows = lines.collect()
    assert got.keys() == set(lines.columns)
    for name, r in got.items():
        values = [row[name] for row in rows]
        present = [v for v in values if v is not None]
        assert (r["n_rows"], r["n_null"]) == (len(values), len(values) - len(present))
        assert abs(r["n_distinct"] - len(set(present))) <= 0.06 * len(set(present))
        numbers = sorted(len(v) if isinstance(v, str) else v for v in present)
        assert (r["least"], r["greatest"]) == (numbers[0], numbers[-1])
        for column, share in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            below, upto = sum(v < r[column] for v in numbers), sum(v <= r[column] for v in numbers)
            assert below - 0.02 * len(numbers) <= share * len(numbers) <= upto + 0.02 * len(numbers)
    for name in ("segment", "city"):
        common = sorted((-n, v) for v, n in Counter(row[name] for row in rows).most_common(20) if n >= 0.01 * len(rows))
        assert [(-v["n_rows"], v["value"]) for v in got[name]["frequent"]] == common
    assert got["row_id"]["frequent"] == []


def test_nulls_odd_names_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "a", float("nan")), (None, None, float("nan")), (None, "a", None)], "`a.b` string, `c``d` string, e double")
    got = {r[0]: r for r in describe_sketches(sketch_columns(df)).collect()}
    assert tuple(got["a.b"])[1:9] == (3, 3, 0, None, None, None, None, None)
    assert [tuple(v) for v in got["a.b"]["frequent"]] == [(None, 3)]
    assert [tuple(v) for v in got["c`d"]["frequent"]] == [("a", 2), (None, 1)]
    assert got["e"]["median"] is None and got["e"]["n_null"] == 1
    both = merge_sketches(sketch_columns(df.limit(0)).unionByName(sketch_columns(df)))
    assert {r[0]: r for r in describe_sketches(both).collect()} == got
    assert [tuple(r)[1:4] for r in describe_sketches(sketch_columns(df.limit(0))).collect()] == [(0, 0, 0)] * 3

"""Profiles whose answer comes from the schema rather than a statement."""

from starledger.plans import extract_jobs, load_jobs


def test_profile_shape(spark, data_root):
    rows = extract_jobs.profile_shape(spark, str(data_root / "sf0.01")).collect()
    assert [r["position"] for r in rows] == list(range(1, 22))
    assert rows[0]["column_name"] == "row_id" and rows[0]["data_type"] == "bigint"
    assert {r["data_type"] for r in rows} == {"bigint", "string", "double", "int"}
    assert {r["n_rows"] for r in rows} == {14055} and {r["n_columns"] for r in rows} == {21}


def test_publish_report_tables_writes_ten_tables(spark, data_root, tmp_path):
    from starledger.operators import reports
    from starledger.sources.warehouse import Warehouse

    out = load_jobs.publish_report_tables(spark, str(data_root / "sf0.01"), str(tmp_path / "reports")).collect()
    assert len(out) == 10
    assert {r["report"]: r["n_rows"] for r in out}["global_kpis"] == 1
    published = Warehouse(spark, str(tmp_path / "reports")).read_published(reports.STANDARD_REPORTS)
    assert published["mom_growth"].count() == {r["report"]: r["n_rows"] for r in out}["mom_growth"]


def test_generic_profiles(spark, data_root):
    from decimal import Decimal

    from starledger.operators import profiling, quality

    lines = extract_jobs.read_extract(spark, str(data_root / "odd"))
    hist = {r["length"]: r["n_rows"] for r in profiling.length_histogram(lines, "order_id").collect()}
    assert sum(hist.values()) == lines.count()
    head = [r["row_id"] for r in profiling.first_lines(lines, 5).collect()]
    assert head == sorted(head) and head[0] == lines.agg({"row_id": "min"}).first()[0]
    ship = profiling.date_range(lines, "ship_date", "ship").first()
    assert ship["first_ship_date"] <= ship["last_ship_date"]
    pairs = profiling.conflicting_values(lines, "customer_id", "customer_name", 5).collect()
    assert len(pairs) <= 5
    rec = quality.reconcile_revenue(lines, tolerance=Decimal("1000")).first()
    assert rec["passed"] == (abs(rec["difference"]) <= 1000)

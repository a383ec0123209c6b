"""Small random extracts with odd rows: the extract jobs agree with their statements.

The rows are made up for the test: few distinct values so that names,
addresses and keys collide; nulls in every nullable column; whole-line copies
sharing a row id; padded and unpadded dates; one city listed under two
countries.
"""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import oracle

JOBS = [
    "build_dim_date",
    "build_dim_customer",
    "build_dim_product",
    "build_dim_region",
    "build_fact_sales",
    "check_lookups",
    "check_row_count",
    "check_business_key",
    "extract_quality_report",
    "renamed_product_revenue",
    "duplicate_row_count",
    "stream_monthly_revenue",
]

SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, "
    "customer_name string, segment string, country string, city string, state string, postal_code string, "
    "region string, product_id string, category string, sub_category string, product_name string, sales double, "
    "quantity int, discount double, profit double"
)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


def us_date():
    return st.builds(
        lambda m, d, y, pad: f"{m:02d}/{d:02d}/{y}" if pad else f"{m}/{d}/{y}",
        st.integers(1, 12), st.integers(1, 28), st.integers(2019, 2021), st.booleans(),
    )


line = st.tuples(
    maybe(st.sampled_from(["O-1", "O-2", "O-3"])),
    maybe(us_date()),
    maybe(us_date()),
    maybe(st.sampled_from(["First Class", "Same Day"])),
    maybe(st.sampled_from(["C-1", "C-2"])),
    st.sampled_from(["Zoé", "Zoé ", "Sam"]),
    st.sampled_from(["Consumer", "Corporate"]),
    st.sampled_from(["US", "CA"]),
    st.sampled_from(["Boston", "Austin"]),
    st.sampled_from(["MA", "TX"]),
    maybe(st.sampled_from(["2108", "02108", "73301"])),
    st.sampled_from(["East", "Central"]),
    maybe(st.sampled_from(["P-1", "P-2", "P-3"])),
    st.sampled_from(["Furniture", "Technology"]),
    st.sampled_from(["Tables", "Phones"]),
    maybe(st.sampled_from(["Lamp", "Lamp ", "LAMP", "Desk"])),
    maybe(st.decimals(min_value=-5, max_value=500, places=4).map(float)),
    maybe(st.integers(-1, 5)),
    maybe(st.sampled_from([0.0, 0.2, 1.5, -0.2])),
    maybe(st.decimals(min_value=-100, max_value=100, places=4).map(float)),
)


def extracts():
    def build(lines, copies):
        rows = [(i + 1, *ln) for i, ln in enumerate(lines)]
        rows += [rows[i % len(rows)] for i in copies] if rows else []
        return rows

    return st.builds(build, st.lists(line, min_size=1, max_size=14), st.lists(st.integers(0, 20), max_size=4))


@pytest.mark.parametrize("name", JOBS)
def test_random_extracts(spark, tmp_path_factory, name):
    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(extracts())
    def check(rows):
        folder = tmp_path_factory.mktemp("extract")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(folder / "order_extract.parquet"))
        ok, msg = oracle.compare(spark, name, str(folder))
        assert ok, msg

    check()


@pytest.mark.parametrize("name", ["build_fact_sales", "check_row_count", "check_lookups"])
def test_random_extracts_without_broadcasts(spark, tmp_path_factory, monkeypatch, name):
    # No dimension may be broadcast, so the fact build counts rows per key bucket from partial aggregates.
    from starledger.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", -1)
    test_random_extracts(spark, tmp_path_factory, name)

"""Column expressions against the same arithmetic done in plain Python."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.functions.columns import exact_ratio, pad_postal_code, parse_us_date, to_cents


def python_ratio(num: Decimal, den: Decimal, digits: int, factor: int):
    if den == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 60
        exact = (Decimal(num) * factor) / Decimal(den)
        return exact.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)


money = st.decimals(min_value=Decimal("-1e9"), max_value=Decimal("1e9"), places=2, allow_nan=False, allow_infinity=False)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=30), st.sampled_from([(2, 1), (2, 100), (1, 100), (4, 1)]))
def test_exact_ratio_rounds_half_away_from_zero(spark, pairs, spec):
    digits, factor = spec
    df = spark.createDataFrame(pairs, "n decimal(22,2), d decimal(22,2)")
    got = [r[0] for r in df.select(exact_ratio("n", "d", digits, factor, "decimal(38,4)")).collect()]
    want = [python_ratio(n, d, digits, factor) for n, d in pairs]
    assert got == want


def test_exact_ratio_on_exact_halves(spark):
    rows = [(Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")), (Decimal("5"), Decimal("0")), (None, Decimal("2"))]
    df = spark.createDataFrame(rows, "n decimal(10,0), d decimal(10,0)")
    got = [r[0] for r in df.select(exact_ratio("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), None, None]


def test_padding_parsing_and_cents(spark):
    df = spark.createDataFrame(
        [("2108", "1/3/2014", 1.005), ("02108", "01/03/2014", 2.675), ("123456", "13/45/2020", -0.005), (None, None, None)],
        "pc string, d string, s double",
    )
    got = [tuple(r) for r in df.select(pad_postal_code("pc"), parse_us_date("d").cast("string"), to_cents("s")).collect()]
    assert got == [
        ("02108", "2014-01-03", Decimal("1.01")),
        ("02108", "2014-01-03", Decimal("2.68")),
        ("123456", None, Decimal("-0.01")),
        (None, None, None),
    ]


def test_parsing_rejects_two_digit_years(spark):
    df = spark.createDataFrame([("12/1/20",)], "d string")
    assert df.select(parse_us_date("d")).first()[0] is None


def test_exact_ratio_keeps_sign_of_growth(spark):
    df = spark.createDataFrame([(Decimal("-140.03"), Decimal("250.02"))], "n decimal(22,2), d decimal(22,2)")
    assert df.select(exact_ratio(F.col("n"), F.col("d"), 2, 100)).first()[0] == Decimal("-56.01")

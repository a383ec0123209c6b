"""Column expressions: padding, date parsing, exact money and exact ratios."""

from starledger.functions.columns import (
    count_where,
    day_name,
    exact_money,
    exact_ratio,
    is_weekend,
    month_name,
    pad_postal_code,
    parse_us_date,
    round2,
    to_cents,
    to_rate,
)

__all__ = [
    "count_where",
    "day_name",
    "exact_money",
    "exact_ratio",
    "is_weekend",
    "month_name",
    "pad_postal_code",
    "parse_us_date",
    "round2",
    "to_cents",
    "to_rate",
]

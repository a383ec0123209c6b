"""Cleaning of raw order lines: postal codes, dates and exact money.

One ``select`` with no shuffle: the job scales with the number of input files.
Nothing is dropped, deduplicated or imputed; rows that cannot be cleaned are
counted by :func:`cleaning_violations` so that the job can refuse to publish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.columns import exact_money, pad_postal_code, parse_us_date
from starledger.schemas import CLEAN_EXTRACT_SCHEMA, POSTAL_CODE_WIDTH


def _parsed_date(name: str, strict: bool) -> Column:
    day = parse_us_date(name)
    if not strict:
        return day
    refused = F.raise_error(F.concat(F.lit(f"{name} is not a month/day/year date: "), F.col(name))).cast("date")
    return F.when(F.col(name).isNotNull() & day.isNull(), refused).otherwise(day)


def _padded_code(name: str, strict: bool) -> Column:
    code = pad_postal_code(name)
    if not strict:
        return code
    refused = F.raise_error(F.concat(F.lit(f"{name} does not have {POSTAL_CODE_WIDTH} characters: "), code)).cast("string")
    return F.when(F.length(code) != POSTAL_CODE_WIDTH, refused).otherwise(code)


def clean_lines(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Raw order lines -> clean lines with the 21 columns in their fixed order.

    ``order_date``/``ship_date`` become dates (``M/d/yyyy``, padded or not),
    short postal codes are left-padded with zeros, money becomes
    ``decimal(18,6)``. Text is passed through untouched. An extract without a
    ``discount`` column has discount 0; a null discount stays null.

    With ``strict`` a line that :func:`cleaning_violations` would count fails the
    query that reads it. Streams need this: nobody can count lines yet to come.
    """
    exprs = []
    for field in CLEAN_EXTRACT_SCHEMA.fields:
        name = field.name
        if name in ("order_date", "ship_date"):
            e = _parsed_date(name, strict)
        elif name == "postal_code":
            e = _padded_code(name, strict)
        elif name == "discount" and name not in raw.columns:
            e = exact_money(F.lit(0))
        elif name in ("sales", "discount", "profit"):
            e = exact_money(name)
        else:
            e = F.col(name).cast(field.dataType)
        exprs.append(e.alias(name))
    return raw.select(*exprs)


def cleaning_violations(raw: DataFrame) -> DataFrame:
    """One row counting the raw lines the cleaning cannot accept.

    ``bad_order_date``/``bad_ship_date``: non-null text that is not a
    ``M/d/yyyy`` date. ``bad_postal_code``: non-null codes that, once padded,
    do not have exactly five characters.
    """
    padded = pad_postal_code("postal_code")
    return raw.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("order_date").isNotNull() & parse_us_date("order_date").isNull()).alias(
            "bad_order_date"
        ),
        F.count_if(F.col("ship_date").isNotNull() & parse_us_date("ship_date").isNull()).alias(
            "bad_ship_date"
        ),
        F.count_if(padded.isNotNull() & (F.length(padded) != POSTAL_CODE_WIDTH)).alias("bad_postal_code"),
    )

"""Compare a job's Spark result with its DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import importlib
import re
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "starledger" / "plans" / "sql"
JOB_MODULES = [
    "starledger.plans.extract_jobs",
    "starledger.plans.star_jobs",
    "starledger.plans.load_jobs",
    "starledger.plans.append_jobs",
    "starledger.streaming.extract_stream",
    "starledger.streaming.star_stream",
]
TABLES = [
    "order_extract",
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_region",
    "fact_sales",
]


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for m in JOB_MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def run_sql(name: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def ordered(sql: str) -> bool:
    """True when the statement's final result is sorted (a trailing ORDER BY, maybe with LIMIT)."""
    tail = sql.strip().splitlines()[-1]
    return bool(re.search(r"\bORDER BY\b", tail))


def compare(spark, name: str, data_dir: str) -> tuple[bool, str]:
    cols, expected = run_sql(name, data_dir)
    df = job(name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    e = [tuple(_norm(v) for v in r) for r in expected]
    g = [tuple(_norm(v) for v in r) for r in got]
    if not ordered((SQL_DIR / f"{name}.sql").read_text()):
        e, g = sorted(e, key=_key), sorted(g, key=_key)
    if e == g:
        return True, f"{len(g)} rows"
    diff = [(a, b) for a, b in zip(e, g) if a != b][:3]
    return False, f"{len(e)} expected vs {len(g)} got; first differences (sql, spark): {diff}"

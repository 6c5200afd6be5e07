"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "voltaic" / "plans"

TABLES = [
    "payloads",
    "raw_indicators",
    "raw_climate",
    "raw_displacement",
    "area_geo",
    "raw_customers",
    "raw_stores",
    "raw_products",
    "raw_supplies",
    "raw_orders",
    "raw_items",
]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6) if not math.isnan(v) else "nan")
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if v is None:
        return ("n",)
    return ("v", str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def compare(spark_df, sql: str, sf_dir: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty means equal as bags)."""
    cols, ref = duck_rows(sf_dir, sql)
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
        return problems
    got = [tuple(r) for r in spark_df.collect()]
    if len(got) != len(ref):
        problems.append(f"row count {len(got)} vs {len(ref)}")
    key = lambda row: tuple(_norm(v) for v in row)
    got_sorted = sorted(got, key=key)
    ref_sorted = sorted(ref, key=key)
    for g, r in zip(got_sorted, ref_sorted):
        if not all(_same(a, b) for a, b in zip(g, r)):
            problems.append(f"row differs:\n  spark {g}\n  sql   {r}")
            if len(problems) > 5:
                break
    return problems

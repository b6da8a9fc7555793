"""Comparing a Spark result with rows stated by an independent DuckDB statement."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = (
    "dim_regions", "dim_stores", "dim_products", "fact_kpi_metrics", "pricing_changes",
    "anomaly_log", "root_cause_drivers", "status_updates",
)


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.6g}"))
    if v is None:
        return ("", "")
    return (type(v).__name__, v)


def _row_key(row):
    return tuple(_norm(v) for v in row)


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def diff(spark_df, root: str, sql: str, ordered: bool = False, limit: int = 5):
    """Differences between the Spark result and the statement's rows ([] when equal)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(root, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_row_key), sorted(d_rows, key=_row_key)
    for a, b in zip(s_rows, d_rows):
        if not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   sql {b}")
            if len(problems) >= limit:
                break
    return problems

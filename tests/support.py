"""Test helpers: a local Spark session, the test tables, and result comparison.

Results are compared as multisets of rows: values are normalised (decimals
and floats to numbers compared with a relative tolerance, dates and times to
text, arrays to tuples, maps to sorted pairs) and rows are sorted.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "civicstar" / "plans" / "sql"
TABLES = ("code_list", "candidate", "committee", "candidate_committee", "committee_contribution",
          "individual_contribution", "refiled_contribution", "feed_line", "landed_line", "saved_report",
          "embeddings", "events")


def data_dir(scale: str = "sf0.01") -> str:
    """The folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_duckdb(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date, dt.time)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def normalise(rows, columns, keep):
    idx = [columns.index(c) for c in keep]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, sql: str, tables_dir: str, ignore=(), rel: float = 1e-6,
            unordered_lists=()) -> list[str]:
    """Differences between a Spark result and DuckDB SQL (empty when equal)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = run_duckdb(sql, tables_dir)
    problems = []
    if [c for c in s_cols if c not in ignore] != [c for c in d_cols if c not in ignore]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    keep = [c for c in s_cols if c not in ignore]
    a, b = normalise(s_rows, s_cols, keep), normalise(d_rows, d_cols, keep)
    if unordered_lists:
        pos = [keep.index(c) for c in unordered_lists if c in keep]
        fix = lambda rows: sorted([tuple(tuple(sorted(v, key=lambda x: (x is None, str(x))))
                                         if i in pos and isinstance(v, tuple) else v
                                         for i, v in enumerate(r)) for r in rows], key=_key)
        a, b = fix(a), fix(b)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    bad = 0
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs:\n  spark {x}\n  sql   {y}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems

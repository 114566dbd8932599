"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import math

import duckdb

TABLES = ("defects", "projects", "calendar_days", "project_status_log", "defect_feed")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif v[0] == "f":
            out.append((1, "" if math.isnan(v[1]) else f"{v[1]:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] in ("l", "d"):
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def rows_equal(spark_rows, duck_rows, rel=1e-7) -> tuple[bool, str]:
    """Bag equality with a relative tolerance on doubles."""
    left = sorted(([_norm(v) if v is not None else None for v in r] for r in spark_rows), key=_key)
    right = sorted(([_norm(v) if v is not None else None for v in r] for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)}, sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs: spark {a} sql {b}"
    return True, ""


def check(spark_df, con, query: str, rel=1e-7) -> None:
    sql_rel = con.sql(query)
    s_cols = spark_df.columns
    assert [c.lower() for c in s_cols] == [c.lower() for c in sql_rel.columns], (s_cols, sql_rel.columns)
    ok, msg = rows_equal([tuple(r) for r in spark_df.collect()], sql_rel.fetchall(), rel)
    assert ok, msg

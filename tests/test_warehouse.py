"""The JDBC read plan, checked without a JDBC database."""

from __future__ import annotations

import duckdb

from defectscope.sources.warehouse import Warehouse, date_key_predicates, extract_query


def test_predicates_are_disjoint_and_complete():
    values = [None, 0, 19000101, 20120101, 20151231, 20160101, 20271231, 20991231, 99999999]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (date_key BIGINT)")
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    hits = {}
    for pred in date_key_predicates(2012, 2027):
        for (v,) in con.execute(f"SELECT date_key FROM t WHERE {pred}").fetchall():
            hits[v] = hits.get(v, 0) + 1
    assert hits == {v: 1 for v in values}


def test_extract_query_keeps_exact_closed_statuses():
    q = extract_query(Warehouse("jdbc:none"))
    assert "p.status IN ('Completado', 'Terminado')" in q
    assert "SELECT d.date_key" in q and "EXTRACT" not in q
    assert "JOIN projects p" in q and "JOIN calendar_days c" in q

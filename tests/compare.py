"""Comparing a Spark result with DuckDB running a report's reference SQL."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from salewatch.sources.tables import SCHEMAS


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frames(con: duckdb.DuckDBPyConnection, frames: dict) -> None:
    """Register in-memory pandas frames as the shop tables."""
    for name, pdf in frames.items():
        con.register(name, pdf)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, normalise(tuple(r) for r in df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalise(cur.fetchall())


def assert_same(spark_result, duck_result, ordered_by: list[str] | None = None) -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    missing = _multiset_diff(d_rows, s_rows)
    extra = _multiset_diff(s_rows, d_rows)
    assert not missing and not extra, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows; "
        f"missing {missing[:5]}; unexpected {extra[:5]}"
    )
    if ordered_by:
        idx = [s_cols.index(c) for c in ordered_by]
        assert [tuple(r[i] for i in idx) for r in s_rows] == [tuple(r[i] for i in idx) for r in d_rows], (
            "row order differs"
        )


def _multiset_diff(a: list[tuple], b: list[tuple]) -> list[tuple]:
    counts: dict = {}
    for r in b:
        counts[_key(r)] = counts.get(_key(r), 0) + 1
    out = []
    for r in a:
        k = _key(r)
        if counts.get(k, 0):
            counts[k] -= 1
        else:
            out.append(r)
    return out

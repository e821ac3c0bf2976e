"""Order-insensitive comparison of a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("position_messages", "poll_responses", "dim_aircrafts", "live_status",
          "flight_sessions", "delete_requests")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.unix_micros(F.to_utc_timestamp(c.cast("timestamp"), "UTC"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        elif isinstance(f.dataType, (T.ArrayType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _duck_rows(con, sql: str, names: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    kinds = [str(t) for t in rel.types]
    exprs = []
    for name, kind in zip(rel.columns, kinds):
        q = f'"{name}"'
        if kind.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif kind == "DATE":
            exprs.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        elif kind.endswith("[]") or kind.startswith("STRUCT"):
            exprs.append(f"CAST(to_json({q}) AS VARCHAR) AS {q}")
        else:
            exprs.append(q)
    rel2 = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})")
    assert list(rel2.columns) == names, (rel2.columns, names)
    return [tuple(r) for r in rel2.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if v is None:
        return ("null",)
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("s", str(v))


def _plain(row):
    return tuple(float(v) if isinstance(v, int) and not isinstance(v, bool) and abs(v) < 2**53
                 else (v.item() if hasattr(v, "item") else v) for v in row)


def _key(row):
    return tuple(_norm(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and not (math.isnan(a) or math.isnan(b)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def _rows_close(got_rows, want_rows) -> bool:
    return len(got_rows) == len(want_rows) and all(
        len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w))
        for g, w in zip(got_rows, want_rows))


def assert_same(df: DataFrame, con, sql: str) -> int:
    names = df.columns
    got_rows = sorted(_spark_rows(df), key=_key)
    want_rows = sorted(_duck_rows(con, sql, names), key=_key)
    got = [_key(r) for r in got_rows]
    want = [_key(r) for r in want_rows]
    if not _rows_close([_plain(r) for r in got_rows], [_plain(r) for r in want_rows]):
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected;\n"
                             f"only in result: {only_got}\nonly expected: {only_want}")
    return len(got)

"""Comparing a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of(df, columns=None, places: int = 6) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted, normalised tuples."""
    cols = columns or df.columns
    out = [tuple(_norm(r[c], places) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=repr)


def duck_rows(sql: str, folder: str, columns: list[str], tables: list[str], places: int = 6) -> list[tuple]:
    """Run ``sql`` in DuckDB with each table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(r[i], places) for i in idx) for r in rel.fetchall()]
    con.close()
    return sorted(out, key=repr)


def csv_files(lines):
    """The files that lines of (log_date, symbol, line) make, as a table of log_date and body."""
    bodies = {}
    for row in sorted(lines.collect(), key=lambda r: (r.log_date, r.symbol is not None, r.symbol)):
        bodies.setdefault(row.log_date, []).append(row.line)
    rows = [(day, "\n".join(body)) for day, body in bodies.items()]
    return lines.sparkSession.createDataFrame(rows, "log_date date, body string")

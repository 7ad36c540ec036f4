"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "state_names", "hospital_daily", "death_counts", "test_positivity", "state_cases",
    "county_admissions", "county_admissions_legacy", "county_cases_wide", "respiratory",
    "wastewater", "site_county",
]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_value(x):
    if isinstance(x, float) and not math.isinf(x):
        return float(f"{x:.6g}")
    return x


def _key(row):
    return tuple(
        (x is None, "" if x is None else str(type(x)), _sort_value(x) if x is not None else 0) for x in row
    )


class Rows(list):
    """Rows sorted order-insensitively; equality allows floating point summation-order
    differences (relative 1e-9)."""

    def __eq__(self, other):
        if len(self) != len(other):
            return False
        return all(_row_close(a, b) for a, b in zip(self, other))

    def __ne__(self, other):
        return not self.__eq__(other)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or a == b
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _row_close(a, b):
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    out.sort(key=_key)
    return Rows(out)


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalise(con.execute(sql).fetchall())


def duck_columns(con, sql):
    return [d[0] for d in con.execute(sql).description]


def diff(a, b, limit=5):
    """Rows in one list and not the other (allowing float tolerance), as a short text."""
    only_a = [r for r, s in zip(a, b) if not _row_close(r, s)][:limit]
    only_b = [s for r, s in zip(a, b) if not _row_close(r, s)][:limit]
    return f"{len(a)} vs {len(b)} rows; first differing spark rows: {only_a}\nsql rows: {only_b}"

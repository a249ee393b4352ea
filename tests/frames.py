"""Comparison of query results as multisets of rows, with float tolerance.

NaN equals NaN, NULL equals NULL, timestamps compare as UTC instants, strings
compare exactly.
"""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return v.item()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, f"{round(v, 4):.4f}"))
        else:
            out.append((3, str(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    cols = list(pdf.columns)
    rows = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return sorted(rows, key=_sort_key) if cols else rows


def values_equal(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two sorted row lists (empty when equal)."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(values_equal(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) >= limit:
                break
    return problems


def arrow_rows(table) -> list[tuple]:
    """Rows of a pyarrow Table; NULL stays None and NaN stays NaN."""
    cols = table.column_names
    rows = [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]
    return sorted(rows, key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return arrow_rows(df.toArrow())


def duck_rows(con, sql: str) -> list[tuple]:
    return arrow_rows(con.sql(sql).to_arrow_table())


def ordered_rows(table) -> list[tuple]:
    """Rows of a pyarrow Table in their given order, normalized but not sorted."""
    cols = table.column_names
    return [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def duck_for(base: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("trips", "zones", "monthly_revenue", "trip_feed"):
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con

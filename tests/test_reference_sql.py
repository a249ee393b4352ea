"""Each ready-made query equals its reference SQL, run by DuckDB over the same tables.

Runs on sf0.01 and on the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from frames import diff_rows, duck_for, duck_rows, spark_rows
from kpiflow.plans import catalog

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "kpiflow", "plans", "sql")
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
_DUCKS: dict[str, object] = {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    if base not in _DUCKS:
        _DUCKS[base] = duck_for(base)
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        sql = fh.read()
    got = getattr(catalog, name)(spark, base)
    problems = diff_rows(spark_rows(got), duck_rows(_DUCKS[base], sql))
    assert not problems, "\n".join(problems)

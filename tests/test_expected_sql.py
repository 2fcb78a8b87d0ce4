"""Every report that SQL can state is compared with its DuckDB statement.

The tables of one scale are registered in DuckDB as views under their
names; the Spark report and the SQL must give the same rows (doubles within
1e-9 relative) and the same column names.
"""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from conftest import data_dir
from sparkmill.plans import expected_sql, queries

SCALES = ["sf0.01", "odd"]


def _duck(scale: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir(scale), "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _key(row):
    return tuple((0, round(v, 6)) if isinstance(v, float) else (1, repr(v)) for v in row)


STATEMENTS = {**expected_sql.BY_REPORT, **expected_sql.WITHIN_TOLERANCE}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_sql(spark, scale, name):
    con = _duck(scale)
    rel = con.sql(STATEMENTS[name])
    want = sorted(rel.fetchall(), key=_key)
    df = getattr(queries, name)(spark, data_dir(scale))
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    assert df.columns == rel.columns
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)

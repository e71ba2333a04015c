"""Every report that has a reference SQL file returns exactly the rows that SQL returns on DuckDB."""

from __future__ import annotations

import pytest

from govlens.operators.reference_sql import reference_sql, reference_sql_names
from govlens.plans import jobs

from conftest import data_dir, duck, rows_of

REPORTS = [n for n in reference_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    df = getattr(jobs, name)(spark, base)
    got = rows_of(df.collect())
    con = duck(base)
    rel = con.sql(reference_sql(name))
    assert [c.lower() for c in rel.columns] == df.columns
    want = rows_of(rel.fetchall())
    assert len(got) == len(want)
    assert got == want

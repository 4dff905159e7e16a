"""Each job that has reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import os

import pytest

from compare import duck, rows_of, same_rows
from matchlens import jobs
from matchlens.plans import sql

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, which):
    folder = os.path.join(data_dir, which)
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} tables")
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck(folder, sql.statement(name))
    assert df.columns == cols
    ok, detail = same_rows(rows_of(df), expected)
    assert ok, detail

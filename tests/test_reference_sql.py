"""Each job against its DuckDB reference SQL, on regular and odd (dirty) tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from tracklens.plans import jobs
from tracklens.plans.reference_sql import QUERIES

NAMES = sorted(QUERIES)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, dataset, sf001, odd):
    root = sf001 if dataset == "sf0.01" else odd
    df = getattr(jobs, name)(spark, root)
    got = df.collect()
    con = duck(root)
    ref = con.execute(QUERIES[name]).fetchall()
    assert_same_rows([tuple(r) for r in got], ref, df.columns)

"""Every query with reference SQL returns the same rows as DuckDB, on the small and the odd tables."""

from __future__ import annotations

import pytest

from carequal import jobs
from carequal.reference_sql import reference_queries
from helpers import assert_same, duck_views

REFERENCE = reference_queries()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    folder = data_root / request.param
    return str(folder), duck_views(folder)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, REFERENCE[name])

"""Each job with reference SQL returns exactly the rows the SQL states."""

import pytest

from somnus import jobs
from somnus.plans.reference_sql import BY_QUERY
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, tables_dir)
    assert_same(result.collect(), duckdb_rows(tables_dir, BY_QUERY[name]))

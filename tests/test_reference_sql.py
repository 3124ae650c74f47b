"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

import os

import pytest

from demandcast.plans import jobs
from demandcast.plans.oracles import reference_sql
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_root

SQL = reference_sql()
FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    got = getattr(jobs, f"{name}_job")(spark, tables_dir)
    assert_same_rows(got, duckdb_result(tables_dir, SQL[name]))

"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from spendlake.plans import jobs, reference_sql
from tests.compare import diff, duckdb_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, data_root, folder, name):
    input_dir = f"{data_root}/{folder}"
    if not os.path.isdir(input_dir):
        pytest.skip(f"no {folder} folder")
    df = getattr(jobs, name)(spark, input_dir)
    columns, expected = duckdb_rows(reference_sql.reference_sql(name), input_dir, reference_sql.FEED_TABLES)
    assert df.columns == columns
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem

"""Test that every job with reference SQL returns the same rows, without cross joins or Python UDFs."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from devicebook.plans.catalogue import discover_jobs
from tests.support import to_multiset, get_query_plan, run_duckdb_sql


def _discover_sql_statements():
    for job_name, job in discover_jobs().items():
        sql_module_name = f"{job.__module__}_sql"
        statement = find_spec(sql_module_name) and getattr(
            import_module(sql_module_name), job_name.upper(), None
        )
        if statement:
            yield pytest.param(job, statement, id=job_name)


@pytest.mark.parametrize(("job", "statement"), list(_discover_sql_statements()))
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    expected_columns, expected_rows = run_duckdb_sql(data_dir, statement)
    result_df = job(spark, data_dir)
    assert result_df.columns == expected_columns
    assert to_multiset(result_df) == to_multiset(expected_rows)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )

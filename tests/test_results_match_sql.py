"""Tests that compare each job with its reference SQL, where the result can be expressed in SQL."""

import re

import pytest

from reeltally.jobs import JOBS
from tests.comparison import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
MAIN_JOBS = [
    name for name, job in JOBS.items() if job.__module__ != "reeltally.plans.steps"
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    input_dir = str(data_dir / "sf0.01")
    assert_matches_sql(JOBS[name](spark, input_dir), get_reference_sql(name), input_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_large_input_code_paths_match_sql_on_edge_cases(
    spark, odd_tables, as_if_large, capsys, name
):
    result = JOBS[name](spark, odd_tables)
    assert_matches_sql(result, get_reference_sql(name), odd_tables)
    result.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_handles_empty_tables(spark, empty_tables, name):
    result = JOBS[name](spark, empty_tables)
    if get_reference_sql(name):
        assert_matches_sql(result, get_reference_sql(name), empty_tables)
    else:
        total_row = [(True, None, 0, 0, 0)]
        assert result.collect() == (
            total_row if name == "approx_distinct_by_language" else []
        )

"""Verify that each job with a reference SQL query matches that query's result in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from skillharbor.cli import discover_jobs
from tests.support import assert_same_rows, collect_records, run_sql

JOBS = discover_jobs()


def get_sql_statement(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_sql_statement(name)]
# One job for each use of a join or row numbering whose execution strategy depends on data size.
SIZE_DEPENDENT_JOBS = """
    build_link_worklist append_with_rejects duplicate_link_details unmapped_tags build_skill_mart export_star_csv
    dominant_tag_category market_offers next_skill best_skill_pair stream_skill_demand
""".split()


def check(spark, name: str, folder: str) -> None:
    expected_rows = run_sql(folder, get_sql_statement(name))
    result_df = JOBS[name](spark, folder)
    assert result_df.columns == list(expected_rows[0])
    assert_same_rows(collect_records(result_df), expected_rows)


@pytest.fixture(scope="module", params=["data", "odd_data"])
def checks(spark, request):
    """Compare the selected jobs with their reference SQL on one dataset and return futures keyed by job name.

    Comparisons run concurrently because small jobs leave cores idle.
    """
    folder = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_agrees_with_sql
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, folder) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_agrees_with_sql(checks, name):
    checks[name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_table_strategies_agree_with_sql(spark, odd_data, as_if_huge, name):
    check(spark, name, odd_data)

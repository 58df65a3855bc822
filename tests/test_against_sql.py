"""Check each job expressible in SQL against its reference query in the sibling `*_sql` module."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from gamekin.cli import discover_batch_jobs
from tests.support import assert_same_rows, run_sql

JOBS = discover_batch_jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def assert_job_matches_sql(spark, data_dir, job_name):
    result = JOBS[job_name](spark, data_dir).toArrow()
    assert_same_rows(result, run_sql(data_dir, get_reference_sql(job_name)))
    return len(result)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    assert assert_job_matches_sql(spark, awkward_dir, name) > 0


@pytest.mark.parametrize(
    "name",
    [
        "frequent_tag_sets",
    ],
)
def test_matches_sql_on_sample_catalogue(spark, sample_dir, name):
    assert assert_job_matches_sql(spark, sample_dir, name) > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "stream_tagging_delay",
    ],
)
def test_matches_sql_with_large_data_settings(spark, awkward_dir, name):
    assert assert_job_matches_sql(spark, awkward_dir, name) > 0


@pytest.mark.parametrize("name", ["stream_tag_ingest"])
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert assert_job_matches_sql(spark, empty_dir, name) == 0

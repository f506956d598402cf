"""Check that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from claimrisk.plans.catalog import discover_jobs
from claimrisk.schemas import TABLES
from tests.support import assert_same_rows, write_data_folder, connect_duckdb


def get_reference_sql(job):
    """Return the job's reference query from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}

pytestmark = [
    pytest.mark.overlapped,
    pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=list(JOBS_WITH_SQL)),
]


def assert_job_matches_sql(job, spark, data_dir):
    assert_same_rows(
        job(spark, data_dir).toArrow(),
        connect_duckdb(data_dir).sql(get_reference_sql(job)).to_arrow_table(),
    )


def test_matches_sql_on_sample_data(job, spark, sample_dir):
    assert_job_matches_sql(job, spark, sample_dir)


def test_matches_sql_on_edge_cases_with_salted_joins(job, crowded, odd_dir):
    assert_job_matches_sql(job, crowded, odd_dir)


def test_matches_sql_on_empty_tables(job, spark, tmp_path):
    assert_job_matches_sql(
        job, spark, write_data_folder(tmp_path, **dict.fromkeys(TABLES, ()))
    )

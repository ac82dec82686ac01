"""Every job that has a DuckDB statement returns the same rows as the statement."""

import os

import pytest

import compare
from ordermart import jobs
from ordermart.sql_checks import all_statements

STATEMENTS = all_statements()
# Jobs that write and reread whole published tables are checked on one sample only.
BUILDS = {"org_profile_build", "org_summary_build"}


@pytest.fixture(scope="module")
def duck_sample(sample):
    return compare.duck(sample)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return compare.duck(odd)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_sample(spark, sample, duck_sample, name):
    assert compare.diff(getattr(jobs, name)(spark, sample), duck_sample, STATEMENTS[name]) is None


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - BUILDS))
def test_odd_rows(spark, odd, duck_odd, name):
    assert compare.diff(getattr(jobs, name)(spark, odd), duck_odd, STATEMENTS[name]) is None


def test_every_statement_has_a_job():
    missing = [n for n in STATEMENTS if not hasattr(jobs, n)]
    assert not missing


def test_data_folder_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])

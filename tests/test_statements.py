"""Every job that has a DuckDB statement returns exactly what it states.

Run on the smallest scale and on the small copy with nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from tests.compare import assert_same, duck
from zonecast.plans import explore, ingest, profile, statement_sql, statement_names, ridge, scoring, trees

MODULES = [explore, ingest, profile, ridge, scoring, trees]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    return None


JOBS = [n for n in statement_names() if job(n) is not None]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_statement(spark, folder, con, name):
    assert_same(job(name)(spark, folder), con, statement_sql(name))

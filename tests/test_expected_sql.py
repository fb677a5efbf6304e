"""Each job with expected-result SQL returns the same rows as DuckDB running that SQL over the same tables."""

import os

import pytest

from tests.helpers import compare, job_registry, oracle_files

ORACLES = oracle_files()
JOBS = job_registry()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_expected_sql(spark, data_root, name):
    base = os.path.join(data_root, "sf0.01")
    assert compare(JOBS[name](spark, base), ORACLES[name], base) is None


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_expected_sql_on_irregular_rows(spark, data_root, name):
    base = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(base):
        base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        pytest.skip("no table copy with irregular rows")
    assert compare(JOBS[name](spark, base), ORACLES[name], base) is None

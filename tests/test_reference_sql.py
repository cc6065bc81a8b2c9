"""Every analysis with a reference SQL file matches it on the sf0.01 tables and on odd rows."""

from __future__ import annotations

import os

import pytest

from punchcard.operators import reference_sql, reference_sql_names
from punchcard.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_root

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, reference_sql(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The odd folder holds a small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder in the test data")
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, reference_sql(name), odd)

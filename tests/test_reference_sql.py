"""Every job with reference SQL returns exactly the rows the SQL does, on the
smallest tables and on the odd tables (nulls, copies, repeated keys)."""

import pytest

from eventide.catalog import JOBS, REFERENCE_SQL
from tests.reference_check import compare

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, root_small, name):
    assert compare(JOBS[name](spark, root_small), REFERENCE_SQL[name], root_small) is None


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, root_odd, name):
    assert compare(JOBS[name](spark, root_odd), REFERENCE_SQL[name], root_odd) is None

"""Every query with reference SQL returns the same bag of rows as the SQL."""

import os

import pytest

from tests.oracle import SQL_DIR, compare, reference_sql
from voltaic import jobs

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    problems = compare(df, reference_sql(name), sf001)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    df = getattr(jobs, name)(spark, odd)
    problems = compare(df, reference_sql(name), odd)
    assert not problems, "\n".join(problems)

"""Every query with reference SQL agrees with it on the tables full of nulls and repeats."""

import os

import pytest

from spinlog.reference_sql import reference_queries
from tests.compare import diff, duckdb_rows
from tests.conftest import data_root
from tests.test_reference_sql import job


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    df = job(name)(spark, odd)
    cols, expected = duckdb_rows(odd, reference_queries()[name])
    assert df.columns == cols
    problem = diff(df.collect(), expected)
    assert problem is None, f"{name}: {problem}"

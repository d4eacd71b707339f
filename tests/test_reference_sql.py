"""Every job that has reference SQL returns the same rows and columns as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from spinlog.jobs import catalogue, classify, playlog, streams, text
from spinlog.reference_sql import reference_queries
from tests.compare import diff, duckdb_rows

MODULES = [playlog, catalogue, text, classify, streams]


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_matches_reference(spark, sf001, name):
    df = job(name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, reference_queries()[name])
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    problem = diff(df.collect(), expected)
    assert problem is None, f"{name}: {problem}"

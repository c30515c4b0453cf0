"""Every job that has reference SQL returns the same rows as DuckDB, at sf0.01 and on the
odd tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from payframe import plans, streaming
from payframe.plans.reference import reference_sql
from compare import assert_same_rows, duckdb_frame
from conftest import data_root

SQL = reference_sql()


def _job(name):
    return getattr(plans, name, None) or getattr(streaming, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    actual = _job(name)(spark, data_dir)
    expected = duckdb_frame(data_dir, SQL[name])
    assert_same_rows(actual, expected)

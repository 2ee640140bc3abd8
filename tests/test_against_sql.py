"""Each job that has a reference SQL text must return the same multiset of rows as DuckDB."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import framewise.plans
from tests.compare import assert_same


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(framewise.plans.__path__):
        m = importlib.import_module(f"framewise.plans.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            sql = getattr(m, f"{name.upper()}_SQL", None)
            if fn.__module__ == m.__name__ and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=name))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    # The odd tables concentrate nulls, repeated rows and repeated keys.
    assert_same(job(spark, odd_dir), sql, odd_dir)

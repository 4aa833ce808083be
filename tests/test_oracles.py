"""Each job that carries reference SQL returns exactly what the SQL returns over
the sf0.01 tables (order-insensitive, floats to 6 places)."""

import importlib
import pkgutil

import pytest

import loglens.plans
import loglens.streaming
from tests.oracle import assert_same, duck


def _cases():
    for pkg in (loglens.plans, loglens.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for job, sql in getattr(mod, "REFERENCE_SQL", {}).items():
                yield pytest.param(mod, job, sql, id=f"{info.name}.{job}")


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("mod,job,sql", list(_cases()))
def test_job_matches_reference_sql(spark, sf001, con, mod, job, sql):
    df = getattr(mod, job)(spark, sf001)
    assert_same(df, con, sql)

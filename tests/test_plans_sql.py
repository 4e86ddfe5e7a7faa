"""Every analysis that has a DuckDB statement of its result agrees with it, on the regular tables and on the
small odd copy (NULLs, repeated rows and repeated keys)."""

import importlib
import os
import pkgutil

import pytest

import tabulon.plans
from tests.compare import assert_matches


def _pairs():
    out = []
    for info in pkgutil.iter_modules(tabulon.plans.__path__):
        mod = importlib.import_module(f"tabulon.plans.{info.name}")
        for attr in dir(mod):
            if attr.startswith("run_"):
                name = attr[len("run_"):]
                sql = getattr(mod, f"{name.upper()}_SQL", None)
                if sql is not None:
                    out.append((f"{info.name}.{name}", getattr(mod, attr), sql))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


@pytest.mark.parametrize("name,run,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, data_root, name, run, sql):
    base = os.path.join(data_root, "sf0.01")
    assert_matches(run(spark, base), sql, base, rel=1e-6)


@pytest.mark.parametrize("name,run,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_on_odd_rows(spark, data_root, name, run, sql):
    base = os.path.join(data_root, "odd")
    assert_matches(run(spark, base), sql, base, rel=1e-6)

"""The analyses stay in the JVM and never pair rows blindly: no Python evaluation, Cartesian product or
nested-loop join in any of their physical plans."""

import importlib
import os
import pkgutil
import re

import pytest

import tabulon.plans

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin|"
                       r"MapInPandas|FlatMapGroupsInPandas")


def _runners():
    out = []
    for info in pkgutil.iter_modules(tabulon.plans.__path__):
        mod = importlib.import_module(f"tabulon.plans.{info.name}")
        out += [(f"{info.name}.{a}", getattr(mod, a)) for a in dir(mod) if a.startswith("run_")]
    return sorted(out, key=lambda p: p[0])


RUNNERS = _runners()


@pytest.mark.parametrize("name,run", RUNNERS, ids=[r[0] for r in RUNNERS])
def test_plan_has_no_python_or_pairing_operator(spark, data_root, name, run):
    plan = run(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.search(plan), FORBIDDEN.search(plan).group(0)

"""Every job that has reference SQL gives the same rows as that SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.oracle import assert_same, duck_views

PLAN_MODULES = ["jobs", "entries", "reports", "billing", "customers", "timers", "changes", "sources", "attachments", "shares"]


def _cases():
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"jobledger.plans.{mod_name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[: -len("_SQL")].lower()
                if callable(getattr(mod, fn, None)):
                    yield pytest.param(mod_name, fn, id=f"{mod_name}.{fn}")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("mod_name,fn", list(_cases()))
def test_matches_reference_sql(spark, folder, mod_name, fn):
    mod = importlib.import_module(f"jobledger.plans.{mod_name}")
    df = getattr(mod, fn)(spark, folder)
    assert_same(df, duck_views(folder), getattr(mod, f"{fn.upper()}_SQL"))

"""Every job that has reference SQL beside it matches DuckDB on the same tables.

A job ``name(spark, base)`` in a plans module with a module constant
``NAME_SQL`` is run on the small tables and on the odd tables (nulls,
repeated rows, repeated keys) and compared row for row, ignoring order.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from compare import assert_same, duck

MODULES = ["streaming.readings", "streaming.alerts", "streaming.audit_feed", "streaming.read_bursts", "orders", "factory", "machine_time", "loading", "constraints", "privileges",
           "tags", "policies", "audit", "incremental", "review", "discovery", "lineage", "sharing",
           "asset_search", "baskets", "cohorts", "groups", "disclosure", "reliability"]


def _qualified(mod_name: str) -> str:
    return f"lakeward.{mod_name}" if "." in mod_name else f"lakeward.plans.{mod_name}"


def _pairs():
    out = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(_qualified(mod_name))
        except ImportError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if (callable(fn) and fn.__module__ == mod.__name__
                        and list(inspect.signature(fn).parameters)[:1] == ["spark"]):
                    out.append((mod_name, attr[:-4].lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,job", _pairs())
def test_matches_reference_sql(spark, mod_name, job, folder):
    import os
    from conftest import data_root
    base = os.path.join(data_root(), folder)
    mod = importlib.import_module(_qualified(mod_name))
    con = duck(base)
    assert_same(getattr(mod, job)(spark, base), con, getattr(mod, job.upper() + "_SQL"))

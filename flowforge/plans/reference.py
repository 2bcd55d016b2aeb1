"""Index of the reference SQL statements kept beside the jobs (used by the tests)."""

from __future__ import annotations

import importlib

PLAN_MODULES = ("packets", "flow_batch", "connections", "flow_records", "incremental_import")


def reference_sql() -> dict[str, tuple[object, str]]:
    """``{job name: (job function, DuckDB SQL)}`` for every job that has a ``<NAME>_SQL`` constant."""
    out = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"flowforge.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower(), None)
                if job is not None:
                    out[attr[:-4].lower()] = (job, getattr(mod, attr))
    return out

"""Plan discovery and lookup by name."""

import inspect

from gearhum.plans import (
    audits,
    corrections,
    evaluation,
    exploration,
    ingestion,
    monitoring,
    scoring,
    training,
)
from gearhum.plans.common import Plan

_MODULES = (
    ingestion,
    corrections,
    audits,
    monitoring,
    exploration,
    training,
    evaluation,
    scoring,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }

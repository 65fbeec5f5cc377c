"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlake.plans import (
    activity,
    bodies,
    changes,
    governance,
    ingestion,
    learning,
    monitoring,
    patients,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    ingestion,
    changes,
    activity,
    patients,
    governance,
    monitoring,
    streams,
    bodies,
    learning,
)


def discover_plans() -> dict[str, Plan]:
    """Return every public function defined in a plan module, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

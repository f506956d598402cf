"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from claimrisk.plans import (
    claims,
    communities,
    drilldowns,
    exclusions,
    features,
    loading,
    models,
    network,
    planting,
    scoring,
    screening,
    streams,
    utilization,
)

_JOB_MODULES = (
    scoring,
    drilldowns,
    models,
    features,
    screening,
    network,
    communities,
    claims,
    loading,
    exclusions,
    utilization,
    streams,
    planting,
)


def discover_jobs(
    modules: Iterable[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return, by name, the public functions in ``modules`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
